"""Credit scoring formulas: probability, credit score, risk band and weight of evidence."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerscore.functions.columns import ColumnOrName, as_column
from ledgerscore.functions.numeric import finite_or_null, is_finite

# Credit score range, and the exclusive lower probability bounds of the medium and high risk bands.
MIN_CREDIT_SCORE = 300
MAX_CREDIT_SCORE = 850
MEDIUM_RISK_THRESHOLD = 0.3
HIGH_RISK_THRESHOLD = 0.6
RISK_BANDS = ("Low Risk", "Medium Risk", "High Risk")

CLASSIFICATION_THRESHOLD = 0.5


def sigmoid(log_odds: ColumnOrName) -> Column:
    """Convert log-odds to a probability. Extreme values saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + F.exp(-as_column(log_odds)))


def predicted_class(probability: ColumnOrName) -> Column:
    """Return 1 if the high-risk probability exceeds the classification threshold, otherwise 0."""
    return (finite_or_null(probability) > CLASSIFICATION_THRESHOLD).cast("int")


def credit_score(probability: ColumnOrName) -> Column:
    """Map a high-risk probability linearly to a truncated score from 850 down to 300, or null if it is not finite."""
    probability = as_column(probability)
    score = MAX_CREDIT_SCORE - probability * (MAX_CREDIT_SCORE - MIN_CREDIT_SCORE)
    clamped_score = F.greatest(
        F.lit(MIN_CREDIT_SCORE), F.least(F.lit(MAX_CREDIT_SCORE), score)
    )
    return F.when(is_finite(probability), clamped_score.cast("int"))


def risk_band(probability: ColumnOrName) -> Column:
    """Return the risk band for a probability, or null if it is not finite. Boundary values fall into the lower band."""
    probability = as_column(probability)
    low, medium, high = RISK_BANDS
    band = (
        F.when(probability > HIGH_RISK_THRESHOLD, high)
        .when(probability > MEDIUM_RISK_THRESHOLD, medium)
        .otherwise(low)
    )
    return F.when(is_finite(probability), band)


def class_shares(
    n_pos: Column, n_neg: Column, total_pos: Column, total_neg: Column
) -> tuple[Column, Column]:
    """Return a group's share of all positive (high-risk) and all negative customers; null for an empty class.

    If a group is missing either class, 0.5 is added to both counts as smoothing to keep its odds finite.
    """
    smoothing = F.when((n_pos == 0) | (n_neg == 0), 0.5).otherwise(0.0)
    return F.try_divide(n_pos + smoothing, total_pos), F.try_divide(
        n_neg + smoothing, total_neg
    )


def weight_of_evidence(pos_share: Column, neg_share: Column) -> Column:
    """Return a group's weight of evidence (WoE), its shift in the log-odds of high risk. Positive means riskier."""
    return F.ln(pos_share / neg_share)
