"""End-to-end risk model from payments to scores, shared by training, batch scoring and streaming."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from ledgerscore.functions.risk import credit_score, risk_band
from ledgerscore.models.encoder import FeatureEncoder
from ledgerscore.models.forest import Forest
from ledgerscore.models.logistic import LogisticModel

Classifier = LogisticModel | Forest

SCORE_COLUMNS = ("risk_probability", "credit_score", "risk_category")
SCORE_SCHEMA = "risk_probability double, credit_score int, risk_category string"


def with_scores(df: DataFrame, probability: Column) -> DataFrame:
    """Add ``risk_probability`` and the derived ``credit_score`` and ``risk_category`` columns."""
    derived_cols = {
        "credit_score": credit_score("risk_probability"),
        "risk_category": risk_band("risk_probability"),
    }
    return df.withColumn("risk_probability", probability).withColumns(derived_cols)


@dataclass(frozen=True)
class RiskModel:
    """An encoder and the classifier that was trained on its output."""

    encoder: FeatureEncoder
    classifier: Classifier

    def predict(self, customers: DataFrame) -> DataFrame:
        """Encode aggregated customer features and add the score columns."""
        return with_scores(
            self.encoder.transform(customers), self.classifier.probability()
        )

    def score(
        self,
        payments: DataFrame,
        keys: Sequence[str] = ("customer_id",),
        also: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Return one row per key with its scores and the extra aggregates in ``also``, using a single shuffle."""
        scored_df = with_scores(
            self.encoder.inputs(payments, keys, also), self.classifier.probability()
        )
        return scored_df.select(*keys, *(also or {}), *SCORE_COLUMNS)
