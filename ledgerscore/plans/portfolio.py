"""Portfolio analysis: score explanations, score drift, exposure by risk band and model comparison."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.columns import sql_double
from ledgerscore.functions.risk import (
    MAX_CREDIT_SCORE,
    RISK_BANDS,
    MIN_CREDIT_SCORE,
    risk_band,
)
from ledgerscore.models.encoder import FeatureEncoder
from ledgerscore.models.forest import Forest
from ledgerscore.models.logistic import LogisticModel
from ledgerscore.models.risk_model import RiskModel
from ledgerscore.models.scaling import Scaling
from ledgerscore.operators.customers import summarize_customers
from ledgerscore.runtime import map_concurrently, materialize, create_small_df
from ledgerscore.sources.requests import extract_request_payments


def compute_score_reasons(
    payments: DataFrame, model: RiskModel, n_reasons: int = 3
) -> DataFrame:
    """Return the features that most increase each customer's logistic log-odds relative to the average customer.

    Contributions are compared to nine decimal places, with ties broken by feature name.
    """
    customers = materialize(model.encoder.inputs(payments))
    return _get_top_reasons(customers, ["customer_id"], customers, model, n_reasons)


def compute_request_reasons(
    requests: DataFrame, payments: DataFrame, model: RiskModel, n_reasons: int = 3
) -> DataFrame:
    """Like ``compute_score_reasons``, but per customer in each accepted request, to explain declined applications.

    Features come only from the customer's items in that request, and the baseline is the average customer in
    ``payments``, so a request's reasons never depend on other requests. Requests must be validated and deduplicated.
    """
    keys = ["request_id", "customer_id"]
    applicants = model.encoder.inputs(extract_request_payments(requests), keys)
    return _get_top_reasons(
        applicants, keys, model.encoder.inputs(payments), model, n_reasons
    )


def _get_top_reasons(
    inputs: DataFrame,
    keys: Sequence[str],
    baseline: DataFrame,
    model: RiskModel,
    n_reasons: int,
) -> DataFrame:
    if not isinstance(model.classifier, LogisticModel):
        raise ValueError("Only the score of a logistic model is a sum of contributions")
    means = Scaling.fit(baseline, model.encoder.features).means
    contributions = {
        name: f"{sql_double(weight)} * (`{name}` - {sql_double(means[name])})"
        for name, weight in model.classifier.weights.items()
    }
    reasons = ", ".join(
        f"struct(-rint({sql} * 1e9) AS precedence, '{name}' AS feature, {sql} AS contribution)"
        for name, sql in contributions.items()
    )
    top_reasons = inputs.selectExpr(
        *keys, f"posexplode(slice(sort_array(array({reasons})), 1, {n_reasons}))"
    )
    return top_reasons.selectExpr(
        *keys, "pos + 1 AS rank_no", "col.feature", "col.contribution"
    )


def compute_forest_attributions(payments: DataFrame, model: RiskModel) -> DataFrame:
    """Decompose each customer's forest probability into a base rate and a signed contribution per feature."""
    forest = model.classifier
    if not isinstance(forest, Forest):
        raise ValueError("Only a forest's probability can be traced along its trees")
    attribution = F.col("parts")
    contributions = {
        name: attribution[index] for index, name in enumerate(forest.features, 1)
    }
    return (
        model.encoder.inputs(payments)
        .withColumn("parts", forest.attribution())
        .select(
            "customer_id",
            attribution[0].alias("risk_probability"),
            F.lit(forest.base_probability).alias("base_probability"),
            *(
                contributions.get(name, F.lit(0.0)).alias(name)
                for name in model.encoder.features
            ),
        )
    )


def compute_score_drift(
    baseline: DataFrame, live: DataFrame, n_quantiles: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) of ``credit_score`` by bin; empty if either input is empty.

    Upper bin edges are the baseline's distinct quantiles and the maximum score. Bin counts in both inputs are
    smoothed by adding 0.5. Only the counts for the 551 possible scores are collected to the driver.
    """
    spark = baseline.sparkSession
    score_range = np.arange(MIN_CREDIT_SCORE, MAX_CREDIT_SCORE + 1)
    schema = (
        "bin_no int, score_low int, score_high int, n_base bigint, n_live bigint, "
        "base_share double, live_share double, contribution double, stability_index double"
    )
    score_counts = map_concurrently(
        spark,
        lambda df: dict(df.groupBy("credit_score").count().collect()),
        [baseline, live],
    )
    cumulative_counts = np.array(
        [[counts.get(score, 0) for score in score_range] for counts in score_counts]
    ).cumsum(axis=1)
    if not cumulative_counts[:, -1].all():
        return create_small_df(spark, [], schema)
    quantile_ranks = (
        np.arange(1, n_quantiles) * (cumulative_counts[0, -1] - 1) // n_quantiles
    )
    bin_ends = np.union1d(
        np.searchsorted(cumulative_counts[0], quantile_ranks, "right"),
        [len(score_range) - 1],
    )
    bin_counts = np.diff(cumulative_counts[:, bin_ends], prepend=0)
    shares = (bin_counts + 0.5) / (cumulative_counts[:, -1:] + len(bin_ends) / 2)
    psi_terms = (shares[1] - shares[0]) * np.log(shares[1] / shares[0])
    columns = [
        np.append(MIN_CREDIT_SCORE, score_range[bin_ends[:-1]] + 1),
        score_range[bin_ends],
        *bin_counts,
        *shares,
        psi_terms,
    ]
    return create_small_df(
        spark,
        [
            (bin_no, *row, psi_terms.sum())
            for bin_no, row in enumerate(zip(*columns), 1)
        ],
        schema,
    )


def summarize_portfolio_by_band(payments: DataFrame, model: RiskModel) -> DataFrame:
    """Aggregate payment counts, customer counts and value by customer risk band and payment product category.

    Payments are pre-aggregated by customer and category before joining the scores, to avoid skew on the join key.
    """
    aggregates = {"n_rows": "count(*)", "monetary": "sum(txn_value)"}
    spending = summarize_customers(
        payments, aggregates, keys=["customer_id", "product_category"]
    )
    return (
        spending.join(model.score(payments), "customer_id")
        .groupBy("risk_category", "product_category")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_customers"),
            F.sum("monetary").alias("monetary"),
            F.sum(F.col("monetary") * F.col("risk_probability")).alias(
                "risk_weighted_monetary"
            ),
        )
    )


def compare_bands(
    payments: DataFrame,
    encoder: FeatureEncoder,
    logistic: LogisticModel,
    forest: Forest,
) -> DataFrame:
    """Cross-tabulate customers by each model's risk band, with the mean forest-minus-logistic probability."""
    inputs = encoder.inputs(payments)
    probabilities = inputs.select(
        logistic.probability().alias("logistic"), forest.probability().alias("forest")
    )
    bands = probabilities.select(
        risk_band("logistic").alias("logistic_band"),
        risk_band("forest").alias("forest_band"),
        (F.col("forest") - F.col("logistic")).alias("difference"),
    )
    schema = "logistic_band string, forest_band string"
    all_band_pairs = create_small_df(
        payments.sparkSession, product(RISK_BANDS, repeat=2), schema
    )
    return (
        bands.unionByName(all_band_pairs, allowMissingColumns=True)
        .groupBy("logistic_band", "forest_band")
        .agg(
            F.count("difference").alias("n_customers"),
            F.avg("difference").alias("mean_difference"),
        )
    )
