"""Categorical feature encoding: ordinal codes, weight of evidence (WoE) and information value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.numeric import rounded_sort_key
from ledgerscore.functions.risk import class_shares, weight_of_evidence
from ledgerscore.operators.categories import aggregate_by_category
from ledgerscore.operators.ordering import running_totals
from ledgerscore.operators.reports import (
    fill_missing_groups,
    desc_nulls_last,
    add_row_number,
)
from ledgerscore.runtime import materialize
from ledgerscore.schema import CATEGORICAL_FEATURES, LABEL

UNKNOWN_CATEGORY_CODE = -1


def category_codes(
    customers: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Assign 0-based codes to each column's categories in natural order. Null maps to ``UNKNOWN_CATEGORY_CODE``."""
    counts = aggregate_by_category(customers, columns, n_customers=F.count("*"))
    categories = counts.withColumn("n", F.isnotnull("category").cast("bigint"))
    ranked = running_totals(categories, ["feature"], "natural_order", ["n"])
    code = F.when(F.isnull("category"), UNKNOWN_CATEGORY_CODE).otherwise(
        F.col("n_before")
    )
    return ranked.select("feature", code.alias("code"), "category", "n_customers")


def woe_table(
    labelled: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Compute class counts and WoE for every category, including null. WoE is null if only one class is present."""
    return _compute_woe(labelled, columns).select(
        "feature", "category", "n_risky", "n_other", "woe"
    )


def information_value(
    labelled: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Rank columns by information value, which measures how well they separate risky customers from the rest."""
    iv_term = (F.col("risky_share") - F.col("other_share")) * F.col("woe")
    by_feature = _compute_woe(labelled, columns).groupBy("feature")
    totals = by_feature.agg(
        F.count("*").alias("n_categories"), F.sum(iv_term).alias("information_value")
    )
    report = fill_missing_groups(totals, "feature", columns, ["n_categories"])
    return add_row_number(
        report,
        "rank_no",
        desc_nulls_last(rounded_sort_key("information_value", 9)),
        "feature",
    )


def _compute_woe(labelled: DataFrame, columns: Sequence[str]) -> DataFrame:
    label = F.col(LABEL)
    counts = materialize(
        aggregate_by_category(
            labelled.filter(label.isNotNull()),
            columns,
            n_risky=F.count_if(label == 1),
            n_other=F.count_if(label == 0),
        )
    )
    # Every customer has exactly one value per feature, so any single feature gives the class sizes.
    class_sizes = (
        counts.filter(F.col("feature") == columns[0])
        .agg(F.sum("n_risky"), F.sum("n_other"))
        .first()
    )
    risky_share, other_share = class_shares(
        F.col("n_risky"), F.col("n_other"), *(F.lit(n or 0) for n in class_sizes)
    )
    return counts.withColumns(
        {
            "risky_share": risky_share,
            "other_share": other_share,
            "woe": weight_of_evidence(risky_share, other_share),
        }
    )
