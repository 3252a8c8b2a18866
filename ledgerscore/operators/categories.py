"""Aggregations over categorical columns, whose cardinality may be as high as the row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerscore.operators.cleaning import clean_payments
from ledgerscore.operators.customers import last_categories
from ledgerscore.operators.reports import fill_missing_groups
from ledgerscore.schema import CATEGORICAL_FEATURES

TOP_CATEGORIES = 10


def aggregate_by_category(
    df: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by each column's values, including null, with one scan and one shuffle.

    The result has ``feature``, ``category`` (the value as a string), ``natural_order`` (a key that sorts integers
    numerically and strings by code point) and the aggregates. Integers are cast to strings only after grouping.
    """
    integer_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    struct_exprs = [
        (
            f"struct(bigint({name}) AS number, string(NULL) AS text)"
            if name in integer_cols
            else f"struct(bigint(NULL) AS number, string({name}) AS text)"
        )
        for name in columns
    ]
    unpivoted_df = df.selectExpr(
        "*", f"posexplode(array({', '.join(struct_exprs)})) AS (feature_no, entry)"
    )
    grouped = unpivoted_df.groupBy("feature_no", "entry.number", "entry.text")
    return grouped.agg(
        *(column.alias(name) for name, column in aggregates.items())
    ).select(
        F.get(F.lit(list(columns)), "feature_no").alias("feature"),
        F.expr("coalesce(text, string(number)) AS category"),
        F.struct("number", "text").alias("natural_order"),
        *aggregates,
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each non-null value of each column."""
    counts = aggregate_by_category(df, columns, n_rows=F.count("*")).filter(
        F.isnotnull("category")
    )
    return counts.selectExpr("feature AS column_name", "category", "n_rows")


def cardinality(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct count from ``category_counts``, flagging those above ``TOP_CATEGORIES``."""
    distinct_counts = counts.groupBy("column_name").agg(
        F.count("*").alias("n_distinct")
    )
    filled_df = fill_missing_groups(
        distinct_counts, "column_name", columns, ["n_distinct"]
    )
    return filled_df.withColumn("over_ten", F.col("n_distinct") > TOP_CATEGORIES)


def top_categories(counts: DataFrame, top_n: int = TOP_CATEGORIES) -> DataFrame:
    """Return each column's most frequent values from ``category_counts``. Spark limits rows per task before the shuffle."""
    frequency_window = Window.partitionBy("column_name").orderBy(
        F.desc("n_rows"), "category"
    )
    ranked_df = counts.select(
        "column_name",
        F.row_number().over(frequency_window).alias("rank_no"),
        "category",
        "n_rows",
    )
    return ranked_df.filter(F.col("rank_no") <= top_n)


def unseen_categories(payments: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return (feature, category) pairs absent from ``known_df``, with counts of affected payments and scored customers."""
    join_keys = ["feature", "category"]
    valid_df = clean_payments(payments)
    payment_counts = aggregate_by_category(
        valid_df,
        CATEGORICAL_FEATURES,
        n_rows=F.count("*"),
        first_seen=F.min("start_time"),
    )
    customer_counts = aggregate_by_category(
        last_categories(payments), CATEGORICAL_FEATURES, n_scored=F.count("*")
    )
    unseen_df = payment_counts.filter(F.isnotnull("category")).join(
        known_df, join_keys, "left_anti"
    )
    return unseen_df.join(customer_counts, join_keys, "left").select(
        *join_keys,
        "n_rows",
        "first_seen",
        F.zeroifnull("n_scored").alias("n_scored_customers"),
    )


def category_drift(
    base_df: DataFrame,
    live_df: DataFrame,
    columns: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Compute each column's population stability index (PSI) between two DataFrames; null if either is empty.

    Counts on both sides are smoothed by adding 0.5. PSI sums (live share - base share) times the log of
    their ratio. The differences sum to zero, so the totals cancel out of the log and one pass suffices.
    """
    union_df = base_df.selectExpr(*columns, "false AS is_live").unionByName(
        live_df.selectExpr(*columns, "true AS is_live")
    )
    counts = aggregate_by_category(
        union_df,
        columns,
        in_base=F.count_if(~F.col("is_live")),
        in_live=F.count_if("is_live"),
    )
    smoothed_base = F.col("in_base") + 0.5
    smoothed_live = F.col("in_live") + 0.5
    log_ratio = F.ln(smoothed_live / smoothed_base)
    psi = F.sum(smoothed_live * log_ratio) / F.sum(smoothed_live) - F.sum(
        smoothed_base * log_ratio
    ) / F.sum(smoothed_base)
    n_base = F.sum("in_base")
    n_live = F.sum("in_live")
    drift_df = counts.groupBy("feature").agg(
        n_base.alias("n_base"),
        n_live.alias("n_live"),
        F.count("*").alias("n_categories"),
        F.when((n_base > 0) & (n_live > 0), F.greatest(psi, F.lit(0.0))).alias(
            "stability_index"
        ),
    )
    return fill_missing_groups(
        drift_df, "feature", columns, ["n_base", "n_live", "n_categories"]
    )
