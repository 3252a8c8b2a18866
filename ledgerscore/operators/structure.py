"""Data profiling for a raw ledger: row previews, missing values and distinct counts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerscore.functions.calendar import utc_date
from ledgerscore.functions.numeric import percent
from ledgerscore.operators.reports import desc_nulls_last, add_row_number
from ledgerscore.runtime import create_small_df
from ledgerscore.schema import FIELD_NAMES

# HyperLogLog sketches with 2^14 registers have a relative error of about 0.8%.
SKETCH_PRECISION = 14


def get_numeric_columns(
    df: DataFrame, candidates: Iterable[str] | None = None
) -> list[str]:
    """Return the numeric column names, optionally restricted to ``candidates``. Unknown names are ignored."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return (
        numeric_cols
        if candidates is None
        else [name for name in candidates if name in numeric_cols]
    )


def get_first_payments(payments: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` payments in input order, numbered from 1.

    The cutoff is computed from ``row_seq`` alone, so few rows are read in full.
    """
    cutoff_seq = (
        payments.select("row_seq")
        .orderBy("row_seq")
        .limit(n_rows)
        .agg(F.max("row_seq"))
        .scalar()
    )
    first_payments = payments.filter(F.col("row_seq") <= cutoff_seq)
    return add_row_number(first_payments, "row_no", "row_seq").select(
        "row_no", *FIELD_NAMES
    )


def profile_missing_values(
    payments: DataFrame, columns: Sequence[str] = FIELD_NAMES
) -> DataFrame:
    """Report each column's type and completeness, ranked by most missing values. Null and NaN count as missing."""
    dtypes = dict(payments.dtypes)
    entries = [
        F.expr(
            f"named_struct('column_name', '{name}', 'column_type', '{dtypes[name]}', 'n_missing', count_if({condition}))"
        )
        for name, condition in _build_missing_conditions(payments, columns).items()
    ]
    counts = payments.agg(
        F.count("*").alias("n_rows"), F.array(*entries).alias("entries")
    )
    report = counts.select("n_rows", F.inline("entries")).select(
        "column_name",
        "column_type",
        (F.col("n_rows") - F.col("n_missing")).alias("n_filled"),
        "n_missing",
        percent("n_missing", "n_rows").alias("missing_percent"),
    )
    return add_row_number(
        report, "rank_no", desc_nulls_last("n_missing"), "column_name"
    )


def build_overview(
    payments: DataFrame, columns: Sequence[str] = FIELD_NAMES
) -> DataFrame:
    """Return one row with counts of payments, distinct customers and columns with missing values."""
    # A bitmask with one bit per column keeps rows narrow in the shuffle for the distinct customer count.
    bits = [
        f"if({condition}, {1 << i}L, 0L)"
        for i, condition in enumerate(
            _build_missing_conditions(payments, columns).values()
        )
    ]
    return payments.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.zeroifnull(F.bit_count(F.bit_or(F.expr(" | ".join(bits)))))
        .cast("bigint")
        .alias("n_columns_with_gaps"),
    )


def estimate_distinct_values(payments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's non-null count and approximate distinct count, per UTC month and for the period ``all``.

    One pass builds a HyperLogLog sketch per month and column; their union gives the overall estimate.
    """

    def build_sketch(name: str) -> Column:
        return F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), SKETCH_PRECISION
        )

    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_filled"),
            build_sketch(name).alias("sketch"),
        )
        for name in columns
    ]
    by_month = payments.groupBy(F.trunc(utc_date("start_time"), "month").alias("month"))
    periods = F.array_compact(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    sketches = by_month.agg(F.array(*entries).alias("entries")).select(
        F.explode(periods).alias("period"), "entries"
    )
    schema = "period string, column_name string, n_filled bigint"
    default_rows = create_small_df(
        payments.sparkSession, [("all", name, 0) for name in columns], schema
    )
    return (
        sketches.select("period", F.inline("entries"))
        .unionByName(default_rows, allowMissingColumns=True)
        .groupBy("period", "column_name")
        .agg(
            F.sum("n_filled").alias("n_filled"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def _build_missing_conditions(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Map each column to a SQL predicate that is true when its value is missing."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    return {
        name: (
            f"{name} IS NULL OR isnan({name})"
            if name in float_cols
            else f"{name} IS NULL"
        )
        for name in columns
    }
