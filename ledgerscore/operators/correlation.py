"""Pearson correlations between numeric series."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.functions.numeric import finite_or_null, rounded_sort_key
from ledgerscore.operators.reports import desc_nulls_last, add_row_number
from ledgerscore.runtime import create_small_df


def correlation_matrix(df: DataFrame, series: Mapping[str, Column]) -> DataFrame:
    """Compute the correlation of every ordered pair of series in one scan, using rows where both are finite.

    Rows are aggregated by missing-value pattern, then each pair pools the patterns in which both series are present.
    The coefficient is null if either series is constant over those rows. Constant series are detected by comparing
    min and max, since a computed variance is rarely exactly zero.
    """
    pair_window = Window.partitionBy("column_a", "column_b")
    n = F.col("n")
    mean_offsets = {
        f"{side}_offset": F.col(f"{side}.total") / n
        - F.sum(f"{side}.total").over(pair_window) / F.sum(n).over(pair_window)
        for side in ("a", "b")
    }
    cross_product_sql = "sum(n * (covariance + a_offset * b_offset))"
    sum_squares_a, sum_squares_b = (
        f"sum(n * ({side}.variance + pow({side}_offset, 2)))" for side in ("a", "b")
    )
    pearson_sql = f"try_divide({cross_product_sql}, sqrt({sum_squares_a}) * sqrt({sum_squares_b}))"
    correlation_sql = f"""
        CASE WHEN min(a.low) < max(a.high) AND min(b.low) < max(b.high)
             THEN if(column_a = column_b, 1D, greatest(-1D, least(1D, {pearson_sql}))) END"""
    all_pairs = create_small_df(
        df.sparkSession, product(series, repeat=2), "column_a string, column_b string"
    )
    return (
        _moments_by_missing_pattern(df, series)
        .unionByName(all_pairs, allowMissingColumns=True)
        .withColumns(mean_offsets)
        .groupBy("column_a", "column_b")
        .agg(
            F.zeroifnull(F.sum(n)).alias("n_pairs"),
            F.expr(correlation_sql).alias("correlation"),
        )
    )


def top_correlations(
    matrix: DataFrame, n_pairs: int = 10, include_diagonal: bool = True
) -> DataFrame:
    """Return the largest distinct coefficients of a ``correlation_matrix``, ranked by signed value.

    Coefficients are deduplicated at 12 decimals, keeping the first pair by name, so the diagonal appears as a single 1.
    """
    pairs = matrix.filter(
        "column_a <= column_b" if include_diagonal else "column_a < column_b"
    )
    deduplicated = (
        pairs.filter(F.isnotnull("correlation"))
        .groupBy(rounded_sort_key("correlation", 12))
        .agg(F.min(F.struct("column_a", "column_b", "correlation")).alias("pair"))
        .select("pair.*")
    )
    ranked = add_row_number(deduplicated, "rank_no", desc_nulls_last("correlation"))
    return ranked.filter(F.col("rank_no") <= n_pairs).select(
        "rank_no", *deduplicated.columns
    )


def _moments_by_missing_pattern(
    df: DataFrame, series: Mapping[str, Column]
) -> DataFrame:
    """Compute ``n``, per-series moments and covariance for each missing-value pattern and complete ordered pair."""

    def build_moments_sql(name: str) -> str:
        return f"struct(sum({name}) AS total, var_pop({name}) AS variance, min({name}) AS low, max({name}) AS high)"

    def build_pair_sql(a: str, b: str) -> str:
        covariance = (
            f"var_pop({a})" if a == b else f"covar_pop({min(a, b)}, {max(a, b)})"
        )
        return (
            f"struct('{a}' AS column_a, '{b}' AS column_b, {covariance} AS covariance)"
        )

    values = df.select(
        *(finite_or_null(value).alias(name) for name, value in series.items())
    )
    null_mask_sql = " + ".join(
        f"if({name} IS NULL, {1 << i}L, 0L)" for i, name in enumerate(series)
    )
    pattern_stats = values.groupBy(F.expr(null_mask_sql)).agg(
        F.count("*").alias("n"),
        F.expr(
            "map("
            + ", ".join(f"'{name}', {build_moments_sql(name)}" for name in series)
            + ") AS sides"
        ),
        F.expr(
            "array("
            + ", ".join(build_pair_sql(a, b) for a, b in product(series, repeat=2))
            + ") AS pairs"
        ),
    )
    pairs = pattern_stats.selectExpr("n", "sides", "inline(pairs)")
    moments = pairs.selectExpr(
        "column_a",
        "column_b",
        "n",
        "covariance",
        "sides[column_a] AS a",
        "sides[column_b] AS b",
    )
    return moments.filter("a.total IS NOT NULL AND b.total IS NOT NULL")
