"""Histograms and Gaussian kernel density estimates. Each takes one pass to find the range and one to aggregate.

For pre-aggregated input, ``weight`` is the number of observations each row represents.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.operators.quantiles import series_name, stack_series
from ledgerscore.runtime import create_small_df

HISTOGRAM_BINS = 50
DENSITY_POINTS = 200
SMALLEST_DENSITY = 1e-30

# Binning values at 1/64 of the bandwidth keeps the error at every point within 0.3% of the curve's peak.
CELLS_PER_BANDWIDTH = 64

_SQRT_TWO_PI = math.sqrt(2 * math.pi)
_NEGLIGIBLE_DENSITY = SMALLEST_DENSITY * 1e-16


def histogram(
    df: DataFrame, value: Column, n_bins: int = HISTOGRAM_BINS, weight: Column | int = 1
) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. A constant series gets a range of width 1.
    """
    spark = df.sparkSession
    values = df.select(value.alias("value"), F.lit(weight).alias("n")).filter(
        F.isnotnull("value")
    )
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return create_small_df(
            spark, [], "bin_no int, bin_low double, bin_high double, n_rows bigint"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_width = (high - low) / n_bins

    def bin_edge(edge_index: Column) -> Column:
        return F.when(edge_index == n_bins, high).otherwise(
            edge_index * bin_width + low
        )

    # Floating-point division can be off by one bin, so check the estimate against the reported edges.
    x = F.col("value")
    estimate = F.floor(F.try_divide(x - low, F.lit(bin_width)))
    corrected = (
        F.when(x < bin_edge(estimate), estimate)
        .when(x >= bin_edge(estimate + 1), estimate + 2)
        .otherwise(estimate + 1)
    )
    binned = values.select(F.least(corrected, F.lit(n_bins)).alias("bin_no"), "n")
    all_bins = spark.range(1, n_bins + 1, numPartitions=1).selectExpr(
        "id AS bin_no", "0 AS n"
    )
    counts = (
        binned.unionByName(all_bins).groupBy("bin_no").agg(F.sum("n").alias("n_rows"))
    )
    bin_no = F.col("bin_no")
    edges = bin_edge(bin_no - 1).alias("bin_low"), bin_edge(bin_no).alias("bin_high")
    return counts.select(bin_no.cast("int"), *edges, "n_rows")


def density_curves(
    df: DataFrame,
    series: Mapping[str, Column],
    n_points: int = DENSITY_POINTS,
    exact: bool = True,
    weight: Column | int = 1,
) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth on a uniform grid from each series' minimum to its maximum.

    Equal values are pre-aggregated; if ``exact`` is false, nearby values are binned too. Each value is then exploded
    only to the grid points where its contribution is non-negligible. ``scaled_count`` scales the curve for overlay
    on a histogram. Series with fewer than two distinct values are omitted.
    """
    values = stack_series(df.withColumn("n", F.lit(weight)), series, keep=["n"])
    kde_params = _compute_kde_params(values, len(series), n_points)
    low, high, step, bandwidth, radius, n_values = (
        F.get(F.lit(param), "series_no") for param in kde_params
    )
    value = F.col("value")
    point_no = F.col("point_no")
    x = F.when(point_no == n_points - 1, high).otherwise(low + point_no * step)

    values = values.filter(n_values > 0)
    if exact:
        value_counts = values.groupBy("series_no", "value").agg(F.sum("n").alias("n"))
    else:
        cell_index = F.floor((value - low) / bandwidth * CELLS_PER_BANDWIDTH)
        centroid = F.expr("sum(n * value) / sum(n) AS value")
        value_counts = values.groupBy("series_no", cell_index).agg(
            centroid, F.sum("n").alias("n")
        )

    first_point = F.greatest(F.floor((value - radius - low) / step), F.lit(0)).cast(
        "int"
    )
    last_point = F.least(
        F.ceil((value + radius - low) / step), F.lit(n_points - 1)
    ).cast("int")
    distance = (x - value) / bandwidth
    kernel_terms = value_counts.withColumn(
        "point_no", F.explode(F.sequence(first_point, last_point))
    ).select(
        "series_no",
        "point_no",
        (F.col("n") * F.exp(distance * distance / -2)).alias("term"),
    )
    grid = (
        df.sparkSession.range(len(series), numPartitions=1)
        .selectExpr(
            "int(id) AS series_no",
            f"explode(sequence(0, {n_points - 1})) AS point_no",
            "0D AS term",
        )
        .filter(n_values > 0)
    )
    kernel_sums = (
        kernel_terms.unionByName(grid)
        .groupBy("series_no", "point_no")
        .agg(F.sum("term").alias("total"))
    )
    raw_density = F.col("total") / (n_values * bandwidth * _SQRT_TWO_PI)
    density = F.when(raw_density < SMALLEST_DENSITY, 0.0).otherwise(raw_density)
    return kernel_sums.select(
        series_name(list(series)).alias("series"),
        "point_no",
        x.alias("x"),
        bandwidth.alias("bandwidth"),
        density.alias("density"),
        (density * n_values * (high - low) / HISTOGRAM_BINS).alias("scaled_count"),
    )


def _compute_kde_params(
    values: DataFrame, n_series: int, n_points: int
) -> list[list[float]]:
    """Return lists of minimum, maximum, grid step, bandwidth, cutoff radius and count, indexed by ``series_no``.

    A count of 0 means the series has no curve. Moments are computed per distinct weight, then pooled across these
    few groups. This takes one pass and avoids the precision loss of a naive sum of squares.
    """
    kde_params = [(0.0, 1.0, 1.0, 1.0, 1.0, 0.0)] * n_series
    agg_exprs = (
        "min(value) AS low",
        "max(value) AS high",
        "avg(value) AS mean",
        "var_pop(value) AS variance",
    )
    group_stats = values.groupBy("series_no", "n").agg(
        F.sum("n").alias("size"), *map(F.expr, agg_exprs)
    )
    overall_mean = F.expr(
        "sum(size * mean) OVER (PARTITION BY series_no) / sum(size) OVER (PARTITION BY series_no)"
    )
    overall_stddev = F.expr(
        "sqrt(try_divide(sum(size * (variance + pow(mean - overall_mean, 2))), sum(size) - 1))"
    )
    by_series = group_stats.withColumn("overall_mean", overall_mean).groupBy(
        "series_no"
    )
    series_stats = by_series.agg(
        F.min("low"), F.max("high"), overall_stddev, F.sum("size")
    )
    for series_no, low, high, stddev, n_values in series_stats.collect():
        if low < high:
            bandwidth = stddev * n_values**-0.2
            log_peak = -math.log(bandwidth * _SQRT_TWO_PI)
            radius = bandwidth * math.sqrt(
                2 * max(log_peak - math.log(_NEGLIGIBLE_DENSITY), 0)
            )
            kde_params[series_no] = (
                low,
                high,
                (high - low) / (n_points - 1),
                bandwidth,
                radius,
                float(n_values),
            )
    return [list(param) for param in zip(*kde_params)]
