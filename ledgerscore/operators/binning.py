"""Monotonic quantile binning for credit scorecards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.functions.numeric import exact_product, finite_or_null
from ledgerscore.functions.risk import class_shares, weight_of_evidence
from ledgerscore.operators.ordering import running_totals
from ledgerscore.operators.quantiles import series_name, stack_series
from ledgerscore.schema import LABEL

MAX_BINS = 20

# Round values so that floating-point error from summation order cannot split equal sums across a bin edge.
DECIMALS = 6


def monotonic_bins(
    labelled_df: DataFrame, columns: Sequence[str], max_bins: int = MAX_BINS
) -> DataFrame:
    """Return each column's bins for the largest ``k`` up to ``max_bins`` with strictly monotonic risk rates.

    The cut points for ``k`` are the values at positions ``i * (n - 1) // k``. Bins include their upper
    edge, and empty bins are dropped. Distinct values are ranked once and reused for every ``k``.
    """
    values = stack_series(
        labelled_df,
        {name: F.round(finite_or_null(name), DECIMALS) for name in columns},
        keep=[LABEL],
    )
    counts = values.groupBy("series_no", "value").agg(
        F.count("*").alias("n"), F.sum(LABEL).alias("risky")
    )
    ranked_df = running_totals(counts, ["series_no"], "value", ["n", "risky"])
    bins = _select_finest_monotonic_bins(_build_candidate_bins(ranked_df, max_bins))

    # Broadcast the bins (at most ``max_bins`` rows per column) to find the minimum value in each.
    joined_df = ranked_df.select("series_no", "value").join(
        F.broadcast(bins), "series_no"
    )
    binned_df = joined_df.filter(
        "value <= max_value AND (previous_cut IS NULL OR value > previous_cut)"
    )
    shares = class_shares(
        F.col("n_risky"), F.col("n_other"), F.col("all_risky"), F.col("all_others")
    )
    return (
        binned_df.groupBy(*bins.columns)
        .agg(F.min("value").alias("min_value"))
        .withColumns(
            {"feature": series_name(columns), "woe": weight_of_evidence(*shares)}
        )
        .select(
            "feature",
            "bin_no",
            "k",
            "min_value",
            "max_value",
            "n_risky",
            "n_other",
            "woe",
        )
    )


def _build_candidate_bins(ranked_df: DataFrame, max_bins: int) -> DataFrame:
    """Build the bins for every ``k``. A value is an upper bin edge if a cut point falls within its range of positions."""
    next_cut_idx_sql = (
        "greatest(1, (n_before * k + n_total - 2) DIV greatest(1, n_total - 1))"
    )
    exploded_df = ranked_df.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.lit(max_bins)))
    )
    cut_points = exploded_df.filter(
        f"{next_cut_idx_sql} * (n_total - 1) DIV k < n_before + n"
    )
    value_window = Window.partitionBy("series_no", "k").orderBy("value")
    cumulative_risky = F.col("risky_before") + F.col("risky")
    cumulative_other = F.col("n_before") + F.col("n") - cumulative_risky
    return cut_points.select(
        "series_no",
        "k",
        F.row_number().over(value_window).alias("bin_no"),
        F.lag("value").over(value_window).alias("previous_cut"),
        F.col("value").alias("max_value"),
        (
            cumulative_risky - F.lag(cumulative_risky, default=0).over(value_window)
        ).alias("n_risky"),
        (
            cumulative_other - F.lag(cumulative_other, default=0).over(value_window)
        ).alias("n_other"),
        F.col("risky_total").alias("all_risky"),
        (F.col("n_total") - F.col("risky_total")).alias("all_others"),
    )


def _select_finest_monotonic_bins(candidates: DataFrame) -> DataFrame:
    """Keep the largest monotonic ``k`` per series. Adjacent risk rates are compared exactly by cross-multiplying."""
    k_window = Window.partitionBy("series_no", "k")
    bin_window = k_window.orderBy("bin_no")
    previous_risky = F.lag("n_risky").over(bin_window)
    previous_other = F.lag("n_other").over(bin_window)
    risk_change = exact_product("n_risky", previous_other) - exact_product(
        previous_risky, "n_other"
    )
    is_monotonic = (
        F.abs(F.sum("direction").over(k_window)) == F.count("*").over(k_window) - 1
    )
    return (
        candidates.withColumn("direction", F.zeroifnull(F.signum(risk_change)))
        .withColumn("qualifying_k", F.when(is_monotonic, F.col("k")))
        .withColumn(
            "best_k", F.max("qualifying_k").over(Window.partitionBy("series_no"))
        )
        .filter("k = best_k")
        .select(*candidates.columns)
    )
