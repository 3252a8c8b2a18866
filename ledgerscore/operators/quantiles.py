"""Quartiles, summary statistics and box plots of numeric series.

Spark's exact ``percentile`` collects every distinct value in one task. These operators compute distributed
value counts instead, rank them with ``running_totals`` and select the values at the target ranks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.numeric import finite_or_null
from ledgerscore.operators.ordering import running_totals
from ledgerscore.runtime import create_small_df

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def stack_series(
    rows: DataFrame, series: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot series to one row per non-null ``value``, keyed by ``series_no``, which groups faster than a name."""
    values = F.posexplode(F.array(*series.values())).alias("series_no", "value")
    return rows.select(*keep, values).filter(F.isnotnull("value"))


def series_name(names: Sequence[str]) -> Column:
    """Look up the series name for ``series_no``."""
    return F.get(F.lit(list(names)), "series_no")


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of each column's finite values in one scan."""
    value, n = F.col("value"), F.col("n")
    counts = _count_values(
        rows, {name: finite_or_null(name) for name in columns}
    ).withColumn("mass", value * n)
    ranked = running_totals(counts, ["series_no"], "value", ["n", "mass"])
    deviation = value - F.col("mass_total") / F.col("n_total")
    sum_squares = F.when(F.count("*") > 1, F.sum(n * deviation * deviation)).otherwise(
        0.0
    )
    summaries = ranked.groupBy("series_no").agg(
        F.sum(n).alias("n_values"),
        (F.sum("mass") / F.sum(n)).alias("mean_value"),
        F.sqrt(F.try_divide(sum_squares, F.sum(n) - 1)).alias("std_value"),
        F.min(value).alias("min_value"),
        *_build_quartile_aggregates(),
        F.max(value).alias("max_value"),
    )
    names = create_small_df(
        rows.sparkSession, enumerate(columns), "series_no int, column_name string"
    )
    return (
        names.join(summaries, "series_no", "left")
        .drop("series_no")
        .fillna({"n_values": 0})
    )


def estimate_quartiles(
    rows: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate each column's quartiles with mergeable sketches, to within a relative rank error of ``rank_error``."""
    accuracy = round(4 / rank_error)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            F.percentile_approx(name, list(QUARTILES.values()), accuracy).alias(
                "estimates"
            ),
        )
        for name in columns
    ]
    estimates = rows.select(
        *(finite_or_null(name).alias(name) for name in columns)
    ).agg(F.array(*entries).alias("entries"))
    quartile_no = F.explode(F.sequence(F.lit(1), F.lit(len(QUARTILES))))
    return (
        estimates.select(F.inline("entries"))
        .withColumn("quartile_no", quartile_no)
        .selectExpr(
            "column_name",
            "quartile_no",
            "n_values",
            "estimates[quartile_no - 1] AS estimate",
        )
    )


class BoxPlot:
    """Quartiles and IQR fences of one series, computed once and shared by ``statistics`` and ``outliers``.

    ``counts`` holds each distinct ``value`` and its row count ``n``, for reuse by callers that only need value counts.
    """

    def __init__(self, rows: DataFrame, value: Column):
        self._rows = rows
        self._value = value
        self.counts = running_totals(
            _count_values(rows, {"value": value}), ["series_no"], "value", ["n"]
        )
        self.q1, self.q2, self.q3 = self.counts.agg(
            *_build_quartile_aggregates()
        ).first()

    def statistics(self) -> DataFrame:
        """Return one row of quartiles, whiskers (the most extreme values within the fences) and outlier counts."""
        q1, q2, q3 = map(_double_literal, (self.q1, self.q2, self.q3))
        lower_fence, upper_fence = self._fences()
        value, n = F.col("value"), F.col("n")
        return self.counts.agg(
            F.zeroifnull(F.sum(n)).alias("n_values"),
            q1.alias("q1"),
            q2.alias("q2"),
            q3.alias("q3"),
            F.least(F.min(F.when(value >= lower_fence, value)), q1).alias(
                "low_whisker"
            ),
            F.greatest(F.max(F.when(value <= upper_fence, value)), q3).alias(
                "high_whisker"
            ),
            F.zeroifnull(F.sum(F.when(value < lower_fence, n))).alias("n_low"),
            F.zeroifnull(F.sum(F.when(value > upper_fence, n))).alias("n_high"),
        )

    def outliers(self, keep: Sequence[str], value_name: str) -> DataFrame:
        """Return the ``keep`` columns, value, ``side`` and ``fence`` of each row strictly outside the fences."""
        lower_fence, upper_fence = self._fences()
        is_low = self._value < lower_fence
        return self._rows.filter(is_low | (self._value > upper_fence)).select(
            *keep,
            self._value.alias(value_name),
            F.when(is_low, "low").otherwise("high").alias("side"),
            F.when(is_low, lower_fence).otherwise(upper_fence).alias("fence"),
        )

    def _fences(self) -> tuple[Column, Column]:
        q1 = _double_literal(self.q1)
        q3 = _double_literal(self.q3)
        margin = IQR_MULTIPLIER * (q3 - q1)
        return q1 - margin, q3 + margin


def _double_literal(number: float | None) -> Column:
    return F.lit(number).cast("double")


def _count_values(rows: DataFrame, series: Mapping[str, Column]) -> DataFrame:
    return (
        stack_series(rows, series)
        .groupBy("series_no", "value")
        .agg(F.count("*").alias("n"))
    )


def _build_quartile_aggregates() -> list[Column]:
    """Build quartile aggregates over ranked value counts, interpolating linearly between the two nearest values."""

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("n_before") <= position, F.col("value")))

    def quantile(probability: float) -> Column:
        position = (F.col("n_total") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return [
        quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]
