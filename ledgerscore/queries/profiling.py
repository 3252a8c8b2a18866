"""Profiling queries over the raw ledger, with no cleaning or deduplication applied."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.functions.numeric import log_magnitude, magnitude
from ledgerscore.operators import (
    categories,
    correlation,
    distributions,
    quantiles,
    structure,
    volumes,
)
from ledgerscore.plans.profile import (
    CATEGORICAL_COLUMNS,
    COUNTED_COLUMNS,
    ID_COLUMNS,
    NUMERIC_COLUMNS,
    get_correlation_series,
    get_value_series,
)
from ledgerscore.sources.tables import read_table


def first_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five payments in input order."""
    return structure.get_first_payments(read_table(spark, data_dir, "payments"))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments, distinct customers and columns with missing values."""
    return structure.build_overview(read_table(spark, data_dir, "payments"))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's type, non-missing count and missing percentage, ranked by most missing."""
    return structure.profile_missing_values(read_table(spark, data_dir, "payments"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for ID and categorical columns, per month and overall."""
    return structure.estimate_distinct_values(
        read_table(spark, data_dir, "payments"), ID_COLUMNS + CATEGORICAL_COLUMNS
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of numeric columns."""
    return quantiles.describe(read_table(spark, data_dir, "payments"), NUMERIC_COLUMNS)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of numeric columns within a relative rank error of 0.001, in one scan without sorting."""
    return quantiles.estimate_quartiles(
        read_table(spark, data_dir, "payments"), NUMERIC_COLUMNS
    )


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments in 50 equal-width bins of absolute ``txn_value``."""
    return distributions.histogram(
        read_table(spark, data_dir, "payments"), magnitude("txn_value")
    )


def log_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-zero payments in 50 equal-width bins of ``ln(1 + abs(txn_value))``, which reduces skewness."""
    return distributions.histogram(
        read_table(spark, data_dir, "payments"), log_magnitude("txn_value")
    )


def value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Gaussian kernel density curves of payment values on linear and log scales, at 200 points each."""
    return distributions.density_curves(
        read_table(spark, data_dir, "payments"), get_value_series()
    )


def approx_value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density curves to within 1% of their peak, at a cost largely independent of cardinality."""
    curves = distributions.density_curves(
        read_table(spark, data_dir, "payments"), get_value_series(), exact=False
    )
    return curves.drop("scaled_count")


def value_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for absolute ``txn_value``."""
    return quantiles.BoxPlot(
        read_table(spark, data_dir, "payments"), magnitude("txn_value")
    ).statistics()


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose absolute ``txn_value`` is more than 1.5 * IQR below Q1 or above Q3."""
    box_plot = quantiles.BoxPlot(
        read_table(spark, data_dir, "payments"), magnitude("txn_value")
    )
    return box_plot.outliers(["row_seq", "transaction_id", "customer_id"], "abs_value")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations across the numeric columns, hour of day and fraud flag."""
    payments = read_table(spark, data_dir, "payments")
    return correlation.correlation_matrix(payments, get_correlation_series(payments))


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest distinct coefficients in the correlation matrix."""
    return correlation.top_correlations(correlation_matrix(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per value of each categorical or category code column."""
    return categories.category_counts(
        read_table(spark, data_dir, "payments"), COUNTED_COLUMNS
    )


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each categorical column."""
    counts = categories.category_counts(
        read_table(spark, data_dir, "payments"), CATEGORICAL_COLUMNS
    )
    return categories.cardinality(counts, CATEGORICAL_COLUMNS)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical column."""
    counts = categories.category_counts(
        read_table(spark, data_dir, "payments"), CATEGORICAL_COLUMNS
    )
    return categories.top_categories(counts)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per UTC calendar date."""
    return volumes.compute_daily_volume(read_table(spark, data_dir, "payments"))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per UTC hour of day."""
    return volumes.compute_hourly_volume(read_table(spark, data_dir, "payments"))


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per day of week, starting with Monday."""
    return volumes.compute_weekday_volume(read_table(spark, data_dir, "payments"))
