"""Profile a raw ledger: structure, missing values, distributions, categories, volumes and correlations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.functions.calendar import utc_hour
from ledgerscore.functions.numeric import log_magnitude, magnitude
from ledgerscore.operators import (
    categories,
    correlation,
    distributions,
    quantiles,
    structure,
    volumes,
)
from ledgerscore.runtime import map_concurrently, materialize, shared_folder
from ledgerscore.schema import FIELDS, Field
from ledgerscore.sources import files
from ledgerscore.sources.ledger import read_ledger
from ledgerscore.sources.versions import Version, VersionedFolder

# Columns to profile. Country code and pricing strategy are numeric but are also counted as categories.
ID_COLUMNS = (
    "transaction_id",
    "batch_id",
    "account_id",
    "subscription_id",
    "customer_id",
)
NUMERIC_COLUMNS = ("amount", "txn_value", "country_code", "pricing_strategy")
CATEGORICAL_COLUMNS = (
    "currency_code",
    "provider_id",
    "product_id",
    "product_category",
    "channel_id",
    "fraud_result",
)
COUNTED_COLUMNS = ("country_code", "pricing_strategy", *CATEGORICAL_COLUMNS)


def get_value_series() -> dict[str, Column]:
    """Return expressions for the magnitude of the reported payment value, on linear and log scales."""
    return {"value": magnitude("txn_value"), "log_value": log_magnitude("txn_value")}


def get_correlation_series(payments: DataFrame) -> dict[str, Column]:
    """Return the numeric columns, fraud flag and hour of day. String-typed code columns are excluded."""
    numeric_columns = structure.get_numeric_columns(
        payments, [*NUMERIC_COLUMNS, "fraud_result"]
    )
    return {name: F.col(name) for name in numeric_columns} | {
        "txn_hour": utc_hour("start_time")
    }


def profile_exports(
    spark: SparkSession,
    exports_path: str,
    output_path: str,
    fields: Sequence[Field] = FIELDS,
) -> Version:
    """Profile the well-formed records in a folder of CSV exports without cleaning them.

    Records are parsed once and staged in a temporary Parquet table for the duration of the job.
    """
    parsed = read_ledger(spark, exports_path, "csv", fields)
    with files.folder_for_a_while(
        spark, shared_folder(spark), "parsed-exports"
    ) as temp_folder:
        parsed.write.parquet(f"{temp_folder}/payments")
        return profile_payments(
            spark.read.schema(parsed.schema).parquet(f"{temp_folder}/payments"),
            output_path,
        )


def profile_payments(payments: DataFrame, output_path: str) -> Version:
    """Profile a Parquet ledger and publish each section's tables, plus a ``summary`` with one row per field.

    Sections run concurrently and shared statistics are computed once. The job takes ten scans, most of which read
    only one or a few columns, and does not cache the ledger.
    """
    spark = payments.sparkSession
    with VersionedFolder(spark, output_path).new_version() as report:
        map_concurrently(
            spark, lambda section: report.write(**section(payments)), _SECTIONS
        )
        report.write(summary=_build_summary(report))
    return report


def _profile_structure(payments: DataFrame) -> dict[str, DataFrame]:
    missing_stats = materialize(structure.profile_missing_values(payments))
    return {
        "first_payments": structure.get_first_payments(payments),
        "table_overview": structure.build_overview(payments),
        "column_types": missing_stats.select("column_name", "column_type", "n_filled"),
        "missing_report": missing_stats,
    }


def _profile_numeric_columns(payments: DataFrame) -> dict[str, DataFrame]:
    return {
        "describe_numeric": quantiles.describe(
            payments, structure.get_numeric_columns(payments, NUMERIC_COLUMNS)
        )
    }


def _profile_values(payments: DataFrame) -> dict[str, DataFrame]:
    """Profile payment values, reusing the box plot's value counts for both histograms and both density curves."""
    box_plot = quantiles.BoxPlot(payments, magnitude("txn_value"))
    counts = box_plot.counts.selectExpr("value AS txn_value", "n")
    weight = F.col("n")
    series = get_value_series()
    return {
        **{
            f"{name}_histogram": distributions.histogram(counts, value, weight=weight)
            for name, value in series.items()
        },
        "value_density": distributions.density_curves(counts, series, weight=weight),
        "value_box_stats": box_plot.statistics(),
        "value_outliers": box_plot.outliers(
            ["row_seq", "transaction_id", "customer_id"], "abs_value"
        ),
    }


def _profile_categories(payments: DataFrame) -> dict[str, DataFrame]:
    counts = materialize(categories.category_counts(payments, COUNTED_COLUMNS))
    categorical = counts.filter(F.col("column_name").isin(*CATEGORICAL_COLUMNS))
    return {
        "category_counts": counts,
        "top_categories": categories.top_categories(categorical),
        "category_cardinality": categories.cardinality(
            categorical, CATEGORICAL_COLUMNS
        ),
    }


def _profile_volumes(payments: DataFrame) -> dict[str, DataFrame]:
    hourly_counts = materialize(volumes.count_payments_by_hour(payments))
    weight = F.col("n")
    return {
        "daily_volume": volumes.compute_daily_volume(hourly_counts, weight),
        "hourly_volume": volumes.compute_hourly_volume(hourly_counts, weight),
        "weekday_volume": volumes.compute_weekday_volume(hourly_counts, weight),
    }


def _profile_correlations(payments: DataFrame) -> dict[str, DataFrame]:
    matrix = materialize(
        correlation.correlation_matrix(payments, get_correlation_series(payments))
    )
    return {
        "correlation_matrix": matrix,
        "top_correlations": correlation.top_correlations(matrix),
    }


_SECTIONS = (
    _profile_structure,
    _profile_numeric_columns,
    _profile_values,
    _profile_categories,
    _profile_volumes,
    _profile_correlations,
)


def _build_summary(report: Version) -> DataFrame:
    missing_stats = report.read("missing_report").selectExpr(
        "column_name", "n_filled + n_missing AS n_rows", "n_missing", "missing_percent"
    )
    customer_count = report.read("table_overview").selectExpr(
        "'customer_id' AS column_name", "n_customers AS n_distinct"
    )
    distinct_counts = (
        report.read("category_cardinality")
        .select("column_name", "n_distinct")
        .unionByName(customer_count)
    )
    numeric_stats = report.read("describe_numeric").drop("n_values")
    return missing_stats.join(distinct_counts, "column_name", "left").join(
        numeric_stats, "column_name", "left"
    )
