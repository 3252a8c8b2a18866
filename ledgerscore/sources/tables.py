"""Read and write Parquet tables. Schemas are declared explicitly to avoid a Spark job for schema inference."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession

from ledgerscore.errors import InvalidModelError
from ledgerscore.runtime import map_concurrently
from ledgerscore.schema import fields_ddl
from ledgerscore.sources import files

SCHEMAS = {
    "payments": f"row_seq bigint, {fields_ddl()}",
    "payment_lines": "file_name string, line_no bigint, line_text string",
    "score_requests": "request_id bigint, received_at timestamp, payload string",
    "risk_labels": "customer_id string, is_high_risk int",
    "run_predictions": "run_id bigint, customer_id string, probability double",
    "training_runs": (
        "run_id bigint, model_family string, started_at timestamp, "
        "penalty string, c_value double, n_trees int, max_depth int"
    ),
    "model_settings": (
        "model_family string, features array<string>, encoding string, aggregates string, has_stages boolean"
    ),
    "model_features": "feature string, mean_value double, spread double, weight double",
    "model_woe": "feature string, category string, woe double",
    "model_codes": "feature string, category string, code bigint",
    "model_trees": (
        "tree_no bigint, node_no bigint, is_leaf boolean, feature string, threshold double, "
        "left_no bigint, right_no bigint, risk_share double"
    ),
    "model_segments": (
        "cluster_no bigint, high_risk boolean, snapshot_time timestamp, "
        "recency_centre double, frequency_centre double, monetary_centre double, "
        "recency_spread double, frequency_spread double, monetary_spread double, "
        "recency_mean double, frequency_mean double, monetary_mean double"
    ),
    "run_weights": "run_id bigint, feature string, weight double",
}
SCHEMAS["run_trees"] = f"run_id bigint, {SCHEMAS['model_trees']}"

MAX_PARAMETER_ROWS = 10_000

_RAW_TEXT_TABLES = ("payment_lines", "score_requests")
_RAW_TEXT_BYTES_PER_TASK = 200 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in a data or model folder."""
    return f"{folder}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of the table ``name``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(
        files.require_path(spark, path, f"{name} table")
    )
    return (
        _repartition_raw_text(df, files.size(spark, path))
        if name in _RAW_TEXT_TABLES
        else df
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from a data or model folder."""
    return read_with_schema(spark, table_path(folder, name), name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from a folder."""
    return [read_table(spark, folder, name) for name in names]


def collect_table(
    spark: SparkSession, folder: str, name: str, **extra_columns: Column
) -> list[Row]:
    """Collect a table of model parameters to the driver; see ``collect_parameters``."""
    return collect_parameters(
        read_table(spark, folder, name).withColumns(extra_columns),
        table_path(folder, name),
    )


def collect_parameters(parameters: DataFrame, description: str) -> list[Row]:
    """Collect parameters (one row per feature, segment or model), raising if they exceed ``MAX_PARAMETER_ROWS``."""
    rows = parameters.take(MAX_PARAMETER_ROWS + 1)
    if len(rows) > MAX_PARAMETER_ROWS:
        raise InvalidModelError(
            f"{description} has more than {MAX_PARAMETER_ROWS:,} rows"
        )
    return rows


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write the named tables to a folder concurrently. Existing tables are never overwritten."""
    map_concurrently(
        spark, lambda name: tables[name].write.parquet(table_path(folder, name)), tables
    )


def _repartition_raw_text(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition a small raw text table to increase parallelism.

    Raw text compresses well but is slow to parse, so a table too small for Spark to split would leave cores idle.
    """
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _RAW_TEXT_BYTES_PER_TASK,
    )
    n_splits = math.ceil(size_bytes / _MIN_SPLIT_BYTES)
    return df.repartition(n_tasks) if n_tasks > n_splits else df
