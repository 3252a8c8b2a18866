"""Named queries over a data folder that stores each table as ``<name>.parquet``.

Every query takes a SparkSession and the data folder and returns a DataFrame. Queries that also write output
use a new folder under ``spark.checkpoint.dir``; call the underlying job directly to choose the output path.

Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
