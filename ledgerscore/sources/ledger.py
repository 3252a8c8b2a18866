"""Read a ledger from any supported file format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.errors import InvalidInputError
from ledgerscore.schema import FIELD_NAMES, FIELDS, Field
from ledgerscore.sources import files
from ledgerscore.sources.exports import read_exports, get_well_formed_payments

LEDGER_FORMATS = ("parquet", "csv")


def read_ledger(
    spark: SparkSession,
    path: str,
    ledger_format: str = "parquet",
    fields: Sequence[Field] = FIELDS,
) -> DataFrame:
    """Read uncleaned payments with ``row_seq`` from Parquet or from the well-formed records of CSV exports.

    A Parquet ledger must define its input order with ``row_seq`` or, as an ingested ledger does, with
    ``file_name`` and either ``row_no`` or ``line_no``.
    """
    if ledger_format not in LEDGER_FORMATS:
        raise ValueError(
            f"ledger_format must be one of {LEDGER_FORMATS}, not {ledger_format!r}"
        )
    if ledger_format == "csv":
        return get_well_formed_payments(read_exports(spark, path), fields)
    payments = spark.read.parquet(files.require_path(spark, path, "ledger"))
    for order_column in ("row_no", "line_no"):
        if "row_seq" not in payments.columns and {"file_name", order_column} <= set(
            payments.columns
        ):
            payments = payments.withColumn(
                "row_seq", F.struct("file_name", order_column)
            )
    if missing_columns := [
        name for name in ("row_seq", *FIELD_NAMES) if name not in payments.columns
    ]:
        raise InvalidInputError(
            f"The ledger at {path} lacks the columns {missing_columns}"
        )
    return payments.selectExpr(
        "row_seq", *(f"cast({field.name} AS {field.type})" for field in fields)
    )
