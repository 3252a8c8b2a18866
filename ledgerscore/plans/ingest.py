"""Ingest CSV exports and scoring requests, and quarantine invalid records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscore.functions.parsing import integer_sql, number_sql, time_sql
from ledgerscore.operators.cleaning import clean_payments, is_valid_payment
from ledgerscore.operators.ordering import exclusive_running_sum
from ledgerscore.runtime import broadcast_if_small, cached, materialize
from ledgerscore.schema import FIELD_NAMES, FIELDS, Field
from ledgerscore.sources.exports import (
    BLOCK_KEY,
    STANDARD,
    parse_archived_records,
    validate_records,
    count_blocks,
    detect_file_layouts,
    parse_file_records,
    number_rejected_records,
    read_export_lines,
    read_exports,
    read_lines_and_layouts,
    parse_records_by_header,
)
from ledgerscore.sources.requests import (
    OK,
    parse_and_validate_requests,
    get_rejected_requests,
)
from ledgerscore.sources.tables import read_with_schema
from ledgerscore.sources.versions import Version, VersionedFolder, publish


def ingest_exports(
    spark: SparkSession,
    exports_path: str,
    output_path: str,
    fields: Sequence[Field] = FIELDS,
) -> Version:
    """Load a folder of CSV exports into the ``payments`` and ``quarantine`` tables.

    Each run publishes the whole folder as a new version, so reruns do not duplicate rows in the current table.
    """
    with cached(
        validate_records(read_exports(spark, exports_path, numbered=False), fields)
    ) as records:
        block_counts = _count_lines_and_payments(records)
        quarantine = get_quarantined_records(
            number_rejected_records(records, block_counts)
        )
        return publish(
            spark,
            output_path,
            payments=extract_clean_payments(records, block_counts),
            quarantine=quarantine,
        )


def extract_clean_payments(
    records: DataFrame, block_counts: DataFrame | None = None
) -> DataFrame:
    """Extract cleaned payments from cached, validated records, with a 1-based ``row_no`` within each file.

    Each file block is in a single partition in line order, so its rows can be numbered without a shuffle. Only
    one count per block is shuffled, to compute the block offsets. Unnumbered records require ``block_counts``.
    """
    payments = clean_payments(_with_row_ordinals(records).filter(F.isnull("reason")))
    if block_counts is None:
        block_counts = payments.groupBy(*BLOCK_KEY).agg(
            F.count("*").alias("n_rows"), F.min("row_turn").alias("first_row_turn")
        )
    rows_before = exclusive_running_sum(
        "n_rows", Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = block_counts.select(
        *BLOCK_KEY, (rows_before + 1 - F.col("first_row_turn")).alias("shift")
    )
    with_offsets = payments.join(broadcast_if_small(offsets), BLOCK_KEY)
    return with_offsets.selectExpr(
        "file_name", "row_turn + shift AS row_no", *FIELD_NAMES
    ).filter("row_no > 0")


def get_quarantined_records(records: DataFrame) -> DataFrame:
    """Return the rejected records with their file, line number, reason, offending column and raw line."""
    return records.filter(F.isnotnull("reason")).select(
        "file_name", "line_no", "reason", "column_name", "line_text"
    )


def ingest_by_header(
    spark: SparkSession,
    exports_path: str,
    output_path: str,
    fields: Sequence[Field] = FIELDS,
) -> Version:
    """Load CSV exports with different layouts, resolving each file's columns by header name.

    Publishes the cleaned ``payments`` with their ``line_no``, the ``quarantine``, and ``layouts``, which lists each
    file's missing, unknown and reordered columns. Missing columns are null and unknown columns are ignored.
    """
    lines, layouts = read_lines_and_layouts(spark, exports_path)
    with cached(
        validate_records(parse_records_by_header(lines, layouts), fields)
    ) as records:
        cleaned = clean_payments(records.filter(F.isnull("reason")))
        payments = cleaned.select("file_name", "line_no", "header_status", *FIELD_NAMES)
        tables = {
            "payments": payments,
            "quarantine": get_quarantined_records(records),
            "layouts": layouts,
        }
        return publish(spark, output_path, write_first="quarantine", **tables)


def audit_exports(
    spark: SparkSession,
    exports_path: str,
    output_path: str,
    fields: Sequence[Field] = FIELDS,
) -> Version:
    """Validate a folder of CSV exports without loading it. Files with unexpected headers are validated by position.

    Publishes every file's ``layouts`` and inferred ``column_types``, the ``quarantine``, and ``findings`` with one
    row per issue: an unexpected ``header``, a rejected record, or a column ``type`` incompatible with its field.
    """
    lines = read_export_lines(spark, exports_path)
    layouts = materialize(detect_file_layouts(lines))
    records = parse_file_records(lines)
    with VersionedFolder(spark, output_path).new_version() as audit:
        quarantine = get_quarantined_records(validate_records(records, fields))
        audit.write(
            layouts=layouts,
            column_types=infer_field_types(records, layouts),
            quarantine=quarantine,
        )

        header_findings = layouts.filter(F.col("header_status") != STANDARD).selectExpr(
            "file_name",
            "1L AS line_no",
            "string(NULL) AS column_name",
            "'header' AS finding",
            "header AS found",
        )
        record_findings = audit.read("quarantine").withColumnsRenamed(
            {"reason": "finding", "line_text": "found"}
        )
        declared_type = F.element_at(
            F.lit([field.type for field in fields]), F.col("field_no")
        )
        is_compatible = "declared IN (inferred_type, 'string') OR (inferred_type = 'bigint' AND declared = 'double')"
        mismatches = (
            audit.read("column_types")
            .withColumn("declared", declared_type)
            .filter(f"n_filled > 0 AND NOT ({is_compatible})")
        )
        type_findings = mismatches.selectExpr(
            "file_name", "column_name", "'type' AS finding", "inferred_type AS found"
        )
        audit.write(
            findings=header_findings.unionByName(record_findings).unionByName(
                type_findings, allowMissingColumns=True
            )
        )
    return audit


def report_rejected_lines(
    spark: SparkSession,
    lines_path: str,
    output_path: str,
    fields: Sequence[Field] = FIELDS,
) -> Version:
    """Publish ``quarantine``: every archived line that ingestion rejects or drops, with its location and reason."""
    records = validate_records(
        parse_archived_records(read_with_schema(spark, lines_path, "payment_lines")),
        fields,
    )
    return publish(spark, output_path, quarantine=get_quarantined_records(records))


def infer_field_types(records: DataFrame, exports: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all of a field's string values, for each ``file_name`` in ``exports``."""
    well_formed = records.filter("NOT bad_shape").select("file_name", *FIELD_NAMES)
    all_files = exports.select("file_name").distinct()
    values = well_formed.unionByName(all_files, allowMissingColumns=True).select(
        "file_name", F.posexplode(F.array(*FIELD_NAMES)).alias("place", "text")
    )
    counts = values.groupBy("file_name", "place").agg(
        F.count("text").alias("n_filled"),
        F.count(F.expr(integer_sql("text"))).alias("n_integer"),
        F.count(F.expr(number_sql("text"))).alias("n_number"),
        F.count(F.expr(time_sql("text"))).alias("n_time"),
    )
    inferred_type_sql = """
        CASE n_filled WHEN 0 THEN 'string'
                      WHEN n_integer THEN 'bigint'
                      WHEN n_number THEN 'double'
                      WHEN n_time THEN 'timestamp'
                      ELSE 'string' END AS inferred_type"""
    return counts.withColumn(
        "column_name", F.get(F.lit(list(FIELD_NAMES)), "place")
    ).selectExpr(
        "file_name",
        "place + 1 AS field_no",
        "column_name",
        "n_filled",
        "n_integer",
        "n_number",
        "n_time",
        inferred_type_sql,
    )


def split_requests(
    spark: SparkSession,
    requests_path: str,
    output_path: str,
    fields: Sequence[Field] = FIELDS,
) -> Version:
    """Publish a log of scoring requests as deduplicated ``accepted`` and ``refused`` tables."""
    with cached(
        parse_and_validate_requests(
            read_with_schema(spark, requests_path, "score_requests"), fields
        ).drop("items")
    ) as validated:
        accepted = validated.filter(F.col("status") == OK).select(
            "request_id", "received_at", "n_items", "payload"
        )
        return publish(
            spark,
            output_path,
            accepted=accepted.distinct(),
            refused=get_rejected_requests(validated).distinct(),
        )


def _count_lines_and_payments(records: DataFrame) -> DataFrame:
    """Count lines and payments per block in one pass over unnumbered records.

    A header that parses as a valid payment becomes row 0 of its file.
    """
    n_headers = "int(block_start = 0 AND min_by(row_turn IS NOT NULL, turn))"
    payment_aggregates = {
        "n_rows": f"count(row_turn) - {n_headers}",
        "first_row_turn": f"min(row_turn) + {n_headers}",
    }
    return count_blocks(_with_row_ordinals(records), payment_aggregates)


def _with_row_ordinals(records: DataFrame) -> DataFrame:
    """Add ``row_turn``, a consecutive ID for valid payments within a partition. Other records get null."""
    return records.withColumn(
        "row_turn",
        F.when(
            F.isnull("reason") & is_valid_payment(), F.monotonically_increasing_id()
        ),
    )
