"""Ingestion and data quality queries for the raw ledger, archived CSV exports and scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.operators import cleaning
from ledgerscore.plans import ingest
from ledgerscore.runtime import new_scratch_path
from ledgerscore.sources import exports, requests
from ledgerscore.sources.tables import read_table, table_path


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep payments with a customer, a timestamp and a finite amount, and recompute their value from the amount."""
    return cleaning.clean_payments(read_table(spark, data_dir, "payments"))


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments and customers dropped by cleaning, grouped by which fields are missing."""
    return cleaning.summarize_cleaning_losses(read_table(spark, data_dir, "payments"))


def repeated_payment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions counted more than once in features, distinguishing exact duplicates from corrections."""
    return cleaning.find_duplicate_payments(read_table(spark, data_dir, "payments"))


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export to detect upstream schema drift."""
    lines = read_table(spark, data_dir, "payment_lines")
    return ingest.infer_field_types(exports.parse_archived_records(lines), lines)


def export_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return export lines that cannot be loaded, so they can be fixed upstream."""
    output_path = new_scratch_path(spark, "rejected-lines")
    return ingest.report_rejected_lines(
        spark, table_path(data_dir, "payment_lines"), output_path
    ).read("quarantine")


def flatten_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid requests into a typed payment table, retaining each item's position in its request."""
    parsed_requests = requests.parse_and_validate_requests(
        read_table(spark, data_dir, "score_requests")
    )
    return requests.explode_accepted_items(
        requests.deduplicate_requests(parsed_requests)
    )


def validate_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all missing fields and type errors in request items."""
    return requests.get_field_errors(
        requests.parse_and_validate_requests(
            read_table(spark, data_dir, "score_requests")
        )
    )


def reject_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected requests to separate tables, and return the rejected ones with reason and payload."""
    output_path = new_scratch_path(spark, "split-requests")
    return ingest.split_requests(
        spark, table_path(data_dir, "score_requests"), output_path
    ).read("refused")
