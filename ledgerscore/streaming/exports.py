"""Incrementally ingest CSV exports, loading each file exactly once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerscore.plans.ingest import extract_clean_payments, get_quarantined_records
from ledgerscore.runtime import cached
from ledgerscore.schema import FIELDS, Field, fields_ddl
from ledgerscore.sources.exports import (
    INCOMPLETE,
    validate_records,
    parse_file_records,
    is_malformed,
    add_line_numbers,
    stream_export_lines,
    stream_export_names,
)
from ledgerscore.sources.versions import VersionedFolder
from ledgerscore.streaming.batches import AVAILABLE_NOW, TriggerConfig, commit_batches

_QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, column_name string, line_text string"
_COUNTS = ("n_records", "n_malformed", "n_incomplete", "n_loaded")
_LOADS_SCHEMA = f"file_name string, {' bigint, '.join(_COUNTS)} bigint, loaded_value double, latest_time timestamp"


@dataclass(frozen=True)
class ExportLoader:
    """Atomically appends cleaned payments, quarantined records and per-file load statistics at ``path``."""

    spark: SparkSession
    path: str
    fields: Sequence[Field] = FIELDS

    def start(
        self, landing_path: str, trigger_config: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start streaming CSV files from ``landing_path``. Files must be complete before they are moved there."""
        options = trigger_config.source_options()
        lines = stream_export_lines(self.spark, landing_path, options)
        new_files = stream_export_names(self.spark, landing_path, options)
        return commit_batches(
            lines.unionByName(new_files, allowMissingColumns=True),
            self._output,
            self._load,
            trigger_config,
        )

    def payments(self) -> DataFrame:
        """Return all payments loaded so far."""
        return self._output.read_all(
            "payments", f"file_name string, row_no bigint, {fields_ddl(self.fields)}"
        )

    def quarantine(self) -> DataFrame:
        """Return all records quarantined so far."""
        return self._output.read_all("quarantine", _QUARANTINE_SCHEMA)

    def load_records(self) -> DataFrame:
        """Return load statistics per file.

        A file's name and its lines can arrive one micro-batch apart, so statistics are summed across batches.
        """
        sums = [F.sum(name).alias(name) for name in (*_COUNTS, "loaded_value")]
        load_stats = self._output.read_all("loads", _LOADS_SCHEMA)
        return load_stats.groupBy("file_name").agg(
            *sums, F.max("latest_time").alias("latest_time")
        )

    @property
    def _output(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    def _load(self, batch: DataFrame, version_no: int) -> None:
        lines = batch.filter(F.isnotnull("line_text"))
        new_files = batch.filter(F.isnull("line_text")).select("file_name")
        records = validate_records(
            parse_file_records(add_line_numbers(lines)), self.fields
        )
        with cached(records), self._output.new_version(version_no) as version:
            payments = extract_clean_payments(records)
            quarantine = get_quarantined_records(records)
            version.write(
                payments=payments,
                quarantine=quarantine,
                loads=_compute_load_stats(records, new_files),
            )


def _compute_load_stats(records: DataFrame, new_files: DataFrame) -> DataFrame:
    is_loaded = F.isnotnull("line_no") & F.isnull("reason")
    by_file = records.unionByName(new_files, allowMissingColumns=True).groupBy(
        "file_name"
    )
    return by_file.agg(
        F.count("line_no").alias("n_records"),
        F.count_if(is_malformed()).alias("n_malformed"),
        F.count_if(F.col("reason") == INCOMPLETE).alias("n_incomplete"),
        F.count_if(is_loaded).alias("n_loaded"),
        F.sum(F.when(is_loaded, F.abs("amount")).otherwise(0.0)).alias("loaded_value"),
        F.max(F.when(is_loaded, F.col("start_time"))).alias("latest_time"),
    )
