"""Streaming jobs for scoring requests. Requests are deduplicated no matter how late they are redelivered."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerscore.functions.calendar import hour_start
from ledgerscore.models.risk_model import SCORE_SCHEMA, RiskModel
from ledgerscore.plans.scoring import score_request_customers
from ledgerscore.runtime import cached, materialize
from ledgerscore.schema import FIELDS, Field
from ledgerscore.sources.requests import (
    OK,
    REJECTIONS_SCHEMA,
    STATUSES,
    parse_and_validate_requests,
    get_rejected_requests,
    prune_for_shuffle,
)
from ledgerscore.sources.versions import KeyedTable, VersionedFolder
from ledgerscore.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    commit_batches,
    state_on_disk,
    stream_table,
)
from ledgerscore.streaming.repeats import deduplicate_batch, with_delivery_counts

_COUNTS = tuple(f"n_{name}" for name in ("requests", *STATUSES, "items"))


@dataclass(frozen=True)
class RequestScorer:
    """Appends predictions for accepted requests and reasons for rejected ones to the output at ``path``."""

    spark: SparkSession
    path: str
    fields: Sequence[Field] = FIELDS

    def start(
        self,
        landing_path: str,
        model: RiskModel,
        trigger_config: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start streaming request files from ``landing_path``."""
        raw_requests = stream_table(
            self.spark, landing_path, "score_requests", trigger_config
        )
        deliveries = with_delivery_counts(
            prune_for_shuffle(parse_and_validate_requests(raw_requests, self.fields)),
            raw_requests,
            "request_id",
        )

        def score_batch(batch: DataFrame, version_no: int) -> None:
            with cached(
                deduplicate_batch(batch, "request_id")
            ) as requests, self._output.new_version(version_no) as version:
                predictions = score_request_customers(requests, model).drop(
                    "last_item_no"
                )
                version.write(
                    predictions=predictions, refused=get_rejected_requests(requests)
                )

        with state_on_disk(self.spark):
            return commit_batches(
                deliveries, self._output, score_batch, trigger_config, mode="update"
            )

    def predictions(self) -> DataFrame:
        """Return one score per customer in each accepted request."""
        schema = (
            f"request_id bigint, customer_id string, n_items bigint, {SCORE_SCHEMA}"
        )
        return self._output.read_all("predictions", schema)

    def refused(self) -> DataFrame:
        """Return the rejected requests."""
        return self._output.read_all("refused", REJECTIONS_SCHEMA)

    @property
    def _output(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)


@dataclass(frozen=True)
class RequestHealth:
    """Maintains counts of accepted requests and of rejections by reason, per UTC hour of receipt, at ``path``."""

    spark: SparkSession
    path: str
    fields: Sequence[Field] = FIELDS

    def start(
        self, landing_path: str, trigger_config: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start streaming request files from ``landing_path``."""
        raw_requests = stream_table(
            self.spark, landing_path, "score_requests", trigger_config
        )
        validated = parse_and_validate_requests(raw_requests, self.fields).select(
            "request_id", "received_at", "status", "n_items"
        )
        deliveries = with_delivery_counts(validated, raw_requests, "request_id")
        with state_on_disk(self.spark):
            return commit_batches(
                deliveries,
                self._table.loads,
                self._count,
                trigger_config,
                mode="update",
            )

    def read(self) -> DataFrame:
        """Return the current hourly counts. ``n_items`` covers accepted requests only."""
        return self._table.read()

    @property
    def _table(self) -> KeyedTable:
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNTS)
        return KeyedTable(
            self.spark,
            self.path,
            f"hour_start timestamp, {counts_ddl}",
            keys=["hour_start"],
        )

    def _count(self, batch: DataFrame, load_no: int) -> None:
        status = F.col("status")
        by_hour = deduplicate_batch(batch, "request_id").groupBy(
            hour_start("received_at").alias("hour_start")
        )
        batch_counts = by_hour.agg(
            F.count("*").alias("n_requests"),
            *(F.count_if(status == name).alias(f"n_{name}") for name in STATUSES),
            F.sum(F.when(status == OK, F.col("n_items")).otherwise(0)).alias("n_items"),
        )
        batch_counts = materialize(batch_counts)
        joined = batch_counts.alias("new").join(
            self._table.read(among=batch_counts).alias("old"), "hour_start", "left"
        )
        totals = [f"new.{name} + coalesce(old.{name}, 0) AS {name}" for name in _COUNTS]
        self._table.upsert(joined.selectExpr("hour_start", *totals), load_no)
