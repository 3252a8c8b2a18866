"""Tables updated incrementally from a stream of payments.

Late payments must never be dropped, so there is no watermark. The state is one small row per customer
or per day, and each micro-batch writes only the rows that it changed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerscore.models.risk_model import SCORE_COLUMNS, SCORE_SCHEMA, RiskModel
from ledgerscore.operators.volumes import compute_daily_volume
from ledgerscore.sources.versions import KeyedTable
from ledgerscore.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    commit_batches,
    state_on_disk,
    stream_table,
)


@dataclass(frozen=True)
class LiveScores:
    """Maintains each customer's current score at ``path``, so that callers need not send full payment histories.

    The state holds features rather than scores. After a restart with a different model that uses the same
    aggregates, each customer is rescored on their next payment.
    """

    spark: SparkSession
    path: str

    def start(
        self,
        landing_path: str,
        model: RiskModel,
        trigger_config: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start streaming ledger files. ``row_seq`` determines the last payment, regardless of arrival order."""
        payments = stream_table(self.spark, landing_path, "payments", trigger_config)
        customers = model.encoder.summarize(
            payments, also={"n_payments": "count(*)", "last_row_seq": "max(row_seq)"}
        )

        def rescore(updated_customers: DataFrame, load_no: int) -> None:
            columns = [
                "customer_id",
                "n_payments AS txn_count",
                "last_row_seq",
                *SCORE_COLUMNS,
            ]
            self._table.upsert(
                model.predict(updated_customers).selectExpr(*columns), load_no
            )

        with state_on_disk(self.spark):
            return commit_batches(
                customers, self._table.loads, rescore, trigger_config, mode="update"
            )

    def read(self) -> DataFrame:
        """Return the current score for each customer."""
        return self._table.read()

    @property
    def _table(self) -> KeyedTable:
        schema = (
            f"customer_id string, txn_count bigint, last_row_seq bigint, {SCORE_SCHEMA}"
        )
        return KeyedTable(self.spark, self.path, schema, keys=["customer_id"])


@dataclass(frozen=True)
class LiveDailyVolume:
    """Maintains daily payment counts at ``path``. A late payment updates the count for its event date."""

    spark: SparkSession
    path: str

    def start(
        self, landing_path: str, trigger_config: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start streaming ledger files from ``landing_path``."""
        daily_volume = compute_daily_volume(
            stream_table(self.spark, landing_path, "payments", trigger_config)
        )
        return commit_batches(
            daily_volume,
            self._table.loads,
            self._table.upsert,
            trigger_config,
            mode="update",
        )

    def read(self) -> DataFrame:
        """Return the current daily counts."""
        return self._table.read()

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path, "txn_date date, n_rows bigint", keys=["txn_date"]
        )
