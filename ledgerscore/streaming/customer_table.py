"""A customer table that is bootstrapped from the ledger and then updated incrementally from CSV exports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerscore.operators.customers import AMOUNT_AGGREGATES, summarize_customers
from ledgerscore.runtime import materialize
from ledgerscore.schema import FIELDS, Field
from ledgerscore.sources.exports import (
    parse_file_records,
    add_line_numbers,
    stream_export_lines,
    get_well_formed_payments,
)
from ledgerscore.sources.versions import KeyedTable
from ledgerscore.streaming.batches import AVAILABLE_NOW, TriggerConfig, commit_batches

_LEDGER_LOAD_NO = 0

# Per-customer aggregates that can be merged without rereading the underlying payments.
# ``squares`` is the sum of squared deviations of the amounts from their mean.
_SUMMARY_AGGREGATES = {
    "txn_count": "count(*)",
    "ledger_count": "count_if(source = '')",
    "total_amount": "sum(amount)",
    "squares": f"pow({AMOUNT_AGGREGATES['std_amount']}, 2) * (count(*) - 1)",
    "min_amount": "min(amount)",
    "max_amount": "max(amount)",
    "monetary": "sum(txn_value)",
    "latest_time": "max(start_time)",
    "last": "max_by(struct(source, transaction_id, amount), row_seq)",
}
_SCHEMA = (
    "customer_id string, txn_count bigint, ledger_count bigint, total_amount double, squares double, "
    "min_amount double, max_amount double, monetary double, latest_time timestamp, "
    "last struct<source: string, transaction_id: string, amount: double>"
)


@dataclass(frozen=True)
class CustomerTable:
    """Per-customer aggregates stored at ``path``. Input order is the ledger first, then exports by file name."""

    spark: SparkSession
    path: str
    fields: Sequence[Field] = FIELDS

    def create(self, payments: DataFrame) -> None:
        """Initialize the table from ledger payments. Do nothing if it is already initialized."""
        if not self._table.loads.numbers():
            self._table.upsert(
                summarize_customers(
                    payments.withColumn("source", F.lit("")), _SUMMARY_AGGREGATES
                ),
                _LEDGER_LOAD_NO,
            )

    def merge_exports(
        self, exports_path: str, trigger_config: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start a query that upserts customer aggregates from each unprocessed file in ``exports_path``."""
        lines = stream_export_lines(
            self.spark, exports_path, trigger_config.source_options()
        )
        return commit_batches(lines, self._table.loads, self._merge, trigger_config)

    def read(self) -> DataFrame:
        """Return customer aggregates equivalent to a full recompute, with the effect of exports in ``merge_action``."""
        return self._table.read().selectExpr(
            "customer_id",
            "total_amount",
            "total_amount / txn_count AS average_amount",
            "txn_count",
            "if(min_amount = max_amount, 0D, sqrt(squares / (txn_count - 1))) AS std_amount",
            "monetary",
            "latest_time",
            "last.transaction_id AS last_transaction_id",
            "last.amount AS last_amount",
            "CASE ledger_count WHEN 0 THEN 'inserted' WHEN txn_count THEN 'kept' ELSE 'updated' END AS merge_action",
        )

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path, _SCHEMA, keys=["customer_id"])

    def _merge(self, batch: DataFrame, load_no: int) -> None:
        """Merge a micro-batch into the stored aggregates.

        Squared deviations are combined with the numerically stable pairwise formula of Chan, Golub and LeVeque.
        """
        payments = get_well_formed_payments(
            parse_file_records(add_line_numbers(batch)), self.fields, keep=["file_name"]
        )
        incoming = materialize(
            summarize_customers(
                payments.withColumnRenamed("file_name", "source"), _SUMMARY_AGGREGATES
            )
        )
        existing = self._table.read(among=incoming)
        additive_columns = ["txn_count", "ledger_count", "total_amount", "monetary"]
        mean_correction_sql = """
            pow(new.total_amount / new.txn_count - old.total_amount / old.txn_count, 2)
            * old.txn_count * new.txn_count / (old.txn_count + new.txn_count)"""
        merged = (
            incoming.alias("new")
            .join(existing.alias("old"), "customer_id", "left")
            .selectExpr(
                "customer_id",
                *(
                    f"new.{name} + coalesce(old.{name}, 0) AS {name}"
                    for name in additive_columns
                ),
                f"new.squares + coalesce(old.squares + {mean_correction_sql}, 0) AS squares",
                "least(old.min_amount, new.min_amount) AS min_amount",
                "greatest(old.max_amount, new.max_amount) AS max_amount",
                "greatest(old.latest_time, new.latest_time) AS latest_time",
                "if(old.last.source > new.last.source, old.last, new.last) AS last",
            )
        )
        self._table.upsert(merged, load_no)
