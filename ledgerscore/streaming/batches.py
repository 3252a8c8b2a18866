"""Shared streaming utilities for file sources, state store configuration and exactly-once micro-batch commits."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerscore.sources import files
from ledgerscore.sources.tables import SCHEMAS
from ledgerscore.sources.versions import VersionedFolder

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming job.

    With an ``interval`` such as ``"30 seconds"``, the job runs until stopped. Without one, it processes
    all available files and exits, which suits scheduled runs. ``max_bytes`` limits the size of a
    micro-batch; remaining files are deferred to the next one.
    """

    interval: str | None = None
    max_bytes: int = 8 * 1024**3

    def source_options(self) -> dict[str, str]:
        """Return file source options, overriding Spark's default of skipping files a week older than the newest."""
        return {"maxBytesPerTrigger": str(self.max_bytes), "maxFileAge": "36500d"}

    def trigger(self) -> dict[str, str | bool]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = TriggerConfig()


def stream_table(
    spark: SparkSession, folder: str, name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream Parquet files from a landing folder, using the declared schema of the table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **trigger_config.source_options()
    )
    return reader.parquet(
        files.require_path(spark, folder, f"landing folder for {name}")
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless the session is configured otherwise.

    One state row per customer or request would exhaust the executor heaps. Each query copies the settings at
    startup, so they still apply after the block exits.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def commit_batches(
    stream: DataFrame,
    output: VersionedFolder,
    write_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch, version_no)`` to commit each micro-batch to ``output``.

    After a restart, Spark may replay the last batch. If that version is already committed, the batch is
    sent to the noop sink, which rebuilds the streaming state without writing output. The checkpoint is
    stored inside ``output`` so that it always stays with the data.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        if output.has(batch_id + 1):
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, batch_id + 1)

    writer = (
        stream.writeStream.foreachBatch(commit)
        .outputMode(mode)
        .trigger(**trigger_config.trigger())
    )
    return writer.option("checkpointLocation", f"{output.path}/_progress").start()
