"""Streaming deduplication that handles hot keys and arbitrarily late duplicates.

Streaming ``dropDuplicates`` shuffles every duplicate of a key to one task. Counting avoids this skew through
partial aggregation before the shuffle. The state therefore holds a delivery count per key, with no watermark,
and a key is new in a micro-batch if that batch contains all of its deliveries so far.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_delivery_counts(
    stream: DataFrame, source_stream: DataFrame, key: str
) -> DataFrame:
    """Union ``stream`` with the running delivery count per key, for use in update mode.

    ``stream`` must be derived row for row from ``source_stream``. Counting on the source avoids recomputing
    that transformation.
    """
    packed = stream.select(
        key, F.struct(*(name for name in stream.columns if name != key)).alias("row")
    )
    counts = source_stream.groupBy(key).agg(F.count("*").alias("n_so_far"))
    return packed.unionByName(counts, allowMissingColumns=True)


def deduplicate_batch(batch: DataFrame, key: str) -> DataFrame:
    """Return one row per previously unseen key from a micro-batch of ``with_delivery_counts``."""
    deduplicated = batch.groupBy(key).agg(
        F.first("row", ignorenulls=True).alias("row"),
        (F.count("row") == F.max("n_so_far")).alias("is_new"),
    )
    return deduplicated.filter("is_new").select(key, "row.*")
