"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled round-robin, with
each shard taking the next free slot in its permutation. Slot counts differ by at most one, and adding or removing a
shard reassigns few slots among the others. Assigning a row takes one hash and one lookup, regardless of shard count.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerscore.llm.corpus import unique_column_name

TABLE_SIZE = 65_537

# These limits cap the size of the broadcast lookup table.
MAX_TABLE_SIZE = 1_048_573
MAX_NAME_BYTES = 48


@dataclass(frozen=True)
class ShardTable:
    """Lookup table mapping each slot to a shard name."""

    owners: tuple[str, ...]

    @classmethod
    def fill(
        cls, shards: Sequence[str] | Mapping[str, float], size: int = TABLE_SIZE
    ) -> "ShardTable":
        """Build a table from shard names or a name-to-weight mapping. The result is independent of input order.

        Slots are allocated in proportion to weight. If ``size`` is at least 100 times the shard count, equally
        weighted shards differ by at most 1%. Keep ``size`` fixed when adding or removing shards, or nearly all rows
        are reassigned.
        """
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
        )
        if not 2 <= size <= MAX_TABLE_SIZE or any(
            size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
        ):
            raise ValueError(f"size must be a prime of at most {MAX_TABLE_SIZE:,}")
        if not 0 < len(weights) <= size or min(weights.values()) <= 0:
            raise ValueError(
                "There must be from one shard to one per slot, each with a positive weight"
            )
        if not all(0 < len(name.encode()) <= MAX_NAME_BYTES for name in weights):
            raise ValueError(
                f"A shard's name must have from 1 to {MAX_NAME_BYTES} bytes"
            )

        # The table size is prime, so any stride visits every slot.
        next_slots = {
            name: xxhash.xxh64_intdigest(name.encode(), 1) % size for name in weights
        }
        strides = {
            name: xxhash.xxh64_intdigest(name.encode(), 2) % (size - 1) + 1
            for name in weights
        }
        shard_heap = sorted((1 / weight, name, 1) for name, weight in weights.items())
        owners = [None] * size
        for _ in range(size):
            _, name, turn = shard_heap[0]
            while owners[next_slots[name]] is not None:
                next_slots[name] = (next_slots[name] + strides[name]) % size
            owners[next_slots[name]] = name
            heapq.heapreplace(shard_heap, ((turn + 1) / weights[name], name, turn + 1))
        return cls(tuple(owners))

    def moved_share(self, other: "ShardTable") -> float:
        """Return the fraction of slots, and hence rows, reassigned by switching to another table of the same size."""
        return sum(
            old != new for old, new in zip(self.owners, other.owners, strict=True)
        ) / len(self.owners)


def generate_shard_names(n_shards: int) -> list[str]:
    """Generate shard names that remain stable as shards are added."""
    return [f"shard-{index:05d}" for index in range(n_shards)]


def assign_shards(docs: DataFrame, table: ShardTable) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, broadcasting the lookup table to avoid a shuffle.

    The slot depends only on ``doc_id``, so rows with the same id are colocated and text edits do not change the shard.
    Rows with a null id are hashed by text so that they are also distributed; rows with neither share one slot.
    """
    slot_col = unique_column_name(docs, "lookup_slot")
    slots = pa.array(range(len(table.owners)), pa.int32())
    lookup_df = docs.sparkSession.createDataFrame(
        pa.table({slot_col: slots, "shard": table.owners})
    )
    shard_key = F.coalesce(F.col("doc_id").cast("string"), "text")
    hashed_df = docs.drop("shard").withColumn(
        slot_col, F.pmod(F.xxhash64(shard_key), F.lit(len(slots))).cast("int")
    )
    return (
        hashed_df.withColumn("slot", F.col(slot_col))
        .join(F.broadcast(lookup_df), slot_col)
        .drop(slot_col)
    )


def write_shards(docs: DataFrame, table: ShardTable, path: str) -> None:
    """Write the rows as Parquet to the new directory ``path``, partitioned into ``shard=<name>`` subdirectories.

    Spark rebalances the write tasks, so a large or skewed shard is split across multiple tasks and files.
    """
    assign_shards(docs, table).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_shards``, given its input schema. Filters on ``shard`` use partition pruning."""
    data_fields = [
        field for field in schema if field.name.lower() not in ("slot", "shard")
    ]
    return spark.read.schema(
        StructType([*data_fields, *StructType.fromDDL("slot int, shard string")])
    ).parquet(path)
