"""Near-duplicate detection using SimHash fingerprints, with candidates pruned by the pigeonring principle.

The bits are split into ``m`` segments arranged in a ring. If two fingerprints are within Hamming distance ``d``, there
is a start segment from which every chain of ``j`` consecutive segments has at most ``j * d / m`` differing bits (Qin
and Xiao, 2018). Short chains must therefore match exactly and serve as shuffle keys, while longer chains filter
candidate pairs within a bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm import arrays
from ledgerscore.llm.components import connected_components, local_connected_components
from ledgerscore.llm.corpus import (
    may_have_duplicate_keys,
    valid_utf8_text,
    with_batch_udf_columns,
    with_document_key,
)
from ledgerscore.operators.joins import join_skewed_keys
from ledgerscore.runtime import broadcast_if_small, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Buckets with more distinct fingerprints than this are split again, using a ring over the bits that vary within them.
MAX_BUCKET = 512

_BUCKET = ["ring_bits", "start", "shared_bits"]
_BUCKETED_SCHEMA = "ring_bits bigint, start int, shared_bits bigint, fingerprint bigint"


@dataclass(frozen=True)
class SegmentRing:
    """Ring of ``2 * max_distance + 1`` segments, the minimum for which two-segment chains must match exactly."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance <= 8:
            raise ValueError("max_distance must be from 0 to 8")

    @property
    def n_segments(self) -> int:
        return 2 * self.max_distance + 1

    @property
    def budgets(self) -> np.ndarray:
        """Maximum Hamming distance allowed for each chain length, from one segment to the whole ring."""
        return np.arange(1, self.n_segments + 1) * self.max_distance // self.n_segments

    def chains(self, ring_bits: np.ndarray) -> np.ndarray:
        """Return chain bitmasks indexed by ring, start and length. Bits are assigned to segments round-robin."""
        bits = ring_bits[:, None] & (np.int64(1) << np.arange(64))
        segment_ids = np.cumsum(bits != 0, axis=1) % self.n_segments
        indices = np.arange(self.n_segments)
        segments = np.bitwise_or.reduce(
            np.where(segment_ids[:, None] == indices[:, None], bits[:, None], 0), axis=2
        )
        return np.bitwise_or.accumulate(
            segments[:, (indices[:, None] + indices) % self.n_segments], axis=2
        )

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each fingerprint to one bucket per start segment, keyed by the longest exact-match chain."""
        exact_idx = np.count_nonzero(self.budgets == 0) - 1
        for batch in batches:
            ring_bits = batch["ring_bits"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            rings, ring_ids = np.unique(ring_bits, return_inverse=True)
            masks = self.chains(rings)
            for start in range(self.n_segments):
                shared_bits = fingerprints & (
                    masks[ring_ids, start, exact_idx] | ~ring_bits
                )
                starts = np.full(len(batch), start, np.int32)
                yield pa.record_batch(
                    [ring_bits, starts, shared_bits, fingerprints],
                    [*_BUCKET, "fingerprint"],
                )

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges with the same connected components as each bucket's near-duplicate pairs.

        Input rows must be sorted by bucket.
        """
        pending_rows = np.empty((len(_BUCKET) + 1, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [pending_rows, [column.to_numpy() for column in batch.columns]]
            )
            complete_buckets, pending_rows = np.hsplit(
                rows, arrays.run_starts(*rows[:-1])[-1:]
            )
            yield self._link_buckets(*complete_buckets)
        yield self._link_buckets(*pending_rows)

    def _link_buckets(
        self, ring_bits, starts, shared_bits, fingerprints
    ) -> pa.RecordBatch:
        bucket_offsets = np.append(
            arrays.run_starts(ring_bits, starts, shared_bits), len(fingerprints)
        )
        n_following = (
            np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
            - np.arange(len(fingerprints))
            - 1
        )
        rings, ring_ids = np.unique(ring_bits, return_inverse=True)
        masks = self.chains(rings)
        thresholds = self.budgets
        pairs = [np.empty((2, 0), np.int64)]
        active_rows = np.flatnonzero(n_following)
        for offset in range(1, n_following.max(initial=0) + 1):
            candidates = active_rows = active_rows[n_following[active_rows] >= offset]
            diff_bits = fingerprints[candidates] ^ fingerprints[candidates + offset]
            for i in np.flatnonzero(thresholds[:-1]):
                is_viable = (
                    _bit_count(
                        diff_bits & masks[ring_ids[candidates], starts[candidates], i]
                    )
                    <= thresholds[i]
                )
                candidates = candidates[is_viable]
                diff_bits = diff_bits[is_viable]
            matches = candidates[_bit_count(diff_bits) <= self.max_distance]
            pairs.append(fingerprints[np.stack([matches, matches + offset])])
        return pa.record_batch(
            list(local_connected_components(*np.hstack(pairs))), ["node", "parent"]
        )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a bigint SimHash ``fingerprint``, whose bits are those set in over half of the text's XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A shorter text forms a
    single shingle. Null texts and texts with no words get fingerprint 0.
    """
    return with_batch_udf_columns(
        docs,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint bigint",
        valid_utf8_text(),
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return (``node``, ``parent``) edges between distinct fingerprints in the same near-duplicate group.

    The edges give the same connected components as all pairs within ``max_distance``. Buckets are never truncated.
    Fingerprints in an oversized bucket share more bits than the ring requires, so they are rebucketed on the
    remaining bits until every bucket is small.
    """
    ring = SegmentRing(max_distance)
    pending_df = fingerprints.selectExpr("-1L AS ring_bits", "fingerprint")
    final_buckets = None
    while True:
        bucketed_df = pending_df.mapInArrow(ring.deal, _BUCKETED_SCHEMA)
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = bucketed_df.groupBy(*_BUCKET).agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        can_split = F.bit_count("varying") >= ring.n_segments
        large_buckets = broadcast_if_small(
            bucket_stats.filter((F.col("size") > MAX_BUCKET) & can_split)
        )
        small_buckets = bucketed_df.join(large_buckets, _BUCKET, "left_anti")
        final_buckets = (
            small_buckets
            if final_buckets is None
            else final_buckets.unionByName(small_buckets)
        )
        if large_buckets.isEmpty():
            sorted_df = final_buckets.repartition(*_BUCKET).sortWithinPartitions(
                *_BUCKET
            )
            return sorted_df.mapInArrow(ring.link, "node bigint, parent bigint")
        pending_df = materialize(
            bucketed_df.join(large_buckets, _BUCKET)
            .selectExpr("varying AS ring_bits", "fingerprint")
            .distinct()
        )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts all have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. A row with a null id gets its
    component's id, which is null only if every id in the component is null.
    """
    fingerprints = materialize(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    representatives = materialize(
        _find_representatives(fingerprints, "doc_id", max_distance)
    )
    joined_df = join_skewed_keys(
        fingerprints, representatives, "fingerprint", "n_docs", "doc_id"
    )
    return joined_df.selectExpr("doc_id", "fingerprint", "leader AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per ``group_near_duplicates`` component, keeping a single copy of its first document."""
    keyed_df, key_col = with_document_key(docs)
    fingerprints = with_fingerprints(
        keyed_df.select(F.col(key_col).alias("document"), "text"), shingle_words
    ).drop("text")
    keys_to_keep = (
        _find_representatives(fingerprints, "document", max_distance)
        .filter("first = leader")
        .select(F.col("leader").alias(key_col))
    )
    if may_have_duplicate_keys(keyed_df, key_col):
        keyed_df = keyed_df.dropDuplicates([key_col])
    return keyed_df.join(broadcast_if_small(keys_to_keep), key_col, "left_semi").drop(
        key_col
    )


def _find_representatives(
    fingerprints: DataFrame, order_col: str, max_distance: int
) -> DataFrame:
    """Return ``n_docs``, ``first`` and ``leader`` for each distinct ``fingerprint``.

    ``first`` is the minimum ``order_col`` among the fingerprint's documents, and ``leader`` is the minimum across its
    connected component. Identical fingerprints are deduplicated before any pairwise comparison.
    """
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("n_docs"), F.min(order_col).alias("first")
        )
    )
    component_edges = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    )
    members = component_edges.selectExpr(
        "explode(array(node, parent)) AS fingerprint", "parent"
    ).distinct()
    connected_df = materialize(distinct_df.join(members, "fingerprint"))
    components = connected_df.groupBy("parent").agg(
        F.min("first").alias("leader"), F.count("*").alias("size")
    )
    representatives = join_skewed_keys(
        connected_df, components, "parent", "size", "fingerprint"
    ).select("fingerprint", "leader")
    return distinct_df.join(representatives, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict:
    words, offsets = arrays.flatten_words(pc.ascii_lower(texts))
    row_indices, starts, lengths = arrays.overlapping_windows(offsets, shingle_words, 1)
    shingles = arrays.build_list_array(
        words.take(arrays.concat_ranges(starts, lengths)),
        arrays.lengths_to_offsets(lengths),
    )
    hashes = arrays.hash_strings(pc.binary_join(shingles, pa.scalar(" ", words.type)))
    # Deriving bit counts from per-byte histograms is much faster than counting each of the 64 bits separately.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(row_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(row_indices, minlength=len(texts))[:, None]
    )
    return {
        "fingerprint": np.packbits(majority_bits, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
