"""Substring deduplication: use recompression to find and remove passages that occur more than once in a corpus.

1. Recompress each text and assign every sliding window of words a high-level symbol as its anchor. Consecutive
   windows with the same anchor form a *segment*, so each task emits about one row per ten words.
2. Count anchors across the corpus. Only windows with a shared anchor are duplicate candidates (``suspects``).
3. If all segments of an anchor are identical, all their windows are duplicates. Otherwise, compare one representative
   of each distinct segment window by window, and mark the unique windows as false positives (``cleared``).
4. Remove the words covered by the remaining candidates.

Partial aggregation collapses duplicates at each step, so a passage shared by millions of documents causes no task
skew. There are no false negatives. Windows are considered equal if both their anchors and their 64-bit hashes match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm import arrays
from ledgerscore.llm.corpus import (
    brief_stash,
    iter_slices,
    stash,
    unique_column_name,
    valid_utf8_text,
    with_batch_udf_columns,
    with_document_key,
)
from ledgerscore.llm.recompression import find_window_anchors
from ledgerscore.operators.joins import join_skewed_keys

WINDOW_WORDS = 35

_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<first_word: int, n_words: int>>"
_INVERSE_GOLDEN = np.uint64(pow(int(arrays.GOLDEN_GAMMA), -1, 2**64))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``text`` every span of ``window`` consecutive words that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first and repeats within one text. Words are compared exactly, ignoring
    the whitespace between them. Whitespace outside removed spans is preserved. Adds ``n_words``, ``n_removed`` and
    ``removed_spans``, measured in input words with zero-based positions. No rows are dropped. Texts that are null or
    shorter than a window are unchanged. Repeated rows count as duplicates of each other, regardless of their ids.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    keyed_df, key_col = with_document_key(docs)
    candidates = _find_candidate_segments(keyed_df, key_col, window)
    unique_windows = _find_unique_windows(keyed_df, key_col, candidates, window)
    annotations = candidates.selectExpr(
        "document", "struct(first, n_windows) AS suspect"
    ).unionByName(unique_windows, allowMissingColumns=True)
    annotations_col = unique_column_name(keyed_df, "findings")
    agg_expr = F.struct(
        F.collect_set("suspect").alias("suspects"),
        F.collect_list("cleared").alias("cleared"),
    )
    doc_annotations = annotations.groupBy(F.col("document").alias(key_col)).agg(
        agg_expr.alias(annotations_col)
    )
    input_cols = (
        valid_utf8_text(),
        F.col(annotations_col)["suspects"],
        F.col(annotations_col)["cleared"],
    )
    joined_df = keyed_df.join(doc_annotations, key_col, "left")
    return with_batch_udf_columns(
        joined_df, partial(_remove_duplicate_spans, window), _RESULT_SCHEMA, *input_cols
    ).drop(key_col, annotations_col)


def _find_candidate_segments(
    keyed_df: DataFrame, key_col: str, window: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, setting ``is_mixed`` if that anchor's segments differ."""
    key_type = keyed_df.schema[key_col].dataType.simpleString()
    schema = (
        f"document {key_type}, first int, n_windows int, anchor bigint, content bigint"
    )
    texts = keyed_df.select(
        F.col(key_col).alias("document"), valid_utf8_text().alias("text")
    )
    is_mixed = F.min("content") != F.max("content")
    with brief_stash(keyed_df.sparkSession) as materialize:
        segments = materialize(
            texts.mapInArrow(partial(_extract_segments, window), schema)
        )
        anchor_stats = segments.groupBy("anchor").agg(
            F.count("*").alias("n_segments"), is_mixed.alias("is_mixed")
        )
        shared_anchors = materialize(anchor_stats.filter("n_segments > 1"))
        positioned_df = segments.withColumn("place", F.struct("document", "first"))
        return stash(
            join_skewed_keys(
                positioned_df, shared_anchors, "anchor", "n_segments", "place"
            ).drop("place", "n_segments")
        )


def _find_unique_windows(
    keyed_df: DataFrame, key_col: str, suspects: DataFrame, window: int
) -> DataFrame:
    """Return the ``document`` and start position (``cleared``) of each candidate window that occurs only once."""
    segment_groups = suspects.filter("is_mixed").groupBy(
        "anchor", "content", "n_windows"
    )
    representatives = segment_groups.agg(
        F.min(F.struct("document", "first")).alias("place"),
        F.count("*").alias("n_copies"),
    )
    probe = F.struct("anchor", "place.first", "n_windows", "n_copies")
    probes = representatives.groupBy(F.col("place.document").alias(key_col)).agg(
        F.collect_list(probe).alias("probes")
    )
    schema = f"document {keyed_df.schema[key_col].dataType.simpleString()}, start int, anchor bigint, words bigint, n bigint"
    # Keep doc_id so that this join and the span removal join reuse the same shuffle of the texts.
    joined_df = keyed_df.select("doc_id", "text", key_col).join(probes, key_col)
    input_df = joined_df.select(
        F.col(key_col).alias("document"),
        "doc_id",
        valid_utf8_text().alias("text"),
        "probes",
    )
    window_groups = input_df.mapInArrow(
        partial(_hash_probed_windows, window), schema
    ).groupBy("anchor", "words")
    window_counts = window_groups.agg(
        F.sum("n").alias("n"),
        F.min("document").alias("document"),
        F.min("start").alias("cleared"),
    )
    return window_counts.filter("n = 1").select("document", "cleared")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.split_words(texts)
    return arrays.hash_strings(words.vocabulary)[words.codes], words.offsets


def _hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Compute the polynomial rolling hash of the window at each start position, using a single prefix sum."""
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes * np.cumprod(np.full(len(word_hashes), arrays.GOLDEN_GAMMA)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(np.full(len(word_hashes), _INVERSE_GOLDEN))
    return arrays.mix64(
        (prefix_sums[starts + window] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        word_hashes, offsets = _hash_words(rows["text"])
        n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
        if not n_windows.any():
            continue
        starts = arrays.concat_ranges(offsets[:-1], n_windows)
        row_indices = arrays.owners(n_windows)
        occurrences, anchors = find_window_anchors(word_hashes, window)
        segment_starts = arrays.run_starts(row_indices, occurrences[starts])
        yield pa.record_batch(
            {
                "document": rows["document"].take(row_indices[segment_starts]),
                "first": (
                    starts[segment_starts] - offsets[row_indices[segment_starts]]
                ).astype(np.int32),
                "n_windows": np.diff(segment_starts, append=len(starts)).astype(
                    np.int32
                ),
                "anchor": anchors[starts[segment_starts]].view(np.int64),
                "content": np.add.reduceat(
                    _hash_windows(word_hashes, starts, window), segment_starts
                ),
            }
        )


def _hash_probed_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        word_hashes, offsets = _hash_words(rows["text"])
        probes, probe_offsets = arrays.flatten_lists(rows["probes"])
        anchors, segment_starts, n_windows, n_copies = (
            column.to_numpy() for column in probes.flatten()
        )
        row_indices = np.repeat(arrays.owners(np.diff(probe_offsets)), n_windows)
        starts = arrays.concat_ranges(segment_starts, n_windows)
        yield pa.record_batch(
            {
                "document": rows["document"].take(row_indices),
                "start": starts.astype(np.int32),
                "anchor": np.repeat(anchors, n_windows),
                "words": _hash_windows(
                    word_hashes, offsets[row_indices] + starts, window
                ),
                "n": np.repeat(n_copies, n_windows),
            }
        )


def _remove_duplicate_spans(
    window: int, texts: pa.Array, suspects: pa.Array, cleared: pa.Array
) -> dict:
    text_bytes, byte_offsets = arrays.flatten_bytes(texts)
    word_starts, word_ends = _find_true_runs(
        (text_bytes != 32) & ((text_bytes < 9) | (text_bytes > 13)), byte_offsets
    )
    offsets = np.searchsorted(word_starts, byte_offsets)

    segments, segment_offsets = arrays.flatten_lists(suspects)
    segment_starts, n_windows = (column.to_numpy() for column in segments.flatten())
    is_duplicate = arrays.coverage_mask(
        segment_starts + np.repeat(offsets[:-1], np.diff(segment_offsets)),
        n_windows,
        offsets[-1],
    )
    unique_starts, unique_offsets = arrays.flatten_lists(cleared)
    is_duplicate[
        unique_starts.to_numpy() + np.repeat(offsets[:-1], np.diff(unique_offsets))
    ] = False
    span_starts, span_ends = _find_true_runs(
        arrays.coverage_mask(np.flatnonzero(is_duplicate), window, offsets[-1]), offsets
    )

    span_offsets = np.searchsorted(span_starts, offsets)
    span_byte_lengths = word_ends[span_ends - 1] - word_starts[span_starts]
    deduped_bytes = np.delete(
        text_bytes, arrays.concat_ranges(word_starts[span_starts], span_byte_lengths)
    )
    deduped_texts = arrays.build_string_array(
        deduped_bytes,
        byte_offsets - arrays.lengths_to_offsets(span_byte_lengths)[span_offsets],
    )
    first_words = span_starts - np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [first_words, span_ends - span_starts], ["first_word", "n_words"]
    )
    return {
        "text": pc.if_else(texts.is_valid(), deduped_texts, None),
        "n_words": np.diff(offsets),
        "n_removed": arrays.list_sums(span_ends - span_starts, span_offsets),
        "removed_spans": arrays.build_list_array(spans, span_offsets),
    }


def _find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values, splitting runs at list boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )
