"""Benchmark decontamination: detect training documents that contain benchmark items.

Item n-grams are stored in a BM25 index, which is queried with every overlapping passage of every document. The index
thresholds are derived from the smallest qualifying overlap, so every item that could match is retrieved. Each candidate
is then verified against the text around the passage, separately for its question and answer. Matching ignores case and
punctuation, and Chinese and Japanese are matched character by character. The corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm import arrays
from ledgerscore.llm.corpus import apply_batch_udf, unique_column_name, valid_utf8_text
from ledgerscore.llm.wand import BlockMaxIndex
from ledgerscore.operators.joins import join_skewed_keys
from ledgerscore.operators.ordering import running_totals
from ledgerscore.runtime import materialize

# Approximate number of item terms per index. Larger benchmarks need several indexes, with one corpus pass each.
INDEX_TERMS = 1_000_000

_K1 = 1.2
_B = 0.75

# Candidates are verified in batches of about this many item terms.
_TERMS_AT_ONCE = 250_000


@dataclass(frozen=True)
class MatchConfig:
    """Settings that determine whether a document matches a benchmark item.

    Passages have ``passage_terms`` terms and overlap by half. Items are indexed in chunks of at most that length.
    A match may consist of scattered n-grams, with only one per chunk and passage, so a chunk is retrieved as soon as
    a passage's BM25 score for it reaches the chunk's minimum n-gram weight.

    The overlap of a question or answer is the fraction of its terms covered by item n-grams of length ``gram_terms``
    that also occur in the document, in a passage or within one item length of it. A missing question or answer has an
    overlap of 1. An item matches if both overlaps reach their minimum. Because a leaked question or answer alone also
    compromises a test, an item also matches if at least ``excerpt_terms`` of its terms are covered; ``None`` disables
    this. Items with fewer than ``min_item_terms`` terms are ignored because they would match by chance.
    """

    passage_terms: int = 64
    gram_terms: int = 4
    min_question_overlap: float = 0.5
    min_answer_overlap: float = 0.5
    excerpt_terms: int | None = 13
    min_item_terms: int = 5

    def __post_init__(self):
        if self.passage_terms < 2 or not 0 < self.gram_terms <= self.min_item_terms:
            raise ValueError("Passages need two terms, and items must hold an n-gram")


class NgramTable:
    """Assigns integer ids to the n-grams of term lists. A prefix's id and the next term form the next prefix's key."""

    def __init__(self, terms: np.ndarray, offsets: np.ndarray, size: int):
        self.size, self.prefixes = size, []
        positions = self._starts(offsets)
        prefix_ids = terms[positions].astype(np.int64)
        for shift in range(1, size):
            known_keys, prefix_ids = np.unique(
                prefix_ids << 32 | terms[positions + shift], return_inverse=True
            )
            self.prefixes.append(known_keys)

    def __call__(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the n-gram starting at each position. Unknown terms and n-grams are encoded as -1."""
        positions = self._starts(offsets)
        prefix_ids = terms[positions].astype(np.int64)
        for shift, known_keys in enumerate(self.prefixes, 1):
            keys = prefix_ids << 32 | terms[positions + shift]
            prefix_ids = np.searchsorted(known_keys, keys)
            is_known = known_keys.take(prefix_ids, mode="clip") == keys
            positions = positions[is_known]
            prefix_ids = prefix_ids[is_known]
        ngrams = np.full(len(terms), -1, np.int32)
        ngrams[positions] = prefix_ids
        return ngrams

    def _starts(self, offsets: np.ndarray) -> np.ndarray:
        return arrays.concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self.size + 1, 0)
        )


class BenchmarkMatcher:
    """Retrieves candidates from a BM25 index of item chunks and verifies them using the items' n-grams.

    An n-gram belongs to the chunks and passages in which it starts, and its IDF is the sum of its terms' IDFs.
    """

    def __init__(self, items: pa.Table, avg_chunk_length: float, config: MatchConfig):
        self.rules = config
        self.item_ids = items["item_id"].combine_chunks()
        self.question_sizes = items["n_question"].to_numpy()
        terms, self.offsets = arrays.flatten_lists(items["terms"].combine_chunks())
        encoded = terms.dictionary_encode()
        self.vocabulary = encoded.dictionary.cast(pa.large_string())
        terms = encoded.indices.to_numpy()
        term_idfs = items["rarities"].combine_chunks().flatten()
        idf = np.zeros(len(self.vocabulary))
        idf[pc.index_in(term_idfs.field("term"), encoded.dictionary).to_numpy()] = (
            term_idfs.field("idf").to_numpy()
        )
        self.gram_table = NgramTable(terms, self.offsets, config.gram_terms)
        self.grams, self.sizes = self.gram_table(terms, self.offsets), np.diff(
            self.offsets
        )

        size = config.passage_terms
        self.part_items, starts, lengths = arrays.overlapping_windows(
            self.offsets, size, size
        )
        positions = arrays.concat_ranges(starts, lengths)
        keys = arrays.owners(lengths) << 32 | self.grams[positions]
        postings, first_indices, frequencies = np.unique(
            keys[keys >= 0], return_index=True, return_counts=True
        )
        chunks = postings >> 32
        ngrams = postings & 0xFFFFFFFF
        ngram_idf = idf[
            terms[
                positions[keys >= 0][first_indices, None] + np.arange(config.gram_terms)
            ]
        ].sum(axis=1)
        length_norm = _K1 * (1 - _B + _B * lengths[chunks] / avg_chunk_length)
        weights = ngram_idf * frequencies * (_K1 + 1) / (frequencies + length_norm)
        rel_weights = weights / np.bincount(chunks, weights)[chunks]

        # Store weights as multiples of their chunk's threshold, so a single search covers all chunks.
        self.thresholds = np.ones(len(starts))
        np.minimum.at(self.thresholds, chunks, rel_weights)
        self.index = BlockMaxIndex(
            ngrams,
            chunks,
            rel_weights / self.thresholds[chunks],
            ngrams.max() + 1,
            len(starts),
        )

    def __call__(self, texts: pa.Array) -> dict:
        words = arrays.split_terms(texts)
        size = self.rules.passage_terms
        terms = pc.fill_null(
            pc.index_in(words.vocabulary, self.vocabulary), -1
        ).to_numpy()[words.codes]
        ngrams = self.gram_table(terms, words.offsets)
        passage_rows, starts, lengths = arrays.overlapping_windows(
            words.offsets, size, size // 2
        )
        passages, chunks, scaled_scores = self.index.search(
            *_distinct_terms(ngrams, starts, lengths, size), 1
        )

        pairs = passage_rows[passages] << 32 | self.part_items[chunks]
        order = np.argsort(pairs)
        pairs = pairs[order]
        passages = passages[order]
        scores = (scaled_scores * self.thresholds[chunks])[order]
        bounds = np.append(arrays.run_starts(pairs), len(pairs))
        rows = pairs[bounds[:-1]] >> 32
        items = pairs[bounds[:-1]] & 0xFFFFFFFF
        positions = np.flatnonzero(ngrams >= 0)
        occurrences = np.sort(ngrams[positions].astype(np.int64) << 32 | positions)

        # Prune items that do not match the whole document, since they cannot match any span of it.
        is_candidate, _ = self._verify(
            items, occurrences, words.offsets[rows], words.offsets[rows + 1]
        )
        matches = [[] for _ in range(len(texts))]
        for pair_idx in np.flatnonzero(is_candidate).tolist():
            row = rows[pair_idx]
            item = items[pair_idx]
            hits = slice(*bounds[pair_idx : pair_idx + 2])
            (doc_start, doc_end), margin = (
                words.offsets[row : row + 2],
                self.sizes[item],
            )
            # A passage with no hits of its own may still have the highest overlap in its surrounding text.
            nearby_starts = _filter_within_distance(
                starts[slice(*np.searchsorted(passage_rows, [row, row + 1]))],
                starts[passages[hits]],
                size + margin,
            )
            spans = np.maximum(nearby_starts - margin, doc_start), np.minimum(
                nearby_starts + size + margin, doc_end
            )
            is_match, overlaps = self._verify(
                np.full(len(nearby_starts), item), occurrences, *spans
            )
            if is_match.any():
                score = round(float(scores[hits].max()), 9)
                matches[row].append(
                    (
                        self.item_ids[item].as_py(),
                        *max(overlaps[is_match].tolist()),
                        score,
                    )
                )
        return {"matches": matches}

    def _verify(
        self,
        items: np.ndarray,
        occurrences: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each item matches its text span, along with its question and answer overlaps.

        ``occurrences`` holds the text's n-grams in ascending order, each packed as ``ngram_id << 32 | position``.
        """
        config = self.rules
        ngram_size = self.rules.gram_terms
        sizes = self.sizes[items]
        question_sizes = self.question_sizes[items]
        qa_sizes = np.column_stack([question_sizes, sizes - question_sizes])
        n_shared = np.zeros_like(qa_sizes)
        for batch in np.split(
            np.arange(len(items)),
            arrays.run_starts(np.cumsum(sizes) // _TERMS_AT_ONCE)[1:],
        ):
            span_ids = np.repeat(batch, sizes[batch])
            keys = (
                self.grams[
                    arrays.concat_ranges(self.offsets[items[batch]], sizes[batch])
                ].astype(np.int64)
                << 32
            )
            positions = (
                occurrences.take(
                    np.searchsorted(occurrences, keys + starts[span_ids]), mode="clip"
                )
                - keys
            )
            match_starts = np.flatnonzero(
                (positions >= starts[span_ids])
                & (positions + ngram_size <= ends[span_ids])
            )
            is_shared = arrays.coverage_mask(match_starts, ngram_size, len(keys))
            n_shared[batch] = arrays.list_sums(
                is_shared, arrays.lengths_to_offsets(qa_sizes[batch].ravel())
            ).reshape(-1, 2)
        overlaps = np.divide(
            n_shared, qa_sizes, out=np.ones(qa_sizes.shape), where=qa_sizes > 0
        )
        meets_min_overlaps = (
            overlaps >= [config.min_question_overlap, config.min_answer_overlap]
        ).all(axis=1)
        return (
            meets_min_overlaps
            | (n_shared.sum(axis=1) >= (config.excerpt_terms or math.inf)),
            overlaps,
        )


def to_completion_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a completion task, using the last third of the words as the answer."""
    words_df = benchmark.selectExpr(
        "item_id", r"regexp_extract_all(text, r'\S+', 0) AS words"
    )
    return words_df.withColumn(
        "n_question", F.expr("array_size(words) - int(array_size(words) / 3)")
    ).selectExpr(
        "item_id",
        "array_join(slice(words, 1, n_question), ' ') AS question",
        "array_join(slice(words, n_question + 1, array_size(words)), ' ') AS answer",
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array with each match's overlaps and relative BM25 ``score``.

    The score is the highest of any passage against any chunk of the item, as a fraction of that chunk's self-score.

    ``items`` has the nullable columns ``item_id``, ``question`` and ``answer``. Duplicate items count once, and
    identical items with different ids all match. Each row of ``docs`` is evaluated independently. Null and empty
    texts are never flagged, and nothing is flagged if ``items`` is empty.
    """
    df, temp_col = _with_matches(docs, items, config)
    return df.withColumns(
        {"contaminated": F.size(temp_col) > 0, "matches": F.sort_array(temp_col)}
    ).drop(temp_col)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    df, temp_col = _with_matches(docs, items, config)
    return df.filter(F.size(temp_col) == 0).drop(temp_col)


def _with_matches(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> tuple[DataFrame, str]:
    id_type = items.schema["item_id"].dataType.simpleString()
    list_type = f"array<struct<item_id: {id_type}, question_overlap: double, answer_overlap: double, score: double>>"
    temp_col = unique_column_name(docs, "found")
    df = docs.withColumn(temp_col, F.array().cast(list_type))
    for pass_idx, matcher in enumerate(_build_matchers(items, config)):
        # Materialize the previous pass so that no task holds more than one index.
        df = materialize(df) if pass_idx else df
        new_matches = apply_batch_udf(
            matcher, f"matches {list_type}", valid_utf8_text()
        )["matches"]
        df = df.withColumn(temp_col, F.concat(temp_col, new_matches))
    return df, temp_col


def _build_matchers(
    items: DataFrame, config: MatchConfig
) -> Iterator[BenchmarkMatcher]:
    """Yield one matcher per size-bounded shard of the items, using term statistics from the whole benchmark."""
    question, answer = (
        apply_batch_udf(
            _extract_terms,
            "terms array<string>",
            F.make_valid_utf8(F.col(name).cast("string")),
        )["terms"].alias(name)
        for name in ("question", "answer")
    )
    tokenized_df = (
        items.select("item_id", "question", "answer")
        .distinct()
        .select("item_id", question, answer)
    )
    terms_df = tokenized_df.selectExpr(
        "item_id", "size(question) AS n_question", "concat(question, answer) AS terms"
    )
    eligible_df = terms_df.withColumn("n_terms", F.size("terms")).filter(
        F.col("n_terms") >= config.min_item_terms
    )
    numbered_df = materialize(
        eligible_df.withColumn("item_no", F.monotonically_increasing_id())
    )
    n_chunks = F.sum(F.ceil(F.col("n_terms") / config.passage_terms))
    n_items, n_terms, n_chunks = numbered_df.agg(
        F.count("*"), F.sum("n_terms"), n_chunks
    ).first()
    if not n_items:
        return

    item_terms_df = numbered_df.selectExpr(
        "item_no", "explode(array_distinct(terms)) AS term"
    )
    doc_freq_df = join_skewed_keys(
        item_terms_df, item_terms_df.groupBy("term").count(), "term", "count", "item_no"
    )
    idf = F.log1p((n_items - F.col("count") + 0.5) / (F.col("count") + 0.5)).alias(
        "idf"
    )
    term_idfs = doc_freq_df.groupBy("item_no").agg(
        F.collect_list(F.struct("term", idf)).alias("rarities")
    )
    cumulative_df = running_totals(
        numbered_df.join(term_idfs, "item_no"), [], "item_no", ["n_terms"]
    )
    for shard_idx in range(math.ceil(n_terms / INDEX_TERMS)):
        shard = cumulative_df.filter(
            f"n_terms_before DIV {INDEX_TERMS} = {shard_idx}"
        ).toArrow()
        if len(shard):
            yield BenchmarkMatcher(shard, n_terms / n_chunks, config)


def _extract_terms(texts: pa.Array) -> dict:
    words = arrays.split_terms(texts)
    return {
        "terms": arrays.build_list_array(
            words.vocabulary.take(words.codes), words.offsets
        )
    }


def _filter_within_distance(
    positions: np.ndarray, centres: np.ndarray, distance: int
) -> np.ndarray:
    """Return the positions within ``distance`` of any centre. ``positions`` must be sorted in ascending order."""
    starts, ends = np.searchsorted(
        positions, [centres - distance, centres + distance + 1]
    )
    return positions[arrays.coverage_mask(starts, ends - starts, len(positions))]


def _distinct_terms(
    terms: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct indexed terms of each passage as a flat array and its offsets."""
    steps = np.arange(size)
    rows = np.sort(
        np.where(
            steps < lengths[:, None],
            terms.take(starts[:, None] + steps, mode="clip"),
            -1,
        ),
        axis=1,
    )
    is_new = np.diff(rows, axis=1, prepend=np.int32(-1)) > 0
    return rows[is_new], arrays.lengths_to_offsets(np.count_nonzero(is_new, axis=1))
