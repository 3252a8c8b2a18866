"""Quality filtering by tokenizer fertility: how well public vocabularies fit a text, relative to its language.

Symbol-heavy and all-caps text splits into unusually short tokens, broken encodings into single bytes, and repetitive
spam into the same few tokens. Typical values vary widely between languages, so the accepted ranges (bands) are fitted
on the whole corpus per language, falling back to per script. Scripts with too few documents use wide fixed bands.
"""

import base64
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.llm import arrays
from ledgerscore.llm.corpus import (
    stash,
    get_tokenizer_path,
    valid_utf8_text,
    with_batch_udf_columns,
)
from ledgerscore.runtime import broadcast_if_small

VOCABULARY_FILES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
MEASURES = ("chars_per_token", "letters_per_token", "byte_share", "token_entropy")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SYMBOLS = "#*$%&|<>"
NO_SCRIPT = "NONE"

# These must accept prose in out-of-vocabulary scripts, where each letter takes up to four raw byte tokens.
WIDE_BANDS = {
    "chars_per_token": (0.15, 10.0),
    "letters_per_token": (0.15, 10.0),
    "byte_share": (0.0, 1.0),
    "token_entropy": (0.3, float("inf")),
}

_REPEAT_WORDS = 3

# Entropy is normalized by the maximum possible for the text's length, with the length capped at this many tokens.
_ENTROPY_TOKENS = 128

# Size of the per-task token cache, in words. It fills in first-seen order, which captures the frequent words.
_REMEMBERED_WORDS = 200_000

# Very long words are split into chunks of this length to avoid overflowing the byte-level tokenizer's regex engine.
_PART_CHARS = 4096

# Pre-tokenization pattern that byte-level vocabularies apply before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_FERTILITY_TYPE = f"array<struct<n_tokens: bigint, {', '.join(f'{name}: double' for name in MEASURES)}>>"
_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in COUNTS),
        "script string",
        f"fertility {_FERTILITY_TYPE}",
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds and band width settings.

    A band extends ``fence`` interquartile ranges beyond the quartiles, and at least the metric's ``slack``, because a
    uniform corpus has a near-zero IQR. A language or script gets bands only if at least ``min_group_docs`` of its
    documents pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    chars_per_token_slack: float = 0.3
    letters_per_token_slack: float = 0.25
    byte_share_slack: float = 0.05
    token_entropy_slack: float = 0.15
    min_group_docs: int = 20


class Vocabulary(NamedTuple):
    """The contents of a SentencePiece ``.model`` file or of a ``.tiktoken`` rank file."""

    name: str
    contents: bytes

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        if Path(path).suffix not in (".model", ".tiktoken"):
            raise ValueError(f"{path} is neither a .model nor a .tiktoken file")
        return cls(Path(path).name, Path(path).read_bytes())


class WordTokenizer:
    """Tokenizes individual words as if preceded by a space, and tracks which tokens are raw bytes."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.name.endswith(".model"):
            model = sentencepiece.SentencePieceProcessor(
                model_proto=vocabulary.contents
            )
            self.encode = lambda words: model.encode(words, num_threads=1)
            self.is_byte = np.array(model.is_byte(list(range(model.get_piece_size()))))
        else:
            entries = (
                line.rpartition(b" ")
                for line in vocabulary.contents.splitlines()
                if line
            )
            ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
            model = tiktoken.Encoding(
                vocabulary.name,
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self.encode = lambda words: [
                _encode_in_chunks(model, " " + word) for word in words
            ]
            self.is_byte = np.zeros(max(ranks.values()) + 1, bool)
            self.is_byte[
                [
                    rank
                    for token, rank in ranks.items()
                    if token.decode(errors="ignore").encode() != token
                ]
            ] = 1

    def __call__(self, words: list[str]) -> pa.Array:
        tokens = self.encode(words) if words else []
        offsets = arrays.lengths_to_offsets(
            np.fromiter(map(len, tokens), np.int64, len(tokens))
        )
        return arrays.build_list_array(
            np.fromiter(chain.from_iterable(tokens), np.int32, offsets[-1]), offsets
        )


class TextMetricsCalculator:
    """Computes metrics for batches of texts. Only words missing from the per-task cache are tokenized."""

    def __init__(self, vocabularies: Sequence[Vocabulary]):
        self.vocabularies = vocabularies
        self.tokenizers = None
        self.known_words = pa.array([], pa.string())
        self.known_tokens = [pa.array([], pa.list_(pa.int32())) for _ in vocabularies]

    def __call__(self, texts: pa.Array) -> dict:
        self.tokenizers = self.tokenizers or [
            WordTokenizer(vocabulary) for vocabulary in self.vocabularies
        ]
        words = arrays.split_words(texts.cast(pa.string()))
        code_points, offsets = arrays.code_points(words.vocabulary)
        word_chars = _sum_per_text(words, np.diff(offsets))
        n_letters, n_symbols = (
            _sum_per_text(words, arrays.list_sums(mask, offsets))
            for mask in _classify_characters(code_points)
        )
        per_vocabulary = [
            _compute_fertility(words, word_chars, n_letters, tokens, tokenizer.is_byte)
            for tokenizer, tokens in zip(
                self.tokenizers, self._tokens(words.vocabulary)
            )
        ]
        text_major_order = (
            np.arange(len(texts) * len(per_vocabulary))
            .reshape(len(per_vocabulary), -1)
            .T.ravel()
        )
        fertility = pa.concat_arrays(per_vocabulary).take(text_major_order)
        return {
            "n_words": words.counts,
            "word_chars": word_chars,
            "n_symbols": n_symbols,
            "n_dup_lines": _count_repeated_lines(texts),
            "n_repeat_words": _count_repeated_words(words),
            "script": _detect_dominant_scripts(words, code_points[offsets[:-1]]),
            "fertility": arrays.build_list_array(
                fertility, np.arange(len(texts) + 1) * len(per_vocabulary)
            ),
        }

    def _tokens(self, words: pa.Array) -> list[pa.Array]:
        cache_indices = (
            pc.fill_null(pc.index_in(words, self.known_words), -1).to_numpy().copy()
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self.known_words) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        tokens = [
            pa.concat_arrays([cached, tokenizer(word_list)])
            for cached, tokenizer in zip(self.known_tokens, self.tokenizers)
        ]
        if (
            len(self.known_words) < _REMEMBERED_WORDS
            and self.known_words.nbytes < 32 * _REMEMBERED_WORDS
        ):
            self.known_words, self.known_tokens = (
                pa.concat_arrays([self.known_words, new_words]),
                tokens,
            )
        return [token_lists.take(cache_indices) for token_lists in tokens]


def load_public_vocabularies(folder: str | None = None) -> list[Vocabulary]:
    """Load the SentencePiece and multilingual byte-level vocabularies from ``folder`` (default: ``TOKENIZER_DIR``)."""
    return [
        Vocabulary.load(get_tokenizer_path(name, folder)) for name in VOCABULARY_FILES
    ]


def compute_text_metrics(
    docs: DataFrame, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    """Add the ``COUNTS`` columns, the most common word-initial ``script``, and one ``fertility`` entry per vocabulary.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts the words in
    trigrams that occur more than once. Words are tokenized individually, so whitespace does not affect the tokens.
    ``letters_per_token`` excludes symbols and punctuation, which use tokens but carry little information.
    ``byte_share`` is the fraction of tokens that are raw bytes rather than complete characters. All metrics are 0 for
    a text that is null or has no words.
    """
    if not vocabularies:
        raise ValueError("At least one vocabulary is needed")
    return with_batch_udf_columns(
        docs, TextMetricsCalculator(vocabularies), _SCHEMA, valid_utf8_text()
    )


def fit_bands(metrics_df: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Fit each vocabulary's accepted ``bands`` per ``lang`` and ``script``. Script-level rows have a null ``lang``.

    Uses all texts that have a script and pass the base rules. Metrics are rounded to three decimals, so exact
    quartiles only require merging small histograms, however many texts a language has. ``NO_SCRIPT`` gets the bands of
    the most common script in the language or corpus; otherwise symbol-only text would define its own baseline.
    """
    is_valid = ~_fails_base_rules(rules) & (F.col("script") != NO_SCRIPT)
    valid_df = metrics_df.filter(is_valid).select(
        "lang", "script", F.posexplode("fertility")
    )
    exploded_df = valid_df.withColumn(
        "lang", F.explode(F.array_distinct(F.array("lang", F.lit(None))))
    )
    quartiles = [
        F.percentile(F.round(F.col("col")[name], 3), [0.25, 0.75]).alias(name)
        for name in MEASURES
    ]
    stats_df = exploded_df.groupBy("lang", "script", "pos").agg(
        F.count("*").alias("n_docs"), *quartiles
    )

    def build_band(name: str) -> Column:
        q1, q3 = F.col(name)[0], F.col(name)[1]
        margin = F.greatest(
            rules.fence * (q3 - q1), F.lit(getattr(rules, f"{name}_slack"))
        )
        return F.struct((q1 - margin).alias("low"), (q3 + margin).alias("high")).alias(
            name
        )

    bands = F.sort_array(
        F.collect_list(F.struct("pos", *map(build_band, MEASURES)))
    ).alias("bands")
    bands_df = (
        stats_df.filter(F.col("n_docs") >= rules.min_group_docs)
        .groupBy("lang", "script", "n_docs")
        .agg(bands)
    )
    is_dominant = (
        F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("n_docs"), "script")
        )
        == 1
    )
    with_scripts_df = bands_df.withColumn(
        "scripts", F.array_compact(F.array("script", F.when(is_dominant, NO_SCRIPT)))
    )
    return with_scripts_df.select("lang", F.explode("scripts").alias("script"), "bands")


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
    bands: DataFrame | None = None,
) -> DataFrame:
    """Evaluate each row of ``docs`` against the base rules and the fertility bands.

    Returns ``doc_id``, ``lang``, the ``compute_text_metrics`` columns, ``base_failed``, ``outliers`` and ``kept``.

    ``outliers`` lists the metrics that fall outside their band for every vocabulary, since a single vocabulary may
    simply lack a domain's words. A text is kept if it passes the base rules and has no outliers. Null and empty texts
    fail the base rules. Each text is checked against the bands for its language and script. If ``lang`` is null,
    missing or rare, the script-level bands apply, with ``WIDE_BANDS`` as the final fallback. Bounds are inclusive.
    Rows are not deduplicated. Pass ``bands`` from ``fit_bands`` to evaluate one corpus against another's baseline.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    texts_df = docs.select("doc_id", lang.cast("string").alias("lang"), "text")
    metrics_df = stash(compute_text_metrics(texts_df, vocabularies).drop("text"))
    bands = broadcast_if_small(fit_bands(metrics_df, rules) if bands is None else bands)
    script_bands = bands.filter("lang IS NULL").selectExpr(
        "script", "bands AS script_bands"
    )
    joined_df = metrics_df.join(bands, ["lang", "script"], "left").join(
        script_bands, "script", "left"
    )

    def flag_outlier(name: str) -> Column:
        in_band = F.zip_with(
            "fertility",
            F.coalesce("bands", "script_bands"),
            lambda metrics, band: metrics[name].between(
                band[name]["low"], band[name]["high"]
            ),
        )
        in_wide_band = F.transform(
            "fertility", lambda metrics: metrics[name].between(*WIDE_BANDS[name])
        )
        return F.when(~F.array_contains(F.coalesce(in_band, in_wide_band), True), name)

    outliers = F.array_compact(F.array(*map(flag_outlier, MEASURES))).alias("outliers")
    evaluated_df = joined_df.select(
        *metrics_df.columns, _fails_base_rules(rules).alias("base_failed"), outliers
    )
    return evaluated_df.withColumn(
        "kept", F.expr("NOT base_failed AND size(outliers) = 0")
    )


def _encode_in_chunks(model: tiktoken.Encoding, word: str) -> list[int]:
    if len(word) <= _PART_CHARS:
        return model.encode_ordinary(word)
    chunks = (
        word[start : start + _PART_CHARS] for start in range(0, len(word), _PART_CHARS)
    )
    return list(chain.from_iterable(map(model.encode_ordinary, chunks)))


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = F.col("n_words")
    return (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )


def _sum_per_text(
    words: arrays.TokenizedBatch, per_distinct_word: np.ndarray
) -> np.ndarray:
    return arrays.list_sums(per_distinct_word.take(words.codes), words.offsets)


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Return two boolean masks: one for letters, marks and digits, and one for ``SYMBOLS``."""
    counts = np.bincount(code_points)
    lookup = np.zeros((2, len(counts)), bool)
    for code_point in np.flatnonzero(counts).tolist():
        lookup[:, code_point] = (
            unicodedata.category(chr(code_point))[0] in "LMN",
            chr(code_point) in SYMBOLS,
        )
    return lookup.take(code_points, axis=1)


def _compute_fertility(
    words: arrays.TokenizedBatch,
    word_chars: np.ndarray,
    n_letters: np.ndarray,
    tokens: pa.Array,
    is_byte: np.ndarray,
) -> pa.Array:
    """Compute each text's fertility metrics for one vocabulary, given the ``tokens`` of each distinct word."""
    token_ids, token_offsets = arrays.flatten_lists(tokens.take(words.codes))
    n_tokens = np.diff(token_offsets[words.offsets])
    base_keys = np.arange(len(n_tokens) + 1) * len(is_byte)
    base_keys = base_keys.astype(np.int32 if base_keys[-1] < 2**31 else np.int64)
    keys = np.sort(np.repeat(base_keys[:-1], n_tokens) + token_ids.to_numpy())
    run_starts = arrays.run_starts(keys)
    counts = np.diff(run_starts, append=len(keys))
    offsets = np.searchsorted(keys[run_starts], base_keys)
    total = np.maximum(n_tokens, 1)
    entropy = np.maximum(
        np.log2(total)
        - arrays.list_sums(counts * np.log2(counts), offsets, float) / total,
        0,
    )
    n_byte_tokens = arrays.list_sums(
        counts * is_byte[keys[run_starts] % len(is_byte)], offsets
    )
    max_entropy = np.log2(np.clip(n_tokens, 2, _ENTROPY_TOKENS))
    metrics = (
        word_chars / total,
        n_letters / total,
        n_byte_tokens / total,
        entropy / max_entropy,
    )
    return pa.StructArray.from_arrays([n_tokens, *metrics], ["n_tokens", *MEASURES])


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines, offsets = arrays.flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    text_ids = arrays.owners(np.diff(offsets))[has_word]
    distinct_keys = np.unique(
        text_ids << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(text_ids, minlength=len(texts)) - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: arrays.TokenizedBatch) -> np.ndarray:
    n_windows = np.maximum(words.counts - _REPEAT_WORDS + 1, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], n_windows)
    keys = arrays.owners(n_windows)
    for shift in range(_REPEAT_WORDS):
        if int(keys.max(initial=0) + 1) * len(words.vocabulary) >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(words.vocabulary) + words.codes[starts + shift]
    ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return arrays.list_sums(
        arrays.coverage_mask(repeated_starts, _REPEAT_WORDS, len(words.codes)),
        words.offsets,
    )


def _detect_dominant_scripts(
    words: arrays.TokenizedBatch, first_code_points: np.ndarray
) -> np.ndarray:
    """Return the most common word-initial script of each text.

    A letter's script is the first word of its Unicode name, such as LATIN, CYRILLIC or CJK.
    """
    unique_code_points, inverse = np.unique(first_code_points, return_inverse=True)
    letters = [
        chr(code_point) if chr(code_point).isalpha() else "\0"
        for code_point in unique_code_points.tolist()
    ]
    letter_scripts = [
        unicodedata.name(letter, NO_SCRIPT).split()[0] for letter in letters
    ]
    scripts = [NO_SCRIPT, *sorted(set(letter_scripts) - {NO_SCRIPT})]
    script_ids = np.array([scripts.index(name) for name in letter_scripts], np.int64)[
        inverse
    ]
    flat_indices = arrays.owners(words.counts) * len(scripts) + script_ids[words.codes]
    script_counts = np.bincount(
        flat_indices, minlength=len(words.counts) * len(scripts)
    ).reshape(-1, len(scripts))
    script_counts[:, 0] = 0
    return np.array(scripts, object)[script_counts.argmax(axis=1)]
