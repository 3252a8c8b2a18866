"""Vectorized text operations on flat NumPy arrays, using a few array calls per batch instead of per-word calls.

A list of lists is stored as flattened values plus ``offsets``: list ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_SEPARATOR_PATTERN = r"[\pP\pS\pZ\pC]"

# Scripts written without spaces between words and with roughly one syllable per character, plus the emoji blocks.
_SINGLE_CHAR_TERM_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\x{1F300}-\x{1FAFF}]"


class TokenizedBatch(NamedTuple):
    """A batch of tokenized texts, with words dictionary-encoded as indices into a batch-local ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. At high cardinality, sorting is much faster than hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def coverage_mask(
    starts: np.ndarray, lengths: np.ndarray | int, size: int
) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the given ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + lengths, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def overlapping_windows(
    offsets: np.ndarray, size: int, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the list index, start and length of sliding windows covering each list. The last window is end-aligned."""
    lengths = np.diff(offsets)
    max_starts = np.maximum(lengths - size, 0)
    window_counts = np.where(lengths > 0, -(-max_starts // stride) + 1, 0)
    list_indices = owners(window_counts)
    starts = offsets[list_indices] + np.minimum(
        concat_ranges(0, window_counts) * stride, max_starts[list_indices]
    )
    return list_indices, starts, np.minimum(lengths, size)[list_indices]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_strings(strings: pa.Array, seed: int = 42) -> np.ndarray:
    """Return the XXH64 hash of each string's UTF-8 bytes."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, as_bytes, repeat(seed)), np.uint64, len(strings)
    )


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes and offsets of a string array. Nulls are treated as empty strings."""
    binary = pc.fill_null(strings.cast(pa.large_binary()), b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array. Nulls are treated as empty lists."""
    return lists.flatten(), lengths_to_offsets(
        pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    )


def build_list_array(
    values: pa.Array | np.ndarray, offsets: np.ndarray, is_null: pa.Array | None = None
) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=is_null)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened Unicode code points and offsets of a string array."""
    utf32_bytes = flatten_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.fill_null(pc.utf8_length(strings), 0).to_numpy()
    )


def flatten_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and offsets."""
    tokens, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        (tokens, offsets)
        if is_word.all()
        else (tokens.filter(is_word), lengths_to_offsets(is_word)[offsets])
    )


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Dictionary-encode the output of ``flatten_words`` so that each distinct word only needs processing once."""
    words, offsets = flatten_words(texts)
    encoded = words.dictionary_encode()
    return TokenizedBatch(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_terms(texts: pa.Array) -> TokenizedBatch:
    """Tokenize into lowercase runs of letters, marks and digits. Each Chinese or Japanese character or emoji is a term."""
    lowercase_bytes, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(
        bytearray(lowercase_bytes).translate(_ASCII_PUNCTUATION_TO_SPACE), np.uint8
    )
    starts = np.flatnonzero(data >= 0xC2)
    byte_lengths = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    non_ascii = build_string_array(
        data[concat_ranges(starts, byte_lengths)], lengths_to_offsets(byte_lengths)
    ).dictionary_encode()
    is_single_char_term, is_separator = (
        np.asarray(pc.match_substring_regex(non_ascii.dictionary, pattern))[
            non_ascii.indices.to_numpy()
        ]
        for pattern in (_SINGLE_CHAR_TERM_PATTERN, _SEPARATOR_PATTERN)
    )
    is_separator &= ~is_single_char_term
    data[concat_ranges(starts[is_separator], byte_lengths[is_separator])] = _SPACE
    boundaries = np.column_stack(
        [starts[is_single_char_term], (starts + byte_lengths)[is_single_char_term]]
    ).ravel()
    return split_words(
        build_string_array(
            np.insert(data, boundaries, _SPACE),
            offsets + np.searchsorted(boundaries, offsets),
        )
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using ``tanh`` to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5
