"""Recompression of word sequences (Jez, 2016) and anchor symbol selection for sliding windows of words.

Each round replaces every run of identical symbols with a new symbol, then partitions the alphabet into left and right
sets and replaces every left-right pair. A new symbol's id is a hash of its components, and that hash determines its
set. All tasks therefore assign the same ids without sharing a dictionary.

Identical passages are parsed identically except near their boundaries. To bound this effect, each symbol tracks its
*context*: the range of words inspected to create it. A symbol whose context lies inside a window is created in every
occurrence of that window, regardless of position.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ledgerscore.llm import arrays

ROUNDS = 8

_RUN_SALT = np.uint64(0xD6E8FEB86659FD93)
_MAX_ANCHOR_WORDS = 15


class Symbols(NamedTuple):
    """Parallel arrays of symbol ids (``name``), word spans (``start:end``) and context ranges (``low:high``)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column.take(indices) for column in self))

    def merged(self, first_indices: np.ndarray, last_indices: np.ndarray) -> "Symbols":
        """Merge each inclusive index range into one symbol, keeping its first id. The ranges must be adjacent."""
        low = np.minimum.reduceat(self.low, first_indices)
        high = np.maximum.reduceat(self.high, first_indices)
        return Symbols(
            self.name.take(first_indices),
            self.start.take(first_indices),
            self.end.take(last_indices),
            low,
            high,
        )

    def looking(self, left_mask: np.ndarray, right_mask: np.ndarray) -> "Symbols":
        """Extend contexts to include those of the inspected neighbours. Each mask has one entry per boundary."""
        low, high = self.low.copy(), self.high.copy()
        extend_left = np.flatnonzero(left_mask) + 1
        extend_right = np.flatnonzero(right_mask)
        for indices, neighbours in (
            (extend_left, extend_left - 1),
            (extend_right, extend_right + 1),
        ):
            low[indices] = np.minimum(low[indices], self.low[neighbours])
            high[indices] = np.maximum(high[indices], self.high[neighbours])
        return self._replace(low=low, high=high)


def iter_new_symbols(word_hashes: np.ndarray, target_length: int) -> Iterator[Symbols]:
    """Yield the symbols created by each recompression step. Symbols stop pairing at ``target_length`` words or more."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    for round_idx in range(ROUNDS):
        symbols, new_indices = _compress_runs(symbols, word_hashes)
        yield symbols.take(new_indices)
        symbols, new_indices = _compress_pairs(symbols, round_idx, target_length)
        yield symbols.take(new_indices)


def find_window_anchors(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's occurrence id and symbol id for the window starting at each word.

    The anchor is the longest symbol whose context lies in the window. Lengths are capped at about a sixth of the
    window, and ties are broken by symbol id. If no symbol qualifies, the first word is used. Identical windows have
    the same anchor at the same relative offset, and neighbouring windows usually share an anchor.
    """
    target_length = min(max(-(-window_size // 6), 2), _MAX_ANCHOR_WORDS)
    candidates = Symbols(
        *map(np.concatenate, zip(*iter_new_symbols(word_hashes, target_length)))
    )
    candidates = candidates.take(
        np.flatnonzero(
            (candidates.high - candidates.low <= window_size) & (candidates.low >= 0)
        )
    )
    lengths = np.minimum(candidates.end - candidates.start, target_length).astype(
        np.uint64
    )
    occurrence_ids = np.arange(
        len(word_hashes), len(word_hashes) + len(lengths), dtype=np.uint64
    )
    priorities = lengths << 60 | candidates.name >> 36 << 32 | occurrence_ids
    max_priorities = _max_over_covering_ranges(
        priorities,
        np.maximum(candidates.high - window_size, 0),
        candidates.low + 1,
        len(word_hashes),
    )
    anchors = np.where(
        max_priorities > 0,
        max_priorities.astype(np.uint32),
        np.arange(len(word_hashes)),
    )
    return anchors, np.concatenate([word_hashes, candidates.name])[anchors]


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    # One word of context on each side is usually enough to show that a neighbour differs, however it was parsed.
    first_words = word_hashes.take(symbols.start)
    last_words = word_hashes.take(symbols.end - 1)
    extended = symbols.looking(
        last_words[1:] == last_words[:-1], first_words[1:] == first_words[:-1]
    )
    extended = extended._replace(
        low=np.minimum(extended.low, extended.start - 1),
        high=np.maximum(extended.high, extended.end + 1),
    )
    starts = arrays.run_starts(symbols.name)
    sizes = np.diff(starts, append=len(symbols.name))
    merged = extended.merged(starts, starts + sizes - 1)
    runs = np.flatnonzero(sizes > 1)
    merged.name[runs] = arrays.mix64(
        merged.name[runs] + sizes[runs].astype(np.uint64) * _RUN_SALT
    )
    return merged, runs


def _compress_pairs(
    symbols: Symbols, round_idx: int, target_length: int
) -> tuple[Symbols, np.ndarray]:
    is_short = symbols.end - symbols.start < target_length
    has_bit = symbols.name & np.uint64(1 << round_idx) > 0
    is_left = (is_short & has_bit)[:-1]
    is_right = (is_short & ~has_bit)[1:]
    extended = symbols.looking(is_right & ~is_left, is_left & ~is_right)
    is_start = np.ones(len(symbols.name), bool)
    is_start[1:] = ~(is_left & is_right)
    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts, append=len(symbols.name))
    merged = extended.merged(starts, starts + sizes - 1)
    pairs = np.flatnonzero(sizes > 1)
    merged.name[pairs] = arrays.mix64(
        merged.name[pairs] * arrays.GOLDEN_GAMMA + symbols.name[starts[pairs] + 1]
    )
    return merged, pairs


def _max_over_covering_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value whose range covers each of ``size`` positions, or 0 if there is none.

    Uses a reverse sparse table: each range is split into two overlapping power-of-two blocks, and each block's
    value is propagated down to its two halves.
    """
    levels = np.frexp(ends - starts)[1] - 1
    max_values = np.zeros(size, values.dtype)
    for level in range(levels.max(initial=0), -1, -1):
        width = 1 << level
        indices = np.flatnonzero(levels == level)
        max_values[width:] = np.maximum(max_values[width:], max_values[:-width])
        np.maximum.at(max_values, starts[indices], values[indices])
        np.maximum.at(max_values, ends[indices] - width, values[indices])
    return max_values
