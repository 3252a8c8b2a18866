"""An inverted index that uses block-max WAND to find all items whose score for a query reaches a threshold.

A query has one cursor per term, sorted by current item. The *pivot* is the first cursor at which the cumulative term
upper bounds reach the threshold, so no earlier item can qualify. The maximum weights within the pivot's block
then determine whether the rest of that block is pruned or the item is fully scored (Ding and Suel, 2011).
Traversal is vectorised over thousands of queries, with one array row per query.
"""

import numpy as np

from ledgerscore.llm import arrays

BLOCK_ITEMS = 16

_QUERY_BATCH_SIZE = 2048

# Bounds and scores are summed in different orders. This stops rounding error from pruning an item at the threshold.
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Postings sorted by term and item. Each posting list ends with a sentinel whose item id is ``n_items``."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        n_items: int,
    ):
        # An extra term with a sentinel-only posting list is used to pad shorter queries.
        self.n_terms, self.n_items = n_terms, n_items
        terms = np.concatenate([terms, np.arange(n_terms + 1)])
        items = np.concatenate([items, np.full(n_terms + 1, n_items)])
        order = np.lexsort((items, terms))
        self.terms = terms[order]
        self.items = items[order]
        self.weights = np.concatenate([weights, np.zeros(n_terms + 1)])[order]
        self.keys = self.terms * (n_items + 1) + self.items
        self.list_starts = arrays.run_starts(self.terms)
        self.term_max = self._maxima(self.list_starts)
        self.block_max = self._maxima(
            arrays.run_starts(self.terms, self.items // BLOCK_ITEMS)
        )
        # Pack the item id into the high bits so that sorting cursors orders postings by item.
        self.cursors = self.items << 32 | np.arange(len(order))

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return query, item and score arrays for pairs reaching ``threshold``. A query is a list of distinct terms."""
        sizes = np.diff(offsets)
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        by_size = np.argsort(sizes, kind="stable")[np.count_nonzero(sizes == 0) :]
        for start in range(0, len(by_size), _QUERY_BATCH_SIZE):
            queries = by_size[start : start + _QUERY_BATCH_SIZE]
            positions = np.arange(sizes[queries[-1]])
            query_terms = terms.take(offsets[queries, None] + positions, mode="clip")
            padded_terms = np.where(
                positions < sizes[queries, None], query_terms, self.n_terms
            )
            results.extend(
                self._traverse(
                    queries, self.cursors[self.list_starts[padded_terms]], threshold
                )
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _traverse(self, queries: np.ndarray, cursors: np.ndarray, threshold: float):
        while len(queries):
            cursors.sort(axis=1)
            meets_threshold = (
                self.term_max.take(cursors & 0xFFFFFFFF).cumsum(axis=1)
                >= threshold - _ROUNDING_TOLERANCE
            )
            pivots = (
                cursors[np.arange(len(queries)), meets_threshold.argmax(axis=1)] >> 32
            )
            active = np.flatnonzero(meets_threshold[:, -1] & (pivots < self.n_items))
            queries = queries[active]
            cursors = cursors[active]
            pivots = pivots[active]

            in_prefix = cursors < (pivots[:, None] + 1) << 32
            prefix_lengths = np.count_nonzero(in_prefix, axis=1)
            offsets = arrays.lengths_to_offsets(prefix_lengths)
            row_idx = arrays.owners(prefix_lengths)
            postings = self._seek(cursors[in_prefix] & 0xFFFFFFFF, pivots[row_idx])
            block_ends = np.minimum(
                (pivots // BLOCK_ITEMS + 1) * BLOCK_ITEMS, self.n_items
            )
            block_bounds = self.block_max[postings] * (
                self.items[postings] < block_ends[row_idx]
            )
            is_candidate = (
                arrays.list_sums(block_bounds, offsets, float)
                >= threshold - _ROUNDING_TOLERANCE
            )

            to_score = np.flatnonzero(is_candidate[row_idx])
            to_score = to_score[
                self.items[postings[to_score]] == pivots[row_idx[to_score]]
            ]
            scores = np.bincount(
                row_idx[to_score], self.weights[postings[to_score]], len(queries)
            )
            hits = np.flatnonzero(scores >= threshold - _ROUNDING_TOLERANCE)
            yield queries[hits], pivots[hits], scores[hits]

            # Skip to the end of a pruned block, or to the next cursor's item if that comes first.
            next_items = (
                cursors[
                    np.arange(len(queries)),
                    np.minimum(prefix_lengths, cursors.shape[1] - 1),
                ]
                >> 32
            )
            skips = np.where(
                next_items > pivots, np.minimum(next_items, block_ends), block_ends
            )
            cursors[in_prefix] = self.cursors[
                self._seek(postings, np.where(is_candidate, pivots + 1, skips)[row_idx])
            ]

    def _seek(self, postings: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Advance each posting to the first in its list at or after the target item. One step usually suffices."""
        postings = postings + (self.items[postings] < items)
        pending = np.flatnonzero(self.items[postings] < items)
        postings[pending] = np.searchsorted(
            self.keys,
            self.terms[postings[pending]] * (self.n_items + 1) + items[pending],
        )
        return postings

    def _maxima(self, starts: np.ndarray) -> np.ndarray:
        """Return the maximum weight in each posting's run, where runs begin at ``starts``."""
        return np.repeat(
            np.maximum.reduceat(self.weights, starts),
            np.diff(starts, append=len(self.weights)),
        )
