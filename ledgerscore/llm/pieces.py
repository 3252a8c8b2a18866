"""SentencePiece encoding with sampled segmentations, and lossless decoding.

The possible segmentations of a text form a lattice. Forward filtering sums the weights of the paths into each
position, and backward sampling then draws a path with probability proportional to its weight (Kudo, 2018). Most word
boundaries are not spanned by any piece, so a text splits into short independent chunks. Forward filtering runs once
per distinct chunk in a batch, and each occurrence is sampled independently.
"""

import math
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.errors import InvalidModelError
from ledgerscore.llm import arrays
from ledgerscore.llm.corpus import valid_utf8_text, with_batch_udf_columns
from ledgerscore.schema import DEFAULT_SEED

SMOOTHING = 0.5

_SPACE_MARK = "▁"

# Longer chunks are too rare to benefit from vectorising across chunks, so a plain loop is much faster for them.
_LONG_CHUNK = 512


@dataclass(frozen=True)
class PieceVocabulary:
    """The surface bytes (empty for control tokens) and log-probability of each piece id."""

    surfaces: pa.Array
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    adds_space: bool

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, skipping null and out-of-vocabulary ids."""
        ids, offsets = arrays.flatten_lists(piece_ids)
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.surfaces)))
        data, byte_offsets = arrays.flatten_bytes(
            self.surfaces.take(pc.if_else(is_known, ids, None))
        )
        decoded = arrays.build_string_array(data, byte_offsets[offsets]).view(
            pa.large_binary()
        )
        if self.adds_space:
            decoded = pc.if_else(
                pc.starts_with(decoded, " "),
                pc.binary_replace_slice(decoded, 0, 1, ""),
                decoded,
            )
        return pc.if_else(piece_ids.is_valid(), decoded, None)


class PieceMatcher:
    """A byte-level Aho-Corasick automaton whose state identifies the pieces ending at the current byte."""

    def __init__(self, vocabulary: PieceVocabulary):
        byte_ids = set(vocabulary.byte_ids.tolist())
        surfaces = vocabulary.surfaces.to_pylist()
        piece_ids = {
            text: piece_id
            for piece_id, text in enumerate(surfaces)
            if text and piece_id not in byte_ids
        }
        piece_prefixes = {
            text[:size] for text in piece_ids for size in range(len(text) + 1)
        }
        prefixes = sorted(
            piece_prefixes | {bytes([byte]) for byte in range(256)},
            key=lambda text: (len(text), text),
        )
        state_by_prefix = {text: state for state, text in enumerate(prefixes)}

        self.moves = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
        depths = np.array([len(text) for text in prefixes])
        parents = np.array([state_by_prefix[text[:-1]] for text in prefixes])
        last_bytes = np.array([text[-1] if text else 0 for text in prefixes])
        suffix_links = np.zeros(len(prefixes), np.int64)
        for depth in range(1, depths.max() + 1):
            level = np.flatnonzero(depths == depth)
            suffix_links[level] = self.moves[parents[level], last_bytes[level]]
            self.moves[parents[level], last_bytes[level]] = level
            self.moves[level] = self.moves[suffix_links[level]]

        # Byte fallback applies only to out-of-vocabulary characters. Inside other characters, byte edges are dead ends.
        char_ids = {
            piece_id for text, piece_id in piece_ids.items() if len(text.decode()) == 1
        }
        matches = [[]]
        for text, link in zip(prefixes[1:], suffix_links[1:].tolist()):
            matches.append(
                [piece_ids[text], *matches[link]]
                if text in piece_ids
                else matches[link]
            )
        fallbacks = vocabulary.byte_ids[last_bytes].tolist()
        outputs = [
            ids if ids and ids[-1] in char_ids else [*ids, byte_id]
            for ids, byte_id in zip(matches, fallbacks)
        ]
        self.n_endings = np.array([len(ids) for ids in outputs])
        self.endings = np.full(
            (self.n_endings.max(), len(prefixes)), len(surfaces), np.int32
        )
        flat_outputs = [piece_id for ids in outputs for piece_id in ids]
        self.endings[
            arrays.concat_ranges(0, self.n_endings), arrays.owners(self.n_endings)
        ] = flat_outputs

        self.inseparable = np.zeros((256, 256), bool)
        self.inseparable[:, 0x80:0xC0] = True
        self.inseparable[last_bytes[parents[depths > 1]], last_bytes[depths > 1]] = True

    def chunk_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return chunk boundaries, splitting between bytes that are never adjacent within a piece or character.

        Every lattice path passes through these offsets.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.inseparable.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


class Lattice(NamedTuple):
    """Segmentation lattice for a batch of chunks, with a node before each byte and at the end of each chunk.

    Each node stores the automaton state and the cumulative probabilities of its incoming pieces.
    """

    states: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray


class PieceSampler:
    """Samples segmentations for batches of texts. The large automaton is built in the task to avoid serialising it."""

    def __init__(self, vocabulary: PieceVocabulary, smoothing: float):
        self.vocabulary = vocabulary
        # The last entry corresponds to the padding id in ``PieceMatcher.endings``.
        self.log_weights = np.append(smoothing * vocabulary.log_probabilities, -np.inf)
        self.sizes = np.append(pc.binary_length(vocabulary.surfaces).to_numpy(), 1)
        self.matcher = None

    def __call__(self, texts: pa.Array, seeds: pa.Array) -> dict:
        self.matcher = self.matcher or PieceMatcher(self.vocabulary)
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = arrays.flatten_bytes(
            prefixed_texts if self.vocabulary.adds_space else texts
        )
        chunk_offsets = self.matcher.chunk_offsets(data, offsets)
        chunks = arrays.build_string_array(data, chunk_offsets).dictionary_encode()
        first_chunks = np.searchsorted(chunk_offsets, offsets)

        # Random draws depend only on the row's seed and the offset within its text, not on the rest of the batch.
        counter_bases = seeds.to_numpy() - offsets[:-1]
        counters = np.repeat(counter_bases, np.diff(first_chunks)) + chunk_offsets[1:]
        lattice = self._filter_forward(chunks.dictionary)
        ids, id_offsets = self._sample_backward(
            lattice, chunks.indices.to_numpy(), counters
        )
        piece_ids = arrays.build_list_array(
            ids, id_offsets[first_chunks], texts.is_null()
        )
        is_lossless = pc.equal(
            self.vocabulary.decode(piece_ids), texts.cast(pa.large_binary())
        )
        n_pieces = np.diff(id_offsets[first_chunks])
        return {
            "piece_ids": piece_ids,
            "n_pieces": n_pieces,
            "lossless": pc.fill_null(is_lossless, True),
        }

    def _filter_forward(self, chunks: pa.Array) -> Lattice:
        """Sum the weights of the paths into each node, vectorised across chunks at one byte per step."""
        data, offsets = arrays.flatten_bytes(chunks)
        lengths = np.diff(offsets)
        node_offsets = offsets + np.arange(len(offsets))
        states = np.zeros(node_offsets[-1], self.matcher.moves.dtype)
        log_totals = np.zeros(len(states))
        cum_probs = np.ones((len(self.matcher.endings), len(states)), np.float32)
        for chunk_idx in np.flatnonzero(lengths > _LONG_CHUNK):
            span = slice(node_offsets[chunk_idx] + 1, node_offsets[chunk_idx + 1])
            self._filter_long_chunk(
                chunks[chunk_idx].as_buffer().to_pybytes(),
                states[span],
                cum_probs[:, span],
            )
        active = np.flatnonzero(lengths <= _LONG_CHUNK)
        for step in range(lengths[active].max(initial=0)):
            active = active[lengths[active] > step]
            nodes = node_offsets[active] + (step + 1)
            states[nodes] = state = self.matcher.moves[
                states[nodes - 1], data[nodes - active - 1]
            ]
            pieces = self.matcher.endings[: self.matcher.n_endings[state].max()].take(
                state, axis=1
            )
            path_scores = log_totals.take(
                nodes - self.sizes.take(pieces)
            ) + self.log_weights.take(pieces)
            max_scores = path_scores.max(axis=0)
            cum_weights = np.exp((path_scores - max_scores).astype(np.float32)).cumsum(
                axis=0
            )
            log_totals[nodes] = max_scores + np.log(cum_weights[-1])
            cum_probs[: len(pieces), nodes] = cum_weights / cum_weights[-1]
        return Lattice(states, cum_probs, node_offsets)

    def _filter_long_chunk(
        self, chunk: bytes, states: np.ndarray, cum_probs: np.ndarray
    ) -> None:
        """Run forward filtering on a single chunk, updating the node after each byte in place."""

        @cache
        def transition(state: int, byte: int) -> tuple[int, list[tuple[int, float]]]:
            next_state = int(self.matcher.moves[state, byte])
            pieces = self.matcher.endings[
                : self.matcher.n_endings[next_state], next_state
            ]
            return next_state, list(
                zip(self.sizes[pieces].tolist(), self.log_weights[pieces].tolist())
            )

        state, log_totals = 0, [0.0]
        for node, byte in enumerate(chunk):
            state, edges = transition(state, byte)
            path_scores = [log_totals[-size] + log_weight for size, log_weight in edges]
            max_score = max(path_scores)
            *cum_weights, total = accumulate(
                [math.exp(score - max_score) for score in path_scores]
            )
            log_totals.append(max_score + math.log(total))
            states[node], cum_probs[: len(cum_weights), node] = state, [
                weight / total for weight in cum_weights
            ]

    def _sample_backward(
        self, lattice: Lattice, chunk_ids: np.ndarray, counters: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return sampled piece ids and their offsets per chunk occurrence, vectorised at one piece per step."""
        nodes, lengths = (
            lattice.offsets[chunk_ids + 1] - 1,
            np.diff(lattice.offsets)[chunk_ids] - 1,
        )
        long_paths = {
            occurrence: self._sample_long_chunk(
                lattice, nodes[occurrence], counters[occurrence], lengths[occurrence]
            )
            for occurrence in np.flatnonzero(lengths > _LONG_CHUNK)
        }
        counts = np.zeros(len(chunk_ids), np.int64)
        steps = []
        counts[list(long_paths)] = [len(path) for path in long_paths.values()]
        active = np.arange(len(chunk_ids))
        remaining = np.flatnonzero(lengths <= _LONG_CHUNK)
        while len(remaining):
            active, nodes, counters = (
                active[remaining],
                nodes[remaining],
                counters[remaining],
            )
            pieces = self._draw_pieces(lattice, nodes, counters)
            steps.append((active, pieces))
            counts[active] = len(steps)
            sizes = self.sizes[pieces]
            nodes, counters = nodes - sizes, counters - sizes
            remaining = np.flatnonzero(lattice.states[nodes])
        offsets = arrays.lengths_to_offsets(counts)
        ids = np.empty(offsets[-1], np.int32)
        for offset_from_end, (occurrences, pieces) in enumerate(steps, 1):
            ids[offsets[occurrences + 1] - offset_from_end] = pieces
        for occurrence, path in long_paths.items():
            ids[offsets[occurrence] : offsets[occurrence + 1]] = path
        return ids, offsets

    def _sample_long_chunk(
        self, lattice: Lattice, last_node: int, last_counter: int, length: int
    ) -> np.ndarray:
        """Sample an incoming piece for every node at once, then backtrack from the last node."""
        relative_offsets = np.arange(1 - length, 1)
        pieces = self._draw_pieces(
            lattice, last_node + relative_offsets, last_counter + relative_offsets
        )
        sizes = self.sizes[pieces].tolist()
        position = int(length) - 1
        path = []
        while position >= 0:
            path.append(position)
            position -= sizes[position]
        return pieces[path[::-1]]

    def _draw_pieces(
        self, lattice: Lattice, nodes: np.ndarray, counters: np.ndarray
    ) -> np.ndarray:
        """Select one incoming piece per node by inverse CDF sampling, using hashed counters as the random source."""
        draws = (
            arrays.mix64(counters.view(np.uint64) * arrays.GOLDEN_GAMMA) >> 40
        ).astype(np.float32) / 2**24
        choices = np.zeros(len(nodes), np.int64)
        pending = np.arange(len(nodes))
        for cum_probs in lattice.shares:
            pending = pending[cum_probs[nodes[pending]] <= draws[pending]]
            if not len(pending):
                break
            choices[pending] += 1
        return self.matcher.endings[choices, lattice.states[nodes]]


def load_pieces(path: str) -> PieceVocabulary:
    """Load a SentencePiece model with byte fallback. Its normaliser is skipped because normalisation is lossy.

    A unigram model's scores are log-probabilities. A BPE model only ranks its pieces in the order they were
    learned, so their probabilities are estimated from rank using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_values = {
        piece_id: int(model.id_to_piece(piece_id)[1:-1], 16)
        for piece_id in ids
        if model.is_byte(piece_id)
    }
    if len(byte_values) != 256:
        raise InvalidModelError(
            f"{path} has no byte fallback, so it cannot encode every text without loss"
        )

    def get_surface_bytes(piece_id: int) -> bytes:
        if piece_id in byte_values:
            return bytes([byte_values[piece_id]])
        is_special = (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        )
        return (
            b""
            if is_special
            else model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
        )

    surfaces = [get_surface_bytes(piece_id) for piece_id in ids]
    is_learned = np.array(
        [bool(surfaces[piece_id]) and piece_id not in byte_values for piece_id in ids]
    )
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, np.round(scores)):
        zipf = 1 / np.arange(1, is_learned.sum() + 1)
        scores[is_learned] = np.log(zipf / zipf.sum())
    scores[~is_learned] = scores[is_learned].min()
    adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
    byte_ids = np.array(sorted(byte_values, key=byte_values.get))
    return PieceVocabulary(
        pa.array(surfaces, pa.large_binary()), scores, byte_ids, adds_space
    )


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    smoothing: float = SMOOTHING,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a sampled segmentation as ``piece_ids`` and ``n_pieces``, plus ``lossless``, a round-trip check.

    Segmentations are sampled in proportion to their probability raised to the power ``smoothing``: 0 samples uniformly,
    and large values select the most probable one. Sampling depends only on ``seed``, ``doc_id`` and the text, so
    retries and duplicate rows give the same result. Use a new seed for each epoch. A null id is a valid key.
    Empty text produces no pieces, and null text produces null ``piece_ids``.
    """
    if not 0 <= smoothing < float("inf"):
        raise ValueError("smoothing must be finite and not negative")
    schema = "piece_ids array<int>, n_pieces bigint, lossless boolean"
    row_seed = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    return with_batch_udf_columns(
        docs, PieceSampler(vocabulary, smoothing), schema, valid_utf8_text(), row_seed
    )


def decode_pieces(df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column. A null array decodes to null.

    Control tokens and null or unknown ids are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoded_df = with_batch_udf_columns(
        df,
        lambda ids: {"text": vocabulary.decode(ids)},
        "text binary",
        F.col("piece_ids"),
    )
    return decoded_df.withColumn("text", valid_utf8_text())
