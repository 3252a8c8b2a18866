"""Toxicity scoring with a bidirectional RNN with attention, over word and character inputs.

Each word is represented by its embedding concatenated with its pooled character n-gram embeddings, which generalise
to misspelt and out-of-vocabulary words. The network scores overlapping windows of a text, and the text's score is the
maximum. Training needs only document-level labels: the loss is backpropagated through the highest-scoring window.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerscore.llm import arrays, recurrent
from ledgerscore.llm.corpus import (
    TrainingSample,
    apply_batch_udf,
    fit_on_sample,
    iter_slices,
    valid_utf8_text,
    with_batch_udf_columns,
)
from ledgerscore.schema import DEFAULT_SEED

THRESHOLD = 0.5

# Windows per forward pass, sized so that their hidden states fit in the CPU cache.
_BLOCK_WINDOWS = 512

# Document frequency at which an embedding trains at half the full learning rate.
_FREQUENT_DOCS = 100


@dataclass(frozen=True)
class ToxicityConfig:
    """Network and training hyperparameters. ``max_docs`` and ``max_bytes`` limit the training sample."""

    window: int = 48
    stride: int = 36
    n_hidden: int = 12
    embedding_size: int = 8
    n_buckets: int = 2**19
    gram_chars: int = 5
    max_docs: int = 8_000
    max_bytes: int = 24 * 1024 * 1024
    batch_docs: int = 32
    epochs: int = 1
    min_steps: int = 160
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    word_dropout: float = 0.3
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "stride must be from 1 to the window's length, or words would go unread"
            )


class EncodedBatch(NamedTuple):
    """Network inputs for a batch of texts: embedding indices for each distinct word, and window boundaries."""

    codes: np.ndarray
    n_words: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_counts: np.ndarray
    owner: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights and a fixed-size, hashed embedding table for words and n-grams."""

    settings: ToxicityConfig
    weights: recurrent.Weights
    embeddings: np.ndarray

    def __call__(self, texts: pa.Array) -> dict:
        encoded = self.encode(texts)
        logits = self.window_logits(encoded, self.embed(encoded))
        top_idx = _max_logit_windows(encoded.owner, logits)
        scores = np.zeros(len(texts))
        top_starts = np.full(len(texts), -1)
        scores[encoded.owner[top_idx]] = arrays.sigmoid(logits[top_idx].astype(float))
        top_starts[encoded.owner[top_idx]] = (
            encoded.starts[top_idx] - encoded.starts[arrays.run_starts(encoded.owner)]
        )
        return {
            "toxicity": scores,
            "n_windows": np.bincount(encoded.owner, minlength=len(texts)),
            "worst_window_start": pa.array(top_starts, mask=top_starts < 0),
        }

    def encode(self, texts: pa.Array) -> EncodedBatch:
        settings = self.settings
        terms = arrays.split_terms(texts)
        markers = [pa.scalar(marker, terms.vocabulary.type) for marker in "<>"]
        padded_words = pc.utf8_rpad(
            pc.binary_join_element_wise(*markers, terms.vocabulary), settings.gram_chars
        )
        characters, offsets = arrays.code_points(padded_words)
        gram_counts = np.diff(offsets) - settings.gram_chars + 1
        gram_starts = arrays.concat_ranges(offsets[:-1], gram_counts)
        gram_hashes = np.uint64(0)
        for shift in range(settings.gram_chars):
            gram_hashes = (
                gram_hashes + characters[shift:].take(gram_starts)
            ) * arrays.GOLDEN_GAMMA
        return EncodedBatch(
            terms.codes,
            terms.counts,
            (arrays.hash_strings(terms.vocabulary) % settings.n_buckets).astype(
                np.int32
            ),
            ((gram_hashes >> 32) * settings.n_buckets >> 32).astype(np.int32),
            gram_counts,
            *arrays.overlapping_windows(
                terms.offsets, settings.window, settings.stride
            ),
        )

    def embed(self, encoded: EncodedBatch) -> np.ndarray:
        """Return the input vector of each distinct word, followed by a zero vector for padding."""
        offsets = arrays.lengths_to_offsets(encoded.gram_counts)
        pooled_grams = arrays.list_sums(
            self.embeddings.take(encoded.gram_rows, axis=0), offsets, np.float32
        )
        pooled_grams /= np.sqrt(encoded.gram_counts, dtype=np.float32)[:, None]
        return np.pad(
            np.hstack([self.embeddings.take(encoded.word_rows, axis=0), pooled_grams]),
            ((0, 1), (0, 0)),
        )

    def window_codes(
        self, encoded: EncodedBatch, window_idx: np.ndarray | slice
    ) -> np.ndarray:
        """Return the word code at each time step of the selected windows, padded with -1."""
        steps = np.arange(self.settings.window)[:, None]
        codes = encoded.codes.take(encoded.starts[window_idx] + steps, mode="clip")
        return np.where(steps < encoded.lengths[window_idx], codes, -1)

    def window_logits(self, encoded: EncodedBatch, vectors: np.ndarray) -> np.ndarray:
        logits = np.empty(len(encoded.starts), np.float32)
        for start in range(0, len(logits), _BLOCK_WINDOWS):
            block = slice(start, start + _BLOCK_WINDOWS)
            inputs = vectors.take(self.window_codes(encoded, block), axis=0).mT
            logits[block] = recurrent.forward(
                self.weights, inputs, encoded.lengths[block]
            )
        return logits


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the documents labelled 0 or 1 in ``labels`` (columns ``doc_id`` and ``toxic``).

    Other label values and ids with conflicting labels are ignored. If either class has no examples, the model
    predicts a constant score, which is below 0.5 unless all examples are toxic.
    """
    valid_labels = labels.selectExpr(
        "doc_id", "try_cast(toxic AS int) AS label"
    ).filter("label IN (0, 1)")

    def fit(sample: TrainingSample) -> tuple[recurrent.Weights, np.ndarray]:
        model = train(sample, settings)
        return model.weights, model.embeddings

    sample_limits = settings.max_docs, settings.max_bytes
    return ToxicityModel(
        settings, *fit_on_sample(docs, valid_labels, fit, *sample_limits, settings.seed)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1), ``n_windows`` and ``worst_window_start``, the highest-scoring window's word offset.

    Each row is scored from its text alone. A text that is null or has no words has no windows and scores 0.
    """
    return with_batch_udf_columns(
        docs,
        model,
        "toxicity double, n_windows bigint, worst_window_start bigint",
        valid_utf8_text(),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows that ``score_toxicity`` would score below ``threshold``, without adding columns."""
    return docs.filter(
        apply_batch_udf(model, "toxicity double", valid_utf8_text())["toxicity"]
        < threshold
    )


def train(sample: TrainingSample, settings: ToxicityConfig) -> ToxicityModel:
    """Train the network on class-balanced batches, then correct the output bias for the true class prior."""
    rng = np.random.default_rng(settings.seed)
    labels = np.array(sample.labels, int)
    weights = recurrent.init_weights(
        2 * settings.embedding_size, settings.n_hidden, rng
    )
    model = ToxicityModel(
        settings,
        weights,
        np.zeros((settings.n_buckets, settings.embedding_size), np.float32),
    )
    class_rows = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_rows)):
        weights["heads"][:] = 0
        weights["offset"][:] = math.log(
            (len(class_rows[1]) + 0.5) / (len(class_rows[0]) + 1)
        )
        return model

    n_steps = max(
        settings.min_steps,
        math.ceil(settings.epochs * len(labels) / settings.batch_docs),
    )
    class_batches = [
        np.resize(rng.permutation(rows), (n_steps, settings.batch_docs // 2))
        for rows in class_rows
    ]
    trainer = _Trainer(model, sample.texts, labels, rng)
    for step, rows in enumerate(np.hstack(class_batches)):
        trainer.learn(
            sample.texts.take(rows), labels[rows], pace=min(1, 2 - 2 * step / n_steps)
        )
    weights["offset"] += math.log(sample.class_sizes[1] / sample.class_sizes[0])
    return model


class _Trainer:
    """Updates a model's weights in place.

    A network with per-word embeddings can overfit a few thousand texts. To limit this, a word or n-gram that is
    significantly associated with the label is initialised with its log-odds ratio in one dimension, and embeddings
    that are neither significant nor frequent get a near-zero learning rate.
    """

    def __init__(
        self,
        model: ToxicityModel,
        texts: pa.Array,
        labels: np.ndarray,
        rng: np.random.Generator,
    ):
        self.model = model
        self.random = rng
        self.optimiser = recurrent.Adam(model.weights)
        counts = np.zeros((2, len(model.embeddings)))
        for batch in iter_slices(texts):
            text_idx, rows = _used_embedding_rows(model.encode(texts[batch]))
            np.add.at(counts, (labels[batch][text_idx], rows), 1)
        doc_freq = counts.sum(axis=0)
        priors = np.bincount(labels)[:, None] / len(labels)
        log_lik_ratio = (
            counts
            * np.log(np.maximum(counts, 1e-9) / np.maximum(doc_freq * priors, 1e-9))
        ).sum(axis=0)
        significance = arrays.sigmoid(
            log_lik_ratio - math.log1p(np.count_nonzero(doc_freq > 1))
        )
        log_clean, log_toxic = np.log(counts / priors + 1)
        model.embeddings[:, 0] = significance * (log_toxic - log_clean)
        self.mobility = np.maximum(
            significance, doc_freq / (doc_freq + _FREQUENT_DOCS)
        ).astype(np.float32)

    def learn(self, texts: pa.Array, labels: np.ndarray, pace: float) -> None:
        """Take one gradient step, scaled by ``pace``, on the cross-entropy of each text's highest-scoring window.

        Without word dropout, the network would never learn words that co-occur with a known toxic term.
        """
        model = self.model
        settings = self.model.settings
        encoded = self.model.encode(texts)
        cache = recurrent.ForwardCache()
        if not len(encoded.owner):
            return
        vectors = model.embed(encoded)
        keep_mask = self.random.random(len(vectors)) >= settings.word_dropout
        vectors *= keep_mask[:, None]
        top_idx = _max_logit_windows(
            encoded.owner, model.window_logits(encoded, vectors)
        )
        codes = model.window_codes(encoded, top_idx)
        logits = recurrent.forward(
            model.weights, vectors[codes].mT, encoded.lengths[top_idx], cache
        )
        d_logits = (arrays.sigmoid(logits) - labels[encoded.owner[top_idx]]).astype(
            np.float32
        )
        gradients, d_inputs = recurrent.backward(model.weights, cache, d_logits)
        self.optimiser.step(gradients, pace * settings.learning_rate)

        d_vectors = np.zeros_like(vectors)
        np.add.at(d_vectors, codes, d_inputs.mT)
        used = np.unique(codes[(codes >= 0) & keep_mask[codes]])
        d_words, d_pooled_grams = np.hsplit(np.clip(d_vectors[used], -1, 1), 2)
        counts = encoded.gram_counts[used]
        starts = arrays.lengths_to_offsets(encoded.gram_counts)[used]
        d_grams = np.repeat(
            d_pooled_grams / np.sqrt(counts, dtype=np.float32)[:, None], counts, axis=0
        )
        rows = np.concatenate(
            [
                encoded.word_rows[used],
                encoded.gram_rows[arrays.concat_ranges(starts, counts)],
            ]
        )
        learning_rates = pace * settings.embedding_rate * self.mobility[rows, None]
        np.subtract.at(
            model.embeddings, rows, learning_rates * np.vstack([d_words, d_grams])
        )


def _used_embedding_rows(encoded: EncodedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, embedding row) pairs in a batch."""
    text_word_pairs = arrays.distinct(
        arrays.owners(encoded.n_words) << 32 | encoded.codes
    )
    text_idx = text_word_pairs >> 32
    codes = text_word_pairs & 0xFFFFFFFF
    counts = encoded.gram_counts[codes]
    starts = arrays.lengths_to_offsets(encoded.gram_counts)[codes]
    rows = np.concatenate(
        [
            encoded.word_rows[codes],
            encoded.gram_rows[arrays.concat_ranges(starts, counts)],
        ]
    )
    text_row_pairs = arrays.distinct(
        np.concatenate([text_idx, np.repeat(text_idx, counts)]) << 32 | rows
    )
    return text_row_pairs >> 32, text_row_pairs & 0xFFFFFFFF


def _max_logit_windows(text_idx: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Return the index of the highest-logit window of each text that has windows. Ties go to the first."""
    return np.lexsort((-logits, text_idx))[arrays.run_starts(text_idx)]
