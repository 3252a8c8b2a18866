"""Hierarchical language identification: predict the language family, then the language within that family.

Families are classified with one-vs-rest linear SVMs. Languages within a family are classified with one-vs-one SVMs,
so each classifier can focus on the few features that distinguish two closely related languages.
All classifiers use the same hashed character n-gram features, computed over the full text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm import arrays
from ledgerscore.llm.corpus import (
    TrainingSample,
    fit_on_sample,
    iter_slices,
    valid_utf8_text,
    with_batch_udf_columns,
)
from ledgerscore.schema import DEFAULT_SEED

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo_aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo_polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

MAX_DOCS = 6_000
MAX_BYTES = 16 * 1024 * 1024

_FEATURE_BITS = 12
_MAX_NGRAM_SIZE = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Each training text is augmented with an excerpt of one of these lengths to improve accuracy on short texts.
_EXCERPT_CHARS = (12, 24, 48, 96)

_SVM_COST = 10.0
_TOLERANCE = 0.05
_MAX_EPOCHS = 20

# Maps a margin of 1, the training target for every example, to a confidence of 98%.
_CONFIDENCE_SCALE = 4.0

SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageFamilyModel:
    """One-vs-one classifiers for a family: one weight column per language pair, positive for the first language."""

    name: str
    languages: tuple[str, ...]
    duels: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most pairwise votes and a confidence based on its minimum margin.

        Ties are broken by the largest minimum margin.
        """
        n_languages = len(self.languages)
        margins = np.full((len(features), n_languages, n_languages), np.inf)
        first, second = np.triu_indices(n_languages, 1)
        margins[:, first, second] = features @ self.duels
        margins[:, second, first] = -margins[:, first, second]
        confidence = arrays.sigmoid(_CONFIDENCE_SCALE * margins.min(axis=2))
        winners = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return (
            np.array(self.languages, object)[winners],
            confidence[np.arange(len(features)), winners],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical classifier with a language-level model and a one-vs-rest weight column for each family."""

    families: tuple[LanguageFamilyModel, ...]
    weights: np.ndarray

    def __call__(self, texts: pa.Array) -> dict:
        languages, families = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
        )
        if self.families and len(valid_rows):
            features = extract_ngram_features(texts.take(valid_rows))
            margins = (features @ self.weights).astype(float)
            predicted_families = margins.argmax(axis=1)
            scores[valid_rows] = 1 / np.exp(
                _CONFIDENCE_SCALE / 2 * (margins - margins.max(axis=1, keepdims=True))
            ).sum(axis=1)
            for family_idx in np.unique(predicted_families):
                mask = predicted_families == family_idx
                family = self.families[family_idx]
                languages[valid_rows[mask]], confidence = family.decide(features[mask])
                families[valid_rows[mask]] = family.name
                scores[valid_rows[mask]] *= confidence
        return {"lang_pred": languages, "family_pred": families, "lang_score": scores}


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_docs: int = MAX_DOCS,
    max_bytes: int = MAX_BYTES,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Train on a sample of at most ``max_docs`` documents and ``max_bytes`` of text, balanced by ``lang``.

    Rows with a null id, text or language are ignored, as are ids with conflicting language labels.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))

    def fit(sample: TrainingSample) -> tuple[tuple, np.ndarray]:
        return astuple(train(sample, families, seed))

    fitted_families, weights = fit_on_sample(
        docs, labels, fit, max_docs, max_bytes, seed
    )
    return LanguageModel(
        tuple(LanguageFamilyModel(*family) for family in fitted_families), weights
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``family_pred`` and ``lang_score`` (a confidence from 0 to 1), using only the text.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the training set was empty.
    Exact ties are broken by name in ascending order.
    """
    return with_batch_udf_columns(
        docs,
        model,
        "lang_pred string, family_pred string, lang_score double",
        valid_utf8_text(),
    )


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative hashed n-gram frequencies (a unit vector), plus a bias term."""
    space = pa.scalar(" ", texts.type)
    characters, offsets = arrays.code_points(
        pc.binary_join_element_wise(space, space, pc.utf8_lower(texts))
    )
    n_features = 2**_FEATURE_BITS + 1
    row_starts = np.repeat(np.arange(len(texts)) * n_features, np.diff(offsets))
    counts = np.zeros(len(texts) * n_features, np.float32)
    ngram_hashes = np.zeros(len(characters), np.uint32)
    for shift in range(_MAX_NGRAM_SIZE):
        ngram_hashes[: len(ngram_hashes) - shift] += characters[shift:]
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> 15
        buckets = ngram_hashes * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS
        # Count n-grams that cross a text boundary in the bias column, which is overwritten below.
        buckets[offsets[1:, None] - 1 - np.arange(shift)] = n_features - 1
        counts += np.bincount(row_starts + buckets, minlength=len(counts))
    counts = counts.reshape(len(texts), n_features)
    features = np.sqrt(counts / counts[:, :-1].sum(axis=1, keepdims=True))
    features[:, -1] = 0.1
    return features


def train(
    sample: TrainingSample, families: Mapping[str, Sequence[str]], seed: int
) -> LanguageModel:
    """Fit the one-vs-rest family classifiers and the one-vs-one language classifiers."""
    rng = np.random.default_rng(seed)
    excerpts = pa.array(
        [_sample_excerpt(text.as_py(), rng) for text in sample.texts], sample.texts.type
    )
    rows = [
        *_extract_sparse_features(sample.texts),
        *_extract_sparse_features(excerpts),
    ]
    family_by_language = {
        language: name for name, languages in families.items() for language in languages
    }
    labels = np.array(2 * sample.labels, object)
    family_labels = np.array(
        [family_by_language.get(label, label) for label in labels], object
    )

    def fit_classifiers(class_masks: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        weights = [
            fit_svm(rows, pos.astype(int) - neg, 2**_FEATURE_BITS + 1, rng)
            for pos, neg in class_masks
        ]
        return (
            np.array(weights, np.float32).reshape(len(weights), 2**_FEATURE_BITS + 1).T
        )

    def fit_family(name: str) -> LanguageFamilyModel:
        languages = tuple(sorted(set(labels[family_labels == name])))
        return LanguageFamilyModel(
            name,
            languages,
            fit_classifiers(
                [(labels == a, labels == b) for a, b in combinations(languages, 2)]
            ),
        )

    names = sorted(set(family_labels))
    return LanguageModel(
        tuple(map(fit_family, names)),
        fit_classifiers(
            [(family_labels == name, family_labels != name) for name in names]
        ),
    )


def fit_svm(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    n_features: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008).

    ``labels`` is 1 for the positive class, -1 for the negative class and 0 for rows excluded from training.
    """
    weights = np.zeros(n_features, np.float32)
    duals = [0.0] * len(rows)
    ridge = 1 / (2 * _SVM_COST)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(np.flatnonzero(labels)).tolist():
            (indices, values), label = rows[row], int(labels[row])
            gradient = (
                label * float(weights.take(indices) @ values) - 1 + ridge * duals[row]
            )
            if gradient < 0 or duals[row] > 0:
                delta = max(-gradient / (float(values @ values) + ridge), -duals[row])
                duals[row] += delta
                weights[indices] += label * delta * values
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights


def _extract_sparse_features(texts: pa.Array) -> list[SparseRow]:
    dense_rows = (
        row
        for batch in iter_slices(texts)
        for row in extract_ngram_features(texts[batch])
    )
    return [(np.flatnonzero(row).astype(np.int16), row[row > 0]) for row in dense_rows]


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    """Return a short random excerpt, aligned to word boundaries where possible."""
    size = _EXCERPT_CHARS[rng.integers(len(_EXCERPT_CHARS))]
    start = text.rfind(" ", 0, rng.integers(max(len(text) - size, 0) + 1)) + 1
    end = text.find(" ", start + size, start + 2 * size)
    return text[start : end if end >= 0 else start + 2 * size]
