"""Tests for the recurrent toxicity model's gradients and held-out accuracy. The insults are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerscore.llm import recurrent
from ledgerscore.llm.toxicity import (
    ToxicityConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from ledgerscore.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_rows,
    collect_sorted_by_id,
    preserves_input_columns,
    generate_text,
    make_documents_with_conflicts,
)

INSULTS = ["grumblewart", "snorkelbrain", "fizzwit"]
SETTINGS = ToxicityConfig(n_buckets=2**14, min_steps=80)


def make_text(seed, is_toxic):
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 100).split()
    for _ in range(2 * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def score_texts(model, *texts):
    return model(pa.array(texts, pa.string()))["toxicity"]


@pytest.fixture(scope="module")
def training(spark):
    rows = [(doc_id, make_text(doc_id, doc_id % 4 == 0)) for doc_id in range(300)]
    edge_case_labels = [
        (None, 1),
        (5, None),
        (6, 7),
        (1, 0),
        (2, 1),
        (900, 0),
        (901, 0),
        (999, 1),
    ]
    labels = make_labels(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)] + edge_case_labels,
    )
    return (
        make_documents_with_conflicts(
            spark, [*rows, *rows[:5], (None, "no id"), (900, None), (901, "")], "toxic"
        ),
        labels,
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training, SETTINGS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in recurrent.init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    lengths = np.array([5, 3])
    d_logits = np.array([0.7, -1.3])
    recurrent.forward(weights, inputs, lengths, cache := recurrent.ForwardCache())
    gradients, d_inputs = recurrent.backward(weights, cache, d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(recurrent.forward(weights, inputs, lengths) @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_accuracy_on_held_out_texts(model):
    expected = np.arange(1000, 1200) % 2 == 0
    predicted = (
        score_texts(
            model,
            *(
                make_text(1000 + i, int(is_toxic))
                for i, is_toxic in enumerate(expected)
            ),
        )
        >= 0.5
    )
    assert (predicted == expected).mean() >= 0.98


def test_detects_uppercase_and_misspelt_insults(model):
    assert (
        score_texts(
            model, "ba GRUMBLEWART!!! di “Fizzwit”", "ba grumblewarts ke snorkelbrainy"
        )
        > 0.5
    ).all()


def test_detects_toxicity_at_end_of_long_text(model):
    clean_text = generate_text(7, 200_000)
    results = model(pa.array([clean_text, clean_text + " fizzwit grumblewart"]))
    assert results["toxicity"][0] < 0.5 < results["toxicity"][1]
    assert results["worst_window_start"][1].as_py() == 200_002 - SETTINGS.window
    assert results["n_windows"][1] > 200_000 / SETTINGS.window


def test_training_does_not_depend_on_partitioning(training, model):
    docs, labels = training
    retrained_model = fit_toxicity(docs.coalesce(1), labels.repartition(4), SETTINGS)
    np.testing.assert_array_equal(retrained_model.embeddings, model.embeddings)


def test_scores_edge_case_rows_and_preserves_input_columns(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, make_text(2000, True))] * 2]
    docs = make_documents_with_conflicts(spark, rows, "toxicity")
    scored = collect_sorted_by_id(score_toxicity(docs, model))
    non_toxic = collect_sorted_by_id(drop_toxic(docs, model))
    assert [row["toxicity"] for row in scored[:3]] == [
        0,
        0,
        0,
    ] and preserves_input_columns(scored)
    assert [row["toxicity"] >= 0.5 for row in scored] == [False] * len(
        EDGE_CASE_TEXTS
    ) + [True, True]
    assert [
        row["text"] for row in non_toxic
    ] == EDGE_CASE_TEXTS and preserves_input_columns(non_toxic, "toxicity")


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(0, 0), (1, 0)], False), ([(0, 1)], True)]
)
def test_scores_are_constant_when_a_training_class_is_missing(spark, labels, is_toxic):
    clean_score, insult_score = score_texts(
        fit_toxicity(
            make_documents(spark, ["a", "b"]), make_labels(spark, labels), SETTINGS
        ),
        "a",
        "fizzwit",
    )
    assert clean_score == insult_score and (clean_score >= 0.5) == is_toxic


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert (
        collect_rows(
            score_toxicity(
                docs, fit_toxicity(docs, make_labels(spark, [(1, 1)]), SETTINGS)
            )
        )
        == []
    )
