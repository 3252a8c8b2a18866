"""Test hierarchical language identification on synthetic languages labelled with real language codes."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerscore.llm.language import (
    fit_language_model,
    fit_svm,
    extract_ngram_features,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_rows,
    collect_sorted_by_id,
    preserves_input_columns,
    generate_text,
    make_documents_with_conflicts,
)

SYLLABLES = {
    "da": "sk ol de ne ri øj æg",
    "nb": "sk ol de ne ri øy kj",
    "sv": "sk ol de ne ri öj äg",
    "es": "ca lo mi ta ción ño",
    "pt": "ca lo mi ta ção nho",
    "el": "κα λο μι",
}


@pytest.fixture(scope="module")
def model(spark):
    languages = [*SYLLABLES] * 25
    rows = [
        (i, generate_text(i, 40, SYLLABLES[language]))
        for i, language in enumerate(languages)
    ]
    edge_cases = {
        (None, "no id"): "xx",
        (500, None): "da",
        (501, "unlabelled"): None,
        (502, "a"): "yy",
        (502, "b"): "zz",
    }
    return fit_language_model(
        make_documents_with_conflicts(
            spark,
            [*rows, rows[0], *edge_cases],
            lang=[*languages, "da", *edge_cases.values()],
        )
    )


def test_each_family_has_one_svm_per_language_pair(model):
    assert [
        (family.name, family.languages, family.duels.shape[1])
        for family in model.families
    ] == [
        ("el", ("el",), 0),
        ("germanic", ("da", "nb", "sv"), 3),
        ("romance", ("es", "pt"), 1),
    ]


def test_distinguishes_related_languages_in_held_out_texts(model):
    labels = np.array([*SYLLABLES] * 50)
    results = model(
        pa.array(
            [
                generate_text(1000 + i, 15, SYLLABLES[language])
                for i, language in enumerate(labels)
            ]
        )
    )
    assert (results["lang_pred"] == labels).mean() >= 0.98 and np.median(
        results["lang_score"]
    ) > 0.9


def test_ambiguous_text_gets_correct_family_and_lower_score(model):
    results = model(
        pa.array(
            [
                generate_text(1, 30, "sk ol de ne ri"),
                generate_text(1, 30, SYLLABLES["sv"]),
            ]
        )
    )
    assert (
        list(results["family_pred"]) == ["germanic"] * 2
        and results["lang_score"][0] < results["lang_score"][1]
    )


def test_svm_converges_to_optimum(monkeypatch):
    monkeypatch.setattr("ledgerscore.llm.language._TOLERANCE", 1e-5)
    monkeypatch.setattr("ledgerscore.llm.language._MAX_EPOCHS", 2000)
    rng = np.random.default_rng(0)
    points = rng.normal(0, 0.4, (60, 4)).astype(np.float32)
    labels = np.sign(points[:, 0] + rng.normal(0, 0.2, 60)).astype(int)
    weights = fit_svm([(np.arange(4), point) for point in points], labels, 4, rng)
    hinge_losses = np.maximum(1 - labels * (points @ weights), 0)
    np.testing.assert_allclose(
        weights, 2 * 10 * (labels * hinge_losses) @ points, atol=0.01
    )


def test_features_are_independent_of_other_rows_in_batch():
    np.testing.assert_array_equal(
        extract_ngram_features(pa.array(["", "x", "some text"]))[1],
        extract_ngram_features(pa.array(["x"]))[0],
    )


def test_handles_edge_case_rows(spark, model):
    mostly_portuguese = f"{generate_text(1, 5000, SYLLABLES['sv'])} {generate_text(2, 250_000, SYLLABLES['pt'])}"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, mostly_portuguese]),
        *[(None, generate_text(3, 9, SYLLABLES["el"]))] * 2,
    ]
    results = collect_sorted_by_id(
        identify_languages(
            make_documents_with_conflicts(spark, rows, "lang_pred"), model
        )
    )
    assert [row["doc_id"] for row in results if row["lang_pred"] == "und"] == [
        0,
        1,
        2,
        9,
    ]
    assert [row["lang_pred"] for row in results[-3:]] == ["pt", "el", "el"]
    assert all(
        0 <= row["lang_score"] <= 1 for row in results
    ) and preserves_input_columns(results)


def test_empty_input_yields_undetermined_predictions_and_no_rows(spark):
    docs = make_documents(spark, [], lang=pa.array([], pa.string()))
    model = fit_language_model(docs)
    assert (
        list(model(pa.array(["text"]))["lang_pred"]) == ["und"]
        and collect_rows(identify_languages(docs, model)) == []
    )
