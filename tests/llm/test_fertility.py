"""Test counts and fertility against per-document tokenisation, and quality filtering of synthetic junk text."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece

from ledgerscore.llm import fertility
from ledgerscore.llm.fertility import (
    COUNTS,
    TextMetricsCalculator,
    fit_bands,
    evaluate_quality,
    compute_text_metrics,
    load_public_vocabularies,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_rows,
    collect_sorted_by_id,
    generate_text,
    make_documents_with_conflicts,
    split_words,
)

GEORGIAN = "კა ლო მი ტუ რე სა ბი"


@pytest.fixture(scope="module")
def vocabularies():
    return load_public_vocabularies()


def compute_text_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def generate_symbol_text(seed):
    return generate_text(seed, 120, "# * $ % & | < > ~ ^")


def test_batch_metrics_match_per_document_reference(vocabularies, monkeypatch):
    monkeypatch.setattr(fertility, "_REMEMBERED_WORDS", 50)
    rng = random.Random(0)
    calculator = TextMetricsCalculator(vocabularies)
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=vocabularies[0].contents
    )
    random_texts = [
        "".join(rng.choices(["a ", "b|", " ", "\n", "\r\n", "\U0001f9ea"], k=60))
        for _ in range(40)
    ]
    for texts in (
        EDGE_CASE_TEXTS,
        random_texts,
        [None],
        [generate_text(1, 30_000), *random_texts],
    ):
        results = calculator(pa.array(texts, pa.string()))
        for i, text in enumerate(texts):
            assert [results[name][i] for name in COUNTS] == compute_text_counts(text)
            tokens = Counter(
                token for word in split_words(text) for token in processor.encode(word)
            )
            total, metrics = max(tokens.total(), 1), results["fertility"][i][0].as_py()
            entropy = -sum(
                count / total * math.log2(count / total) for count in tokens.values()
            )
            assert metrics["n_tokens"] == tokens.total()
            assert metrics["chars_per_token"] == pytest.approx(
                compute_text_counts(text)[1] / total
            )
            assert metrics["byte_share"] == pytest.approx(
                sum(map(processor.is_byte, tokens.elements())) / total
            )
            assert metrics["token_entropy"] == pytest.approx(
                entropy / math.log2(min(max(total, 2), 128))
            )


def test_tokenises_very_long_word_without_truncation(vocabularies):
    (metrics,) = TextMetricsCalculator(vocabularies[1:])(pa.array(["ab" * 1_000_000]))[
        "fertility"
    ][0].as_py()
    assert metrics["chars_per_token"] == pytest.approx(2, abs=0.01)


def test_detects_dominant_script_by_word_count(vocabularies):
    texts = ["one two три", "你好 1 2 3", generate_text(1, 5, GEORGIAN), "1 2 !", None]
    assert list(TextMetricsCalculator(vocabularies)(pa.array(texts))["script"]) == [
        "LATIN",
        "CJK",
        "GEORGIAN",
        "NONE",
        "NONE",
    ]


def test_detects_outliers_per_language_or_script(spark, vocabularies):
    rng = random.Random(0)
    baseline = [("aa", generate_text(seed, 120)) for seed in range(40)]
    baseline += [("ka", generate_text(seed, 120, GEORGIAN)) for seed in range(40)]
    garbled = " ".join(
        word + chr(rng.randrange(0x1F900, 0x1F9FF))
        for word in generate_text(50, 120).split()
    )
    cases = [
        ("aa", generate_text(51, 120).replace(" ", " | "), "letters_per_token"),
        (None, garbled, "byte_share"),
        ("rare", garbled, "byte_share"),
        (
            "aa",
            " ".join("x" * rng.randint(1, 200) for _ in range(120)),
            "token_entropy",
        ),
        (None, generate_text(52, 120, GEORGIAN), None),
        ("el", generate_text(53, 120, "κα λο μι τε ρα"), None),
    ]
    rows = [*baseline, *cases]
    docs = make_documents_with_conflicts(
        spark, [row[1] for row in rows], "kept", "bands", lang=[row[0] for row in rows]
    )
    results = collect_sorted_by_id(evaluate_quality(docs, vocabularies))
    assert all(row["kept"] for row in results[: len(baseline)])
    for row, (_, _, outlier) in zip(results[len(baseline) :], cases):
        assert (
            not row["base_failed"]
            and row["kept"] == (outlier is None)
            and outlier in (None, *row["outliers"])
        )

    bands = fit_bands(compute_text_metrics(docs, vocabularies))
    assert (
        not evaluate_quality(
            make_documents(spark, [garbled]), vocabularies, bands=bands
        )
        .first()
        .kept
    )


@pytest.mark.parametrize("n_soups", [3, 30])
def test_texts_without_script_use_language_or_corpus_bands(
    spark, vocabularies, n_soups
):
    baseline = [("aa", generate_text(seed, 120)) for seed in range(25)]
    junk = [("aa", generate_symbol_text(seed)) for seed in range(n_soups)]
    junk += [
        (lang, generate_text(1, 120, "1# 2$ 3% 4& 5| 6< 7> 8~"))
        for lang in ("aa", "rare", None)
    ]
    docs = make_documents(
        spark,
        [text for _, text in baseline + junk],
        lang=[lang for lang, _ in baseline + junk],
    )
    results = collect_sorted_by_id(evaluate_quality(docs, vocabularies))
    assert not any(row["base_failed"] for row in results)
    assert [row["kept"] for row in results] == [True] * len(baseline) + [False] * len(
        junk
    )


def test_rare_scripts_use_wide_bands(spark, vocabularies):
    alphabets = [
        " ".join(chr(ord(first) + offset) for offset in range(20))
        for first in "αаաაकกሀᎠ一\U0001e922"
    ]
    valid = [generate_text(1, 120, alphabet) for alphabet in alphabets]
    junk = [
        generate_symbol_text(1),
        f"ש {generate_symbol_text(2)}",
        " ".join("ж" * length for length in range(20, 140)),
    ]
    results = collect_sorted_by_id(
        evaluate_quality(make_documents(spark, valid + junk), vocabularies)
    )
    assert not any(row["base_failed"] for row in results)
    assert [row["kept"] for row in results] == [True] * len(valid) + [False] * len(junk)
    assert [row["outliers"] for row in results[len(valid) :]] == [
        ["letters_per_token"]
    ] * 2 + [["token_entropy"]]


def test_base_rule_boundaries_and_edge_case_rows(spark, vocabularies):
    def make_text(n_repeated, n_words):
        return " ".join(
            ["again"] * n_repeated + [f"w{i}" for i in range(n_words - n_repeated)]
        )

    rows = [
        *enumerate(
            [
                None,
                "",
                make_text(0, 49),
                make_text(26, 50),
                make_text(0, 50),
                make_text(25, 50),
            ]
        )
    ]
    rows += [(None, make_text(0, 200_000))] * 2
    results = collect_sorted_by_id(
        evaluate_quality(make_documents(spark, rows), vocabularies)
    )
    assert [(row["base_failed"], row["kept"]) for row in results] == [
        (True, False)
    ] * 4 + [(False, True)] * 4


def test_empty_input_returns_no_rows(spark, vocabularies):
    assert collect_rows(evaluate_quality(make_documents(spark, []), vocabularies)) == []
