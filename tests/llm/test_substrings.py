"""Tests for substring deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pytest

from ledgerscore.llm import arrays
from ledgerscore.llm.recompression import iter_new_symbols, find_window_anchors
from ledgerscore.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_rows,
    collect_sorted_by_id,
    preserves_input_columns,
    generate_text,
    make_documents_with_conflicts,
    split_words,
)


def brute_force_deduplicate_substrings(rows, window_size):
    words_by_doc = [split_words(text) for _, text in rows]
    windows_by_doc = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in words_by_doc
    ]
    window_counts = Counter(window for windows in windows_by_doc for window in windows)
    results = Counter()
    for (doc_id, _), words, windows in zip(rows, words_by_doc, windows_by_doc):
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(window_size)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), deduplicated_text] += 1
    return results


def count_outcomes(rows):
    return Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            " ".join(split_words(row["text"])),
        )
        for row in rows
    )


def generate_repetitive_symbols(rng, n_symbols, min_length):
    """Generate a symbol sequence with runs, periodic patterns and copies of earlier spans."""
    symbols = [0]
    while len(symbols) < min_length:
        start = rng.randrange(len(symbols))
        random_symbols = [rng.randrange(n_symbols) for _ in range(rng.randint(1, 50))]
        periodic = random_symbols[: rng.randint(1, 4)] * rng.randint(1, 25)
        symbols += rng.choice(
            [
                random_symbols,
                random_symbols,
                periodic,
                symbols[start : start + rng.randint(20, 70)],
            ]
        )
    return symbols


@pytest.mark.parametrize("n_symbols", [2, 5, 1000])
@pytest.mark.parametrize("window", [1, 4, 12, 35])
def test_duplicate_windows_have_equal_anchors_with_distinct_occurrences(
    n_symbols, window
):
    symbols = generate_repetitive_symbols(random.Random(window), n_symbols, 30_000)
    occurrences, anchors = find_window_anchors(
        arrays.mix64(np.array(symbols, np.uint64) + 1), window
    )
    starts_by_window = {}
    for start in range(len(symbols) - window + 1):
        starts_by_window.setdefault(tuple(symbols[start : start + window]), []).append(
            start
        )
    assert all(
        len(set(anchors[starts])) == 1 and len(set(occurrences[starts])) == len(starts)
        for starts in starts_by_window.values()
    )


def test_symbol_name_always_expands_to_same_words():
    symbols = generate_repetitive_symbols(random.Random(0), 3, 20_000)
    expansions = {}
    for new_symbols in iter_new_symbols(
        arrays.mix64(np.array(symbols, np.uint64) + 1), 6
    ):
        for name, start, end in zip(
            new_symbols.name, new_symbols.start, new_symbols.end
        ):
            assert expansions.setdefault(name, symbols[start:end]) == symbols[start:end]


def test_non_repetitive_text_has_about_one_anchor_per_ten_words():
    occurrences, _ = find_window_anchors(
        arrays.mix64(np.arange(1, 50_001, dtype=np.uint64)), 35
    )
    assert len(set(occurrences)) < 50_000 / 9


def test_removes_all_35_word_duplicates_but_keeps_34_word_duplicates(spark):
    long_passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    texts = [
        f"A\t{long_passage}\nB {short_passage}",
        f"{short_passage} C {long_passage.replace(' ', chr(10))}",
        long_passage.upper(),
    ]
    first, second, third = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, texts))
    )
    assert [row["text"] for row in (first, second, third)] == [
        f"A\t\nB {short_passage}",
        f"{short_passage} C ",
        long_passage.upper(),
    ]
    assert first["removed_spans"] == [{"first_word": 1, "n_words": 35}]
    assert (
        second["removed_spans"] == [{"first_word": 35, "n_words": 35}]
        and third["removed_spans"] == []
    )


@pytest.mark.parametrize(("n_symbols", "window"), [(2, 35), (40, 35), (9, 5)])
def test_deduplication_of_repetitive_texts_matches_brute_force(
    spark, everything_is_hot, n_symbols, window
):
    symbols = generate_repetitive_symbols(random.Random(n_symbols), n_symbols, 20_000)
    rows = [
        (start, " ".join(map(str, symbols[start : start + 190])))
        for start in range(0, 20_000, 200)
    ]
    assert count_outcomes(
        collect_rows(remove_repeated_passages(make_documents(spark, rows), window))
    ) == brute_force_deduplicate_substrings(rows, window)


def test_deduplication_of_edge_case_rows_matches_brute_force(spark, nothing_is_small):
    shared_passage = generate_text(3, 60)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "x " * 35,
                "y " * 36,
                f"{generate_text(4, 250_000)} {shared_passage}",
            ]
        ),
        *[(50, generate_text(5, 40))] * 3,
    ]
    rows += [
        (51, f"a {shared_passage} b"),
        (51, generate_text(6, 50)),
        (None, f"{shared_passage} c"),
        (None, generate_text(7, 50)),
        (None, None),
    ]
    results = collect_rows(
        remove_repeated_passages(make_documents_with_conflicts(spark, rows, "n_words"))
    )
    assert count_outcomes(results) == brute_force_deduplicate_substrings(
        rows, 35
    ) and preserves_input_columns(results)
    assert sum(row["text"] is None for row in results) == 2


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_passages(make_documents(spark, []))) == []
