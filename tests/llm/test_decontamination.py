"""Test block-max WAND against exhaustive scoring, and detection of items injected from a synthetic benchmark."""

import random

import numpy as np
import pytest

from ledgerscore.llm import arrays, decontamination
from ledgerscore.llm.decontamination import (
    MatchConfig,
    to_completion_items,
    drop_contaminated,
    find_contamination,
)
from ledgerscore.llm.wand import BlockMaxIndex
from ledgerscore.runtime import create_small_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_rows,
    collect_sorted_by_id,
    preserves_input_columns,
    generate_text,
    make_documents_with_conflicts,
)

ITEM_SCHEMA = "item_id bigint, question string, answer string"
ITEMS = [
    (i, generate_text(i, 10 + 3 * i), generate_text(100 + i, 5 + i)) for i in range(30)
]


def get_item_text(item_id):
    return " ".join(ITEMS[item_id][1:])


def get_matched_item_ids(rows):
    return [[match["item_id"] for match in row["matches"]] for row in rows]


def brute_force_best_match(text, item, config):
    words = text.split()
    question = item[1].split()
    answer = item[2].split()
    terms = question + answer
    passage_size = config.passage_terms
    ngram_size = config.gram_terms
    matches = []
    last_start = max(len(words) - passage_size, 0)
    for start in [*range(0, last_start, passage_size // 2), last_start]:
        context = words[max(start - len(terms), 0) : start + passage_size + len(terms)]
        ngrams = set(zip(*(context[shift:] for shift in range(ngram_size))))
        match_starts = [
            pos
            for pos in range(len(terms))
            if tuple(terms[pos : pos + ngram_size]) in ngrams
        ]
        covered = {pos + offset for pos in match_starts for offset in range(ngram_size)}
        n_question = sum(pos < len(question) for pos in covered)
        overlaps = n_question / len(question), (len(covered) - n_question) / len(answer)
        if min(overlaps) >= 0.5 or (
            config.excerpt_terms and len(covered) >= config.excerpt_terms
        ):
            matches.append((item[0], *overlaps))
    return max(matches, default=None)


@pytest.mark.parametrize("threshold", [0.05, 1.0, 2.5, 4.0])
def test_wand_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    has_posting = rng.random((60, 150)) < 0.9 / np.arange(1, 61)[:, None] ** 0.7
    weights = has_posting * rng.integers(1, 9, has_posting.shape) ** 2 / 64
    queries = rng.random((3000, 60)) < rng.random((3000, 1)) * 0.6
    index = BlockMaxIndex(*np.nonzero(weights), weights[has_posting], 60, 150)
    hits = index.search(
        np.nonzero(queries)[1],
        arrays.lengths_to_offsets(queries.sum(axis=1)),
        threshold,
    )
    scores = queries @ weights
    assert (scores == threshold).any() or threshold < 1
    assert sorted(zip(*hits)) == list(
        zip(*np.nonzero(scores >= threshold), scores[scores >= threshold])
    )


@pytest.mark.parametrize("index_terms", [1_000_000, 800])
def test_finds_items_of_any_length_at_any_offset(spark, monkeypatch, index_terms):
    monkeypatch.setattr(decontamination, "INDEX_TERMS", index_terms)
    contaminated = [
        f"{generate_text(1000 + i, i % 67)} {get_item_text(i % 30)} {generate_text(2000 + i, 70)}"
        for i in range(600)
    ]
    clean = [generate_text(3000 + i, 300) for i in range(200)]
    results = collect_sorted_by_id(
        find_contamination(
            make_documents(spark, contaminated + clean),
            create_small_df(spark, ITEMS, ITEM_SCHEMA),
        )
    )
    assert get_matched_item_ids(results) == [[i % 30] for i in range(600)] + [[]] * 200


@pytest.mark.parametrize(("excerpt_terms", "for_one_half"), [(None, []), (13, [8])])
def test_fuzzy_match_requires_question_and_answer_or_long_excerpt(
    spark, excerpt_terms, for_one_half
):
    _, question, answer = ITEMS[8]
    with_typos = " ".join(
        "typo" if i % 15 == 7 else word
        for i, word in enumerate(get_item_text(8).split())
    )
    cases = {
        f"Q: “{question.upper()}”\nThe answer is: {answer.replace(' ', ', ')}!": [8],
        with_typos: [8],
        f"{generate_text(5000, 250_000)} {get_item_text(3)} {get_item_text(8)}": [3, 8],
        question: for_one_half,
        answer: for_one_half,
        " ".join(reversed(get_item_text(8).split())): [],
    }
    items = create_small_df(spark, ITEMS, ITEM_SCHEMA)
    config = MatchConfig(excerpt_terms=excerpt_terms)
    results = collect_sorted_by_id(
        find_contamination(make_documents(spark, list(cases)), items, config)
    )
    assert get_matched_item_ids(results) == list(cases.values())
    assert results[1]["matches"][0]["question_overlap"] == 32 / 34


def test_finds_short_excerpts_and_answers_of_long_items(spark):
    words = get_item_text(29).split()
    leaks = [
        (29, " ".join(words[start : start + 13])) for start in range(len(words) - 12)
    ]
    leaks += [(item_id, answer) for item_id, _, answer in ITEMS[8:]]
    texts = [
        f"{generate_text(1000 + i, i % 67)} {leak} {generate_text(2000 + i, 70)}"
        for i, (_, leak) in enumerate(leaks)
    ]
    results = collect_sorted_by_id(
        find_contamination(
            make_documents(spark, texts), create_small_df(spark, ITEMS, ITEM_SCHEMA)
        )
    )
    assert get_matched_item_ids(results) == [[item_id] for item_id, _ in leaks]


@pytest.mark.parametrize(
    "rules",
    [MatchConfig(), MatchConfig(excerpt_terms=None), MatchConfig(16, gram_terms=2)],
)
def test_scattered_excerpt_detection_matches_brute_force(spark, rules):
    rng, texts = random.Random(0), []
    for i in range(150):
        words = get_item_text(i % 30).split()
        fragments = []
        for start in rng.choices(range(len(words)), k=rng.randint(1, 7)):
            fragments += [
                *words[start : start + rng.choice([4, 4, 5, 12])],
                generate_text(rng.random(), rng.randint(0, 80)),
            ]
        texts.append(" ".join(fragments))
    results = collect_sorted_by_id(
        find_contamination(
            make_documents(spark, texts),
            create_small_df(spark, ITEMS, ITEM_SCHEMA),
            rules,
        )
    )
    expected = [
        [best for item in ITEMS if (best := brute_force_best_match(text, item, rules))]
        for text in texts
    ]
    assert any(expected) and not all(expected)
    assert [
        [tuple(match.values())[:3] for match in row["matches"]] for row in results
    ] == expected


def test_handles_edge_case_rows_and_items(spark):
    edge_case_items = [
        ITEMS[1],
        (99, *ITEMS[1][1:]),
        (None, get_item_text(2), None),
        (50, None, None),
        (51, "two words", ""),
    ]
    items = create_small_df(spark, [*ITEMS[:2], *edge_case_items], ITEM_SCHEMA)
    docs = make_documents_with_conflicts(
        spark,
        [
            *enumerate([*EDGE_CASE_TEXTS, get_item_text(2)]),
            *[(None, get_item_text(1))] * 2,
        ],
        "matches",
    )
    results = collect_sorted_by_id(find_contamination(docs, items))
    clean_rows = collect_sorted_by_id(drop_contaminated(docs, items))
    assert get_matched_item_ids(results) == [[]] * len(EDGE_CASE_TEXTS) + [
        [None],
        [1, 99],
        [1, 99],
    ] and preserves_input_columns(results)
    assert [
        row["text"] for row in clean_rows
    ] == EDGE_CASE_TEXTS and preserves_input_columns(clean_rows, "matches")


def test_splits_completion_text_into_question_and_answer(spark):
    benchmark = create_small_df(
        spark, [(1, " a b\nc d e f"), (2, None), (3, "")], "item_id bigint, text string"
    )
    assert collect_sorted_rows(to_completion_items(benchmark)) == [
        (1, "a b c d", "e f"),
        (2, None, None),
        (3, "", ""),
    ]


def test_handles_empty_inputs(spark):
    assert get_matched_item_ids(
        collect_rows(
            find_contamination(
                make_documents(spark, [get_item_text(1)]),
                create_small_df(spark, [], ITEM_SCHEMA),
            )
        )
    ) == [[]]
    assert (
        collect_rows(
            find_contamination(
                make_documents(spark, []), create_small_df(spark, ITEMS, ITEM_SCHEMA)
            )
        )
        == []
    )
