"""Test the suffix array and line deduplication against brute-force reference implementations."""

import os
import random
import re
from collections import Counter

import pytest

from ledgerscore.llm.lines import drop_repeated_lines, remove_repeated_lines
from ledgerscore.llm.suffix_array import compute_lcp, rank_suffixes
from ledgerscore.runtime import create_small_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    collect_rows,
    collect_sorted_by_id,
    sort_by_id,
    preserves_input_columns,
    generate_text,
    make_documents_with_conflicts,
    split_words,
)


def brute_force_deduplicate_lines(rows, min_lines):
    seen, texts = set(), {}
    for doc_id, text in dict.fromkeys(sort_by_id(rows)):
        lines = (text or "").split("\n")
        non_blank, covered = [
            line_no for line_no, line in enumerate(lines) if split_words(line)
        ], set()
        for start in range(len(non_blank) - min_lines + 1):
            run = tuple(
                lines[line_no] for line_no in non_blank[start : start + min_lines]
            )
            covered.update(range(start, start + min_lines) if run in seen else ())
            seen.add(run)
        removed = {
            line_no
            for i in covered
            for line_no in range(non_blank[i], non_blank[i + (i + 1 in covered)] + 1)
        }
        texts[doc_id, text] = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
    return Counter((doc_id, texts[doc_id, text]) for doc_id, text in rows)


def test_suffix_ranks_and_lcp_match_brute_force(spark, everything_is_hot):
    sequences = [
        "banana",
        "banana",
        "aaaaaaaaaaaaa",
        "abaababaabaabx",
        "abaababaabaaby",
        "b",
    ]
    suffixes = [
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    ]
    sorted_suffixes = sorted(suffixes)
    first_chars = sorted(suffix[0] for suffix in suffixes)
    symbols = [
        (pos, len(suffix), first_chars.index(suffix[0]), first_chars.count(suffix[0]))
        for pos, suffix in enumerate(suffixes)
    ]
    ranked = rank_suffixes(
        create_small_df(
            spark, symbols, "position bigint, length int, rank bigint, size bigint"
        )
    )
    assert collect_sorted_rows(ranked, "position", "rank") == list(
        enumerate(map(sorted_suffixes.index, suffixes))
    )

    distinct = ranked.dropDuplicates(["rank"]).join(
        ranked.groupBy("rank").count().toDF("rank", "size"), "rank"
    )
    adjacent_pairs = [
        (rank, pair)
        for rank, pair in enumerate(zip(sorted_suffixes, sorted_suffixes[1:]), 1)
        if pair[0] != pair[1]
    ]
    expected = [
        (rank, len(os.path.commonprefix(pair))) for rank, pair in adjacent_pairs
    ]
    assert collect_sorted_rows(compute_lcp(ranked, distinct)) == expected


def test_removes_duplicate_runs_and_lines_without_python_udfs(
    spark, capsys, monkeypatch
):
    texts = ["a\nb\nc\nmenu", "x\na\n\nb\nc\ny\nmenu\n", "p\nq\nr\np\nq", "b\nc"]
    docs = make_documents(spark, texts)
    original_write = type(docs).write
    monkeypatch.setattr(
        type(docs),
        "write",
        property(lambda df: df.explain() or original_write.fget(df)),
    )
    cleaned = remove_repeated_lines(docs)
    cleaned.explain()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
    results = collect_sorted_by_id(cleaned)
    assert [row["text"] for row in results] == [texts[0], "x\ny\n", "p\nq\nr", ""]
    assert [(row["n_lines"], row["n_removed_lines"]) for row in results] == [
        (4, 0),
        (8, 5),
        (5, 2),
        (2, 2),
    ]
    assert results[1]["removed_runs"] == [
        {"first_line": 1, "last_line": 4},
        {"first_line": 6, "last_line": 6},
    ]


def test_keeps_only_first_occurrence_of_single_line_passages_and_boilerplate(spark):
    passage = generate_text(1, 60)
    texts = [
        passage,
        f"before\n{passage}\nafter",
        passage,
        "one\nmenu",
        "menu\ntwo\nmenu",
    ]
    results = collect_sorted_rows(
        drop_repeated_lines(make_documents(spark, texts)), "doc_id", "text"
    )
    assert results == [(0, passage), (1, "before\nafter"), (3, "one\nmenu"), (4, "two")]


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_matches_brute_force_on_random_and_edge_case_rows(
    spark, everything_is_hot, min_lines
):
    rng = random.Random(min_lines)
    random_texts = [
        "\n".join(
            rng.choices(["a", "a", "b", "c", "a\r", "", " "], k=rng.randint(1, 7))
        )
        for _ in range(150)
    ]
    long_text = "\n".join(map(str, range(200_000))) + "\nr\ns\nt"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, long_text]),
        *[(-1, "r\ns\nt")] * 2,
        (-1, "same id"),
        (None, "r\ns\nt\nu"),
    ]
    results = collect_rows(
        remove_repeated_lines(
            make_documents_with_conflicts(spark, rows, "n_lines"), min_lines
        )
    )
    assert to_multiset(results, "doc_id", "text") == brute_force_deduplicate_lines(
        rows, min_lines
    ) and preserves_input_columns(results)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_lines(make_documents(spark, []))) == []
