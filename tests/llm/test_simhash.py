"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ledgerscore.llm import simhash
from ledgerscore.llm.components import connected_components
from ledgerscore.runtime import create_small_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    collect_rows,
    preserves_input_columns,
    generate_text,
    make_documents_with_conflicts,
    split_words,
)


def compute_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_groups(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        f"{generate_text(seed, 900)} {generate_text(100 + n_added, n_added)}"
        for seed in (1, 2)
        for n_added in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        generate_text(3, 250_000),
        generate_text(4, 30),
        generate_text(4, 30).upper(),
        "a b c d",
    ]
    return [
        *enumerate(texts),
        *[(70, generate_text(5, 9))] * 5,
        (70, "same id"),
        (None, "one"),
        (None, generate_text(6, 9)),
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_every_near_duplicate_pair_has_start_segment_with_all_chains_within_budget(
    distance,
):
    ring = simhash.SegmentRing(distance)
    (chain_masks,) = ring.chains(np.array([-1])).view(np.uint64)
    diff_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)],
        np.uint64,
    )
    assert (
        (np.bitwise_count(diff_masks[:, None, None] & chain_masks) <= ring.budgets)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize(("distance", "max_bucket"), [(2, 512), (2, 6), (3, 40)])
def test_edges_yield_same_components_as_brute_force_even_with_oversized_buckets(
    spark, monkeypatch, distance, max_bucket
):
    monkeypatch.setattr(simhash, "MAX_BUCKET", max_bucket)
    rng = random.Random(distance)
    clusters = [
        (rng.getrandbits(64), rng.sample(range(64), n_variable_bits))
        for n_variable_bits in (14, 24, 64)
    ]
    bit_flips = [
        (centre, rng.sample(variable_bits, rng.randint(0, 6)))
        for centre, variable_bits in clusters
        for _ in range(200)
    ]
    fingerprints = {
        centre ^ sum(1 << bit for bit in bits) for centre, bits in bit_flips
    }
    fingerprints_df = create_small_df(
        spark,
        [(to_signed_int64(fingerprint),) for fingerprint in fingerprints],
        "fingerprint bigint",
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in collect_sorted_rows(
            simhash.find_near_duplicate_edges(fingerprints_df, distance)
        )
    ]
    assert find_connected_components(fingerprints, edges) == find_near_duplicate_groups(
        fingerprints, distance
    )


def test_long_paths_and_large_stars_each_form_one_component(spark, everything_is_hot):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (301, 300),
        (301, 300),
    ]
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node bigint, parent bigint"
    )
    expected = {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 130), 200], 100),
        301: 300,
    }
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(
        expected.items()
    )


def test_edge_case_fingerprints_and_components_match_brute_force(
    spark, everything_is_hot, rows
):
    doc_fingerprints = [(doc_id, compute_fingerprint(text)) for doc_id, text in rows]
    groups = find_near_duplicate_groups(
        {fingerprint for _, fingerprint in doc_fingerprints}, 2
    )
    assert max(map(len, groups.values())) > 2

    def get_component_id(target_fingerprint):
        return min(
            (
                doc_id
                for doc_id, fingerprint in doc_fingerprints
                if fingerprint in groups[target_fingerprint] and doc_id is not None
            ),
            default=None,
        )

    results = collect_rows(
        simhash.group_near_duplicates(
            make_documents_with_conflicts(spark, rows, "fingerprint")
        )
    )
    expected = Counter(
        (doc_id, to_signed_int64(fingerprint), get_component_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )
    assert to_multiset(results, "doc_id", "fingerprint", "component_id") == expected


def test_deduplication_keeps_only_first_row_per_group(spark, nothing_is_small, rows):
    groups = find_near_duplicate_groups(
        {compute_fingerprint(text) for _, text in rows}, 2
    )
    first_row_by_group = {
        groups[compute_fingerprint(text)]: (doc_id, text)
        for doc_id, text in reversed(rows)
    }
    deduplicated = collect_rows(
        simhash.drop_near_duplicates(
            make_documents_with_conflicts(spark, rows, "fingerprint")
        )
    )
    assert to_multiset(deduplicated, "doc_id", "text") == Counter(
        first_row_by_group.values()
    ) and preserves_input_columns(deduplicated, "fingerprint")


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(simhash.group_near_duplicates(make_documents(spark, []))) == []
