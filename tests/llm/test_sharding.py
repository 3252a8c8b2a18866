"""Tests for the balance and stability of the shard lookup table, and for shard file round trips."""

from collections import Counter

import pytest
import xxhash

from ledgerscore.llm.sharding import (
    ShardTable,
    assign_shards,
    generate_shard_names,
    read_shards,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    collect_rows,
    preserves_input_columns,
    generate_text,
    make_documents_with_conflicts,
)


def test_slots_are_assigned_round_robin_in_preference_order():
    size = 13
    shard_names = ["a", "b", "c"]
    owners = {}
    for i in range(size):
        name = shard_names[i % 3]
        offset, stride = (
            xxhash.xxh64_intdigest(name.encode(), seed) for seed in (1, 2)
        )
        preferences = [
            (offset + step * (stride % (size - 1) + 1)) % size for step in range(size)
        ]
        assert sorted(preferences) == list(range(size))
        owners[next(slot for slot in preferences if slot not in owners)] = name
    assert ShardTable.fill(["c", "a", "b"], size).owners == tuple(
        owners[slot] for slot in range(size)
    )


def test_slots_are_distributed_evenly_or_by_weight():
    assert set(Counter(ShardTable.fill(generate_shard_names(100)).owners).values()) == {
        655,
        656,
    }
    assert Counter(ShardTable.fill({"small": 1, "large": 3}, 101).owners) == {
        "small": 25,
        "large": 76,
    }


def test_adding_a_shard_causes_near_minimal_reassignment():
    before, after = (
        ShardTable.fill(generate_shard_names(n_shards)) for n_shards in (64, 65)
    )
    assert 0.015 < before.moved_share(after) < 0.025


@pytest.mark.parametrize(
    ("shards", "size"),
    [(["a"], 9), ([], 7), (list("abc"), 2), ({"a": 0}, 7), ([""], 7)],
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, size)


def test_edge_case_rows_round_trip_through_assigned_shards(spark, tmp_path):
    shard_table = ShardTable.fill(["007", "b", "c"], 101)
    path = str(tmp_path / "shards")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 250_000)]),
        (3, "one"),
        (3, "other"),
        (None, None),
    ]
    rows += [(None, f"no id {i}") for i in range(30)]
    docs = make_documents_with_conflicts(spark, rows, "shard", "Slot")
    write_shards(docs, shard_table, path)
    results = collect_rows(read_shards(spark, path, docs.schema))
    assert to_multiset(results, "doc_id", "text") == Counter(
        rows
    ) and preserves_input_columns(results)
    assert all(row["shard"] == shard_table.owners[row["slot"]] for row in results)
    doc_id_hash = int.from_bytes(xxhash.xxh64_digest(b"3", 42), "big", signed=True)
    assert {row["slot"] for row in results if row["doc_id"] == 3} == {doc_id_hash % 101}
    assert {row["shard"] for row in results if row["doc_id"] is None} == {
        "007",
        "b",
        "c",
    }


def test_shard_assignment_uses_broadcast_join_without_shuffle(spark, capsys):
    assign_shards(
        spark.range(9).selectExpr("id AS doc_id", "'' AS text"),
        ShardTable.fill(["a"], 7),
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs = make_documents(spark, [])
    write_shards(docs, ShardTable.fill(["a"], 7), str(tmp_path / "shards"))
    assert collect_rows(read_shards(spark, str(tmp_path / "shards"), docs.schema)) == []
