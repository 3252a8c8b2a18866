"""Test versioned output publishing and keyed table upserts."""

from itertools import permutations
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerscore.errors import CommitConflictError, MissingInputError
from ledgerscore.plans.scoring import upsert_current_scores
from ledgerscore.runtime import create_small_df
from ledgerscore.sources import files
from ledgerscore.sources.versions import KeyedTable, VersionedFolder, publish
from tests.builders import collect_sorted_rows, table, utc

SCHEMA = "key string, value int"


def inject_failure(df):
    return df.withColumn("value", F.raise_error("stopped on purpose").cast("int"))


def test_failed_publish_commits_no_tables(spark, tmp_path):
    df = create_small_df(spark, [("a", 1)], SCHEMA)
    output = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="stopped on purpose"):
        publish(spark, output.path, sound=df, broken=inject_failure(df))
    with pytest.raises(MissingInputError):
        output.latest()
    assert publish(spark, output.path, sound=df).number == 1


def test_conflicting_commit_fails_without_changing_output(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(CommitConflictError), output.new_version() as pending_version:
        pending_version.write(rows=create_small_df(spark, [("slower", 1)], SCHEMA))
        publish(
            spark, output.path, rows=create_small_df(spark, [("faster", 1)], SCHEMA)
        )
    assert collect_sorted_rows(output.read_all("rows", SCHEMA)) == [("faster", 1)]


def test_upserts_insert_and_update_across_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, keys=["key"], loads_per_check=3
    )
    expected = {}
    assert keyed_table.read().isEmpty()
    for changes in [
        {"a": 1, "b": 1},
        {"b": 2, "c": 2},
        {},
        {"a": None},
        {"c": 0, "d": 5},
        {"d": 6},
    ]:
        keyed_table.upsert(create_small_df(spark, changes.items(), SCHEMA))
        expected |= changes
        assert collect_sorted_rows(keyed_table.read()) == sorted(expected.items())
    assert keyed_table.snapshots.numbers() == [3, 6]


def test_small_loads_do_not_rewrite_large_table(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, keys=["key"], loads_per_check=1
    )
    keyed_table.upsert(
        create_small_df(spark, [(str(i), i) for i in range(5000)], SCHEMA)
    )
    keyed_table.upsert(create_small_df(spark, [("7", -1)], SCHEMA))
    assert keyed_table.snapshots.numbers() == []
    assert collect_sorted_rows(keyed_table.read().filter("key = '7'")) == [("7", -1)]


def test_max_loads_triggers_snapshot(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, keys=["key"], loads_per_check=1, max_loads=2
    )
    for n_rows in (5000, 1, 1):
        keyed_table.upsert(
            create_small_df(spark, [(str(i), i) for i in range(n_rows)], SCHEMA)
        )
    assert keyed_table.snapshots.numbers() == [3]


def test_read_skips_loads_before_latest_snapshot(spark, tmp_path, monkeypatch):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, keys=["key"])
    for version_no in range(1, 4001):
        Path(keyed_table.loads.version(version_no).folder).mkdir(parents=True)
    with keyed_table.snapshots.new_version(4000) as snapshot:
        snapshot.write(rows=create_small_df(spark, [("a", 1), ("b", 1)], SCHEMA))
    monkeypatch.delattr(files, "list_names")
    keyed_table.upsert(create_small_df(spark, [("b", 2)], SCHEMA))
    monkeypatch.setattr(files, "exists", Mock(wraps=files.exists))
    assert (
        collect_sorted_rows(keyed_table.read()) == [("a", 1), ("b", 2)]
        and files.exists.call_count < 30
    )


def test_failed_upsert_leaves_previous_version_readable(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, keys=["key"])
    df = create_small_df(spark, [("a", 1)], SCHEMA)
    keyed_table.upsert(df)
    with pytest.raises(PySparkException, match="stopped on purpose"):
        keyed_table.upsert(inject_failure(df))
    assert collect_sorted_rows(keyed_table.read()) == [("a", 1)]


@pytest.mark.parametrize("order", list(permutations([1, 2, 3]))[::5])
def test_score_upserts_are_order_independent_and_idempotent(spark, tmp_path, order):
    start_dates = {1: "2024-06-02", 2: "2024-06-01", 3: "2024-06-03"}
    prediction_rows = [
        (1, "A", 0.1),
        (2, "A", 0.2),
        (3, "A", None),
        (2, "B", 0.4),
        (3, "B", 0.7),
    ]
    predictions = create_small_df(
        spark, prediction_rows, "run_id bigint, customer_id string, probability double"
    )
    for run_id in (*order, order[1]):
        runs = table(
            spark,
            "training_runs",
            [{"run_id": run_id, "started_at": utc(start_dates[run_id])}],
        )
        scores = upsert_current_scores(predictions, runs, str(tmp_path))
    assert collect_sorted_rows(
        scores.read(), "customer_id", "run_id", "credit_score"
    ) == [("A", 1, 795), ("B", 3, 465)]
