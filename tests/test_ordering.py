"""Check that running totals and skewed joins are exact without sending a whole group to a single task."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ledgerscore.operators import joins, ordering
from ledgerscore.runtime import create_small_df
from ledgerscore.sources.tables import read_table
from tests.builders import collect_sorted_rows


@pytest.mark.parametrize("rows_per_slice", [1, 40, 1000])
def test_running_totals_match_cumulative_sum(spark, monkeypatch, rows_per_slice):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", rows_per_slice)
    rng = random.Random(rows_per_slice)
    groups = {
        "crowded": [0.5 + step * 1e-15 for step in range(150)],
        "wide": [-1e300, -1.0, 0.5, 1e300],
        "one": [0.0],
    }
    expected = []
    for group, keys in sorted(groups.items()):
        weights = [rng.randrange(9) for _ in keys]
        prefix_sums = accumulate(weights, initial=0)
        expected += [
            (group, key, weight, prefix_sum, sum(weights))
            for key, weight, prefix_sum in zip(keys, weights, prefix_sums)
        ]
    df = create_small_df(
        spark, [row[:3] for row in expected], "name string, key double, n bigint"
    ).repartition(5)
    totals = ordering.running_totals(df, ["name"], "key", ["n"])
    assert (
        collect_sorted_rows(totals, "name", "key", "n", "n_before", "n_total")
        == expected
    )


def test_skewed_join_spreads_hot_key_across_partitions(
    spark, monkeypatch, setting, nothing_is_small
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(6000).selectExpr("id", "if(id < 3000, -1, id DIV 3) AS key")
    joined = joins.join_skewed_keys(
        df, df.groupBy("key").count(), key="key", size="count", row_id="id"
    )
    rows = collect_sorted_rows(joined, "id", "count", F.spark_partition_id())
    assert [row[:2] for row in rows] == [
        (row_id, 3000 if row_id < 3000 else 3) for row_id in range(6000)
    ]
    assert max(Counter(row[2] for row in rows).values()) < 6000 / 4
