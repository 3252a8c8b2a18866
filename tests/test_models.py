"""Tests for encoders, classifiers and model persistence."""

import shutil

import numpy as np
import pandas as pd
import pytest

from ledgerscore.errors import InvalidModelError
from ledgerscore.models import category_map
from ledgerscore.models.category_map import CategoryMap
from ledgerscore.models.encoder import CODES, FeatureConfig
from ledgerscore.models.forest import FOREST, Forest
from ledgerscore.models.logistic import LOGISTIC
from ledgerscore.models.stages import OutlierCapper
from ledgerscore.models.storage import load_model
from ledgerscore.operators.rfm import aggregate_customer_activity
from ledgerscore.runtime import shared_folder, create_small_df
from ledgerscore.sources.tables import SCHEMAS, read_table
from tests.builders import make_data_folder, read_rows, collect_sorted_rows, write_rows

CUSTOM_RECIPE = FeatureConfig(
    encoding=CODES,
    exclude=["txn_year", "channel_id"],
    aggregates={"largest_credit": "max(txn_value) FILTER (WHERE amount < 0)"},
    stages=[OutlierCapper(inputCols=["total_amount", "largest_credit"], tailShare=0.1)],
)

# The first tree predicts 0.2 if x <= 1, else 0.6 if y <= 5, else 1.0. The second tree is a single leaf.
NODES = [
    (7, 0, False, "x", 1.0, 10, 4, 0.5),
    (7, 10, True, "", 0.0, -1, -1, 0.2),
    (7, 4, False, "y", 5.0, 8, 2, 0.8),
    (7, 8, True, "", 0.0, -1, -1, 0.6),
    (7, 2, True, "", 0.0, -1, -1, 1.0),
    (9, 0, True, "", 0.0, -1, -1, 0.0),
]


def make_forest(spark, nodes):
    return Forest.from_table(create_small_df(spark, nodes, SCHEMAS["model_trees"]))


@pytest.fixture(scope="module")
def payments(spark, small_dir):
    return read_table(spark, small_dir, "payments")


@pytest.mark.parametrize("way", ["inline", "broadcast", "salted"])
def test_category_map_is_consistent_across_lookup_strategies(
    spark, request, monkeypatch, way
):
    if way == "broadcast":
        monkeypatch.setattr(category_map, "MAX_INLINE_ENTRIES", 0)
    if way == "salted":
        request.getfixturevalue("nothing_is_small")
    entries = [
        ("kind", "a", 1.5),
        ("kind", "", 2.5),
        ("kind", None, 3.5),
        ("kind", "b", None),
        ("code", "10", 4.5),
    ]
    lookup = CategoryMap.of(
        create_small_df(spark, entries, SCHEMAS["model_woe"]), "woe", default=-1.0
    )
    rows = [
        ("1", "a", 10),
        ("2", "", 1),
        ("3", None, None),
        ("4", "A", 10),
        ("5", "b", 10),
        ("6", "10", 10),
    ]
    encoded = lookup.apply(
        create_small_df(spark, rows, "customer_id string, kind string, code bigint"),
        ["kind", "code"],
    )
    assert (lookup.is_inline, lookup.can_broadcast) == (
        way == "inline",
        way != "salted",
    )
    assert collect_sorted_rows(encoded) == [
        ("1", 1.5, 4.5),
        ("2", 2.5, -1),
        ("3", 3.5, -1),
        ("4", -1, 4.5),
        ("5", -1, 4.5),
        ("6", -1, 4.5),
    ]


def test_category_map_does_not_truncate_long_keys(spark):
    long_key = "x" * 60_000
    woe_df = create_small_df(
        spark, [("kind", long_key, 1.0), ("kind", "short", 2.0)], SCHEMAS["model_woe"]
    )
    df = create_small_df(
        spark,
        [("1", long_key), ("2", long_key + "y"), ("3", "short")],
        "customer_id string, kind string",
    )
    assert collect_sorted_rows(
        CategoryMap.of(woe_df, "woe", default=0.0).apply(df, ["kind"])
    ) == [("1", 1), ("2", 0), ("3", 2)]


@pytest.mark.parametrize(
    "settings",
    [
        {"encoding": "one-hot"},
        {"exclude": ["no_such_feature"]},
        {"aggregates": {"amount": "max(amount)"}},
    ],
)
def test_invalid_feature_config_is_rejected(settings):
    with pytest.raises(ValueError):
        FeatureConfig(**settings)


def test_value_at_split_threshold_takes_left_branch(spark):
    forest = make_forest(spark, NODES)
    inputs = create_small_df(
        spark, [(1.0, 9.0), (1.5, 5.0), (2.0, 5.5)], "x double, y double"
    )
    assert collect_sorted_rows(inputs, "x", forest.probability()) == [
        (1.0, 0.1),
        (1.5, 0.3),
        (2.0, 0.5),
    ]


def test_forest_attributes_contributions_to_split_features(spark):
    forest = make_forest(spark, NODES)
    inputs = create_small_df(spark, [(1.0, 9.0), (1.5, 5.0)], "x double, y double")
    attributions = [
        attribution
        for _, attribution in collect_sorted_rows(inputs, "x", forest.attribution())
    ]
    assert forest.base_probability == 0.25
    np.testing.assert_allclose(attributions, [[0.1, -0.15, 0], [0.3, 0.15, -0.1]])


@pytest.mark.parametrize(
    "nodes",
    [
        [],
        NODES[1:],
        NODES[:4],
        NODES + NODES[1:2],
        [*NODES[:2], (7, 4, False, "y", 5.0, 0, 10, 0.8)],
    ],
    ids=["no trees", "no root", "missing child", "repeated node", "cycle"],
)
def test_malformed_forest_is_rejected(spark, nodes):
    with pytest.raises(InvalidModelError):
        make_forest(spark, nodes)


@pytest.mark.parametrize(
    ("family", "lacking"),
    [(LOGISTIC, "intercept"), (LOGISTIC, "txn_hour"), (FOREST, "amount")],
)
def test_load_model_rejects_tables_with_missing_features(
    spark, small_dir, tmp_path, family, lacking
):
    model_dir = make_data_folder(tmp_path, small_dir)
    rows = [
        row
        for row in read_rows(small_dir, "model_features")
        if row["feature"] != lacking
    ]
    write_rows(tmp_path / "model_features.parquet", "model_features", rows)
    with pytest.raises(InvalidModelError, match=lacking):
        load_model(spark, model_dir, family)
