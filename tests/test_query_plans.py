"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from ledgerscore.models.forest import FOREST
from ledgerscore.models.logistic import LOGISTIC
from ledgerscore.models.storage import load_model
from ledgerscore.operators.cleaning import clean_payments
from ledgerscore.plans.profile import profile_payments
from ledgerscore.plans.scoring import get_latest_scores, score_request_customers
from ledgerscore.queries import (
    customers,
    evaluation,
    features,
    intake,
    profiling,
    scoring,
)
from ledgerscore.runtime import create_small_df
from ledgerscore.sources.exports import parse_archived_records, get_well_formed_payments
from ledgerscore.sources.requests import (
    parse_and_validate_requests,
    deduplicate_requests,
)
from ledgerscore.sources.tables import read_table
from ledgerscore.sources.versions import KeyedTable
from tests.builders import collect_sorted_rows


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "10000")
    setting("spark.sql.debug.maxToStringFields", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("family", "python_steps"), [(LOGISTIC, []), (FOREST, ["ArrowEvalPython"])]
)
def test_scoring_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, small_dir, plan_of, family, python_steps
):
    plan = plan_of(
        load_model(spark, small_dir, family).score(
            read_table(spark, small_dir, "payments")
        )
    )
    assert plan.count("FileScan") == count_shuffles(plan) == 1
    assert "partial_max_by" in plan and not re.search("Join|Sort", plan)
    assert re.findall(r"\w+EvalPython", plan) == python_steps
    assert "transaction_id" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    scan = plan_of(customers.assign_segments(spark, small_dir)).partition(
        "PushedFilters"
    )[2]
    assert all(
        f"IsNotNull({name})" in scan for name in ("customer_id", "amount", "start_time")
    )
    assert (
        "ReadSchema: struct<customer_id:string,amount:double,start_time:timestamp>"
        in scan
    )


def test_requests_are_parsed_once_and_shuffled_once(spark, small_dir, plan_of):
    requests = deduplicate_requests(
        parse_and_validate_requests(read_table(spark, small_dir, "score_requests"))
    )
    plan = plan_of(
        score_request_customers(requests, load_model(spark, small_dir, LOGISTIC))
    )
    assert plan.count("from_json(") == count_shuffles(plan) == 1


def test_filters_do_not_reparse_exports(spark, small_dir, plan_of):
    records = parse_archived_records(read_table(spark, small_dir, "payment_lines"))
    plan = plan_of(clean_payments(get_well_formed_payments(records)))
    assert plan.count("regexp_extract_all(") == plan.count("as timestamp)") == 1


def test_merge_filters_stored_rows_before_shuffle(
    spark, tmp_path, plan_of, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), "key string, value int", keys=["key"])
    for value in (1, 2):
        table.upsert(create_small_df(spark, [("a", value), ("b", value)], table.schema))
    lookup_keys = create_small_df(spark, [("a",), ("c",)], "key string")
    assert "PushedFilters: [In(key, [a,c])]" in plan_of(table.read(among=lookup_keys))
    monkeypatch.setattr("ledgerscore.operators.joins.MAX_LISTED_KEYS", 1)
    assert (
        "LeftSemi"
        in plan_of(table.read(among=lookup_keys)).partition(
            "Exchange hashpartitioning"
        )[2]
    )
    assert collect_sorted_rows(table.read(among=lookup_keys)) == [("a", 2)]


def test_get_latest_scores_pushes_down_run_id_filter(spark, small_dir, plan_of):
    runs = read_table(spark, small_dir, "training_runs").limit(2)
    scan = plan_of(
        get_latest_scores(read_table(spark, small_dir, "run_predictions"), runs)
    ).partition("PushedFilters")[2]
    assert "In(run_id" in scan


def test_profiling_scans_ledger_at_most_ten_times(spark, small_dir, tmp_path):
    payments = read_table(spark, small_dir, "payments")
    n_scans = spark.sparkContext.accumulator(0)
    instrumented_df = payments.coalesce(1).mapInArrow(
        lambda batches: n_scans.add(1) or batches, payments.schema
    )
    profile_payments(instrumented_df, str(tmp_path))
    assert 0 < n_scans.value <= 10


def test_top_categories_applies_group_limit_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(profiling.top_categories(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        intake.cleaning_loss_report,
        profiling.value_density,
        profiling.value_outliers,
        profiling.correlation_matrix,
        customers.enrich_payments,
        customers.segment_migration,
        features.monotonic_bins,
        evaluation.approx_roc_auc,
        scoring.risk_band_portfolio,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_dir, plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", plan_of(query(spark, small_dir))
    )
