"""Compare every query that has a SQL equivalent against it on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerscore.errors import MissingInputError
from ledgerscore.operators import joins, ordering
from ledgerscore.queries import (
    customers,
    customers_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    intake,
    intake_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
)
from tests.comparison import assert_same_rows, run_sql

MODULES = {
    intake: intake_sql,
    profiling: profiling_sql,
    customers: customers_sql,
    features: features_sql,
    evaluation: evaluation_sql,
    scoring: scoring_sql,
}
QUERY_SQL_PAIRS = {
    name: (query, getattr(sql_module, name.upper()))
    for module, sql_module in MODULES.items()
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, data_dir):
    """Return a future for each selected query. Queries run concurrently because small ones leave most cores idle."""
    selected_tests = [
        test
        for test in request.session.items
        if test.originalname == "test_query_matches_sql"
    ]
    names = sorted({test.callspec.params["name"] for test in selected_tests})
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERY_SQL_PAIRS[name][0]
            )
            for name in names
        }


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_sql(results, data_dir, empty_dir, name):
    if (name, data_dir) == ("score_registered_model", empty_dir):
        with pytest.raises(MissingInputError, match="model version 1"):
            results[name].result()
    else:
        assert_same_rows(
            results[name].result(), run_sql(QUERY_SQL_PAIRS[name][1], data_dir)
        )


@pytest.mark.parametrize(
    "name",
    [
        "describe_numeric",
        "value_box_stats",
        "category_codes",
        "monotonic_bins",
        "run_roc_auc",
        "enrich_payments",
    ],
)
def test_query_matches_sql_when_large_groups_are_split(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 3)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    query, sql = QUERY_SQL_PAIRS[name]
    assert_same_rows(query(spark, odd_dir), run_sql(sql, odd_dir))


@pytest.mark.parametrize(
    "name",
    ["repeated_payment_audit", "export_reject_report", "woe_encode", "answer_requests"],
)
def test_query_matches_sql_without_broadcast_joins(
    spark, odd_dir, nothing_is_small, name
):
    query, sql = QUERY_SQL_PAIRS[name]
    assert_same_rows(query(spark, odd_dir), run_sql(sql, odd_dir))
