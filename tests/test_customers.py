"""Tests for customer features and raw ledger statistics, using a table small enough to check by hand."""

import pytest

from ledgerscore.functions.numeric import magnitude
from ledgerscore.models.logistic import LOGISTIC
from ledgerscore.models.scaling import Scaling
from ledgerscore.models.storage import load_model
from ledgerscore.operators.cleaning import clean_payments
from ledgerscore.operators.customers import (
    customer_features,
    customer_measures,
    last_payments,
)
from ledgerscore.operators.distributions import density_curves, histogram
from ledgerscore.operators.quantiles import BoxPlot, describe
from ledgerscore.operators.rfm import compute_customer_rfm
from ledgerscore.runtime import create_small_df
from tests.builders import make_ledger, make_payment, collect_sorted_rows, utc
from tests.comparison import assert_same_rows


@pytest.fixture
def payments(spark):
    rows = [
        ("A", 100, "2024-03-10T12:00:00", "airtime"),
        ("B", 500, "2024-01-01T23:00:00", "tv"),
        ("A", -40, "2024-03-01T08:00:00", "utility"),
        ("C", 10, "2024-03-08T13:00:00", "airtime"),
        ("C", 20, "2024-03-08T13:00:00", "tv"),
        ("C", 0, "2024-02-29T00:00:00", None),
        (None, 70, "2024-03-20T00:00:00", "tv"),
        ("D", None, "2024-03-05T00:00:00", "tv"),
        ("B", 30, None, "airtime"),
    ]
    columns = ("customer_id", "amount", "start_time", "product_category")
    return make_ledger(spark, [make_payment(**dict(zip(columns, row))) for row in rows])


def values(spark, numbers):
    return create_small_df(spark, [(float(number),) for number in numbers], "x double")


def test_cleaning_is_idempotent(payments):
    cleaned_df = clean_payments(payments)
    assert collect_sorted_rows(cleaned_df, "row_seq", "txn_value") == [
        (1, 100),
        (2, 500),
        (3, 40),
        (4, 10),
        (5, 20),
        (6, 0),
    ]
    assert_same_rows(clean_payments(cleaned_df), cleaned_df)


def test_invalid_payments_do_not_affect_rfm_snapshot_time(payments):
    snapshot_time = utc("2024-03-11T12:00:00")
    expected = [
        ("A", snapshot_time, 1, 2, 140),
        ("B", snapshot_time, 69, 1, 500),
        ("C", snapshot_time, 2, 3, 30),
    ]
    assert collect_sorted_rows(compute_customer_rfm(payments)) == expected
    assert collect_sorted_rows(
        compute_customer_rfm(payments, offset_days=7), "recency"
    ) == [(7,), (8,), (75,)]


def test_last_payment_uses_input_order_and_preserves_nulls(payments):
    results = collect_sorted_rows(
        last_payments(payments),
        "customer_id",
        "row_seq",
        "product_category",
        "is_latest",
    )
    assert results == [
        ("A", 3, "utility", False),
        ("B", 2, "tv", True),
        ("C", 6, None, False),
    ]


def test_amount_aggregates_are_signed_and_use_sample_stddev(payments):
    features = collect_sorted_rows(
        customer_features(payments),
        "customer_id",
        "total_amount",
        "average_amount",
        "std_amount",
    )
    assert features == [
        ("A", 60, 30, pytest.approx(98.994949)),
        ("B", 500, 500, 0),
        ("C", 30, 10, 10),
    ]


def test_scaling_uses_population_stddev(payments):
    measures_df = customer_measures(payments)
    scaled = dict(
        collect_sorted_rows(
            Scaling.fit(measures_df, ["amount"]).apply(measures_df),
            "customer_id",
            "amount",
        )
    )
    assert scaled == pytest.approx(
        {"A": -0.786952, "B": 1.411086, "C": -0.624134}, abs=1e-6
    )


def test_constant_column_scales_to_exactly_zero(spark):
    df = values(spark, [0.1] * 50).repartition(7)
    assert set(collect_sorted_rows(Scaling.fit(df, ["x"]).apply(df))) == {(0.0,)}


def test_customer_score_is_independent_of_other_customers(spark, small_dir, payments):
    model = load_model(spark, small_dir, LOGISTIC)
    assert (
        collect_sorted_rows(model.score(payments.filter("customer_id = 'A'")))
        == collect_sorted_rows(model.score(payments))[:1]
    )


def test_quartiles_are_interpolated(spark, payments):
    assert collect_sorted_rows(describe(payments, ["amount"])) == [
        ("amount", 8, 86.25, pytest.approx(172.538816), -40, 7.5, 25, 77.5, 500)
    ]
    assert collect_sorted_rows(describe(values(spark, [7]), ["x"])) == [
        ("x", 1, 7, None, 7, 7, 7, 7, 7)
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    box_plot = BoxPlot(
        values(spark, [6, 7, 10, 10, 11, 12, 12, 15, 16]), magnitude("x")
    )
    assert collect_sorted_rows(box_plot.statistics()) == [(9, 10, 11, 12, 7, 15, 1, 1)]
    assert collect_sorted_rows(box_plot.outliers([], "x")) == [
        (6, "low", 7),
        (16, "high", 15),
    ]


def test_boundary_values_are_binned_consistently_with_reported_bin_edges(spark):
    bin_edges = [0.1 + step * (0.7 - 0.1) / 50 for step in range(50)] + [0.7]
    for bin_no, low, high, n_rows in collect_sorted_rows(
        histogram(values(spark, bin_edges), magnitude("x"))
    ):
        assert n_rows == sum(low <= x and (x < high or bin_no == 50) for x in bin_edges)


def test_constant_column_has_histogram_but_no_density_curve(spark):
    df = values(spark, [3, 3])
    assert [
        row for row in collect_sorted_rows(histogram(df, magnitude("x"))) if row[3]
    ] == [(26, 3.0, 3.02, 2)]
    assert density_curves(df, {"x": magnitude("x")}).isEmpty()
