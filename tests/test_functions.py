import math
import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerscore.functions import calendar, numeric, risk
from ledgerscore.functions.parsing import parse_sql
from ledgerscore.runtime import create_small_df
from tests.builders import utc


def evaluate(spark, column, values, sql_type):
    """Evaluate a column expression against ``values``, provided as input column ``x``."""
    return (
        create_small_df(spark, [(value,) for value in values], f"x {sql_type}")
        .select(column)
        .toArrow()[0]
        .to_pylist()
    )


def assert_maps(spark, column, expected, sql_type):
    assert dict(zip(expected, evaluate(spark, column, expected, sql_type))) == expected


def test_credit_scores_are_truncated_and_clamped(spark):
    scores = {
        0.0: 850,
        0.001: 849,
        0.3: 685,
        0.31: 679,
        0.6: 520,
        0.61: 514,
        1.0: 300,
        -0.1: 850,
        1.2: 300,
        1e308: 300,
    }
    assert_maps(
        spark,
        risk.credit_score("x"),
        scores | dict.fromkeys([None, math.nan, math.inf]),
        "double",
    )


def test_boundary_probability_maps_to_lower_band(spark):
    bands = {
        0.3: "Low Risk",
        0.31: "Medium Risk",
        0.6: "Medium Risk",
        0.61: "High Risk",
        None: None,
        math.nan: None,
    }
    assert_maps(spark, risk.risk_band("x"), bands, "double")
    assert_maps(
        spark, risk.predicted_class("x"), {0.5: 0, 0.51: 1, math.nan: None}, "double"
    )


def test_sigmoid_saturates_for_extreme_log_odds(spark):
    assert_maps(
        spark,
        risk.sigmoid("x"),
        {-1e9: 0.0, 0.0: 0.5, 1e9: 1.0, math.inf: 1.0},
        "double",
    )


def test_log_magnitude_is_null_for_zero_and_infinity(spark):
    assert_maps(
        spark,
        numeric.log_magnitude("x"),
        {0.0: None, -1.0: math.log(2), math.inf: None},
        "double",
    )


def test_elapsed_days_counts_full_24_hour_periods(spark):
    start = F.lit(utc("2024-03-01T23:00:00"))
    days = {
        "2024-03-03T01:00:00": 1,
        "2024-03-02T22:59:59.999999": 0,
        "2024-03-02T23:00:00": 1,
        "2024-03-01T22:00:00": -1,
    }
    assert_maps(
        spark,
        calendar.elapsed_days(start, "x"),
        {utc(time): n for time, n in days.items()},
        "timestamp",
    )


def test_calendar_parts_use_utc_before_and_after_epoch(spark):
    date = calendar.utc_date("x")
    parts = F.concat_ws(
        " ", *calendar.time_parts("x").values(), calendar.weekday_name(date)
    )
    expected = {
        utc("2023-12-31T23:30:00"): "23 31 12 2023 Sunday",
        utc("1969-12-31T23:59:59.5"): "23 31 12 1969 Wednesday",
    }
    assert_maps(spark, parts, expected, "timestamp")


def test_next_month_start_handles_month_boundaries(spark):
    expected = {
        utc("2024-02-01"): utc("2024-03-01"),
        utc("2023-12-31T23:59:59.999999"): utc("2024-01-01"),
    }
    assert_maps(spark, calendar.next_month_start("x"), expected, "timestamp")


def test_bigint_parsing_rejects_fractions_and_overflow(spark):
    accepted = {
        "2": 2,
        " +2.00 ": 2,
        "2e3": 2000,
        "250e-1": 25,
        "-0.0": 0,
        "0e999": 0,
        "-9223372036854775808": -(2**63),
    }
    rejected = [
        "2.5",
        "0.5",
        "9223372036854775808",
        "9007199254740993.5",
        "1e-999999999",
        "1e999999999",
        "2." + "0" * 50 + "1",
    ]
    assert_maps(
        spark,
        F.expr(parse_sql("x", "bigint")),
        accepted | dict.fromkeys(rejected),
        "string",
    )


def test_timestamp_parsing_rejects_invalid_and_incomplete_values(spark):
    accepted = {
        "2024-02-29": utc("2024-02-29"),
        "2024-01-01 10:00:00": utc("2024-01-01T10:00:00"),
        "2024-01-01T10:00:00.5Z": utc("2024-01-01T10:00:00.500000"),
        "2024-01-01T23:30:00.000001-04:30": utc("2024-01-02T04:00:00.000001"),
    }
    rejected = [
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-01-01T24:00:00",
        "2024-01-01T10:00:60",
        "2024-01-01T10:00",
    ]
    rejected += [
        "2024-01-01\n",
        "2024-01-01T10:00:00z",
        "2024-01-01T10:00:00+0300",
        "2024",
        "now",
        "",
    ]
    assert_maps(
        spark,
        F.expr(parse_sql("x", "timestamp")),
        accepted | dict.fromkeys(rejected),
        "string",
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0019.e-+ d", max_size=6), min_size=150, max_size=150))
def test_numeric_parsing_matches_python(spark, texts):
    def parse_exact(text):
        return (
            Fraction(text.strip())
            if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text)
            else None
        )

    values = [parse_exact(text) for text in texts]
    doubles = [
        float(value) if value is not None and abs(value) < 2**1024 else None
        for value in values
    ]
    integers = [
        (
            int(value)
            if value is not None and value % 1 == 0 and abs(value) < 2**63
            else None
        )
        for value in values
    ]
    assert evaluate(spark, F.expr(parse_sql("x", "double")), texts, "string") == doubles
    assert (
        evaluate(spark, F.expr(parse_sql("x", "bigint")), texts, "string") == integers
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ((3, 1, 4, 6), 1.504077),
        ((1, 5, 4, 6), -1.203973),
        ((0, 2, 4, 6), math.log(0.3)),
        ((2, 0, 2, 0), None),
    ],
)
def test_weight_of_evidence(spark, counts, expected):
    woe = risk.weight_of_evidence(*risk.class_shares(*map(F.lit, counts)))
    assert evaluate(spark, woe, [0], "int") == [pytest.approx(expected, abs=1e-6)]
