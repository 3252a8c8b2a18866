"""Check that approximate queries stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerscore.operators.distributions import density_curves
from ledgerscore.queries import evaluation, evaluation_sql, profiling, profiling_sql
from ledgerscore.runtime import create_small_df
from tests.builders import collect_sorted_rows
from tests.comparison import run_sql

PREDICTIONS_SCHEMA = "run_id int, is_high_risk int, probability double"


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    payments = pd.read_parquet(f"{data_dir}/payments.parquet")
    estimates = collect_sorted_rows(profiling.approx_quartiles(spark, data_dir))
    assert len(estimates) == 12
    for column, quartile_no, n_values, estimate in estimates:
        values = np.sort(payments[column][np.isfinite(payments[column])])
        assert n_values == len(values)
        if n_values:
            q = quartile_no / 4
            low = math.floor((q - 0.001) * (n_values - 1))
            high = math.ceil((q + 0.001) * (n_values - 1))
            assert values[low] <= estimate <= values[high]
        else:
            assert estimate is None


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    payments = pd.read_parquet(f"{data_dir}/payments.parquet")
    periods = {
        "all": payments,
        **dict(list(payments.groupby(payments.start_time.dt.strftime("%Y-%m")))),
    }
    estimates = collect_sorted_rows(profiling.approx_distinct_counts(spark, data_dir))
    assert len(estimates) == 11 * len(periods)
    for period, column, n_non_null, estimate in estimates:
        values = periods[period][column]
        assert n_non_null == values.count()
        assert estimate == pytest.approx(values.nunique(), rel=0.05)


def test_approx_density_error_is_within_one_percent_of_peak(spark, data_dir):
    exact = (
        run_sql(profiling_sql.VALUE_DENSITY, data_dir)
        .to_pandas()
        .set_index(["series", "point_no"])
        .sort_index()
    )
    estimate = (
        profiling.approx_value_density(spark, data_dir)
        .toPandas()
        .set_index(["series", "point_no"])
        .sort_index()
    )
    assert list(estimate.index) == list(exact.index)
    np.testing.assert_allclose(
        estimate[["x", "bandwidth"]].astype(float), exact[["x", "bandwidth"]]
    )
    for series, curve in exact.density.groupby("series"):
        assert (
            estimate.density[series] - curve[series]
        ).abs().max() <= 0.01 * curve.max()


def test_approx_density_is_accurate_when_values_cluster_between_grid_points(spark):
    """The sampled peak is tiny here, and the cluster's far tail determines the density at adjacent grid points."""
    df = spark.range(200_000).selectExpr(
        "CASE id WHEN 0 THEN 0 WHEN 1 THEN 199 ELSE 100.1 + id / 2e7 END AS x"
    )
    series = {"x": F.col("x").cast("double")}
    exact = np.array(collect_sorted_rows(density_curves(df, series), "x", "density"))
    estimate = np.array(
        collect_sorted_rows(density_curves(df, series, exact=False), "x", "density")
    )
    assert np.abs(estimate - exact).max() <= 0.01 * exact[:, 1].max()


def test_approx_roc_auc_is_within_absolute_error_bound(spark, data_dir):
    exact = sorted(
        tuple(row.values())
        for row in run_sql(evaluation_sql.RUN_ROC_AUC, data_dir).to_pylist()
    )
    expected = [(*counts, pytest.approx(auc, abs=0.005)) for *counts, auc in exact]
    assert collect_sorted_rows(evaluation.approx_roc_auc(spark, data_dir)) == expected
