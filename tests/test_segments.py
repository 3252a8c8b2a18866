"""Test that fitted segments reach a k-means local optimum and can be saved and reused."""

import numpy as np
import pandas as pd
import pytest

from ledgerscore.models.clustering import SegmentFitter
from ledgerscore.models.segments import Segments
from ledgerscore.operators.rfm import aggregate_customer_activity
from ledgerscore.plans import features, segmentation
from ledgerscore.queries import customers, customers_sql
from ledgerscore.runtime import create_small_df
from ledgerscore.schema import FIELD_NAMES, RFM
from ledgerscore.sources.tables import read_table
from tests import brute_force
from tests.builders import make_ledger, make_payment, collect_sorted_rows, utc
from tests.comparison import assert_same_rows, run_sql

CENTROID_COLUMNS = [f"{axis}_z" for axis in RFM]


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_local_optimum(clusters, points, k):
    clusters = clusters.sort_values("cluster_no")
    distances = brute_force.squared_distances(points, clusters[CENTROID_COLUMNS])
    assignments = distances.argmin(axis=1)
    assert list(clusters.cluster_no) == list(range(k))
    assert clusters.recency_z.is_monotonic_increasing
    assert list(clusters.high_risk) == [False] * (k - 1) + [True]
    assert list(clusters.n_customers) == list(np.bincount(assignments))
    assert set(clusters.total_customers) == {len(points)}
    np.testing.assert_allclose(
        clusters.inertia, np.bincount(assignments, distances.min(axis=1)), atol=1e-9
    )
    np.testing.assert_allclose(
        clusters[CENTROID_COLUMNS], points.groupby(assignments).mean(), atol=0.02
    )


def test_three_segment_fit_reaches_local_optimum(spark, data_dir):
    points = brute_force.z_scores(brute_force.compute_rfm_points(data_dir))
    assert_local_optimum(
        customers.fit_rfm_segments(spark, data_dir).toPandas(), points, 3
    )


def test_segment_count_sweep_reaches_local_optimum_for_each_k(spark, data_dir):
    points = brute_force.z_scores(brute_force.compute_rfm_points(data_dir))
    clusters_by_k = dict(
        list(customers.segment_count_sweep(spark, data_dir).toPandas().groupby("k"))
    )
    assert list(clusters_by_k) == [2, 3, 4, 5, 6]
    for k, clusters in clusters_by_k.items():
        assert_local_optimum(clusters, points, k)


def test_no_empty_segments_given_enough_distinct_points(spark):
    amounts = [1.0] * 40 + [2.0, 1e2, 1e4, 1e6, 1e8]
    payments = make_ledger(
        spark,
        [
            make_payment(customer_id=f"c{i}", amount=amount)
            for i, amount in enumerate(amounts)
        ],
    )
    sizes = collect_sorted_rows(
        segmentation.compare_segment_counts(payments, [6, 7]), "k", "n_customers"
    )
    assert sizes == [(k, size) for k in (6, 7) for size in (1, 1, 1, 1, 1, 40)]


def test_outliers_do_not_inflate_high_risk_segment(spark):
    rows = [
        (f"c{n}", utc("2024-01-01" if n % 3 == 0 else "2024-06-01"), 3, 100.0 + n)
        for n in range(300)
    ]
    rows += [
        ("busiest", utc("2024-06-01"), 10**5, 1e8),
        ("richest", utc("2024-06-01"), 3, 8e7),
    ]
    schema = (
        "customer_id string, latest_time timestamp, frequency bigint, monetary double"
    )
    fitter = SegmentFitter(create_small_df(spark, rows, schema))
    assert {fitter.fit(seed=seed).members[2].n_customers for seed in (0, 10, 20)} == {
        100
    }


def test_refit_matches_lloyds_algorithm_from_stored_centroids(spark, data_dir):
    points = brute_force.compute_rfm_points(data_dir)
    stored = pd.read_parquet(f"{data_dir}/model_segments.parquet").sort_values(
        "cluster_no"
    )
    stddevs = points.std(ddof=0).to_numpy()
    clusters = brute_force.run_lloyd_kmeans(
        points / stddevs, stored[[f"{axis}_centre" for axis in RFM]] / stddevs
    )
    least_recent_cluster = points.recency.groupby(clusters).mean().idxmax()
    expected = sorted(zip(points.index, clusters, clusters == least_recent_cluster))
    assert (
        collect_sorted_rows(customers.refit_segments_from_stored(spark, data_dir))
        == expected
    )


def test_refit_preserves_centroid_of_empty_cluster(spark, tmp_path):
    distant_centroid = (1e6, 1e6, 1e6)
    stored = Segments(
        0, {4: (0.0, 1.0, 1.0), 9: distant_centroid}, frozenset([9]), (1.0, 1.0, 1.0)
    )
    payments = make_ledger(
        spark,
        [
            make_payment(customer_id="A", amount=1),
            make_payment(customer_id="B", amount=3),
        ],
    )
    refitted = Segments.load(
        spark, segmentation.refit_segments(payments, stored, str(tmp_path)).folder
    )
    assert refitted.centres == {4: (1.0, 1.0, 2.0), 9: distant_centroid}
    assert refitted.high_risk == {4}


def test_assign_breaks_ties_by_lowest_cluster_no_and_allows_negative_recency(spark):
    snapshot_micros = int(utc("2024-03-10T11:00:00").timestamp()) * 1_000_000
    segments = Segments(
        snapshot_micros,
        {7: (0, 1, 99), 2: (0, 1, 101)},
        frozenset([2]),
        (1.0, 1.0, 1.0),
    )
    payments_after_snapshot = make_ledger(
        spark, [make_payment(start_time="2024-03-10T12:00:00", amount=100)]
    )
    assigned_df = segments.assign(aggregate_customer_activity(payments_after_snapshot))
    assert collect_sorted_rows(
        assigned_df, "recency", "cluster_no", "is_high_risk"
    ) == [(-1, 2, 1)]


def test_customer_table_labels_least_recent_cluster_high_risk(spark, data_dir):
    customers_df = customers.build_customer_table(spark, data_dir)
    last_payments = run_sql(customers_sql.LAST_PAYMENT_PER_CUSTOMER, data_dir)
    amount_stats = run_sql(customers_sql.CUSTOMER_AMOUNT_STATS, data_dir)
    assert_same_rows(
        customers_df.select(*FIELD_NAMES), last_payments.select(FIELD_NAMES)
    )
    assert_same_rows(customers_df.select(*amount_stats.column_names), amount_stats)

    pdf = customers_df.toArrow().to_pandas().set_index("customer_id")
    times = pdf.start_time.dt.tz_convert("UTC").dt
    assert all(
        (pdf[f"txn_{part}"] == getattr(times, part)).all()
        for part in ("hour", "day", "month", "year")
    )
    points = brute_force.z_scores(brute_force.compute_rfm_points(data_dir)).loc[
        pdf.index
    ]
    centroids = points.groupby(pdf.cluster_no).mean()
    assert list(centroids.index) == [0, 1, 2]
    assert (
        brute_force.squared_distances(points, centroids).argmin(axis=1)
        == pdf.cluster_no
    ).mean() >= 0.99
    assert (pdf.is_high_risk == (pdf.cluster_no == centroids.recency.idxmax())).all()


def test_labels_are_reproducible_after_repartition_and_from_saved_segments(
    spark, small_dir, tmp_path
):
    payments = read_table(spark, small_dir, "payments")
    fitted = features.build_customer_table(payments, str(tmp_path))
    repartitioned = features.build_customer_table(
        payments.repartition(7), str(tmp_path)
    )
    from_saved = features.build_customer_table(
        payments, str(tmp_path), Segments.load(spark, fitted.folder)
    )
    assert_same_rows(repartitioned.read("customers"), fitted.read("customers"))
    assert_same_rows(from_saved.read("customers"), fitted.read("customers"))


@pytest.mark.parametrize(
    "query",
    [
        customers.build_customer_table,
        customers.fit_rfm_segments,
        customers.refit_segments_from_stored,
        customers.segment_count_sweep,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
