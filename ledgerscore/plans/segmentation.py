"""Fit, refit and analyse the customer segments used to derive the risk label."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscore.models.clustering import N_SEGMENTS, SegmentFit, SegmentFitter
from ledgerscore.models.segments import Segments
from ledgerscore.operators.customers import ACTIVITY_AGGREGATES, summarize_customers
from ledgerscore.operators.reports import desc_nulls_last, add_row_number
from ledgerscore.operators.rfm import (
    aggregate_customer_activity,
    timestamp_literal,
    compute_monthly_rfm,
)
from ledgerscore.runtime import map_concurrently, materialize, create_small_df
from ledgerscore.schema import FIELDS, LABEL, RFM, Field
from ledgerscore.sources.ledger import read_ledger
from ledgerscore.sources.versions import Version, publish

_CLUSTERS_SCHEMA = (
    "k int, cluster_no int, recency_z double, frequency_z double, monetary_z double, "
    "n_customers bigint, inertia double, high_risk boolean, total_customers bigint"
)


def fit_segments(
    payments: DataFrame, output_path: str, n_segments: int = N_SEGMENTS
) -> Version:
    """Fit segments to a ledger and publish them as ``model_segments``, with summary statistics as ``clusters``.

    The last segment, whose centroid has the highest recency, is marked as high risk.
    """
    spark = payments.sparkSession
    fit = SegmentFitter(materialize(aggregate_customer_activity(payments))).fit(
        n_segments
    )
    segments = replace(fit.segments, high_risk=frozenset(sorted(fit.members)[-1:]))
    clusters = _describe_fits(spark, {n_segments: fit}).drop("k")
    return publish(
        spark, output_path, model_segments=segments.to_table(spark), clusters=clusters
    )


def label_ledger(payments: DataFrame, output_path: str) -> Version:
    """Fit segments to a ledger and publish them as ``model_segments``, along with its customers' ``labels``."""
    spark = payments.sparkSession
    activity = materialize(aggregate_customer_activity(payments))
    segments = SegmentFitter(activity).fit().segments
    return publish(
        spark,
        output_path,
        model_segments=segments.to_table(spark),
        labels=_label_customers(activity, segments),
    )


def label_exports(
    spark: SparkSession,
    exports_path: str,
    segments_path: str,
    output_path: str,
    fields: Sequence[Field] = FIELDS,
) -> Version:
    """Publish ``labels`` for the customers in CSV exports, using saved segments without refitting them."""
    segments = Segments.load(spark, segments_path)
    activity = aggregate_customer_activity(
        read_ledger(spark, exports_path, "csv", fields)
    )
    return publish(spark, output_path, labels=_label_customers(activity, segments))


def refit_segments(
    payments: DataFrame, saved_segments: Segments, output_path: str
) -> Version:
    """Refit segments from their saved centroids. Publishes ``model_segments`` and the assignments as ``members``."""
    spark = payments.sparkSession
    activity = materialize(aggregate_customer_activity(payments))
    segments = SegmentFitter(activity).refit(saved_segments.centres).segments
    members = segments.assign(activity).select("customer_id", "cluster_no", LABEL)
    return publish(
        spark, output_path, model_segments=segments.to_table(spark), members=members
    )


def compare_segment_counts(
    payments: DataFrame, k_values: Sequence[int] = range(2, 7)
) -> DataFrame:
    """Fit segments for each ``k`` and return cluster statistics, including inertia for the elbow method."""
    spark = payments.sparkSession
    fitter = SegmentFitter(materialize(aggregate_customer_activity(payments)))
    fits = map_concurrently(spark, fitter.fit, k_values)
    return _describe_fits(spark, dict(zip(k_values, fits)))


def profile_segments(payments: DataFrame, segments: Segments) -> DataFrame:
    """Return each segment's current size and mean RFM values, flagging the one with the highest mean recency."""
    by_cluster = segments.assign(aggregate_customer_activity(payments)).groupBy(
        "cluster_no"
    )
    means = by_cluster.agg(
        F.count("*").alias("n_customers"),
        *(F.avg(metric).alias(f"mean_{metric}") for metric in RFM),
    )
    profiles = _fill_missing_segments(means, segments).fillna({"n_customers": 0})
    ranked = add_row_number(
        profiles, "place", desc_nulls_last("mean_recency"), "cluster_no"
    )
    return ranked.selectExpr(
        *profiles.columns, "place = 1 AND n_customers > 0 AS is_stalest"
    )


def backtest_segments(payments: DataFrame, segments: Segments) -> DataFrame:
    """Assign customers to segments using pre-snapshot payments, and count how many in each segment paid again."""
    flagged = payments.withColumn(
        "is_earlier", F.col("start_time") < timestamp_literal(segments.snapshot)
    )
    pre_snapshot_aggregates = {
        name: f"{sql} FILTER (WHERE is_earlier)"
        for name, sql in ACTIVITY_AGGREGATES.items()
    }
    customers = summarize_customers(
        flagged,
        {
            **pre_snapshot_aggregates,
            "later": "sum(txn_value) FILTER (WHERE NOT is_earlier)",
        },
    )
    outcomes = (
        segments.assign(customers.filter("frequency > 0"))
        .groupBy("cluster_no")
        .agg(
            F.count("*").alias("n_customers"),
            F.count("later").alias("n_returned"),
            (F.count("later") / F.count("*")).alias("return_rate"),
            F.sum("later").alias("later_monetary"),
        )
    )
    return _fill_missing_segments(outcomes, segments).fillna(
        0, ["n_customers", "n_returned", "later_monetary"]
    )


def count_segment_transitions(payments: DataFrame, segments: Segments) -> DataFrame:
    """Count segment transitions between consecutive month ends. New customers have a null ``from_cluster``."""
    assignments = compute_monthly_rfm(payments).withColumn(
        "to_cluster", segments.nearest()
    )
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_time")
    transitions = assignments.withColumn(
        "from_cluster", F.lag("to_cluster").over(customer_window)
    )
    return transitions.groupBy("snapshot_time", "from_cluster", "to_cluster").agg(
        F.count("*").alias("n_customers")
    )


def _label_customers(activity: DataFrame, segments: Segments) -> DataFrame:
    """Return customers with their RFM values, segment and label. Segments saved without means give null z-scores."""
    scaling_params = zip(RFM, segments.means, segments.spreads)
    z_scores = [
        ((F.col(metric) - F.lit(mean)) / stddev).alias(f"{metric}_z")
        for metric, mean, stddev in scaling_params
    ]
    return segments.assign(activity).select(
        "customer_id", *RFM, *z_scores, F.col("cluster_no").cast("int"), LABEL
    )


def _fill_missing_segments(results: DataFrame, segments: Segments) -> DataFrame:
    return (
        segments.to_table(results.sparkSession)
        .select("cluster_no", "high_risk")
        .join(results, "cluster_no", "left")
    )


def _describe_fits(spark: SparkSession, fits: Mapping[int, SegmentFit]) -> DataFrame:
    """Return one row per fit and cluster, with its centroid as z-scores. The last cluster has the highest recency."""
    rows = []
    for k, fit in fits.items():
        segments = fit.segments
        total_customers = sum(stats.n_customers for stats in fit.members.values())
        for cluster_no, stats in fit.members.items():
            dimensions = zip(
                segments.centres[cluster_no], segments.means, segments.spreads
            )
            centroid = [(value - mean) / stddev for value, mean, stddev in dimensions]
            rows.append(
                (
                    k,
                    cluster_no,
                    *centroid,
                    stats.n_customers,
                    stats.inertia,
                    cluster_no == max(fit.members),
                    total_customers,
                )
            )
    return create_small_df(spark, rows, _CLUSTERS_SCHEMA)
