"""Customer aggregates computed from valid payments, and RFM segmentation queries."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.models.scaling import Scaling
from ledgerscore.models.segments import Segments
from ledgerscore.operators import customers, rfm
from ledgerscore.plans import features, segmentation
from ledgerscore.runtime import new_scratch_path
from ledgerscore.schema import LABEL, RFM
from ledgerscore.sources.tables import read_table, read_tables


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer."""
    return rfm.compute_customer_rfm(read_table(spark, data_dir, "payments"))


def scale_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize RFM values across customers to the z-scores used to fit segments."""
    rfm_df = customer_rfm(spark, data_dir)
    return (
        Scaling.fit(rfm_df, RFM)
        .apply(rfm_df)
        .selectExpr("customer_id", *(f"{name} AS {name}_z" for name in RFM))
    )


def rfm_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each customer's RFM values as of each month end."""
    return rfm.compute_monthly_rfm(read_table(spark, data_dir, "payments"))


def customer_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean, count and sample standard deviation of signed amounts per customer."""
    return customers.summarize_customers(
        read_table(spark, data_dir, "payments"), customers.AMOUNT_AGGREGATES
    )


def last_payment_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last payment in input order, flagging whether it is also their latest by timestamp."""
    return customers.last_payments(read_table(spark, data_dir, "payments"))


def enrich_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid payment with date parts and the customer's amount aggregates and label."""
    return customers.enrich_payments(
        *read_tables(spark, data_dir, "payments", "risk_labels")
    )


def build_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per customer, labelled high risk if k-means puts them in the stalest segment."""
    payments = read_table(spark, data_dir, "payments")
    return features.build_customer_table(
        payments, new_scratch_path(spark, "customer-table")
    ).read("customers")


def fit_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save three segments, and return the centroid, size and inertia of each."""
    payments = read_table(spark, data_dir, "payments")
    return segmentation.fit_segments(
        payments, new_scratch_path(spark, "segments")
    ).read("clusters")


def refit_segments_from_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the stored segments on the current ledger, save them, and return each customer's segment and label."""
    payments = read_table(spark, data_dir, "payments")
    stored_segments = Segments.load(spark, data_dir)
    return segmentation.refit_segments(
        payments, stored_segments, new_scratch_path(spark, "segments")
    ).read("members")


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters fitted for k = 2 to 6, to validate the choice of three segments."""
    return segmentation.compare_segment_counts(read_table(spark, data_dir, "payments"))


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer the nearest stored segment and its label, without refitting."""
    activity = rfm.aggregate_customer_activity(read_table(spark, data_dir, "payments"))
    return (
        Segments.load(spark, data_dir)
        .assign(activity)
        .select("customer_id", *RFM, "cluster_no", LABEL)
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored segments' current sizes and means, to check the high-risk one is still least recently active."""
    return segmentation.profile_segments(
        read_table(spark, data_dir, "payments"), Segments.load(spark, data_dir)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month customer transitions between stored segments."""
    return segmentation.count_segment_transitions(
        read_table(spark, data_dir, "payments"), Segments.load(spark, data_dir)
    )


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the risk label by counting customers in each stored segment who paid again after its snapshot."""
    return segmentation.backtest_segments(
        read_table(spark, data_dir, "payments"), Segments.load(spark, data_dir)
    )
