"""Recency, frequency and monetary value (RFM) metrics per customer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.functions.calendar import add_days, elapsed_days, next_month_start
from ledgerscore.operators.customers import ACTIVITY_AGGREGATES, summarize_customers
from ledgerscore.runtime import materialize
from ledgerscore.schema import RFM

SNAPSHOT_OFFSET_DAYS = 1


def aggregate_customer_activity(payments: DataFrame) -> DataFrame:
    """Compute each customer's snapshot-independent RFM inputs: ``latest_time``, ``frequency`` and ``monetary``."""
    return summarize_customers(payments, ACTIVITY_AGGREGATES)


def compute_snapshot_micros(
    activity: DataFrame, offset_days: int = SNAPSHOT_OFFSET_DAYS
) -> int | None:
    """Return the reference time for recency in epoch microseconds: the latest payment time plus ``offset_days``."""
    return activity.agg(
        F.unix_micros(add_days(F.max("latest_time"), offset_days))
    ).first()[0]


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal. Takes epoch microseconds because collected datetimes lose their time zone."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def with_recency(activity: DataFrame, snapshot_micros: int | None) -> DataFrame:
    """Add ``recency`` in whole days. It is negative for a customer who paid after the snapshot."""
    return activity.withColumn(
        "recency", elapsed_days("latest_time", timestamp_literal(snapshot_micros))
    )


def compute_customer_rfm(
    payments: DataFrame, offset_days: int = SNAPSHOT_OFFSET_DAYS
) -> DataFrame:
    """Compute each customer's RFM values as of ``offset_days`` after the ledger's latest valid payment."""
    activity = materialize(aggregate_customer_activity(payments))
    snapshot = compute_snapshot_micros(activity, offset_days)
    return with_recency(activity, snapshot).select(
        "customer_id", timestamp_literal(snapshot).alias("snapshot_time"), *RFM
    )


def compute_monthly_rfm(payments: DataFrame) -> DataFrame:
    """Compute each customer's month-end RFM snapshot for every month in which the ledger has payments.

    Payments are aggregated to one row per customer and active month, so the number of months bounds every
    window and array. Each row is then forward-filled through inactive months until the customer's next active one.
    """
    with_month = payments.withColumn("month_end", next_month_start("start_time"))
    monthly = materialize(
        summarize_customers(
            with_month, ACTIVITY_AGGREGATES, keys=["customer_id", "month_end"]
        )
    )
    month_ends = monthly.agg(F.sort_array(F.collect_set("month_end"))).scalar()
    customer_window = Window.partitionBy("customer_id").orderBy("month_no")
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = monthly.withColumn(
        "month_no", F.array_position(month_ends, F.col("month_end")).cast("int")
    ).select(
        "customer_id",
        "month_no",
        F.lead("month_no").over(customer_window).alias("next_month_no"),
        "latest_time",
        F.sum("frequency").over(cumulative_window).alias("frequency"),
        F.sum("monetary").over(cumulative_window).alias("monetary"),
    )
    n_months = F.coalesce("next_month_no", F.size(month_ends) + 1) - F.col("month_no")
    forward_filled = cumulative.withColumn(
        "snapshot_time", F.explode(F.slice(month_ends, F.col("month_no"), n_months))
    )
    recency = elapsed_days("latest_time", "snapshot_time")
    return forward_filled.withColumn("recency", recency).select(
        "snapshot_time", "customer_id", *RFM
    )
