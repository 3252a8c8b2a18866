"""Payment counts over time, in UTC. Payments with a null timestamp are skipped; all others count, valid or not.

The volume functions accept raw payments, or the much smaller output of ``count_payments_by_hour`` with a ``weight``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.calendar import WEEKDAYS, hour_start, utc_date, utc_hour


def count_payments_by_hour(payments: DataFrame) -> DataFrame:
    """Return the ``start_time`` and payment count ``n`` of each hour that has payments."""
    return payments.groupBy(hour_start("start_time").alias("start_time")).agg(
        F.count("*").alias("n")
    )


def compute_daily_volume(payments: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count payments per calendar date, omitting dates with none. Also supports streaming DataFrames."""
    by_date = payments.filter(F.isnotnull("start_time")).groupBy(
        utc_date("start_time").alias("txn_date")
    )
    return by_date.agg(F.sum(F.lit(weight)).alias("n_rows"))


def compute_hourly_volume(payments: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count payments per hour of the day, omitting hours with none."""
    by_hour = payments.filter(F.isnotnull("start_time")).groupBy(
        utc_hour("start_time").alias("txn_hour")
    )
    return by_hour.agg(F.sum(F.lit(weight)).alias("n_rows"))


def compute_weekday_volume(payments: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count payments per day of the week. Always returns seven rows, with Monday as 0."""
    weekdays = payments.select(
        F.weekday(utc_date("start_time")).alias("day"), F.lit(weight).alias("n")
    )
    entries = [
        F.struct(
            F.lit(weekday_no).alias("weekday_no"),
            F.lit(name).alias("weekday_name"),
            F.expr(f"coalesce(sum(n) FILTER (WHERE day = {weekday_no}), 0) AS n_rows"),
        )
        for weekday_no, name in enumerate(WEEKDAYS)
    ]
    return weekdays.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))
