"""UTC date and time functions. Values are computed from the Unix epoch, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerscore.functions.columns import ColumnOrName

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (
        F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def time_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the hour, day of month, month and year of a payment timestamp, keyed by feature name."""
    date = utc_date(timestamp)
    return {
        "txn_hour": utc_hour(timestamp),
        "txn_day": F.dayofmonth(date),
        "txn_month": F.month(date),
        "txn_year": F.year(date),
    }


def weekday_name(date: ColumnOrName) -> Column:
    """Return the full English weekday name of a date."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(date))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def next_month_start(timestamp: ColumnOrName) -> Column:
    """Return midnight UTC on the first day of the month following ``timestamp``."""
    last_day = F.unix_date(F.last_day(utc_date(timestamp))).cast("bigint")
    return F.timestamp_seconds((last_day + 1) * SECONDS_PER_DAY)


def add_days(timestamp: ColumnOrName, days: int) -> Column:
    """Add ``days`` 24-hour periods to a timestamp, preserving its UTC time of day."""
    return F.timestamp_micros(F.unix_micros(timestamp) + days * MICROS_PER_DAY)


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the 24-hour periods from ``start`` to ``end``, rounding down: 26 hours returns 1, and -1 hour returns -1."""
    elapsed_micros = F.unix_micros(end) - F.unix_micros(start)
    day_micros = F.lit(MICROS_PER_DAY)
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, day_micros), day_micros
    )
