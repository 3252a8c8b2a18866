"""Numeric expressions that treat null, NaN and infinite values as missing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerscore.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast a value to double, returning null if it is NaN or infinite."""
    value = as_column(value).cast("double")
    return F.when(is_finite(value), value)


def magnitude(value: ColumnOrName) -> Column:
    """Return the absolute value, or null if it is not finite."""
    return F.abs(finite_or_null(value))


def log_magnitude(value: ColumnOrName) -> Column:
    """Return ``ln(1 + |value|)``, or null for zero, which cannot be shown on a log scale."""
    abs_value = magnitude(value)
    return F.when(abs_value > 0, F.log1p(abs_value))


def percent(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``value`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(as_column(value) * 100.0, total)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two counts as decimals, since the product of counts in the billions can overflow a bigint."""
    return as_column(left).cast("decimal(18,0)") * as_column(right).cast(
        "decimal(18,0)"
    )


def rounded_sort_key(value: ColumnOrName, decimals: int) -> Column:
    """Return a sort key that treats values as equal if they match when rounded to ``decimals`` places."""
    return F.rint(as_column(value) * 10.0**decimals)
