"""Helpers for reports: small results with one row per column, segment or run, regardless of input size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.columns import ColumnOrName, as_column
from ledgerscore.runtime import create_small_df

# Larger reports raise an error, since a single task holds all of their rows.
MAX_REPORT_ROWS = 100_000


def add_row_number(
    report: DataFrame, output_col: str, *order_by: ColumnOrName
) -> DataFrame:
    """Add a 1-based row number to a report as ``output_col``. For large tables, use ``running_totals``."""
    entries = F.sort_array(
        F.collect_list(
            F.struct(F.struct(*order_by), F.struct(*report.columns).alias("row"))
        )
    )
    size_error = F.raise_error(f"A report has more than {MAX_REPORT_ROWS:,} rows")
    validated = (
        F.when(F.count("*") > MAX_REPORT_ROWS, size_error)
        .otherwise(entries)
        .alias("entries")
    )
    indexed = (
        report.limit(MAX_REPORT_ROWS + 1)
        .agg(validated)
        .selectExpr("posexplode(entries) AS (place, entry)")
    )
    return indexed.selectExpr("entry.row.*", f"place + 1 AS {output_col}")


def desc_nulls_last(column: ColumnOrName) -> Column:
    """Build a sort key for ``add_row_number`` that orders a numeric column descending, with nulls last."""
    column = as_column(column)
    return F.struct(column.isNull(), -column)


def fill_missing_groups(
    report: DataFrame, group_col: str, groups: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return one report row for each of ``groups``, filling missing ``count_cols`` with zero."""
    all_groups = create_small_df(
        report.sparkSession, [(group,) for group in groups], f"{group_col} string"
    )
    return all_groups.join(report, group_col, "left").fillna(0, list(count_cols))
