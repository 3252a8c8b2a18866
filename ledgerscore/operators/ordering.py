"""Running totals and ranks within groups that are too large for one task.

A window partitioned by group sends the whole group to one task. These operators range-partition the
sort key into slices instead. Running sums are computed within each slice, then offset by the totals
of the preceding slices, held in a small table with one row per group and slice.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerscore.runtime import materialize, get_shuffle_partitions

ROWS_PER_SLICE = 100_000
SLICES_PER_PARTITION = 8

SLICE = "slice_no"


def running_totals(
    rows: DataFrame, group_cols: Sequence[str], order_col: str, weights: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_before``, the sum over a group's preceding rows, and ``<weight>_total``, the group total.

    ``order_col`` may have any sortable type but must be unique within a group. Group columns must be non-null.
    A plain window is used only when the input fits in a single slice.
    """
    rows = materialize(rows)
    n_rows = rows.count()
    if n_rows > ROWS_PER_SLICE:
        return running_totals_by_slice(
            _with_balanced_slices(rows, order_col, n_rows),
            group_cols,
            order_col,
            weights,
        )
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        *(
            exclusive_running_sum(weight, window).alias(f"{weight}_before")
            for weight in weights
        ),
        *(
            F.sum(weight).over(full_window).alias(f"{weight}_total")
            for weight in weights
        ),
    )


def running_totals_by_slice(
    rows: DataFrame, group_cols: Sequence[str], order_col: str, weights: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` using an existing ``slice_no``, which must be non-decreasing in ``order_col``."""
    keys = [*group_cols, SLICE]
    group_window = Window.partitionBy(*group_cols).orderBy(SLICE)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_sums = rows.groupBy(*keys).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    slice_offsets = slice_sums.select(
        *keys,
        *(
            exclusive_running_sum(weight, group_window).alias(f"{weight}_before")
            for weight in weights
        ),
        *(
            F.sum(weight).over(full_window).alias(f"{weight}_total")
            for weight in weights
        ),
    )
    slice_window = Window.partitionBy(*keys).orderBy(order_col)
    totals = {
        f"{weight}_before": F.col(f"{weight}_before")
        + exclusive_running_sum(weight, slice_window)
        for weight in weights
    }
    return rows.join(slice_offsets, keys).withColumns(totals).drop(SLICE)


def exclusive_running_sum(weight: str, window: WindowSpec) -> Column:
    """Sum a column over the preceding rows of an ordered window, returning 0 for the first row."""
    return F.coalesce(
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def max_slices(rows: DataFrame) -> int:
    """Return the slice limit: enough to balance the shuffle partitions, but few enough to sum in one task."""
    return SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)


def _with_balanced_slices(rows: DataFrame, order_col: str, n_rows: int) -> DataFrame:
    """Add ``slice_no``, the number of pivots at or below each row's sort key, using binary search.

    The pivots are the keys with the lowest hashes. This sample follows the data distribution even
    under skew, and is deterministic across partitionings and retries.
    """
    n_slices = min(math.ceil(n_rows / ROWS_PER_SLICE), max_slices(rows))
    normalized_hash = F.xxhash64(order_col) / 2.0**64 + 0.5
    # Pre-filter so that each task does not emit its own full list of pivot candidates.
    candidates = rows.select(order_col).filter(
        normalized_hash <= (2 * n_slices + 20) / n_rows
    )
    sampled = candidates.orderBy(normalized_hash, order_col).limit(n_slices - 1)
    pivots = sampled.agg(F.sort_array(F.collect_list(order_col))).scalar()
    rows = rows.withColumn(SLICE, F.lit(0))
    for level in reversed(range((n_slices - 1).bit_length())):
        candidate_slice = F.col(SLICE) + 2**level
        at_or_above_pivot = F.get(pivots, candidate_slice - 1) <= F.col(order_col)
        rows = rows.withColumn(
            SLICE, F.when(at_or_above_pivot, candidate_slice).otherwise(F.col(SLICE))
        )
    return rows
