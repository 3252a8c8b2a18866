"""Build a suffix array and longest common prefix (LCP) array over many sequences, using only DataFrame operations.

The sequences are concatenated: each symbol has a global ``position``, and ``length`` is the number of symbols from
there to the end of its sequence. A suffix's ``rank`` is the number of suffixes that sort before it, so equal suffixes
have the same rank. Each iteration is written out by ``materialize``, so losing an executor requires recomputing at
most part of one iteration.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.llm.corpus import Materializer, stash
from ledgerscore.operators.joins import join_skewed_keys
from ledgerscore.operators.ordering import SLICE, max_slices, running_totals_by_slice

MIN_SLICE_WIDTH = 200


def rank_suffixes(symbols: DataFrame, materialize: Materializer = stash) -> DataFrame:
    """Sort all suffixes by prefix doubling (Manber and Myers, 1993).

    ``symbols`` has columns ``position``, ``length``, ``rank`` (count of smaller symbols) and ``size`` (count of equal
    symbols). The result has the final ``rank`` and a ``ranks`` array for prefixes of 1, 2, 4, ... symbols. Each
    iteration sorts tied suffixes by the rank of the prefix's second half. A sequence is finished once none of its
    suffixes is tied with a non-identical suffix, so later iterations only process long repeats.
    """
    slice_width = compute_slice_width(symbols)
    prefix_length = 1
    finished_dfs = []
    ranked_df = symbols.selectExpr(
        "position", "length", "rank", "size", "cast(array() AS array<bigint>) AS ranks"
    )
    while True:
        suffixes = materialize(_with_next_rank(ranked_df, prefix_length))
        finished_dfs.append(
            suffixes.filter("NOT is_needed").select(
                "position", "length", "rank", "ranks"
            )
        )
        tied_df = suffixes.filter("is_open")
        (max_tie_size,) = tied_df.agg(F.max("size")).first()
        if max_tie_size is None:
            return reduce(DataFrame.unionByName, finished_dfs)
        reranked_df = (
            _rank_ties_by_slice(tied_df, slice_width)
            if max_tie_size > slice_width
            else _rank_ties_by_window(tied_df)
        )
        updated_df = reranked_df.selectExpr(
            "position", "length", "new_rank AS rank", "size", "ranks"
        )
        ranked_df = updated_df.unionByName(
            suffixes.filter("is_needed AND NOT is_open").select(*updated_df.columns)
        )
        prefix_length = 2 * prefix_length


def compute_lcp(
    suffixes: DataFrame, distinct_suffixes: DataFrame, materialize: Materializer = stash
) -> DataFrame:
    """Return each suffix's common prefix length (``lcp``) with its predecessor, for every ``rank`` but the lowest.

    ``distinct_suffixes`` has one row of ``suffixes`` per rank, with that rank's row count in ``size``. Two suffixes
    whose first ``k`` ranks match share at least 2^(k-1) but fewer than 2^k symbols. Both cursors advance by 2^(k-1)
    and are compared again, so the number of iterations is logarithmic in the length of the longest repeat.
    """
    cursor_expr = "struct(position, length, ranks)"
    predecessors = distinct_suffixes.selectExpr(
        "rank + size AS rank", f"{cursor_expr} AS one"
    )
    pairs = distinct_suffixes.selectExpr(
        "rank", f"{cursor_expr} AS other", "0L AS lcp"
    ).join(predecessors, "rank")
    cursors = suffixes.selectExpr("position", f"{cursor_expr} AS cursor")
    finished_dfs = []
    while True:
        n_equal_expr = "size(filter(zip_with(one.ranks, other.ranks, (a, b) -> a = b), same -> same))"
        jumps = pairs.withColumn("jump", F.expr(f"shiftleft(1L, {n_equal_expr}) DIV 2"))
        advanced_pairs = materialize(
            jumps.selectExpr(
                "rank",
                "lcp + jump AS lcp",
                "array(one.position + jump, other.position + jump) AS positions",
                "jump > 1 AND jump < least(one.length, other.length) AS goes_on",
            )
        )
        finished_dfs.append(advanced_pairs.filter("NOT goes_on").select("rank", "lcp"))
        if advanced_pairs.filter("goes_on").isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs)
        next_positions = advanced_pairs.filter("goes_on").selectExpr(
            "rank", "lcp", "explode(positions) AS position"
        )
        grouped_cursors = next_positions.join(cursors, "position").groupBy(
            "rank", "lcp"
        )
        pairs = grouped_cursors.agg(
            F.min("cursor").alias("one"), F.max("cursor").alias("other")
        )


def assign_lcp_intervals(
    entries: DataFrame, min_lcp: int, slice_width: int
) -> DataFrame:
    """Assign an ``interval`` id to each run of ranks in which every ``lcp`` after the first is at least ``min_lcp``.

    Each interval contains all suffixes that start with the same ``min_lcp`` symbols.
    """
    is_interval_start = (F.coalesce("lcp", F.lit(0)) < min_lcp).cast("int")
    sliced_df = entries.withColumns(
        {"opens": is_interval_start, SLICE: slice_index("rank", slice_width)}
    )
    running_totals = running_totals_by_slice(sliced_df, [], "rank", ["opens"])
    return running_totals.selectExpr(
        *entries.columns, "opens_before + opens AS interval"
    )


def compute_slice_width(suffixes: DataFrame) -> int:
    """Return the number of consecutive ranks per window partition, sized to spread large tie groups across tasks."""
    return max(suffixes.count() // max_slices(suffixes) + 1, MIN_SLICE_WIDTH)


def slice_index(sql_expr: str, slice_width: int) -> Column:
    """Return the slice index of a numeric SQL expression.

    The result is non-nullable because joining on a nullable index would add a filter and repeat a shuffle.
    """
    return F.expr(f"coalesce({sql_expr} DIV {slice_width}, 0)")


def _with_next_rank(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Append the current prefix rank to ``ranks`` and add ``next_rank`` for the next ``prefix_length`` symbols.

    ``next_rank`` is -1 past the end of the sequence. A suffix is unresolved (``is_open``) until its rank is unique or
    it has been compared past its end. Resolving it requires the rest of its sequence (``is_needed``).
    """
    state_cols = {
        "ranks": F.array_append("ranks", F.col("rank")),
        "is_open": F.expr(f"size > 1 AND length >= {prefix_length}"),
        "end": F.expr("position + length"),
    }
    sequence_window = Window.partitionBy("end").orderBy("position")
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "next_rank": F.lead("rank", prefix_length, -1).over(sequence_window),
        "is_needed": F.max("is_open").over(unbounded_window),
    }
    return suffixes.withColumns(state_cols).withColumns(window_cols).drop("end")


def _rank_ties_by_window(tied_df: DataFrame) -> DataFrame:
    """Add ``new_rank`` and update ``size`` with one window partition per tie group, for groups that fit in a slice."""
    rank_window = Window.partitionBy("rank").orderBy("next_rank")
    peer_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    new_rank = F.col("rank") + F.rank().over(rank_window) - 1
    return tied_df.withColumns(
        {"new_rank": new_rank, "size": F.count("*").over(peer_window)}
    )


def _rank_ties_by_slice(tied_df: DataFrame, slice_width: int) -> DataFrame:
    """Add ``new_rank`` and update ``size`` for tie groups of any size.

    Equal (``rank``, ``next_rank``) pairs are counted, ranked in slices and joined back using a salted join.
    """
    rank_pair = F.struct("rank", "next_rank").alias("halves")
    pair_counts = tied_df.groupBy("rank", "next_rank").agg(F.count("*").alias("size"))
    sliced_df = pair_counts.withColumn(SLICE, slice_index("next_rank", slice_width))
    running_totals = running_totals_by_slice(sliced_df, ["rank"], "next_rank", ["size"])
    new_ranks = running_totals.select(
        rank_pair, F.expr("rank + size_before AS new_rank"), "size"
    )
    keyed_df = tied_df.select("position", "length", "ranks", rank_pair)
    return join_skewed_keys(keyed_df, new_ranks, "halves", "size", "position")
