"""Deduplicate runs of lines with a suffix array, keeping the first occurrence. Uses no Python UDFs.

Lines are split on ``\\n`` and matched exactly using 128 bits of their SHA-256. Blank lines neither count towards a run
nor interrupt one. A unique line cannot be part of a duplicate run, so the suffix array is built only over the spans
between unique lines, which make up a fraction of the corpus.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.llm.corpus import (
    Materializer,
    brief_stash,
    may_have_duplicate_keys,
    stash,
    unique_column_name,
    with_document_key,
)
from ledgerscore.llm.suffix_array import (
    compute_lcp,
    assign_lcp_intervals,
    rank_suffixes,
    slice_index,
    compute_slice_width,
)
from ledgerscore.operators.joins import join_skewed_keys
from ledgerscore.operators.ordering import SLICE, max_slices, running_totals_by_slice

MIN_LINES = 1

_RUNS_TYPE = "array<struct<first_line: int, last_line: int>>"


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines from ``text``, keeping the first occurrence.

    Occurrences are ordered by document, then by starting line. Blank lines inside a removed span are also removed.
    Adds ``n_lines``, ``n_removed_lines`` and ``removed_runs``, the maximal removed spans as zero-based input line
    numbers. All rows are retained, even if their text becomes empty. Null text stays null and has zero lines.
    Rows with the same id and text are treated as one document and get the same result.
    """
    annotated_df, runs_col = _with_duplicate_runs(docs, min_lines)
    output_columns = {
        "text": _remove_runs(runs_col),
        "n_lines": F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0)).cast(
            "bigint"
        ),
        "n_removed_lines": F.aggregate(
            runs_col,
            F.lit(0).cast("bigint"),
            lambda acc, run: acc + run.last_line - run.first_line + 1,
        ),
        "removed_runs": F.col(runs_col),
    }
    return annotated_df.withColumns(output_columns).drop(runs_col)


def drop_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Deduplicate like ``remove_repeated_lines``, but add no columns and drop documents left blank by the removal."""
    annotated_df, runs_col = _with_duplicate_runs(docs, min_lines)
    should_keep = (F.size(runs_col) == 0) | F.col("text").rlike(r"\S")
    return (
        annotated_df.withColumn("text", _remove_runs(runs_col))
        .filter(should_keep)
        .drop(runs_col)
    )


def _with_duplicate_runs(docs: DataFrame, min_lines: int) -> tuple[DataFrame, str]:
    """Add a column of each document's sorted duplicate runs, and return the DataFrame and the column name.

    This is the only step that shuffles document text.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    keyed_df, key_col = with_document_key(docs)
    runs_col = unique_column_name(keyed_df, "runs")
    with brief_stash(docs.sparkSession) as materialize:
        span_lines = _find_repeated_spans(
            keyed_df.select(F.col(key_col).alias("document"), "text"), materialize
        )
        suffixes = stash(
            rank_suffixes(span_lines, materialize).join(
                span_lines.drop("length", "rank", "size"), "position"
            )
        )
        interval_members = stash(
            _assign_lcp_intervals(suffixes, min_lines, materialize)
        )
    duplicate_runs = _find_duplicate_runs(suffixes, interval_members, min_lines)
    sorted_runs = F.sort_array(
        F.collect_list(F.struct("first_line", "last_line"))
    ).alias(runs_col)
    joined_df = keyed_df.join(
        duplicate_runs.groupBy(F.col("document").alias(key_col)).agg(sorted_runs),
        key_col,
        "left",
    )
    return (
        joined_df.withColumn(
            runs_col, F.coalesce(runs_col, F.array().cast(_RUNS_TYPE))
        ).drop(key_col),
        runs_col,
    )


def _remove_runs(runs_col: str) -> Column:
    """Return the text with the runs removed. The outer transform binds the lines so the text is split only once."""

    def lines_outside_runs(lines: Column) -> Column:
        starts = F.array_prepend(
            F.transform(runs_col, lambda run: run.last_line + 1), 0
        )
        ends = F.array_append(F.col(runs_col).first_line, F.array_size(lines))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    retained_lines = F.transform(F.array(F.split("text", "\n")), lines_outside_runs)[0]
    return F.when(F.size(runs_col) == 0, F.col("text")).otherwise(
        F.array_join(retained_lines, "\n")
    )


def _find_repeated_spans(docs: DataFrame, materialize: Materializer) -> DataFrame:
    """Find spans of consecutive non-unique lines and return one row per line, as input for ``rank_suffixes``.

    ``rank`` identifies the line's content. Each row also has its ``document``, ``line_no`` and ``turn``, the line's
    index among the document's non-blank lines.
    """
    numbered_expr = (
        "transform(split(text, chr(10)), (line, line_no) -> struct(line_no, line))"
    )
    non_blank_lines = docs.selectExpr(
        "document",
        rf"posexplode(filter({numbered_expr}, it -> it.line RLIKE r'\S')) AS (turn, it)",
    )
    lines = non_blank_lines.selectExpr(
        "document",
        "turn",
        "it.line_no",
        "unhex(left(sha2(it.line, 256), 32)) AS digest",
    )
    lines = materialize(
        lines.distinct() if may_have_duplicate_keys(lines, "document") else lines
    )

    duplicate_digests = (
        lines.groupBy("digest").agg(F.count("*").alias("size")).filter("size > 1")
    )
    slice_idx = slice_index(
        "bigint(conv(hex(substring(digest, 1, 4)), 16, 10))", 2**32 // max_slices(lines)
    )
    running_totals = running_totals_by_slice(
        duplicate_digests.withColumn(SLICE, slice_idx), [], "digest", ["size"]
    )
    digest_ranks = materialize(
        running_totals.selectExpr("digest", "size", "size_before AS rank")
    )
    ranked_lines = join_skewed_keys(
        lines.withColumn("place", F.struct("document", "turn")),
        digest_ranks,
        "digest",
        "size",
        "place",
    )

    span_id = F.col("turn") - F.row_number().over(
        Window.partitionBy("document").orderBy("turn")
    )
    suffix_length = (
        F.max("turn").over(Window.partitionBy("document", "stretch"))
        - F.col("turn")
        + 1
    )
    span_lines = ranked_lines.withColumn("stretch", span_id).withColumn(
        "length", suffix_length
    )
    indexed_lines = span_lines.sortWithinPartitions("document", "turn").withColumn(
        "position", F.monotonically_increasing_id()
    )
    return materialize(
        indexed_lines.select(
            "position", "length", "rank", "size", "document", "turn", "line_no"
        )
    )


def _assign_lcp_intervals(
    suffixes: DataFrame, min_lines: int, materialize: Materializer
) -> DataFrame:
    """Return distinct suffixes of at least ``min_lines`` lines with ``lcp``, ``interval`` and earliest ``origin``."""
    earliest = F.min(
        F.struct(_source_position().alias("origin"), "position", "length", "ranks")
    ).alias("earliest")
    rank_groups = suffixes.groupBy("rank").agg(F.count("*").alias("size"), earliest)
    distinct_suffixes = materialize(rank_groups.select("rank", "size", "earliest.*"))
    lcps = compute_lcp(suffixes, distinct_suffixes, materialize)
    entries = distinct_suffixes.select("rank", "size", "length", "origin").join(
        lcps, "rank", "left"
    )
    return assign_lcp_intervals(
        entries, min_lines, compute_slice_width(suffixes)
    ).filter(F.col("length") >= min_lines)


def _find_duplicate_runs(
    suffixes: DataFrame, interval_members: DataFrame, min_lines: int
) -> DataFrame:
    """Return ``document``, ``first_line`` and ``last_line`` for each maximal span that duplicates earlier lines.

    All suffixes in an LCP interval share a prefix whose length is the interval's minimum LCP. The earliest
    occurrence is treated as the original.
    """
    prefix_length = F.least("length", F.when(F.col("lcp") >= min_lines, F.col("lcp")))
    intervals = interval_members.groupBy("interval").agg(
        F.min("origin").alias("original"),
        F.min(prefix_length).alias("depth"),
        F.sum("size").alias("n_copies"),
    )
    ranks = join_skewed_keys(
        interval_members,
        intervals.filter("n_copies > 1"),
        "interval",
        "n_copies",
        "rank",
    )
    occurrences = join_skewed_keys(
        suffixes,
        ranks.select("rank", "size", "original", "depth"),
        "rank",
        "size",
        "position",
    )
    match_ends = occurrences.filter(_source_position() != F.col("original")).selectExpr(
        "position", "turn + depth AS reach"
    )

    doc_window = Window.partitionBy("document").orderBy("turn")
    coverage_df = suffixes.join(match_ends, "position", "left").withColumn(
        "reach", F.max("reach").over(doc_window)
    )
    duplicate_lines = coverage_df.filter("turn < reach").withColumn(
        "run", F.col("turn") - F.row_number().over(doc_window)
    )
    bounds = F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")
    return duplicate_lines.groupBy("document", "run").agg(*bounds).drop("run")


def _source_position() -> Column:
    return F.struct("document", "turn")
