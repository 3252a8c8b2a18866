"""Read CSV payment exports from a directory, a file stream or an archive table of lines.

All three sources produce *lines*, which one parser turns into *raw records*: the sixteen fields as strings, null where
missing, plus ``bad_shape``. ``validate_records`` casts the fields and flags the records that cannot be loaded.
Spark's own CSV reader is not used, because it loses a line's number and text and fails on very wide lines.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscore.errors import InvalidInputError, MissingInputError
from ledgerscore.functions.columns import with_expensive_columns
from ledgerscore.functions.parsing import parse_sql
from ledgerscore.operators.ordering import running_totals
from ledgerscore.runtime import (
    broadcast_if_small,
    fits_broadcast,
    materialize,
    with_fixed_partitions,
)
from ledgerscore.schema import FIELD_NAMES, FIELDS, REQUIRED_FIELDS, Field
from ledgerscore.sources import files

# Null markers written by spreadsheets and data tools, in addition to the empty string.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Rejection reasons. The first two mark a record as malformed.
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
INCOMPLETE = "incomplete"

# Header statuses: how a file's header compares with the sixteen expected field names.
STANDARD = "standard"
REORDERED = "reordered"
DIFFERENT = "different"

# The columns that identify a block, the file split that one task reads.
BLOCK_KEY = ["file_name", "block_start"]

_CELL = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'

# Split a line into cells, or null if its quoting is malformed. Most lines have no quotes and skip the regex.
_CELLS = rf"""
    CASE WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
         WHEN line_text RLIKE r'\A{_CELL}(?:,{_CELL})*+\z'
         THEN transform(
             regexp_extract_all(',' || line_text, r',({_CELL})'),
             cell -> if(startswith(cell, '"'), replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell))
         END"""


def read_exports(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read raw records from a CSV file or directory, mapping fields by position.

    A job that caches them can save a scan by disabling ``numbered`` and numbering the cache; see ``parse_file_records``.
    """
    return parse_file_records(read_export_lines(spark, path, numbered))


def read_export_lines(
    spark: SparkSession, path: str, numbered: bool = True
) -> DataFrame:
    """Read all lines from a CSV file or directory, numbered by ``add_line_numbers``.

    Numbering takes an extra scan. To compute other aggregates in it, disable ``numbered`` and call ``count_blocks``.
    """
    text_df = spark.read.text(files.require_path(spark, path, "CSV exports"))
    if not files.count_input_files(text_df):
        raise MissingInputError(f"No CSV exports at {path}")
    return (
        add_line_numbers(_with_file_metadata(text_df))
        if numbered
        else _with_line_ordinals(_with_file_metadata(text_df))
    )


def read_lines_and_layouts(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return numbered export lines and their ``detect_file_layouts`` result. The line count scan also reads headers."""
    lines = read_export_lines(spark, path, numbered=False)
    # A string aggregate makes Spark sort all of a task's lines; adding collect_set switches it to hash aggregation.
    extra_aggs = {
        "header": "min_by(if(block_start = 0, line_text, NULL), turn)",
        "file_ids": "collect_set(file_id)",
    }
    block_counts = count_blocks(lines, extra_aggs)
    headers = block_counts.filter("block_start = 0").selectExpr(
        "file_name", "1L AS line_no", "header AS line_text"
    )
    return add_line_numbers(lines, block_counts), materialize(
        detect_file_layouts(headers)
    )


def stream_export_lines(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream the lines of files arriving in a directory. Pass each micro-batch through ``add_line_numbers``."""
    return _with_file_metadata(
        spark.readStream.options(**options).text(
            files.require_path(spark, path, "folder of CSV exports")
        )
    )


def stream_export_names(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream the ``file_name`` of each file arriving in a directory, including empty files. No file is opened."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return spark.readStream.load(path, "binaryFile", schema, **options).select(
        _decode_file_name()
    )


def count_blocks(
    lines: DataFrame, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute each block's line offset, line count and SQL aggregates ``extra_aggs`` in one scan of unnumbered lines."""
    aggregates = {"n": "count(*)", "first_turn": "min(turn)", **(extra_aggs or {})}
    block_counts = lines.groupBy(*BLOCK_KEY, "file_id").agg(
        *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )
    return running_totals(
        block_counts.withColumn("block", F.struct(*BLOCK_KEY)), [], "block", ["n"]
    )


def add_line_numbers(
    lines: DataFrame, block_counts: DataFrame | None = None
) -> DataFrame:
    """Add ``line_no`` (within each file) and ``row_seq`` (across all files, ordered by name) to freshly scanned lines.

    A large file is read in blocks by many tasks. A first scan counts each block's lines, unless ``block_counts`` from
    ``count_blocks`` is given, and only these counts are shuffled. Each block then stays in one partition, in line order.
    """
    if block_counts is None:
        lines = _with_line_ordinals(lines)
        block_counts = count_blocks(lines)
    file_name_window = Window.partitionBy("file_name")
    block_offsets = materialize(
        block_counts.select(
            *BLOCK_KEY,
            F.expr("n_before + 1 - first_turn AS shift"),
            F.min("n_before").over(file_name_window).alias("file_start"),
            (F.col("file_id") > F.min("file_id").over(file_name_window)).alias(
                "has_namesake"
            ),
        )
    )
    if duplicate := block_offsets.filter("has_namesake").first():
        raise InvalidInputError(
            f"Exports are ordered by name, but several are called {duplicate.file_name}"
        )
    if fits_broadcast(block_offsets):
        joined = lines.join(F.broadcast(block_offsets), BLOCK_KEY)
    else:
        joined = (
            lines.repartition(*BLOCK_KEY)
            .join(block_offsets, BLOCK_KEY)
            .sortWithinPartitions(*BLOCK_KEY, "turn")
        )
    data_columns = [
        name for name in lines.columns if name not in (*BLOCK_KEY, "file_id", "turn")
    ]
    return joined.selectExpr(
        *BLOCK_KEY,
        "turn + shift AS row_seq",
        "turn + shift - file_start AS line_no",
        *data_columns,
    )


def parse_file_records(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into raw records, skipping each file's header and lines of only spaces and tabs.

    Unnumbered lines are all kept, including headers and blank lines, because they still have to be counted.
    """
    return _split_records(
        _filter_data_lines(lines) if "line_no" in lines.columns else lines
    )


def number_rejected_records(records: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Return the records that failed validation, numbered using ``block_counts``, excluding headers and blank lines."""
    return _filter_data_lines(
        add_line_numbers(records.filter(F.isnotnull("reason")), block_counts)
    )


def parse_archived_records(lines: DataFrame) -> DataFrame:
    """Parse raw records from an archive table of ``file_name``, ``line_no`` and ``line_text``.

    Each file's first line is skipped as its header. Empty lines are also skipped.
    """
    headers = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    data_lines = lines.filter("line_text <> ''").join(
        broadcast_if_small(headers), ["file_name", "line_no"], "left_anti"
    )
    return _split_records(
        data_lines.withColumn("row_seq", F.struct("file_name", "line_no"))
    )


def detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Parse each file's ``header`` into column ``names`` and compare them with the sixteen expected field names.

    The result has a ``header_status`` and lists the names that are ``absent``, ``unknown`` or ``moved``.
    """
    expected = "array(" + ", ".join(f"'{field.wire_name}'" for field in FIELDS) + ")"
    headers = lines.filter("line_no = 1").selectExpr(
        "file_name", "line_text", f"coalesce({_CELLS}, array()) AS names"
    )
    return headers.selectExpr(
        "file_name",
        "line_text AS header",
        "names",
        f"""CASE WHEN names = {expected} THEN '{STANDARD}'
                 WHEN sort_array(names) = sort_array({expected}) THEN '{REORDERED}'
                 ELSE '{DIFFERENT}' END AS header_status""",
        f"array_except({expected}, names) AS absent",
        f"array_except(names, {expected}) AS unknown",
        f"filter({expected}, (name, place) -> array_position(names, name) NOT IN (0, place + 1)) AS moved",
    )


def parse_records_by_header(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse like ``parse_file_records``, but map each field to the first column of that name. Adds ``header_status``."""
    position_exprs = {
        f"{name}_place": f"int(array_position(names, '{wire_name}')) - 1"
        for name, wire_name, _ in FIELDS
    }
    positions = layouts.selectExpr(
        "file_name",
        "header_status",
        "size(names) AS n_columns",
        *(f"{sql} AS {name}" for name, sql in position_exprs.items()),
    )
    joined = _filter_data_lines(lines).join(broadcast_if_small(positions), "file_name")
    return _split_records(joined, list(position_exprs), "n_columns").drop(
        "n_columns", *position_exprs
    )


def validate_records(records: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Cast raw records to their field types and add a rejection ``reason``, which is null for valid records.

    ``column_name`` is the leftmost field that caused the rejection. Only rejected records keep their ``line_text``.
    """
    cast_types = {field.name: field.type for field in fields if field.type != "string"}
    raw_names = {name: f"{name}_text" for name in cast_types}
    cast_exprs = {
        name: F.expr(parse_sql(raw_names[name], data_type))
        for name, data_type in cast_types.items()
    }
    typed_records = with_expensive_columns(
        records.withColumnsRenamed(raw_names), **cast_exprs
    )
    invalid_field = _first_matching_name(
        {
            name: f"{raw_name} IS NOT NULL AND {name} IS NULL"
            for name, raw_name in raw_names.items()
        }
    )
    missing_field = _first_matching_name(
        {name: f"{name} IS NULL" for name in REQUIRED_FIELDS}
    )
    bad_shape = F.col("bad_shape")
    reason = (
        F.when(bad_shape, BAD_SHAPE)
        .when(invalid_field.isNotNull(), BAD_VALUE)
        .when(missing_field.isNotNull(), INCOMPLETE)
    )
    error_details = {
        "column_name": F.when(~bad_shape, F.coalesce(invalid_field, missing_field)),
        "line_text": F.when(F.isnotnull("reason"), F.col("line_text")),
    }
    return (
        typed_records.withColumn("reason", reason)
        .withColumns(error_details)
        .drop("bad_shape", *raw_names.values())
    )


def is_malformed() -> Column:
    """Return a predicate for validated records that are malformed, as opposed to valid or only incomplete."""
    return F.coalesce(F.col("reason") != INCOMPLETE, F.lit(False))


def get_well_formed_payments(
    records: DataFrame, fields: Sequence[Field] = FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop malformed records and return a raw ledger of ``row_seq``, the typed fields and the ``keep`` columns."""
    return (
        validate_records(records, fields)
        .filter(~is_malformed())
        .select("row_seq", *FIELD_NAMES, *keep)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        _decode_file_name(),
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def _with_line_ordinals(lines: DataFrame) -> DataFrame:
    """Add ``turn``, a line ordinal that is consecutive within a block and stable across scans."""
    return with_fixed_partitions(
        lines.withColumn("turn", F.monotonically_increasing_id())
    )


def _decode_file_name() -> Column:
    """URL-decode the file name. Spark leaves plus signs unescaped, so escape them to avoid decoding them as spaces."""
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name).alias("file_name")


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(
        (F.col("line_no") > 1) & (F.btrim("line_text", F.lit(" \t")) != "")
    )


def _split_records(
    lines: DataFrame,
    positions: Sequence[int | str] = range(len(FIELDS)),
    n_columns: int | str = len(FIELDS),
) -> DataFrame:
    """Split lines into raw records. The field ``positions`` and ``n_columns`` can be constants or column names."""
    missing_tokens = ", ".join(f"'{token}'" for token in ("", *MISSING_TOKENS))
    cells = {
        name: f"get(cells, {position})"
        for name, position in zip(FIELD_NAMES, positions)
    }
    return with_expensive_columns(lines, cells=F.expr(_CELLS)).selectExpr(
        *lines.columns,
        *(
            f"if({cell} IN ({missing_tokens}), NULL, {cell}) AS {name}"
            for name, cell in cells.items()
        ),
        f"coalesce(array_size(cells) > {n_columns}, true) AS bad_shape",
    )


def _first_matching_name(conditions: Mapping[str, str]) -> Column:
    """Return a column with the first name whose SQL condition is true."""
    return F.expr(
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
        )
        + " END"
    )
