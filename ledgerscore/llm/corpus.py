"""Shared Spark helpers for the corpus operators: document keys, batch UDFs, sampling and temporary tables."""

import os
import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerscore.errors import InvalidInputError, MissingInputError
from ledgerscore.llm.arrays import lengths_to_offsets
from ledgerscore.runtime import materialize, new_scratch_path, shared_folder
from ledgerscore.sources import files

# Input limits per batch function call; an oversized row is passed alone. Working arrays are tens of times larger.
SLICE_SIZE = 1024 * 1024
SLICE_ROWS = 1024

MAX_CLASSES = 1000

BatchFunction = Callable[..., Mapping[str, pa.Array | np.ndarray | list]]
Fitted = TypeVar("Fitted")
Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TrainingSample:
    """Labelled texts for fitting a model, with the document count per label across the full corpus."""

    texts: pa.Array
    labels: list
    class_sizes: dict


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a public vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"Pass the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def with_document_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a sortable, non-null document key and return the DataFrame and the key column's name.

    The key is ``doc_id`` if all ids are unique and non-null. Otherwise it includes a hash of the text, so only
    rows with the same id and text share a key.
    """
    key_col = unique_column_name(docs, "document_key")
    doc_id = F.col("doc_id")
    ambiguous_ids = (
        docs.select(doc_id).groupBy(doc_id).count().where("count > 1 OR doc_id IS NULL")
    )
    if ambiguous_ids.isEmpty():
        # Inner joins would infer this filter anyway, which would stop them from reusing a shuffle with outer joins.
        return docs.where(doc_id.isNotNull()).withColumn(key_col, doc_id), key_col
    composite_key = F.struct(
        doc_id.isNull().alias("no_id"), doc_id, F.xxhash64("text").alias("text_hash")
    )
    return docs.withColumn(key_col, composite_key), key_col


def may_have_duplicate_keys(keyed_df: DataFrame, key_col: str) -> bool:
    """Return whether the key column added by ``with_document_key`` may contain duplicates."""
    return isinstance(keyed_df.schema[key_col].dataType, StructType)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of a string or list array, each covering about ``SLICE_SIZE`` bytes or elements."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(pc.fill_null(sizes, 0).to_numpy())
    start = 0
    while start < len(values):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_SIZE, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def apply_batch_udf(batch_fn: BatchFunction, schema: str, *inputs: Column) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF and return the result as a struct column.

    The function takes one Arrow array per input and returns one per field of ``schema``. The first input must hold
    strings or lists, whose sizes determine the number of rows per call.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0]):
                results = batch_fn(*(column[row_slice] for column in columns))
                yield pa.StructArray.from_arrays(
                    [pa.array(results[f.name], f.type) for f in fields], fields=fields
                )
        _release_memory()

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    udf = F.arrow_udf(evaluate, return_type).asNondeterministic()
    return udf(
        F.struct(*(column.alias(f"input_{i}") for i, column in enumerate(inputs)))
    )


def with_batch_udf_columns(
    rows: DataFrame, batch_fn: BatchFunction, schema: str, *inputs: Column
) -> DataFrame:
    """Add each field of the ``apply_batch_udf`` result as a column, without a shuffle."""
    temp_col = unique_column_name(rows, "computed")
    fields = {
        field: F.col(temp_col)[field] for field in StructType.fromDDL(schema).names
    }
    return (
        rows.withColumn(temp_col, apply_batch_udf(batch_fn, schema, *inputs))
        .withColumns(fields)
        .drop(temp_col)
    )


def create_session_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory under the shared folder, to be deleted when the application exits."""
    folder = new_scratch_path(spark, purpose)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def stash(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Like ``materialize``, but backed by Parquet, which is several times smaller and supports column pruning."""
    path = f"{folder or create_session_temp_dir(rows.sparkSession, 'stash')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def brief_stash(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``stash`` function whose tables are deleted when the context exits."""
    with files.folder_for_a_while(spark, shared_folder(spark), "stash") as folder:
        yield partial(stash, folder=folder)


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    fit: Callable[[TrainingSample], Fitted],
    max_docs: int,
    max_bytes: int,
    seed: int,
) -> Fitted:
    """Run ``fit`` on a roughly class-balanced sample of untruncated texts, capped at ``max_docs`` and ``max_bytes``.

    ``fit`` runs in a Spark task, so the texts stay on the executors. It must return plain values, such as lists and
    arrays.

    ``labels`` has the columns ``doc_id`` and ``label``. Null ids, labels and texts are skipped, as are ids with
    conflicting labels and texts larger than a tenth of ``max_bytes``. Sampling is hash-based, so it does not depend
    on partitioning.
    """
    by_id = labels.select("doc_id", "label").groupBy("doc_id")
    consistent_df = by_id.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    ).where("label = highest")
    valid_df = materialize(
        consistent_df.drop("highest").join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    class_sizes = dict(valid_df.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(class_sizes) > MAX_CLASSES:
        raise InvalidInputError(
            f"The labels have more than {MAX_CLASSES:,} different values"
        )
    if not class_sizes:
        return fit(TrainingSample(pa.array([], pa.string()), [], {}))

    # "turn" approximates a document's rank within its class. The filter stops each task from emitting a full sample.
    class_size = F.map_from_arrays(
        F.lit(list(class_sizes)), F.lit(list(class_sizes.values()))
    )[F.col("label")]
    ranked_df = valid_df.withColumn(
        "turn", (F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5) * class_size
    )
    sampled_ids = (
        ranked_df.where(F.col("turn") <= 2 * max_docs + 20)
        .orderBy("turn", "doc_id")
        .limit(max_docs)
    )
    joined_df = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    eligible_df = joined_df.where(F.octet_length("text") <= max_bytes // 10)
    texts_df = materialize(
        eligible_df.groupBy("turn", "label").agg(F.min("text").alias("text"))
    )

    sizes = sorted(texts_df.select("turn", F.octet_length("text")).collect())
    if not sizes:
        return fit(TrainingSample(pa.array([], pa.string()), [], class_sizes))
    cumulative_bytes = accumulate(size for _, size in sizes)
    cutoff_rank = next(
        (
            rank
            for (rank, _), total in zip(sizes, cumulative_bytes)
            if total > max_bytes
        ),
        float("inf"),
    )

    def build_sample(batches: Iterator[pa.RecordBatch]) -> TrainingSample:
        table = pa.Table.from_batches(list(batches)).sort_by("turn")
        return TrainingSample(
            table["text"].combine_chunks(), table["label"].to_pylist(), class_sizes
        )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"fitted": [pickle.dumps(fit(build_sample(batches)))]})
        _release_memory()

    sample_df = texts_df.where(F.col("turn") < cutoff_rank).repartition(1)
    return pickle.loads(
        sample_df.mapInArrow(fit_batches, "fitted binary")
        .toArrow()["fitted"][0]
        .as_buffer()
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Python workers outlive their tasks and would hold their peak allocation idle."""
    pa.default_memory_pool().release_unused()
