"""Spark runtime helpers: shared scratch space, checkpointing, caching, broadcast size checks and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_CONCURRENT_ACTIONS = 8
MAX_CONCURRENT_FITS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_folder_lock = threading.Lock()
_fit_semaphore = threading.BoundedSemaphore(MAX_CONCURRENT_FITS)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder. On a cluster that would be a different
    folder on every machine, so there the setting is required.
    """
    context = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = context.getCheckpointDir()
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
        if not folder:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="ledgerscore-")
        if not checkpoint_dir:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def with_fixed_partitions(rows: DataFrame) -> DataFrame:
    """Pin the partitioning and order of ``rows`` for all later jobs, without persisting any data.

    Spark would otherwise recompute the file splits for each job, based on the cores available at the time.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.javaRDD(), rows._jdf.schema()),
        spark,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is the best available proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a flat DataFrame's estimated size, including string data, is within the broadcast limit."""
    string_lengths = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, data_type in rows.dtypes
        if data_type == "string"
    ]
    row_bytes = " + ".join([f"{8 * (len(rows.columns) + 1)}L", *string_lengths])
    return (
        rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough; otherwise it is shuffled."""
    rows = materialize(rows)
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted statistics. Arrow avoids starting Python workers."""
    struct = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct).coalesce(1)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item concurrently, to make use of otherwise idle executors."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def fit_concurrently(
    spark: SparkSession, fit: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Fit models with ``map_concurrently``. Each fit caches its data, so even nested pools share one global limit."""

    def fit_with_semaphore(item: Item) -> Result:
        with _fit_semaphore:
            return fit(item)

    return map_concurrently(spark, fit_with_semaphore, items)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda action: action(), actions)
