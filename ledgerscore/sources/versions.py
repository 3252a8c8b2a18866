"""Versioned outputs with atomic commits.

A job writes all of its tables to a hidden staging folder, then renames it to the next version number::

    scores/000001/predictions.parquet
    scores/000002/predictions.parquet

If a job stops before committing, readers still see the previous version. Nothing is overwritten or deleted.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerscore.errors import CommitConflictError, MissingInputError
from ledgerscore.operators.joins import filter_by_keys
from ledgerscore.runtime import create_small_df
from ledgerscore.sources import files
from ledgerscore.sources.tables import table_path, write_tables


class Version:
    """One version of an output. On commit, ``folder`` changes from the staging path to the final path."""

    def __init__(self, spark: SparkSession, number: int, folder: str):
        self.spark = spark
        self.number = number
        self.folder = folder
        self._schemas: dict[str, StructType] = {}

    def write(self, **tables: DataFrame) -> None:
        """Write the named tables to this version concurrently."""
        write_tables(self.spark, self.folder, tables)
        self._schemas.update({name: df.schema for name, df in tables.items()})

    def read(self, name: str) -> DataFrame:
        """Read the table ``name`` from this version."""
        reader = (
            self.spark.read.schema(self._schemas[name])
            if name in self._schemas
            else self.spark.read
        )
        return reader.parquet(table_path(self.folder, name))


@dataclass(frozen=True)
class VersionedFolder:
    """The numbered versions of one job's output."""

    spark: SparkSession
    path: str

    def numbers(self) -> list[int]:
        """List the committed version numbers in ascending order."""
        return sorted(
            int(name)
            for name in files.list_names(self.spark, self.path)
            if name.isdecimal()
        )

    def next_number(self) -> int:
        """Return the next version number."""
        return max(self.numbers(), default=0) + 1

    def last_in_sequence(self) -> int:
        """Return the latest version number, or 0 if there is none, assuming consecutive numbering from 1.

        Uses binary search to avoid listing the folder.
        """
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda number: not self.has(number),
            )
            - 1
        )

    def version(self, number: int) -> Version:
        """Return the version with the given number."""
        return Version(self.spark, number, f"{self.path}/{number:06d}")

    def has(self, number: int) -> bool:
        """Return whether the given version has been committed."""
        return files.exists(self.spark, self.version(number).folder)

    def latest(self) -> Version:
        """Return the latest committed version of a full-refresh output."""
        numbers = self.numbers()
        if not numbers:
            raise MissingInputError(f"Nothing has been published at {self.path}")
        return self.version(numbers[-1])

    def read_all(self, name: str, schema: str) -> DataFrame:
        """Read the table ``name`` across all versions of an append-only output."""
        paths = [
            table_path(self.version(number).folder, name) for number in self.numbers()
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[Version]:
        """Stage a version, by default the next one, and commit it if the block exits without an error."""
        if number is None:
            number = self.next_number()
        staging_name = f"_draft-{uuid.uuid4().hex}"
        staged_version = Version(self.spark, number, f"{self.path}/{staging_name}")
        yield staged_version
        final_path = self.version(number).folder
        conflict = CommitConflictError(f"Another writer committed {final_path} first")
        try:
            files.rename(self.spark, staged_version.folder, final_path)
        except FileExistsError as error:
            raise conflict from error
        # If another writer commits first, the rename nests the staging folder in that version, still hidden by its name.
        if files.exists(self.spark, f"{final_path}/{staging_name}"):
            raise conflict
        staged_version.folder = final_path


def publish(
    spark: SparkSession, path: str, write_first: str | None = None, **tables: DataFrame
) -> Version:
    """Atomically commit the tables as the next version of the output at ``path``.

    Concurrent writes that share a cached input would each compute it. Set ``write_first`` to a table name to
    populate the cache before the other tables are written.
    """
    with VersionedFolder(spark, path).new_version() as version:
        if write_first:
            version.write(**{write_first: tables.pop(write_first)})
        version.write(**tables)
    return version


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each load writes only changed rows, and reads merge the last snapshot with the loads after it.
    For each key, the row with the greatest ``newest_by`` values is kept, with ties going to the later
    load. Every ``loads_per_check`` loads, the table is compacted into a new snapshot if the loads since
    the last one have reached its size or their count has reached ``max_loads``. Files are sorted by key,
    so lookups can skip most of the data.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    loads_per_check: int = 16
    max_loads: int = 256

    @property
    def loads(self) -> VersionedFolder:
        """Incremental loads, each holding only the changed rows."""
        return VersionedFolder(self.spark, f"{self.path}/loads")

    @property
    def snapshots(self) -> VersionedFolder:
        """Full snapshots of the table, each numbered by the last load that it includes."""
        return VersionedFolder(self.spark, f"{self.path}/snapshots")

    def upsert(self, changes: DataFrame, load_no: int | None = None) -> None:
        """Upsert ``changes``, which must have unique keys. Load numbers must be consecutive."""
        with self.loads.new_version(
            self.loads.last_in_sequence() + 1 if load_no is None else load_no
        ) as load:
            load.write(
                rows=changes.to(StructType.fromDDL(self.schema)).sortWithinPartitions(
                    *self.keys
                )
            )
        if load.number % self.loads_per_check == 0 and self._needs_snapshot():
            with self.snapshots.new_version(load.number) as snapshot:
                snapshot.write(rows=self.read().sortWithinPartitions(*self.keys))

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key. If ``among`` is given, filter to its keys before merging."""
        paths = [
            table_path(version.folder, "rows") for version in self._live_versions()
        ]
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        stored = self.spark.read.schema(self.schema).parquet(*paths)
        version_folder = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -3), "/", 1
        )
        df = stored.withColumn(
            "age", F.struct(*self.newest_by, version_folder.cast("bigint"))
        )
        if among is not None:
            df = filter_by_keys(df, among.select(*self.keys))
        if len(paths) > 1:
            values = F.struct(
                *(name for name in stored.columns if name not in self.keys)
            )
            df = (
                df.groupBy(*self.keys)
                .agg(F.max_by(values, "age").alias("newest"))
                .select(*self.keys, "newest.*")
            )
        return df.select(*stored.columns)

    def _needs_snapshot(self) -> bool:
        base_size, *load_sizes = (
            files.size(self.spark, version.folder) for version in self._live_versions()
        )
        return sum(load_sizes) >= base_size or len(load_sizes) >= self.max_loads

    def _live_versions(self) -> list[Version]:
        """Return the latest snapshot and the loads after it, searching backwards to avoid scanning older versions."""
        last_load_no = self.loads.last_in_sequence()
        snapshot_candidates = range(
            last_load_no - last_load_no % self.loads_per_check, 0, -self.loads_per_check
        )
        base_no = next(filter(self.snapshots.has, snapshot_candidates), 0)
        base_folder = self.snapshots if base_no else self.loads
        loads = [
            self.loads.version(number)
            for number in range(base_no + 1, last_load_no + 1)
        ]
        return (
            [base_folder.version(base_no), *loads]
            if base_folder.has(base_no)
            else loads
        )
