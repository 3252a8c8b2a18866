"""File system utilities for any storage that Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.errors import MissingInputError


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, which may be a glob."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists, or raise ``MissingInputError`` naming the expected input."""
    if not exists(spark, path):
        raise MissingInputError(f"No {what} at {path}")
    return path


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    statuses = file_system.listStatus(hadoop_path)
    return sorted(statuses[i].getPath().getName() for i in range(len(statuses)))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file, a folder or all matches of a glob."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    matches = file_system.globStatus(hadoop_path)
    return sum(
        file_system.getContentSummary(matches[i].getPath()).getLength()
        for i in range(len(matches))
    )


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names out of the JVM."""
    return len(rows._jdf.inputFiles())


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
    file_system, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


@contextmanager
def folder_for_a_while(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a uniquely named temporary folder under ``parent`` and delete it on exit."""
    folder = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
