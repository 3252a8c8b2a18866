import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from ledgerscore.session import build_session
from tests import builders, odd_rows


def given_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """SparkSession in a time zone far from UTC, to catch results that depend on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Dataset with about 150 customers."""
    return given_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Dataset with about 1,500 customers, enough to train models."""
    return given_tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Dataset ten times the size of ``medium_dir``, for models that need thousands of examples."""
    return given_tables("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir):
    """Small dataset consisting mostly of edge-case rows."""
    return builders.make_data_folder(
        tmp_path_factory.mktemp("odd"), small_dir, **odd_rows.make_tables()
    )


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory, small_dir):
    """Payments and labels with a known, learnable signal, mixed with the edge-case rows."""
    return builders.make_data_folder(
        tmp_path_factory.mktemp("learnable"),
        small_dir,
        **odd_rows.make_learnable_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    """Dataset in which all tables are empty except the stored models."""
    return builders.make_data_folder(tmp_path_factory.mktemp("empty"), small_dir)


@pytest.fixture
def setting(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(monkeypatch, setting):
    """Disable size-based broadcasting and inlining to exercise the large-data code paths."""
    monkeypatch.setattr("ledgerscore.runtime.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("ledgerscore.models.category_map.MAX_INLINE_ENTRIES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def written_from_full_cache(monkeypatch):
    """Record tables written from a fully materialised cache. Only then do plan statistics include its row count."""
    table_names = []

    def spy_on(write):
        def record_and_write(writer, path):
            if re.search(
                "InMemoryRelation .*rowCount",
                writer._df._jdf.queryExecution().stringWithStats(),
            ):
                table_names.append(Path(path).stem)
            write(writer, path)

        return record_and_write

    for file_format in ("parquet", "json"):
        monkeypatch.setattr(
            DataFrameWriter, file_format, spy_on(getattr(DataFrameWriter, file_format))
        )
    return table_names
