import time
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from ledgerscore import runtime
from ledgerscore.operators import reports


def make_mock_session(master, folder=None):
    session = Mock()
    session.conf.get.return_value = folder
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(make_mock_session(master))


def test_checkpoints_use_configured_dir():
    session = make_mock_session("yarn", "hdfs:///shared/")
    assert runtime.new_scratch_path(session, "scores").startswith(
        "hdfs:///shared/scores-"
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(runtime.shared_folder(make_mock_session("local[2]"))).parent == tmp_path


def test_broadcast_size_check_includes_string_length(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    assert runtime.fits_broadcast(
        runtime.create_small_df(spark, [("short",), (None,)], "text string")
    )
    assert not runtime.fits_broadcast(
        runtime.create_small_df(spark, [("long" * 300,)], "text string")
    )


def test_cached_df_is_unpersisted_on_error(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), runtime.cached(df):
        raise KeyError
    assert not df.is_cached


def test_nested_pools_share_fit_concurrency_limit(spark):
    running = []

    def fit(_):
        running.append(None)
        time.sleep(0.05)
        n_running = len(running)
        running.pop()
        return n_running

    peaks = runtime.map_concurrently(
        spark, lambda _: max(runtime.fit_concurrently(spark, fit, range(8))), range(4)
    )
    assert 1 < max(peaks) <= runtime.MAX_CONCURRENT_FITS


def test_add_row_number_enforces_report_row_limit(spark, monkeypatch):
    monkeypatch.setattr(reports, "MAX_REPORT_ROWS", 3)
    assert reports.add_row_number(spark.range(3), "place", "id").count() == 3
    with pytest.raises(PySparkException, match="more than 3 rows"):
        reports.add_row_number(spark.range(4), "place", "id").collect()
