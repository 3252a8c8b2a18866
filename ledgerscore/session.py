"""SparkSession builder with defaults tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

from ledgerscore.runtime import is_local

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``.

    In local mode, shuffles use one partition per core unless configured otherwise.
    """
    conf = (
        SparkConf()
        .setAppName("ledgerscore")
        .setAll(list({**SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    if is_local(spark) and not spark.sparkContext.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
