"""Test that streaming jobs match their batch equivalents regardless of arrival order or failure point."""

import os
import random
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerscore.errors import MissingInputError
from ledgerscore.models.forest import FOREST
from ledgerscore.models.logistic import LOGISTIC
from ledgerscore.models.storage import load_model
from ledgerscore.operators.customers import (
    ACTIVITY_AGGREGATES,
    AMOUNT_AGGREGATES,
    summarize_customers,
)
from ledgerscore.plans.ingest import ingest_exports
from ledgerscore.plans.scoring import score_request_customers
from ledgerscore.queries import intake_sql, profiling_sql, scoring_sql
from ledgerscore.sources import files
from ledgerscore.sources.ledger import read_ledger
from ledgerscore.sources.requests import (
    parse_and_validate_requests,
    deduplicate_requests,
)
from ledgerscore.sources.tables import read_table
from ledgerscore.streaming.batches import TriggerConfig, state_on_disk
from ledgerscore.streaming.customer_table import CustomerTable
from ledgerscore.streaming.exports import ExportLoader
from ledgerscore.streaming.payments import LiveDailyVolume, LiveScores
from ledgerscore.streaming.requests import RequestHealth, RequestScorer
from tests.builders import (
    make_export_line,
    make_item,
    read_rows,
    make_request,
    collect_sorted_rows,
    utc,
    write_archive_as_files,
    write_export,
    write_rows,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def few_state_stores(setting):
    setting("spark.sql.shuffle.partitions", "2")


@contextmanager
def crash(after_commit):
    """Fail the job just before the output commit, or after it but before Spark marks the micro-batch complete."""
    original_rename = files.rename

    def failing_rename(*args):
        if after_commit:
            original_rename(*args)
        raise OSError("crashed on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed on purpose"
    ):
        patch.setattr(files, "rename", failing_rename)
        yield


def run_with_crashes(start_query, write_first, write_remaining):
    write_first()
    with crash(after_commit=False):
        start_query().awaitTermination()
    with crash(after_commit=True):
        start_query().awaitTermination()
    write_remaining()
    query = start_query()
    query.awaitTermination()
    return query


def uses_rocksdb_state_store(query):
    return "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics


def make_deliveries(landing_dir, table_name, rows):
    """Return two callbacks that each write half the shuffled rows. The second file's mtime is backdated by decades."""
    rows = random.Random(0).sample(rows, len(rows))

    def write_second():
        write_rows(landing_dir / "second.parquet", table_name, rows[1::2])
        os.utime(landing_dir / "second.parquet", (1, 1))

    return (
        lambda: write_rows(landing_dir / "first.parquet", table_name, rows[::2]),
        write_second,
    )


def test_live_scores_match_batch_scores(spark, odd_dir, tmp_path):
    model = load_model(spark, odd_dir, FOREST)
    scores = LiveScores(spark, str(tmp_path / "out"))
    deliveries = make_deliveries(
        tmp_path / "in", "payments", read_rows(odd_dir, "payments")
    )
    assert uses_rocksdb_state_store(
        run_with_crashes(lambda: scores.start(str(tmp_path / "in"), model), *deliveries)
    )
    assert_same_rows(
        scores.read().drop("txn_count", "last_row_seq"),
        run_sql(scoring_sql.SCORE_CUSTOMERS_FOREST, odd_dir),
    )
    expected_df = summarize_customers(
        read_table(spark, odd_dir, "payments"),
        {"txn_count": "count(*)", "last_row_seq": "max(row_seq)"},
    )
    assert_same_rows(scores.read().select(*expected_df.columns), expected_df)


def test_late_payments_update_daily_volume_with_one_file_per_batch(
    spark, odd_dir, tmp_path
):
    volume = LiveDailyVolume(spark, str(tmp_path / "out"))
    for write_file in make_deliveries(
        tmp_path / "in", "payments", read_rows(odd_dir, "payments")
    ):
        write_file()
    query = volume.start(
        str(tmp_path / "in"), TriggerConfig(interval="0 seconds", max_bytes=1)
    )
    query.processAllAvailable()
    query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 2
    assert_same_rows(volume.read(), run_sql(profiling_sql.DAILY_VOLUME, odd_dir))


def test_requests_are_scored_or_rejected_exactly_once(spark, odd_dir, tmp_path):
    model = load_model(spark, odd_dir, LOGISTIC)
    scorer = RequestScorer(spark, str(tmp_path / "out"))
    deliveries = make_deliveries(
        tmp_path / "in", "score_requests", read_rows(odd_dir, "score_requests")
    )
    assert uses_rocksdb_state_store(
        run_with_crashes(lambda: scorer.start(str(tmp_path / "in"), model), *deliveries)
    )
    batch_requests = deduplicate_requests(
        parse_and_validate_requests(read_table(spark, odd_dir, "score_requests"))
    )
    assert_same_rows(
        scorer.predictions(),
        score_request_customers(batch_requests, model).drop("last_item_no"),
    )
    assert_same_rows(scorer.refused(), run_sql(intake_sql.REJECT_REQUESTS, odd_dir))


def test_request_health_deduplicates_across_restarts(spark, tmp_path):
    health = RequestHealth(spark, str(tmp_path / "out"))
    landing_dir = tmp_path / "in"
    first = [
        make_request(1, [make_item(), make_item()], "2024-07-01T10:59:59"),
        make_request(2, [], "2024-07-09T11:00:00"),
    ]
    later = [
        *first,
        make_request(3, None, "2024-07-01T10:00:00"),
        make_request(4, [make_item(Amount=None)], "2024-07-01T10:30:00"),
    ]
    query = run_with_crashes(
        lambda: health.start(str(landing_dir)),
        lambda: write_rows(landing_dir / "first.parquet", "score_requests", first * 3),
        lambda: write_rows(landing_dir / "later.parquet", "score_requests", later),
    )
    assert uses_rocksdb_state_store(query)
    assert collect_sorted_rows(health.read()) == [
        (utc("2024-07-01T10:00"), 3, 1, 1, 0, 1, 2),
        (utc("2024-07-09T11:00"), 1, 0, 0, 1, 0, 0),
    ]


def test_exports_are_loaded_exactly_once_with_load_records(spark, odd_dir, tmp_path):
    loader = ExportLoader(spark, str(tmp_path / "out"))
    landing_dir = tmp_path / "in"
    lines = read_rows(odd_dir, "payment_lines")
    run_with_crashes(
        lambda: loader.start(str(landing_dir)),
        lambda: write_archive_as_files(
            landing_dir, [line for line in lines if line["file_name"] == "b.csv"]
        ),
        lambda: write_archive_as_files(
            landing_dir, [line for line in lines if line["file_name"] != "b.csv"]
        ),
    )
    batch_output = ingest_exports(spark, str(landing_dir), str(tmp_path / "batch"))
    assert_same_rows(loader.payments(), batch_output.read("payments"))
    assert_same_rows(loader.quarantine(), batch_output.read("quarantine"))

    records = {row[0]: row[1:] for row in collect_sorted_rows(loader.load_records())}
    assert records["header only.csv"] == (0, 0, 0, 0, 0, None)
    assert records["nothing loads.csv"] == (1, 1, 0, 0, 0, None)
    assert all(record[0] == sum(record[1:4]) for record in records.values())
    loaded_counts = dict(
        collect_sorted_rows(loader.payments().groupBy("file_name").count())
    )
    assert {
        name: record[3] for name, record in records.items() if record[3]
    } == loaded_counts


def test_incremental_merge_matches_full_recompute(spark, odd_dir, tmp_path):
    payments = read_table(spark, odd_dir, "payments")
    landing_dir = tmp_path / "in"
    table = CustomerTable(spark, str(tmp_path / "out"))
    b_lines = [
        make_export_line(customer_id="busy", transaction_id="", amount=-7),
        make_export_line(customer_id="new", amount=1e9),
    ]
    a_lines = [
        make_export_line(customer_id=customer, amount=0.1)
        for customer in ("busy", "new", "equal amounts")
    ]

    def write_remaining():
        write_export(landing_dir, "a.csv", a_lines)
        write_export(landing_dir, "b.csv", b_lines)
        table.create(payments)

    table.create(payments)
    run_with_crashes(
        lambda: table.merge_exports(str(landing_dir)),
        lambda: write_export(landing_dir, "b.csv", b_lines),
        write_remaining,
    )

    offset_row_seq = F.col("row_seq") - 1_000_000
    all_payments = payments.withColumn("row_seq", offset_row_seq).unionByName(
        read_ledger(spark, str(landing_dir), "csv")
    )
    expected_df = summarize_customers(
        all_payments,
        AMOUNT_AGGREGATES | ACTIVITY_AGGREGATES,
        last=["transaction_id", "amount"],
    )
    expected_df = expected_df.withColumnsRenamed(
        {"transaction_id": "last_transaction_id", "amount": "last_amount"}
    )
    merged_df = table.read().drop("merge_action")
    assert_same_rows(merged_df, expected_df.select(*merged_df.columns))
    actions = dict(collect_sorted_rows(table.read(), "customer_id", "merge_action"))
    assert (actions["busy"], actions["new"], actions["huge"]) == (
        "updated",
        "inserted",
        "kept",
    )


def test_explicit_state_store_provider_is_not_overridden(spark):
    session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with state_on_disk(session):
        assert "RocksDB" in session.conf.get(provider_key)
    session.conf.set(provider_key, session.conf.get(provider_key))
    with state_on_disk(session):
        assert "RocksDB" not in session.conf.get(provider_key)


def test_missing_landing_dir_fails_on_start(spark, tmp_path):
    with pytest.raises(MissingInputError):
        LiveDailyVolume(spark, str(tmp_path / "out")).start(str(tmp_path / "absent"))
