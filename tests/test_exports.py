"""Tests for reading, ingesting and profiling CSV exports. The malformed lines are synthetic."""

from contextlib import nullcontext

import pytest

from ledgerscore.errors import InvalidInputError, MissingInputError
from ledgerscore.operators.customers import last_payments
from ledgerscore.plans.ingest import (
    audit_exports,
    ingest_by_header,
    ingest_exports,
    extract_clean_payments,
)
from ledgerscore.plans.profile import profile_exports
from ledgerscore.queries import intake_sql, profiling_sql
from ledgerscore.queries.shared_sql import EXPORT_RECORDS, FIELDS
from ledgerscore.runtime import materialize, create_small_df, with_fixed_partitions
from ledgerscore.schema import fields_with_string_types
from ledgerscore.sources.exports import (
    validate_records,
    parse_file_records,
    read_exports,
)
from ledgerscore.sources.ledger import read_ledger
from ledgerscore.sources.versions import VersionedFolder
from ledgerscore.streaming.exports import ExportLoader
from tests.builders import (
    HEADER,
    make_data_folder,
    make_export_line,
    read_rows,
    collect_sorted_rows,
    write_archive_as_files,
    write_export,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def n_lines_read(spark, monkeypatch):
    """Return an accumulator that counts the lines read from export files across all scans."""
    n_lines = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            n_lines.add(batch.num_rows)
            yield batch

    def with_line_counter(lines):
        return with_fixed_partitions(lines.mapInArrow(count_lines, lines.schema))

    monkeypatch.setattr(
        "ledgerscore.sources.exports.with_fixed_partitions", with_line_counter
    )
    return n_lines


def test_every_record_is_either_loaded_or_quarantined(spark, odd_dir, tmp_path):
    exports = write_archive_as_files(
        tmp_path / "in", read_rows(odd_dir, "payment_lines")
    )
    version = ingest_exports(spark, exports, str(tmp_path / "out"))
    payments_sql = f"""
        WITH {EXPORT_RECORDS}
        SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS row_no, {FIELDS}
        FROM (SELECT * REPLACE (abs(amount) AS txn_value) FROM records WHERE reason IS NULL)"""
    assert_same_rows(version.read("payments"), run_sql(payments_sql, odd_dir))
    assert_same_rows(
        version.read("quarantine"), run_sql(intake_sql.EXPORT_REJECT_REPORT, odd_dir)
    )


def test_quarantine_includes_reason_column_and_raw_line(spark, tmp_path):
    lines = [
        make_export_line(amount='"12,50"', channel_id="two"),
        make_export_line(start_time=""),
        make_export_line() + ",extra",
    ]
    write_export(tmp_path / "in", "a.csv", lines)
    quarantine = ingest_exports(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).read("quarantine")
    assert collect_sorted_rows(quarantine, "reason", "column_name", "line_text") == [
        ("bad_shape", None, lines[2]),
        ("bad_value", "channel_id", lines[0]),
        ("incomplete", "start_time", lines[1]),
    ]


@pytest.mark.parametrize("way", ["batch", "stream"])
def test_ingest_handles_blank_lines_empty_header_and_very_wide_lines(
    spark, tmp_path, way
):
    wide = "," * 1_100_000
    wide_quoted = '"x",' * 1_100_000
    misquoted = make_export_line(batch_id='"b"1')
    lines = [
        "",
        make_export_line(amount=1),
        " \t ",
        wide,
        wide_quoted,
        "",
        misquoted,
        make_export_line(amount=2),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes("\r\n".join(lines).encode())
    if way == "batch":
        version = ingest_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        payments = version.read("payments")
        quarantine = version.read("quarantine")
    else:
        loader = ExportLoader(spark, str(tmp_path / "out"))
        loader.start(str(tmp_path / "in")).awaitTermination()
        payments = loader.payments()
        quarantine = loader.quarantine()
        assert collect_sorted_rows(
            loader.load_records(),
            "n_records",
            "n_malformed",
            "n_incomplete",
            "n_loaded",
        ) == [(5, 3, 0, 2)]
    assert collect_sorted_rows(payments, "row_no", "amount") == [(1, 1), (2, 2)]
    expected = [(line_no, "bad_shape", lines[line_no - 1]) for line_no in (4, 5, 7)]
    assert collect_sorted_rows(quarantine, "line_no", "reason", "line_text") == expected


def test_columns_are_resolved_by_header_per_file(spark, tmp_path):
    write_export(tmp_path / "in", "a.csv", [make_export_line(amount=-1)])
    reordered_lines = [
        ",".join(reversed(line.split(",")))
        for line in (HEADER, make_export_line(amount=2))
    ]
    header = 'Memo,"Amount",CustomerId,TransactionStartTime,Amount'
    sparse_lines = [header, "", '"a, b",3,C,2024-01-01,x', "1,2,3,4,5,6", "m,4"]
    for name, lines in (("b.csv", reordered_lines), ("c.csv", sparse_lines)):
        (tmp_path / "in" / name).write_text("\n".join(lines))
    version = ingest_by_header(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_rows(
        version.read("payments"),
        "file_name",
        "line_no",
        "header_status",
        "batch_id",
        "txn_value",
    ) == [
        ("a.csv", 2, "standard", "bt-1", 1),
        ("b.csv", 2, "reordered", "bt-1", 2),
        ("c.csv", 3, "different", None, 3),
    ]
    assert collect_sorted_rows(version.read("quarantine")) == [
        ("c.csv", 4, "bad_shape", None, "1,2,3,4,5,6"),
        ("c.csv", 5, "incomplete", "customer_id", "m,4"),
    ]
    layouts = version.read("layouts").selectExpr(
        "file_name", "size(absent)", "unknown", "size(moved)"
    )
    assert collect_sorted_rows(layouts) == [
        ("a.csv", 0, [], 0),
        ("b.csv", 0, [], 16),
        ("c.csv", 13, ["Memo"], 3),
    ]


def test_header_detection_adds_no_extra_scan(spark, tmp_path, n_lines_read):
    write_export(tmp_path / "in", "a.csv", [make_export_line()] * 9)
    ingest_by_header(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert n_lines_read.value == 2 * 10


def test_records_are_parsed_once_across_writes(
    spark, tmp_path, written_from_full_cache
):
    write_export(
        tmp_path / "in",
        "a.csv",
        [make_export_line(), make_export_line(), make_export_line(customer_id="")],
    )
    version = ingest_by_header(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert written_from_full_cache == ["payments"]
    assert [
        version.read(name).count() for name in ("payments", "quarantine", "layouts")
    ] == [2, 1, 1]


def test_header_detection_avoids_sort(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(
        "ledgerscore.operators.ordering.materialize",
        lambda df: df.explain() or materialize(df),
    )
    write_export(tmp_path / "in", "a.csv", [make_export_line()])
    ingest_by_header(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    plan = capsys.readouterr().out
    assert "partial_min_by" in plan and "Sort" not in plan


@pytest.mark.parametrize("large_tables", [False, True])
def test_only_first_line_is_treated_as_header(
    spark, request, setting, tmp_path, large_tables
):
    if large_tables:
        request.getfixturevalue("nothing_is_small")
    setting("spark.sql.files.maxPartitionBytes", "150")
    setting("spark.sql.files.openCostInBytes", "0")
    header = "TransactionStartTime,CustomerId,Amount"
    valid_line = "2024-01-01,C,5"
    null_customer_line = "2024-01-01,NULL,5"
    exports = {
        "blank first.csv": ["", header, valid_line],
        "empty.csv": [],
        "header only.csv": [HEADER],
        "long.csv": [
            header,
            *[valid_line] * 30,
            HEADER,
            null_customer_line,
            " ",
            valid_line,
        ],
    }
    (tmp_path / "in").mkdir()
    for name, lines in exports.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))
    version = ingest_by_header(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    expected_headers = [(name, lines[0]) for name, lines in exports.items() if lines]
    assert (
        collect_sorted_rows(version.read("layouts"), "file_name", "header")
        == expected_headers
    )
    expected_payments = [("long.csv", line_no, 5) for line_no in (*range(2, 32), 35)]
    assert (
        collect_sorted_rows(version.read("payments"), "file_name", "line_no", "amount")
        == expected_payments
    )
    assert collect_sorted_rows(version.read("quarantine")) == [
        ("blank first.csv", 2, "bad_shape", None, header),
        ("blank first.csv", 3, "bad_shape", None, valid_line),
        ("long.csv", 32, "bad_shape", None, HEADER),
        ("long.csv", 33, "incomplete", "customer_id", null_customer_line),
    ]


def test_audit_reports_header_type_and_record_errors(spark, tmp_path):
    write_export(
        tmp_path / "in",
        "sound.csv",
        [make_export_line(amount=5, customer_id=7, provider_id="")],
    )
    lines = [
        HEADER.lower(),
        make_export_line(channel_id=1.5),
        "",
        make_export_line(customer_id="NA"),
    ]
    (tmp_path / "in" / "faulty.csv").write_text("\n".join(lines))
    assert collect_sorted_rows(
        audit_exports(spark, str(tmp_path / "in"), str(tmp_path / "out")).read(
            "findings"
        )
    ) == [
        ("faulty.csv", 1, None, "header", lines[0]),
        ("faulty.csv", 2, "channel_id", "bad_value", lines[1]),
        ("faulty.csv", 4, "customer_id", "incomplete", lines[3]),
        ("faulty.csv", None, "channel_id", "type", "double"),
    ]


@pytest.mark.parametrize("large_tables", [False, True])
def test_line_order_is_preserved_across_file_splits(
    spark, request, setting, tmp_path, large_tables
):
    if large_tables:
        request.getfixturevalue("nothing_is_small")
    setting("spark.sql.files.maxPartitionBytes", "9000")
    setting("spark.sql.files.openCostInBytes", "0")
    for name in ("b.csv", "a.csv"):
        lines = [
            make_export_line(transaction_id=f"{name} {n}", amount=n if n % 3 else "bad")
            for n in range(1, 300)
        ]
        write_export(tmp_path / "in", name, lines)
    payments = ingest_exports(spark, str(tmp_path / "in"), str(tmp_path / "out")).read(
        "payments"
    )
    valid_amounts = [n for n in range(1, 300) if n % 3]
    expected = [
        (name, row_no, n)
        for name in ("a.csv", "b.csv")
        for row_no, n in enumerate(valid_amounts, 1)
    ]
    assert collect_sorted_rows(payments, "file_name", "row_no", "amount") == expected
    assert (
        last_payments(read_ledger(spark, str(tmp_path / "in"), "csv"))
        .first()
        .transaction_id
        == "b.csv 299"
    )


def test_row_numbers_are_deterministic_without_cache(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "4000")
    write_export(tmp_path, "a.csv", [make_export_line(amount=n) for n in range(1, 200)])
    uncached_records = validate_records(read_exports(spark, str(tmp_path)))
    assert collect_sorted_rows(
        extract_clean_payments(uncached_records), "row_no", "amount"
    ) == [(n, n) for n in range(1, 200)]


def test_ingest_reads_each_line_once(spark, tmp_path, n_lines_read):
    write_export(
        tmp_path / "in",
        "a.csv",
        [make_export_line(), make_export_line(amount="bad"), ""] * 3,
    )
    ingest_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert n_lines_read.value == 10


@pytest.mark.parametrize("strain", [None, "large tables", "lost cache"])
def test_header_and_blank_lines_count_toward_line_no_but_not_row_no(
    spark, request, setting, monkeypatch, tmp_path, strain
):
    if strain == "large tables":
        request.getfixturevalue("nothing_is_small")
        monkeypatch.setattr("ledgerscore.operators.ordering.ROWS_PER_SLICE", 4)
    if strain == "lost cache":
        monkeypatch.setattr("ledgerscore.plans.ingest.cached", nullcontext)
    setting("spark.sql.files.maxPartitionBytes", "400")
    setting("spark.sql.files.openCostInBytes", "0")
    valid_lines = [make_export_line(amount=n) for n in range(9)]
    null_customer_line = make_export_line(customer_id="NULL")
    exports = {
        "empty.csv": [],
        "gaps.csv": [
            HEADER,
            valid_lines[1],
            null_customer_line,
            valid_lines[1],
            *[""] * 900,
            HEADER,
            " \t",
            valid_lines[2],
            null_customer_line,
        ],
        "no header.csv": valid_lines,
        "one payment.csv": valid_lines[:1],
    }
    (tmp_path / "in").mkdir()
    for name, lines in exports.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))
    version = ingest_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_rows(
        version.read("payments"), "file_name", "row_no", "amount"
    ) == [
        *(("gaps.csv", row_no, amount) for row_no, amount in enumerate([1, 1, 2], 1)),
        *(("no header.csv", n, n) for n in range(1, 9)),
    ]
    assert collect_sorted_rows(version.read("quarantine")) == [
        ("gaps.csv", 3, "incomplete", "customer_id", null_customer_line),
        ("gaps.csv", 905, "bad_value", "country_code", HEADER),
        ("gaps.csv", 908, "incomplete", "customer_id", null_customer_line),
    ]


def test_null_lines_are_skipped(spark):
    lines = create_small_df(
        spark,
        enumerate([HEADER, None, make_export_line()], 1),
        "line_no bigint, line_text string",
    )
    assert collect_sorted_rows(parse_file_records(lines), "line_no") == [(3,)]


def test_ingest_rejects_duplicate_file_names(spark, tmp_path):
    for month in ("may", "june"):
        write_export(tmp_path / "in" / month, "export.csv", [make_export_line()])
    with pytest.raises(InvalidInputError, match="export.csv"):
        ingest_exports(spark, f"{tmp_path}/in/*", str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_ingest_is_idempotent(spark, tmp_path):
    write_export(tmp_path / "in", "a.csv", [make_export_line(), make_export_line()])
    initial_rows = collect_sorted_rows(
        ingest_exports(spark, str(tmp_path / "in"), str(tmp_path / "out")).read(
            "payments"
        )
    )
    ingest_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert len(initial_rows) == 2
    assert (
        collect_sorted_rows(
            VersionedFolder(spark, str(tmp_path / "out")).latest().read("payments")
        )
        == initial_rows
    )


def test_line_with_extra_fields_is_rejected_despite_column_pruning(spark, tmp_path):
    write_export(
        tmp_path,
        "a.csv",
        [make_export_line(amount=1), make_export_line(amount=2) + ",extra"],
    )
    assert collect_sorted_rows(read_ledger(spark, str(tmp_path), "csv"), "amount") == [
        (1.0,)
    ]


def test_category_codes_can_be_declared_as_strings(spark, tmp_path):
    write_export(tmp_path, "a.csv", [make_export_line(channel_id="web")])
    assert read_ledger(spark, str(tmp_path), "csv").isEmpty()
    payments = read_ledger(
        spark, str(tmp_path), "csv", fields_with_string_types(["channel_id"])
    )
    assert collect_sorted_rows(payments, "channel_id") == [("web",)]


@pytest.mark.parametrize(
    "job", [ingest_exports, ingest_by_header, audit_exports, profile_exports]
)
@pytest.mark.parametrize("folder", ["absent", "."])
def test_missing_exports_raise_missing_input_error(spark, tmp_path, job, folder):
    with pytest.raises(MissingInputError, match="No CSV exports"):
        job(spark, str(tmp_path / folder), str(tmp_path / "out"))


def test_read_ledger_rejects_duplicate_file_names(spark, tmp_path):
    for month in ("may", "june"):
        write_export(tmp_path / month, "export.csv", [make_export_line()])
    with pytest.raises(InvalidInputError, match="export.csv"):
        read_ledger(spark, f"{tmp_path}/*", "csv")


def test_read_ledger_rejects_parquet_with_missing_columns(spark, small_dir):
    with pytest.raises(InvalidInputError, match="amount"):
        read_ledger(spark, f"{small_dir}/risk_labels.parquet")


def test_profile_sections_match_reference_sql(spark, small_dir, tmp_path):
    exports = write_archive_as_files(
        tmp_path / "in", read_rows(small_dir, "payment_lines")
    )
    report = profile_exports(spark, exports, str(tmp_path / "out"))
    well_formed_sql = f"""
        WITH {EXPORT_RECORDS}
        SELECT row_seq, {FIELDS} FROM records
        NATURAL JOIN (SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS row_seq FROM payment_lines)
        WHERE reason IS NULL OR reason = 'incomplete'"""
    ledger_dir = make_data_folder(
        tmp_path / "ledger",
        small_dir,
        payments=run_sql(well_formed_sql, small_dir).to_pylist(),
    )
    sections = """
        first_payments table_overview missing_report describe_numeric value_histogram log_value_histogram value_density
        value_box_stats category_counts top_categories category_cardinality daily_volume hourly_volume weekday_volume
        correlation_matrix top_correlations value_outliers"""
    for name in sections.split():
        assert_same_rows(
            report.read(name), run_sql(getattr(profiling_sql, name.upper()), ledger_dir)
        )
    assert report.read("summary").count() == report.read("column_types").count() == 16
