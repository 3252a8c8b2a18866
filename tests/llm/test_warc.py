"""Tests for reading and writing WARC archives, using synthetic pages and deliberately corrupted records."""

import gzip
import hashlib
import io
import random
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerscore.errors import MissingInputError
from ledgerscore.llm import warc
from ledgerscore.runtime import create_small_df
from tests.llm.corpora import to_multiset, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
BODY = (
    b"looks like an end\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    + random.Random(0).randbytes(5000)
)


def record(body=BODY, length=None, digest=None):
    """Build a gzipped WARC record as a third-party crawler might write it."""
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n  https://example.org/\r\n"
        f"WARC-Block-Digest: sha256:{digest or hashlib.sha256(body).hexdigest()}\r\n"
        f"Content-Length: {len(body) if length is None else length}\r\n\r\n"
    )
    return gzip.compress(header.encode() + body + b"\r\n\r\n", mtime=0)


def scan(*gzip_members):
    return list(warc.scan_records(io.BytesIO(b"".join(gzip_members))))


@pytest.mark.parametrize("read_bytes", [1, 7, 16_384])
def test_records_are_framed_by_content_length_for_any_read_size(
    monkeypatch, read_bytes
):
    monkeypatch.setattr(warc, "READ_BYTES", read_bytes)
    bodies = [BODY, b"", b"x" * 400_000]
    records = scan(*map(record, bodies))
    assert [(row["payload"], row["problem"]) for row in records] == [
        (body, None) for body in bodies
    ]
    assert (records[1]["offset"], records[1]["url"]) == (
        len(record()),
        "https://example.org/",
    )


@pytest.mark.parametrize("with_payloads", [True, False])
def test_payload_digest_is_verified_across_chunks(monkeypatch, with_payloads):
    monkeypatch.setattr(warc, "PART_BYTES", 700)
    digest = hashlib.sha1(BODY).hexdigest()
    page = {"page_id": 1, "url": None, "payload": BODY, "original_id": None}
    raw_records = [
        warc.format_record(page | {"digest": declared_digest}, warc.UNKNOWN_DATE)
        for declared_digest in (digest, "0" * 40)
    ]
    valid, corrupt = warc.scan_records(
        io.BytesIO(b"".join(map(gzip.compress, raw_records))), with_payloads
    )
    assert (valid["problem"], corrupt["problem"]) == (None, warc.BAD_DIGEST)
    assert (valid["http_status"], valid["payload_bytes"], valid["payload_digest"]) == (
        200,
        len(BODY),
        digest,
    )
    assert valid.get("payload") == (BODY if with_payloads else None)


def test_large_record_is_verified_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(warc, "PART_BYTES", 2**16)
    stream = io.BytesIO(record(bytes(50_000_000)))
    tracemalloc.start()
    try:
        (result,) = warc.scan_records(stream, with_payloads=False)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (result["payload_bytes"], result["problem"]) == (
        50_000_000,
        None,
    ) and peak_bytes < 5_000_000


def test_scan_reads_stream_lazily():
    stream = io.BytesIO(record() * 200)
    next(warc.scan_records(stream))
    assert stream.tell() <= warc.READ_BYTES


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (record(digest="0" * 64), warc.BAD_DIGEST),
        (record(digest="not a digest"), warc.BAD_DIGEST),
        (record(length=17), warc.BAD_LENGTH),
        (record(length=10**12), warc.BAD_LENGTH),
        (record(length="many"), warc.BAD_HEADER),
        (gzip.compress(b"no record at all"), warc.BAD_HEADER),
        (record()[:-8] + bytes(8), warc.BAD_GZIP),
        (record()[:900], warc.BAD_GZIP),
        (b"not gzip", warc.BAD_GZIP),
    ],
    ids=range(9),
)
def test_corrupt_record_is_reported_without_affecting_other_records(damaged, problem):
    assert [row["problem"] for row in scan(record(), damaged, record(), record())] == [
        None,
        problem,
        None,
        None,
    ]


def test_handles_truncated_and_empty_files():
    assert [row["problem"] for row in scan(record(), record()[:-3])] == [
        None,
        warc.TRUNCATED,
    ]
    assert scan() == []


@pytest.mark.parametrize("fallbacks", [False, True])
def test_edge_case_pages_round_trip_and_large_duplicates_become_revisit_records(
    spark, request, tmp_path, fallbacks
):
    if fallbacks:
        request.getfixturevalue("nothing_is_small")
        request.getfixturevalue("everything_is_hot")
    large_html, small_html = "é" * 500, "s" * 999
    original_id_by_page = {
        (1, "https://example.org/a", large_html): 9,
        (2, "https://example.org/b", large_html): 9,
        (None, "https://example.org/c", large_html): 9,
        (9, "https://example.org/d e\r\nWARC-Type: revisit", large_html): None,
        (3, None, small_html): None,
        (4, "", small_html): None,
        (5, "https://example.org/f", None): None,
        (0, "https://example.org/g", "\r\n\r\nWARC/1.1\r\n" * 300_000): None,
    }
    rows = [*original_id_by_page, *list(original_id_by_page)[2:4]]
    pages_df = create_small_df(spark, rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["payload", "digest", "n"], F.lit("own"))
    )
    output_dir = tmp_path / "50% of it"
    archives = warc.write_archives(pages_df.repartition(3), str(output_dir))
    records = collect_rows(warc.read_archives(archives))

    expected = Counter()
    for page_id, url, html in rows:
        payload = (html or "").encode()
        original_id = original_id_by_page[page_id, url, html]
        type_and_payload = ("revisit", None) if original_id else ("response", payload)
        expected[
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            original_id,
            *type_and_payload,
            None,
        ] += 1
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
        "problem",
    )
    assert to_multiset(records, *columns) == expected
    if fallbacks:
        request.getfixturevalue("monkeypatch").setattr(warc, "_STREAMED_SCHEMES", {})
    assert (
        to_multiset(
            collect_rows(
                warc.read_archives(warc.list_archives(spark, str(output_dir)))
            ),
            *columns,
        )
        == expected
    )
    original_record_ids = {row["record_id"] for row in records if row["page_id"] == 9}
    assert {row["refers_to_record"] for row in records} == {None, *original_record_ids}
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in output_dir.iterdir()
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(output_dir))


def test_empty_input_returns_no_records_and_missing_directory_raises(spark, tmp_path):
    assert (
        collect_rows(
            warc.read_archives(
                warc.write_archives(
                    create_small_df(spark, [], PAGES_SCHEMA), str(tmp_path)
                )
            )
        )
        == []
    )
    with pytest.raises(MissingInputError):
        warc.list_archives(spark, str(tmp_path / "absent"))
