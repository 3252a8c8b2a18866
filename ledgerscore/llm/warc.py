"""A validating streaming reader and a deduplicating writer for WARC 1.1 archives with one gzip member per record.

Archives are not splittable, so the unit of parallelism is the file. A task buffers one record and one chunk of
compressed input at a time, regardless of file size. If payloads are not requested, it buffers only part of a record.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerscore.operators.joins import join_skewed_keys
from ledgerscore.runtime import fits_broadcast, materialize, get_shuffle_partitions
from ledgerscore.sources import files

RESPONSE = "response"
REVISIT = "revisit"

# Error codes for corrupt records. After the first two, reading resumes at the next valid gzip member.
BAD_GZIP = "bad_gzip"
TRUNCATED = "truncated"
BAD_HEADER = "bad_header"
BAD_LENGTH = "bad_length"
BAD_DIGEST = "bad_digest"

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1024**3
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

RECORD_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, url string, date string, page_id bigint, "
    "refers_to_record string, refers_to bigint, http_status int, payload binary, payload_bytes bigint, "
    "payload_digest string, problem string"
)

READ_BYTES = 16 * 1024
PART_BYTES = 16 * 1024 * 1024
_BATCH_BYTES = 4 * 1024 * 1024
_STREAMED_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
}
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class GzipMemberReader:
    """Decompresses the members of a gzip file sequentially and on demand."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.compressed = stream, b""
        self.inflater = None
        self.inflated = bytearray()
        self.offset = 0

    def begin(self) -> bool:
        """Start reading the next member. Return False at the end of the file."""
        self.compressed = self.compressed or self.stream.read(READ_BYTES)
        self.offset = self.stream.tell() - len(self.compressed)
        self.inflater, self.inflated = (
            zlib.decompressobj(zlib.MAX_WBITS | 16),
            bytearray(),
        )
        return bool(self.compressed)

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes, or fewer at the end of the member."""
        while len(self.inflated) < size and not self.inflater.eof:
            self._inflate()
        data = bytes(self.inflated[:size])
        del self.inflated[:size]
        return data

    def read_header(self) -> bytes:
        """Read up to and including the member's next blank line. Return empty bytes if none is found."""
        while (end := self.inflated.find(_BLANK_LINE)) < 0:
            if self.inflater.eof or len(self.inflated) > PART_BYTES:
                return b""
            self._inflate()
        return self.read(end + len(_BLANK_LINE))

    def finish(self) -> None:
        """Consume the rest of the member so that zlib verifies its checksum."""
        while self.read(READ_BYTES):
            pass

    def skip_damage(self) -> None:
        """Resynchronise at the next gzip magic number after the start of the current member."""
        self.stream.seek(self.offset + 1)
        self.compressed = buffer = b""
        while chunk := self.stream.read(READ_BYTES):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
            if _GZIP_MAGIC in buffer:
                self.compressed = buffer[buffer.index(_GZIP_MAGIC) :]
                return

    def _inflate(self) -> None:
        data = self.compressed or self.stream.read(READ_BYTES)
        output = self.inflater.decompress(data, 16 * READ_BYTES)
        if not (data or output or self.inflater.eof):
            raise EOFError
        self.inflated += output
        self.compressed = (
            self.inflater.unused_data
            if self.inflater.eof
            else self.inflater.unconsumed_tail
        )


class RunningDigest:
    """Counts and hashes bytes incrementally to verify them against a record's declared digest, if any."""

    def __init__(self, labelled_digest: str | None):
        self.algorithm, self.stated = _parse_digest(labelled_digest) or ("sha1", None)
        self.hashes = {name: hashlib.new(name) for name in {"sha1", self.algorithm}}
        self.n_bytes = 0

    def add(self, data: bytes) -> None:
        self.n_bytes += len(data)
        for hasher in self.hashes.values():
            hasher.update(data)

    @property
    def is_as_stated(self) -> bool:
        return self.stated in (None, self.hashes[self.algorithm].digest())


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``.warc.gz`` files at a path or glob, with each file's URI in the ``archive`` column.

    Tasks can stream files from local, HDFS, S3 and GCS storage. For other schemes, Spark loads each file's ``content``.
    """
    listing = spark.read.load(
        files.require_path(spark, path, "WARC archives"),
        "binaryFile",
        pathGlobFilter="*.warc.gz",
    )
    content_columns = (
        []
        if urlsplit(files.to_absolute_path(spark, path)).scheme in _STREAMED_SCHEMES
        else ["content"]
    )
    return listing.select(
        F.col("_metadata.file_path").alias("archive"), *content_columns
    )


def read_archives(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the files returned by ``list_archives`` or ``write_archives`` into one ``RECORD_SCHEMA`` row per record.

    Records are framed by ``Content-Length``, and their block and payload digests are verified. A corrupt record yields
    a row with ``problem`` set and does not affect other records. The payload of an HTTP message is its body as stored.
    A revisit has no ``payload``; its ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) are the values it
    declares for the original. Empty files yield no rows.

    If ``with_payloads`` is false, ``payload`` is null. Payloads are still decompressed, measured and verified, but in
    chunks, so even a record too large for a row can be validated.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    if "content" not in archives.columns:
        n_partitions = get_shuffle_partitions(archives.sparkSession)
        archives = (
            archives.select("archive")
            .dropna()
            .repartition(n_partitions, "archive")
            .distinct()
        )
    return archives.mapInArrow(
        partial(_read_files, to_arrow_schema(schema), with_payloads), schema
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: str = UNKNOWN_DATE,
) -> DataFrame:
    """Write a record per row of ``page_id``, ``url`` and ``html``; return each file's ``archive`` and ``n_records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes a response and the
    others become revisits. Rows tied for that id are all responses, and null ids sort lowest. Null html gives an empty
    payload, and a null url omits the target URI. Whitespace and control characters in a url are percent-encoded.

    Each file is renamed from a temporary path once complete. Its name includes a content hash, so a retried task
    overwrites its own output. If a task's input changes between attempts, the returned manifest is authoritative.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    records = _with_revisit_targets(pages, min_revisit_bytes)
    folder_uri = quote(files.to_absolute_path(spark, folder), safe=":/@")
    return materialize(
        records.mapInArrow(
            partial(_write_files, folder_uri, date), "archive string, n_records bigint"
        )
    )


def scan_records(stream: BinaryIO, with_payloads: bool = True) -> Iterator[dict]:
    """Yield the records of one archive in order. Each contiguous corrupt region yields one row."""
    members = GzipMemberReader(stream)
    in_corrupt_region = False
    while members.begin():
        try:
            record = _parse_record(members, with_payloads)
            members.finish()
        except (zlib.error, EOFError) as error:
            if not in_corrupt_region:
                yield {
                    "offset": members.offset,
                    "problem": TRUNCATED if isinstance(error, EOFError) else BAD_GZIP,
                }
            members.skip_damage()
            in_corrupt_region = True
        else:
            yield {"offset": members.offset, **record}
            in_corrupt_region = False


def format_record(page: dict, date: str) -> bytes:
    """Serialise a page as an uncompressed response record, or as a revisit if it duplicates another page."""
    is_revisit = page["original_id"] not in (None, page["page_id"])
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Block-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                page["original_id"], page["original_url"], page["digest"]
            ),
            "WARC-Refers-To-Target-URI": _escape_url(page["original_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["original_id"],
        }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``payload``, ``digest`` and, for large duplicate payloads, the id and url of the page with the highest id.

    Only digests are shuffled to find duplicates. Payloads are shuffled only if that list is too large to broadcast.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    last_page = F.max(
        F.when(F.length("payload") >= min_revisit_bytes, F.struct("page_id", "url"))
    )
    duplicates = (
        hashed_pages.groupBy("digest")
        .agg(last_page.alias("last"), F.count("*").alias("n"))
        .where("n > 1")
    )
    targets = materialize(
        duplicates.selectExpr(
            "digest", "n", "last.page_id AS original_id", "last.url AS original_url"
        )
    )
    if fits_broadcast(targets):
        return hashed_pages.join(F.broadcast(targets), "digest", "left")
    return join_skewed_keys(hashed_pages, targets, "digest", "n", "page_id", "left")


def _parse_record(members: GzipMemberReader, with_payload: bool) -> dict:
    version, fields = _parse_header(members.read_header())
    length = _parse_int64(fields.get("content-length"))
    if not version.startswith("WARC/") or length is None or length < 0:
        return {"problem": BAD_HEADER}
    record = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_int64(fields.get("page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
    }
    return record | _parse_block(members, fields, length, with_payload)


def _parse_block(
    members: GzipMemberReader, fields: dict[str, str], length: int, with_payload: bool
) -> dict:
    """Read a record's ``length``-byte content block in chunks. An HTTP header must fit in the first chunk."""
    block = RunningDigest(fields.get("warc-block-digest"))
    payload = RunningDigest(fields.get("warc-payload-digest"))
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header = b""
    payload_chunks = []
    while chunk := members.read(min(length - block.n_bytes, PART_BYTES)):
        body = chunk
        if is_http and not block.n_bytes:
            http_header, _, body = chunk.partition(_BLANK_LINE)
        block.add(chunk)
        payload.add(body)
        if with_payload:
            payload_chunks.append(body)
    if members.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        return {"problem": BAD_LENGTH}

    status_line, http_fields = _parse_header(http_header)
    status = re.match(r"HTTP/\S+ (\d{3})\b", status_line)
    is_revisit = fields.get("warc-type") == REVISIT
    digests_match = block.is_as_stated and (is_revisit or payload.is_as_stated)
    parsed = {
        "http_status": status and int(status[1]),
        "problem": None if digests_match else BAD_DIGEST,
    }
    if is_revisit:
        digest = (
            payload.stated.hex()
            if payload.stated and payload.algorithm == "sha1"
            else None
        )
        return parsed | {
            "payload_bytes": _parse_int64(http_fields.get("content-length")),
            "payload_digest": digest,
        }
    if with_payload:
        parsed["payload"] = b"".join(payload_chunks)
    return parsed | {
        "payload_bytes": payload.n_bytes,
        "payload_digest": payload.hashes["sha1"].hexdigest(),
    }


def _parse_header(header: bytes) -> tuple[str, dict[str, str]]:
    """Return the first line and the fields keyed by lower-case name. Indented continuation lines are unfolded."""
    first, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    return first, {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_digest(labelled_digest: str | None) -> tuple[str, bytes] | None:
    """Parse an ``algorithm:value`` digest in base32 or hex. Return None if the algorithm is unsupported."""
    algorithm, _, value = (labelled_digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError:
        return algorithm, b""


def _parse_int64(text: str | None) -> int | None:
    is_integer = text is not None and re.fullmatch(r"-?[0-9]{1,19}", text)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _escape_url(url: str | None) -> str | None:
    return url and re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, mapping ``file:/`` to ``file:///`` and s3a to s3."""
    parts = urlsplit(uri)
    scheme = _STREAMED_SCHEMES.get(parts.scheme or "file", parts.scheme)
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}://{parts.netloc}{parts.path}")


def _open_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.NativeFile]]:
    for batch in batches:
        for row_idx, archive in enumerate(batch["archive"].to_pylist()):
            if "content" in batch.schema.names:
                yield archive, pa.BufferReader(batch["content"][row_idx].as_buffer())
            else:
                file_system, path = _resolve_filesystem(archive)
                yield archive, file_system.open_input_file(path)


def _read_files(
    schema: pa.Schema, with_payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for archive, input_file in _open_files(batches):
        with input_file as stream:
            rows, n_bytes = [], 0
            for record in scan_records(stream, with_payloads):
                rows.append({"archive": archive, **record})
                n_bytes += len(record.get("payload", b"")) + 1024
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def _write_files(
    folder: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    chunks = (
        batch[start : start + 64]
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    members = (
        gzip.compress(format_record(page, date), 6, mtime=0)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    for file_idx, first_member in enumerate(members):
        temp_path = f"{path}/.{uuid.uuid4().hex}.open"
        content_hash = hashlib.sha1()
        n_records = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                content_hash.update(member)
                n_records += 1
                if stream.tell() >= ARCHIVE_BYTES:
                    break
        name = f"{TaskContext.get().partitionId():05d}-{file_idx}-{content_hash.hexdigest()[:16]}.warc.gz"
        file_system.move(temp_path, f"{path}/{name}")
        yield pa.record_batch(
            {"archive": [f"{folder}/{name}"], "n_records": [n_records]}
        )
