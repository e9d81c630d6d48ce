"""Read and write web pages as WARC archives, with one gzip member per record.

Spark identifies revisit records and distributes the files across tasks. Each task streams its
archives record by record through ``pyarrow.fs``, so memory use depends on record size rather than
file size.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, urlparse

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    sha2,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.warc_records import (
    CorruptRecordError,
    GzipMember,
    compress_record,
    digest,
    iter_gzip_members,
    build_header,
    parse_record,
    parse_int64,
)
from riskloom.runtime import broadcast_if_small, get_shuffle_partitions, stage
from riskloom.sources.files import Folder

# Parquet table, stored alongside the archives, listing the files written by successful tasks.
MANIFEST = "manifest"
FILE_BYTES = 1 << 30

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "error": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_BUFFER_BYTES = 1 << 22


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
    level: int = 4,
) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to a new folder.

    The payload is the full html encoded as UTF-8, or empty for NULL. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest page_id is stored as a response and the
    others as revisits of it. Rows that tie for that id or have a NULL id are all responses. Spaces
    and control characters in a url are percent-encoded; a NULL url omits WARC-Target-URI. Empty
    input produces a folder with no archives.

    Each task attempt uses unique file names, and Spark commits a manifest of the files from
    successful attempts. Orphaned files from a lost executor are therefore never read.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    target = Folder(pages.sparkSession, folder)
    write_partition = partial(_write_archives, target.uri(), date, file_bytes, level)
    records = _with_revisit_references(pages, min_revisit_bytes)
    manifest = records.mapInArrow(
        write_partition, "archive string, records long, bytes long"
    )
    manifest.write.parquet(target.child(MANIFEST))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from a folder's archives into a DataFrame with ``RECORD_SCHEMA``.

    Reads the archives listed in the manifest, or all ``*.warc.gz`` files if there is none. Lengths
    and digests are verified. A corrupt record produces a row with only archive, offset and error
    set, and reading continues. A revisit has no payload; its payload_bytes and payload_digest
    describe the referenced record.
    """
    source = Folder(spark, folder)
    if source.has(MANIFEST):
        archives = spark.read.parquet(source.child(MANIFEST)).select("archive")
    else:
        files = spark.read.load(source.path, "binaryFile", pathGlobFilter="*.warc.gz")
        archives = files.select(substring_index("path", "/", -1).alias("archive"))
    return archives.repartition(get_shuffle_partitions(spark)).mapInArrow(
        partial(_read_archives, source.uri()), from_arrow_schema(RECORD_SCHEMA)
    )


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``. Only digests are aggregated, and only duplicates are joined back."""
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    duplicates = stage(
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("last > first")
        .drop("last")
    )
    refers_to = when(expr("page_id > first"), col("first"))
    return records.join(broadcast_if_small(duplicates), "content", "left").select(
        "page_id", "url", "payload", refers_to.alias("refers_to")
    )


def _write_archives(
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_file_system(folder)
    members = (
        compress_record(
            *_build_page_record(date, *(value.as_py() for value in row)), level
        )
        for batch in batches
        for row in zip(*batch.columns)
    )
    for first_member in members:
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        num_records = 0
        bytes_written = 0
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{name}", None, _BUFFER_BYTES) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                num_records, bytes_written = num_records + 1, bytes_written + len(
                    member
                )
                if bytes_written >= file_bytes:
                    break
        yield pa.record_batch(
            {"archive": [name], "records": [num_records], "bytes": [bytes_written]}
        )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> tuple[dict[str, object], bytes]:
    """Build the WARC header fields and content block for a page."""
    payload_digest = digest(payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = build_header("HTTP/1.1 200 OK", http_fields)
    if refers_to is None:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(refers_to, payload_digest),
        "WARC-Refers-To-Page-ID": refers_to,
    }
    return fields | revisit_fields, http_header


def _make_record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{payload_digest}').urn}>"


def _read_archives(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_file_system(folder)
    for name in (name for batch in batches for name in batch["archive"].to_pylist()):
        rows, buffered_bytes = [], 0
        with fs.open_input_file(f"{path}/{name}") as raw:
            for member in iter_gzip_members(io.BufferedReader(raw, _BUFFER_BYTES)):
                rows.append(
                    {"archive": name, "offset": member.offset, **_member_to_row(member)}
                )
                if (
                    buffered_bytes := buffered_bytes + len(member.content or b"")
                ) >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _member_to_row(member: GzipMember) -> dict[str, object]:
    try:
        record = parse_record(member.content)
    except CorruptRecordError as error:
        return {"error": str(error)}
    get_field = record.fields.get
    is_revisit = get_field("warc-type") == "revisit"
    payload_bytes = (
        parse_int64(record.http.get("content-length"))
        if is_revisit
        else len(record.payload)
    )
    return {
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "date": get_field("warc-date"),
        "url": get_field("warc-target-uri"),
        "page_id": parse_int64(get_field("warc-page-id")),
        "refers_to_record": get_field("warc-refers-to"),
        "refers_to": parse_int64(get_field("warc-refers-to-page-id")),
        "payload_digest": get_field("warc-payload-digest"),
        "payload_bytes": payload_bytes,
        "payload": None if is_revisit else record.payload,
    }


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    if urlparse(uri).scheme == "file":
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
