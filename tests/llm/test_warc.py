"""Tests that pages round-trip through WARC archives and that corruption is reported per record."""

import gzip
import hashlib
import io
import random

import pytest

from riskloom.llm import queries
from riskloom.llm.sql import WARC_ROUND_TRIP
from riskloom.llm.warc import read_warc, write_warc
from riskloom.llm.warc_records import (
    CorruptRecordError,
    compress_record,
    iter_gzip_members,
    parse_record,
)
from riskloom.runtime import create_small_dataframe
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.support import assert_tables_equal, rows, run_duckdb_query

SCHEMA = "page_id long, url string, html string"

# Synthetic payload that mimics the end of one WARC record and the start of the next.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\x08\x00"
PAGES = [
    (5, "http://a.example/", WARC_LIKE_PAYLOAD),
    (2, "http://b.example/ü", WARC_LIKE_PAYLOAD),
    (3, None, None),
    (4, "http://c.example/a b\r\nWARC-Type: revisit", ""),
    (6, "http://long.example/", LONG_TEXT),
    (7, "http://twice.example/", "twice"),
    (7, "http://twice.example/", "twice"),
    (None, "http://nameless.example/", "twice"),
]


def test_query_matches_reference_sql(spark, regular_dir):
    expected = run_duckdb_query(WARC_ROUND_TRIP, regular_dir)
    assert_tables_equal(queries.warc_round_trip(spark, regular_dir), expected)


def test_edge_case_pages_round_trip(spark, tmp_path):
    output_dir = tmp_path / "a b%20"
    write_warc(
        with_conflicting_columns(create_small_dataframe(spark, PAGES, SCHEMA)),
        str(output_dir),
    )
    # Simulate an orphaned file left by a failed task.
    (output_dir / "pages-abandoned.warc.gz").write_bytes(
        compress_record({}, b"stale", 1)
    )
    records_df = read_warc(spark, str(output_dir))
    payload_size = len(WARC_LIKE_PAYLOAD.encode())
    assert rows(
        records_df.select("page_id", "refers_to", "payload_bytes", "payload", "url")
    ) == [
        (None, None, 5, b"twice", "http://nameless.example/"),
        (2, None, payload_size, WARC_LIKE_PAYLOAD.encode(), "http://b.example/ü"),
        (3, None, 0, b"", None),
        (4, 3, 0, None, "http://c.example/a%20b%0D%0AWARC-Type:%20revisit"),
        (5, 2, payload_size, None, "http://a.example/"),
        (6, None, len(LONG_TEXT), LONG_TEXT.encode(), "http://long.example/"),
        *[(7, None, 5, b"twice", "http://twice.example/")] * 2,
    ]
    records_by_page = {row.page_id: row for row in records_df.collect()}
    assert records_by_page[5].refers_to_record == records_by_page[2].record_id
    for row in records_by_page.values():
        decompressed = gzip.decompress(
            (output_dir / row.archive).read_bytes()[row.offset :]
        )
        assert decompressed.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )


def test_small_payloads_are_not_deduplicated_and_files_roll_over(spark, tmp_path):
    pages_df = create_small_dataframe(spark, PAGES, SCHEMA).coalesce(1)
    write_warc(pages_df, str(tmp_path / "some"), min_revisit_bytes=1, file_bytes=1)
    records_df = read_warc(spark, str(tmp_path / "some"))
    assert rows(records_df.filter("record_type = 'revisit'").select("page_id")) == [
        (5,)
    ]
    assert records_df.select("archive").distinct().count() == len(PAGES)
    write_warc(pages_df.limit(0), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).count() == 0


def test_reader_continues_past_corrupt_records_in_external_archives(spark, tmp_path):
    # Synthetic records, deliberately corrupted for this test.
    hex_digest = hashlib.sha256(b"plain").hexdigest()
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Block-Digest: sha256:{hex_digest}\r\n"
    )
    valid_record = f"{header}Content-Length: 5\r\n\r\nplain\r\n\r\n".encode()
    corrupt_member = bytearray(
        compress_record({}, random.Random(0).randbytes(50_000), 6)
    )
    corrupt_member[30_000] ^= 1
    raw_records = [
        valid_record,
        valid_record.replace(b"plain", b"plaim"),
        valid_record.replace(b": 5", b": 4"),
        b"junk",
    ]
    valid_member = gzip.compress(valid_record)
    gzip_members = [
        *map(gzip.compress, raw_records),
        corrupt_member,
        valid_member,
        valid_member[:-9],
    ]
    (tmp_path / "crawl 1.warc.gz").write_bytes(b"".join(gzip_members))
    records = read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert [row.payload or row.error for row in records] == [
        b"plain",
        "the block digest does not match",
        "the block does not end at its Content-Length",
        "the member holds no WARC record",
        "the gzip member is corrupt or cut off",
        b"plain",
        "the gzip member is corrupt or cut off",
    ]


def test_gzip_members_are_parsed_across_read_boundaries():
    blocks = [
        random.Random(size).randbytes(size)
        for size in [0, *range(16_200, 16_400), 200_000]
    ]
    stream = io.BytesIO(b"".join(compress_record({}, block, 1) for block in blocks))
    assert [
        parse_record(member.content).payload for member in iter_gzip_members(stream)
    ] == blocks


def test_payload_digest_mismatch_raises():
    record = gzip.decompress(
        compress_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"body", 1)
    )
    with pytest.raises(CorruptRecordError, match="payload digest"):
        parse_record(record)
