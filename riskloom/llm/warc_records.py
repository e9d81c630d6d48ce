"""Serialise and parse individual WARC records (ISO 28500) as gzip members."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


class CorruptRecordError(ValueError):
    """Raised when a record is malformed or fails verification."""


@dataclass(frozen=True)
class GzipMember:
    """A gzip member and its file offset. ``content`` is None if decompression failed."""

    offset: int
    content: bytes | None


@dataclass(frozen=True)
class WarcRecord:
    """A verified record. Field names are lowercase; ``http`` is empty without HTTP headers."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC digest fields."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Build a WARC or HTTP header ending in a blank line, omitting fields that are None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Add the block's length and digest to the header and compress the record as a gzip member."""
    block_fields = {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    record = build_header("WARC/1.1", {**fields, **block_fields}) + block + _BLANK_LINE
    return zlib.compress(record, level, _GZIP)


def iter_gzip_members(stream: BinaryIO) -> Iterator[GzipMember]:
    """Yield decompressed gzip members from a seekable stream, keeping only one in memory.

    After a corrupt member, reading resumes at the next valid one.
    """
    offset, pending, recovering = 0, b"", False
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        end = offset
        try:
            while pending:
                chunks.append(decompressor.decompress(pending))
                end += len(pending) - len(decompressor.unused_data)
                pending = b"" if decompressor.eof else stream.read(_READ_BYTES)
        except zlib.error:
            chunks.clear()
        if decompressor.eof:
            yield GzipMember(offset, b"".join(chunks))
            offset = end
            pending = decompressor.unused_data
            recovering = False
        else:
            if not recovering:
                yield GzipMember(offset, None)
            offset = _seek_member(stream, offset + 1)
            pending = b""
            recovering = True


def parse_record(content: bytes | None) -> WarcRecord:
    """Parse a decompressed member as a WARC record, verifying its Content-Length and digests."""
    if content is None:
        raise CorruptRecordError("the gzip member is corrupt or cut off")
    header, _, body = content.partition(_BLANK_LINE)
    if not header.startswith(b"WARC/"):
        raise CorruptRecordError("the member holds no WARC record")
    fields = _parse_header_fields(header)
    length = parse_int64(fields.get("content-length"))
    if length is None or length < 0 or body[length:] != _BLANK_LINE:
        raise CorruptRecordError("the block does not end at its Content-Length")
    payload = block = body[:length]
    _verify_digest(block, fields.get("warc-block-digest"), "block")
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    # A revisit's payload digest refers to a payload stored in another record.
    if fields.get("warc-type") != "revisit":
        _verify_digest(payload, fields.get("warc-payload-digest"), "payload")
    return WarcRecord(fields, _parse_header_fields(http_header), payload)


def parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if it is missing, invalid or out of range."""
    try:
        number = int(text or "")
    except ValueError:
        return None
    return number if -(1 << 63) <= number < 1 << 63 else None


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _verify_digest(content: bytes, expected: str | None, digest_type: str) -> None:
    if expected is None:
        return
    label, _, value = expected.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise CorruptRecordError(f"the {digest_type} digest is of an unknown kind")
    actual = hashlib.new(algorithm, content).digest()
    encodings = (base64.b32encode(actual).decode().rstrip("="), actual.hex().upper())
    if value.rstrip("=").upper() not in encodings:
        raise CorruptRecordError(f"the {digest_type} digest does not match")


def _seek_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the first gzip header at or after ``offset``, or to EOF, and return the position."""
    while True:
        stream.seek(offset)
        chunk = stream.read(_READ_BYTES)
        magic_index = chunk.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(chunk) < _READ_BYTES:
            return stream.seek(
                offset + (magic_index if magic_index >= 0 else len(chunk))
            )
        offset += len(chunk) - len(_GZIP_MAGIC) + 1
