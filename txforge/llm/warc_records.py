"""Encode and parse WARC 1.1 records, each compressed as one gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CHUNK_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 24
_MAX_BLOCK_BYTES = 1 << 30
_INTEGER_PATTERN = re.compile("-?[0-9]{1,19}")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass
class Record:
    """A parsed WARC record, with its gzip member's offset and headers keyed by lowercase name.

    Attributes:
        http: Headers of the HTTP message in the record's block, if there is one.
        payload: The block without the HTTP header.
        problem: Error message if the record is corrupt, otherwise None.
    """

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


class CorruptRecordError(Exception):
    """Raised when a gzip member does not contain exactly one well-formed record."""


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, `sha1:<base32>`."""
    return "sha1:" + _base32(hashlib.sha1(content).digest())


def parse_int64(value: str | None) -> int | None:
    """Parse a header value as a 64-bit integer, returning None if it is missing or invalid."""
    is_integer = value is not None and _INTEGER_PATTERN.fullmatch(value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, adding block digest and length and omitting None values."""
    fields = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(BLANK_LINE.join([header, block, b""]), level, _GZIP_WBITS)


def read_records(stream: BinaryIO, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[Record]:
    """Yield the records of an archive in order, holding only one in memory at a time.

    A corrupt record is yielded with `problem` set. A contiguous byte range that cannot be
    decompressed is reported once in the same way, and reading resumes at the next readable member.
    """
    reader = _GzipMemberReader(stream, chunk_bytes)
    is_resyncing = False
    while reader.has_more():
        record = Record(reader.offset)
        chunks = reader.inflate_next()
        try:
            try:
                _verify(record, _parse_record(record, chunks))
            except CorruptRecordError as record_error:
                record.problem = str(record_error)
                for _ in chunks:
                    pass
        except (zlib.error, EOFError) as gzip_error:
            if not is_resyncing:
                yield Record(
                    record.offset, problem=f"unreadable gzip member: {gzip_error}"
                )
            is_resyncing = True
            reader.search_from(record.offset + 1)
        else:
            is_resyncing = False
            yield record


class _GzipMemberReader:
    """A cursor over the gzip members of a stream."""

    def __init__(self, stream: BinaryIO, chunk_bytes: int):
        self._stream = stream
        self._chunk_bytes = chunk_bytes
        self._pending = b""

    @property
    def offset(self) -> int:
        return self._stream.tell() - len(self._pending)

    def has_more(self) -> bool:
        self._pending = self._pending or self._stream.read(self._chunk_bytes)
        return bool(self._pending)

    def inflate_next(self) -> Iterator[bytes]:
        """Decompress the next member in bounded chunks, regardless of its compression ratio."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not self.has_more():
                raise EOFError("the archive ends inside it")
            chunk = decompressor.decompress(self._pending, self._chunk_bytes)
            self._pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            yield chunk

    def search_from(self, offset: int) -> None:
        """Scan from `offset` to the next gzip magic bytes, or to the end of the stream."""
        self._stream.seek(offset)
        buffer = b""
        while _GZIP_MAGIC not in buffer and (
            chunk := self._stream.read(self._chunk_bytes)
        ):
            buffer = buffer[-len(_GZIP_MAGIC) :] + chunk
        _, magic, rest = buffer.partition(_GZIP_MAGIC)
        self._pending = magic + rest


def _parse_record(record: Record, chunks: Iterator[bytes]) -> bytes:
    """Parse the headers into `record` and return the block, validated against Content-Length."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if (
            BLANK_LINE in buffer[-len(chunk) - len(BLANK_LINE) :]
            or len(buffer) > _MAX_HEADER_BYTES
        ):
            break
    header, blank_line, buffer = buffer.partition(BLANK_LINE)
    if not blank_line or not header.startswith(b"WARC/"):
        raise CorruptRecordError("no WARC header")
    record.headers = _fields(header)
    length = parse_int64(record.headers.get("content-length"))
    if length is None or not 0 <= length <= _MAX_BLOCK_BYTES:
        raise CorruptRecordError("no usable Content-Length")

    for chunk in chunks:
        buffer += chunk
        if len(buffer) > length + len(BLANK_LINE):
            break
    if buffer[length:] != BLANK_LINE:
        raise CorruptRecordError("the block does not end at its Content-Length")
    return bytes(buffer[:length])


def _verify(record: Record, block: bytes) -> None:
    """Extract the payload from the block and verify both against the digests in the headers."""
    headers, record.payload = record.headers, block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, record.payload = block.partition(BLANK_LINE)
        record.http = _fields(http_header)
    _check_digest("block", block, headers.get("warc-block-digest"))
    if headers.get("warc-type") != "revisit" and "warc-segment-number" not in headers:
        _check_digest("payload", record.payload, headers.get("warc-payload-digest"))


def _check_digest(part_name: str, content: bytes, expected: str | None) -> None:
    if expected is None:
        return
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        raise CorruptRecordError(f"unknown kind of {part_name} digest")
    digest = hashlib.new(algorithm, content).digest()
    if value != digest.hex() and value.rstrip("=") != _base32(digest).lower():
        raise CorruptRecordError(f"wrong {part_name} digest")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")


def _fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines."""
    text = header.decode(errors="replace").replace("\r\n\t", " ").replace("\r\n ", " ")
    lines = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}
