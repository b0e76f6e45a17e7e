"""Write web pages to WARC archives and read archives into DataFrames.

Tasks stream the files through Arrow's file systems (local or mounted folders, HDFS, S3 and others),
so no archive has to fit in memory. Each task attempt writes to unique file names, and a manifest
committed by Spark lists the successful output, so a lost executor leaves at most orphaned files.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from txforge.llm.warc_records import (
    Record,
    encode_record,
    read_records,
    sha1_digest,
    parse_int64,
)
from txforge.operators.joins import lookup
from txforge.session import get_shuffle_partitions
from txforge.sources.files import exists, qualify_path, write_parquet
from txforge.sources.workspace import materialize_as_table

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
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
        "problem": pa.string(),
    }
)

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "path string, n_records bigint, n_bytes bigint"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
    level: int = 4,
) -> DataFrame:
    """Write one record per row (page_id, url, html) to a new set of archives in `folder`.

    The payload is the UTF-8 encoded html, or empty for null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: pages with the largest id become response records, and the
    rest become revisit records that reference that id and omit the payload. Null ids sort lowest.
    A null url becomes `about:blank`, and spaces and control characters in urls are percent-encoded.
    Other columns are ignored.

    Args:
        captured_at: Capture timestamp for all records. Defaults to the current time.
        archive_bytes: File size at which a task rolls over to a new archive.
        level: Compression level, from 1 to 9.

    Returns:
        The manifest: (path, n_records, n_bytes) for each archive.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    root = qualify_path(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        members = (_encode_page(date, level, **row) for row in rows)
        for first_member in members:
            uri = f"{root}/{uuid.uuid4().hex}.warc.gz"
            stats = _write_archive(
                uri, itertools.chain([first_member], members), archive_bytes
            )
            yield pa.RecordBatch.from_pylist([{"path": uri, **stats}])

    manifest = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    return write_parquet(manifest, f"{folder}/{_MANIFEST}")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's `path` from the manifest, or scan for `*.warc.gz` if there is none."""
    if exists(spark, f"{folder}/{_MANIFEST}"):
        return (
            spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(f"{folder}/{_MANIFEST}")
            .select("path")
        )
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    return reader.option("recursiveFileLookup", True).load(folder).select("path")


def read_archives(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read each `path` sequentially, verifying the framing and digests of every record.

    Args:
        strict: Fail on a corrupt record. If False, return it with the error in `problem`.

    Returns:
        One row per record, matching `RECORD_SCHEMA`. A revisit record has an empty `payload`, but
        the digest and `payload_bytes` of the original. `page_id` and `refers_to` are set only for
        archives created by `write_archives`.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                yield from _read_archive(uri, strict)

    paths = archives.select("path").where(F.col("path").isNotNull())
    repartitioned = paths.repartition(get_shuffle_partitions(archives.sparkSession))
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return (page_id, url, payload, response_id), with `response_id` set only for revisits."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    content_hash = F.unhex(F.sha2(payload, 256))
    hashed = pages.select(F.col("page_id").cast("bigint"), "url", payload, content_hash)
    hashed = hashed.toDF("page_id", "url", "payload", "content")
    duplicates = (
        hashed.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
        .drop("n_pages")
    )
    response_id = F.nullif("response_id", "page_id").alias("response_id")
    joined = lookup(hashed, materialize_as_table(duplicates), ["content"])
    return joined.select("page_id", "url", "payload", response_id)


def _encode_page(
    date: str,
    level: int,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response_id: int | None,
) -> bytes:
    digest = sha1_digest(payload)

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_page_id} {digest}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URL_CHARS.sub(
            lambda m: quote(m[0]), url or "about:blank"
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(payload)
    if response_id is None:
        return encode_record(headers, http_header + payload, level)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(response_id),
        "WARC-Refers-To-Page-ID": response_id,
    }
    return encode_record(headers | revisit_headers, http_header, level)


def _write_archive(
    uri: str, members: Iterator[bytes], archive_bytes: int
) -> dict[str, int]:
    """Write gzip members until exhausted or the archive is full; return record and byte counts."""
    file_system, path = FileSystem.from_uri(uri)
    n_records = n_bytes = 0
    with file_system.open_output_stream(path, None, _BUFFER_BYTES) as stream:
        while n_bytes < archive_bytes and (member := next(members, None)):
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
    return {"n_records": n_records, "n_bytes": n_bytes}


def _read_archive(uri: str, strict: bool) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(uri)
    rows, n_bytes = [], 0
    with file_system.open_input_file(path) as stream:
        for record in read_records(stream):
            if strict and record.problem:
                raise ValueError(
                    f"{uri} is damaged at byte {record.offset}: {record.problem}"
                )
            rows.append(_record_to_row(uri, record))
            n_bytes += _ROW_BYTES + len(record.payload or b"")
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(uri: str, record: Record) -> dict:
    get_header = record.headers.get
    if get_header("warc-type") == "revisit":
        payload_bytes = parse_int64(record.http.get("content-length"))
    else:
        payload_bytes = None if record.payload is None else len(record.payload)
    return {
        "path": uri,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "date": get_header("warc-date"),
        "url": get_header("warc-target-uri"),
        "page_id": parse_int64(get_header("warc-page-id")),
        "refers_to_record": get_header("warc-refers-to"),
        "refers_to": parse_int64(get_header("warc-refers-to-page-id")),
        "payload_digest": get_header("warc-payload-digest"),
        "payload_bytes": payload_bytes,
        "payload": record.payload,
        "problem": record.problem,
    }
