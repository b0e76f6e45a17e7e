"""Pages round-trip through WARC archives, and corruption is always detected."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from txforge.llm.queries import archive_pages
from txforge.llm.warc import list_archives, read_archives, write_archives
from txforge.llm.warc_records import encode_record, read_records, sha1_digest

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(block: bytes, **headers: str) -> bytes:
    warc_headers = {name.replace("_", "-"): value for name, value in headers.items()}
    return encode_record({"WARC-Type": "resource", **warc_headers}, block, level=6)


def make_corrupt_record(old: bytes, new: bytes) -> bytes:
    """Return a valid gzip member whose synthetic record has `old` replaced with `new`."""
    return gzip.compress(gzip.decompress(make_gzip_member(b"hello")).replace(old, new))


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, either_join):
    random_payload = random.Random(13).randbytes(300_000).hex()
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    payloads = [
        *EDGE_CASE_TEXTS,
        random_payload,
        fake_header,
        fake_header,
        "tiny",
        "tiny",
        *["a popular page"] * 40,
    ]
    rows = [
        (id_, f"https://example.org/{id_}", html) for id_, html in enumerate(payloads)
    ]
    rows += [
        rows[-1],
        (None, None, fake_header),
        (-5, "https://example.org/é x\r\nA: b", "other"),
    ]
    output_dir = str(tmp_path / "my archives")
    date = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    pages = with_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA))
    manifest = write_archives(pages, output_dir, 5, date, archive_bytes=2000)
    assert sum(n for n, in collect_sorted_rows(manifest.select("n_records"))) == len(
        rows
    )

    # Simulate an orphan file left behind by a failed task.
    (tmp_path / "my archives" / "unlisted.warc.gz").write_bytes(
        make_gzip_member(b"half")
    )
    records = read_archives(list_archives(spark, output_dir)).toArrow().to_pylist()
    responses = {
        row["record_id"]: row for row in records if row["record_type"] == "response"
    }
    restored = []
    for record in records:
        response = responses[record["refers_to_record"] or record["record_id"]]
        assert record["payload_digest"] == sha1_digest(response["payload"])
        assert record["payload_bytes"] == len(response["payload"])
        assert record["date"] == "2024-05-06T07:08:09Z"
        restored.append(
            (record["page_id"], response["payload"].decode(), record["refers_to"])
        )

    last_id_by_html = {
        html: id_ for id_, html in enumerate(payloads) if len(html or "") >= 5
    }
    resolved_rows = (
        (id_, html or "", last_id_by_html.get(html)) for id_, _, html in rows
    )
    expected = [
        (id_, html, None if response_id == id_ else response_id)
        for id_, html, response_id in resolved_rows
    ]
    assert sorted(restored, key=repr) == sorted(expected, key=repr)
    assert all(record["payload"] == b"" for record in records if record["refers_to"])
    urls = {record["page_id"]: record["url"] for record in records}
    assert (urls[None], urls[-5]) == (
        "about:blank",
        "https://example.org/é%20x%0D%0AA:%20b",
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 16])
def test_each_record_is_one_gzip_member_at_its_offset(chunk_bytes):
    blocks = [b"", b"\r\n\r\n", b"\0" * 5000, random.Random(14).randbytes(3000)]
    members = [make_gzip_member(block) for block in blocks]
    archive = b"".join(members)
    records = list(read_records(io.BytesIO(archive), chunk_bytes))
    assert [(record.payload, record.problem) for record in records] == [
        (b, None) for b in blocks
    ]
    assert [record.offset for record in records] == [
        archive.index(member) for member in members
    ]
    assert gzip.decompress(archive).startswith(b"WARC/1.1\r\nWARC-Type: resource\r\n")


@pytest.mark.parametrize(
    "damaged, problem",
    [
        (make_corrupt_record(b"hello", b"hullo"), "wrong block digest"),
        (
            make_gzip_member(b"hello", WARC_Payload_Digest=sha1_digest(b"other")),
            "wrong payload digest",
        ),
        (make_corrupt_record(b"sha1:", b"rot13:"), "unknown kind"),
        (make_corrupt_record(b"Length: 5", b"Length: 4"), "does not end"),
        (make_corrupt_record(b"Length: 5", b"Length: 6"), "does not end"),
        (
            make_corrupt_record(b"Length: 5", b"Length: five"),
            "no usable Content-Length",
        ),
        (make_corrupt_record(b"WARC/1.1", b"HTTP/1.1"), "no WARC header"),
        (make_gzip_member(b"hello")[:-6] + b"\xff" * 6, "unreadable"),
        (make_gzip_member(b"hello")[:40], "unreadable"),
        (b"junk \x1f\x8b\x08 more junk", "unreadable"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corruption_is_reported_once_and_reading_continues(damaged, problem):
    archive = io.BytesIO(
        make_gzip_member(b"before") + damaged + make_gzip_member(b"after")
    )
    before, corrupt, after = read_records(archive, chunk_bytes=16)
    assert problem in corrupt.problem
    assert (before.payload, after.payload, after.problem) == (b"before", b"after", None)


def test_reads_external_archives_and_rejects_truncation_in_strict_mode(spark, tmp_path):
    digest = "sha256:" + hashlib.sha256(b"body").hexdigest()
    valid_member = make_gzip_member(
        b"body", WARC_Payload_Digest=digest, WARC_Target_URI="\r\n\thttp://example.org"
    )
    (tmp_path / "crawl.warc.gz").write_bytes(valid_member + valid_member[:-9])
    archives = list_archives(spark, str(tmp_path))
    lenient_result = read_archives(archives, strict=False).select(
        "offset", "url", "payload", "problem"
    )
    truncation_error = "unreadable gzip member: the archive ends inside it"
    assert_rows_equal(
        lenient_result,
        [
            (0, "http://example.org", b"body", None),
            (len(valid_member), None, None, truncation_error),
        ],
    )
    with pytest.raises(PythonException, match=f"damaged at byte {len(valid_member)}"):
        read_archives(archives).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    manifest = write_archives(
        create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "archives")
    )
    assert read_archives(manifest).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    assert_rows_equal(
        archive_pages(spark, sample_dir), run_reference_sql(archive_pages, sample_dir)
    )
