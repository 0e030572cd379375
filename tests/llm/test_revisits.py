"""All pages, addresses and corrupt archives in this module are synthetic test data."""

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.corpora import deduplicate_by_id, write_table
from tests.support.datasets import rows_of, collect_sorted_tuples
from touchline.llm import queries, revisits
from touchline.llm.corpus import read_table
from touchline.llm.warc_files import read_archives, write_archives
from touchline.llm.warc_format import parse
from touchline.session import scoped_settings

CRAWLED_AT = datetime(2025, 3, 1, 12, tzinfo=UTC)
LARGE = "<p>" + "é" * 600
OTHER = "<p>" + "x" * 997
NESTED = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\x00" * 40

PAGES = [
    *((page_id, LARGE) for page_id in (3, 40, 7)),
    *((page_id, OTHER) for page_id in (-(2**63), 2**63 - 1)),
    *((page_id, OTHER[:-1]) for page_id in (8, 9)),
    *((page_id, NESTED) for page_id in (10, 11, 11)),
    *((page_id, "long " * 1_000_000) for page_id in (12, 13)),
    (14, None),
    (15, ""),
    (16, "an earlier version"),
    (16, "the greater version"),
    (None, LARGE),
]
URLS = [
    None,
    "",
    "https://site.example/a b\r\nWARC-Type: forged",
    "https://site.example/ü",
]


@pytest.fixture
def pages(spark, tmp_path):
    def create_pages_df(rows: list[tuple]):
        page_rows = [
            (page_id, URLS[i % 4], html, "kept", "kept")
            for i, (page_id, html) in enumerate(rows)
        ]
        string_columns = dict.fromkeys(
            ["url", "html", "payload", "doc_id"], pa.string()
        )
        write_table(tmp_path, "pages", page_rows, page_id=pa.int64(), **string_columns)
        return read_table(spark, tmp_path, "pages")

    return create_pages_df


def make_external_warc_record(
    kind: str, name: str, payload: bytes, *extra_headers: str, date="2020-01-01"
) -> bytes:
    """Build a WARC record as a third-party crawler might. Revisits keep the digest but omit the payload."""
    block = b"HTTP/1.0 200 OK\nServer: test\n\n" + (
        b"" if kind == "revisit" else payload
    )
    header_lines = [
        "WARC/1.0",
        f"warc-type:{kind}",
        f"WARC-Record-ID: <urn:test:{name}>",
        f"WARC-Date: {date}T00:00:00Z",
        "Content-Type: application/http;",
        "\tmsgtype=response",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest().upper()}",
        *extra_headers,
        f"content-length: {len(block)}",
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("rows", [PAGES, PAGES[-4:], []])
def test_deduplicates_large_payloads_keeping_highest_page_id(
    spark, pages, tmp_path, rows
):
    pages(rows)
    payloads = {
        page_id: (html or "").encode()
        for page_id, html in sorted(deduplicate_by_id(rows).items())
    }
    original_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    expected = []
    for page_id, payload in payloads.items():
        original_id = original_ids.get(payload, page_id)
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    assert collect_sorted_tuples(queries.warc_revisits(spark, tmp_path)) == expected


def test_pages_round_trip_through_small_archives_and_are_readable_by_offset(
    spark, pages, tmp_path
):
    records_df = revisits.deduplicate(
        revisits.build_response_records(pages(PAGES), CRAWLED_AT)
    )
    archive_dir = tmp_path / "crawl 1"
    index = rows_of(write_archives(records_df, str(archive_dir), archive_bytes=1000))
    assert {path.name for path in archive_dir.iterdir()} == {
        row["archive"] for row in index
    }
    assert len({row["archive"] for row in index}) > 3

    restored_df = revisits.restore_payloads(read_archives(spark, str(archive_dir)))
    expected = sorted(
        (page_id, (html or "").encode())
        for page_id, html in deduplicate_by_id(PAGES).items()
    )
    assert collect_sorted_tuples(restored_df, "page_id", "payload") == expected

    records_by_page = {}
    for row in index:
        gzip_member = (archive_dir / row["archive"]).read_bytes()[row["offset"] :][
            : row["length"]
        ]
        [record] = parse(io.BytesIO(gzip.decompress(gzip_member)))
        assert record["record_id"] == row["record_id"] and record["is_intact"]
        records_by_page[record["page_id"]] = record, gzip.decompress(
            gzip_member
        ).decode().split("\r\n")
    (original, _), (revisit, lines) = records_by_page[40], records_by_page[7]
    assert revisit["url"] == "https://site.example/a%20b%0D%0AWARC-Type:%20forged"
    assert revisit["payload"] == b"" and revisit["http_head"] == original["http_head"]
    digest = base64.b32encode(hashlib.sha1(LARGE.encode()).digest()).decode()
    assert {
        "WARC-Type: revisit",
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Refers-To: {original['record_id']}",
        "WARC-Refers-To-Target-URI: urn:page:40",
        "WARC-Refers-To-Date: 2025-03-01T12:00:00Z",
        f"Content-Length: {len(revisit['http_head'])}",
    } <= set(lines)
    with pytest.raises(FileExistsError):
        write_archives(records_df, str(archive_dir))


def test_merges_external_archives_without_chaining_revisits(spark, tmp_path):
    payload = LARGE.encode()
    source_dir = tmp_path / "source"
    (source_dir / "2021").mkdir(parents=True)
    (source_dir / "old.warc").write_bytes(
        make_external_warc_record(
            "response", "old", payload, "WARC-IP-Address: 192.0.2.1"
        )
        + make_external_warc_record(
            "revisit", "again", payload, "WARC-Refers-To: <urn:test:old>"
        )
        + make_external_warc_record("revisit", "unnamed", payload)
        + make_external_warc_record("revisit", "orphan", b"lost")
        + make_external_warc_record("request", "asked", payload)
    )
    newer_record = make_external_warc_record(
        "response", "new", payload, date="2021-01-01"
    )
    (source_dir / "2021" / "new.warc.gz").write_bytes(gzip.compress(newer_record))

    def resolve_originals(archive_dir) -> dict:
        resolved_df = revisits.resolve_revisits(read_archives(spark, str(archive_dir)))
        rows = collect_sorted_tuples(
            resolved_df, "record_id", "original_id", "payload_bytes"
        )
        return {
            record_id[10:-1]: (original_id and original_id[10:-1], size)
            for record_id, original_id, size in rows
        }

    size = len(payload)
    unchanged = {"new": (None, size), "unnamed": ("new", size), "orphan": (None, None)}
    assert resolve_originals(source_dir) == unchanged | {
        "old": (None, size),
        "again": ("old", size),
    }
    assert (
        revisits.deduplicate_archives(
            spark, str(source_dir), str(tmp_path / "merged")
        ).count()
        == 6
    )
    assert resolve_originals(tmp_path / "merged") == unchanged | dict.fromkeys(
        ["old", "again"], ("new", size)
    )
    merged_rows = rows_of(read_archives(spark, str(tmp_path / "merged")))
    merged_by_id = {row["record_id"]: row for row in merged_rows}
    assert merged_by_id["<urn:test:again>"]["refers_to"] == "<urn:test:new>"
    assert (
        "WARC-IP-Address: 192.0.2.1" in merged_by_id["<urn:test:old>"]["other_fields"]
    )
    assert merged_by_id["<urn:test:asked>"]["payload"] == payload


def test_corrupt_archives_are_flagged_and_fail_deduplication(spark, tmp_path):
    valid_record = make_external_warc_record("response", "whole", b"content")
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    (source_dir / "cut.warc").write_bytes(valid_record + valid_record[:-9])
    (source_dir / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    (source_dir / "altered.warc").write_bytes(
        valid_record.replace(b"\ncontent\r", b"\ncontext\r")
    )
    (source_dir / "other.warc").write_bytes(b"<html>")
    assert collect_sorted_tuples(
        read_archives(spark, str(source_dir)), "archive", "record_type", "is_intact"
    ) == [
        ("altered.warc", "response", False),
        ("cut.warc", "response", True),
        ("cut.warc", "unreadable", False),
        ("cut.warc.gz", "response", True),
        ("cut.warc.gz", "unreadable", False),
        ("other.warc", "unreadable", False),
    ]
    with pytest.raises(PySparkException, match="Damaged archive"):
        revisits.deduplicate_archives(spark, str(source_dir), str(tmp_path / "merged"))


def test_keeps_distinct_payloads_on_digest_collision(pages):
    records_df = revisits.build_response_records(
        pages([(1, LARGE), (2, OTHER), (3, OTHER)]), CRAWLED_AT
    )
    deduplicated_df = revisits.deduplicate(
        records_df.withColumn("payload_digest", lit("ab" * 20))
    )
    expected = [(1, "response"), (2, "revisit"), (3, "response")]
    assert collect_sorted_tuples(deduplicated_df, "page_id", "record_type") == expected


def test_heavily_duplicated_payload_does_not_skew_partitions(spark, pages):
    records_df = revisits.build_response_records(
        pages([(page_id, OTHER) for page_id in range(3000)]), CRAWLED_AT
    )
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with scoped_settings(spark, spark_conf):
        resolved_df = revisits.resolve_revisits(revisits.deduplicate(records_df))
        partition_assignments = collect_sorted_tuples(
            resolved_df.select("original_page_id", spark_partition_id())
        )
    assert [original_id for original_id, _ in partition_assignments] == [None] + [
        2999
    ] * 2999
    assert max(map(partition_assignments.count, set(partition_assignments))) < 1600
