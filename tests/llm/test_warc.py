"""Test round trips through deduplicated WARC archives. The pages and corrupt archives are synthetic."""

import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from placegauge.llm import queries
from placegauge.llm.queries_sql import ARCHIVED_PAGES
from placegauge.llm.warc import (
    parse_records,
    read_archives,
    resolve_revisits,
    write_archives,
)
from placegauge.storage.tables import create_small_df
from tests.helpers import (
    force_large_table_plans,
    assert_matches_sql,
    collect_sorted_rows,
)
from tests.llm.corpora import sort_nulls_last

# A 100-byte payload that mimics a WARC record boundary.
DUPLICATE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n".ljust(99, "x")

PAGES = [
    (7, "http://b.example/", DUPLICATE_PAYLOAD),
    (3, "http://a.example/", DUPLICATE_PAYLOAD),
    (9, "http://evil.example/\r\nWARC-Type: forged", DUPLICATE_PAYLOAD),
    (10, None, DUPLICATE_PAYLOAD[:-1]),
    (11, "", DUPLICATE_PAYLOAD[:-1]),
    (12, "http://c.example/", None),
    (13, "http://d.example/", ""),
    (14, "http://e.example/", "long " * 600_000),
]


def pages(spark, rows):
    extra_columns = {
        name: F.lit("extra") for name in ("digest", "payload", "original", "size")
    }
    return (
        create_small_df(spark, rows, "page_id long, url string, html string")
        .repartition(3)
        .withColumns(extra_columns)
    )


def test_payloads_round_trip_and_are_deduplicated(spark, tmp_path):
    rows = [*PAGES, (None, "http://f.example/", DUPLICATE_PAYLOAD), PAGES[0]]
    archive_dir = tmp_path / "with space"
    counts = write_archives(
        pages(spark, rows), str(archive_dir), datetime(2030, 1, 2, tzinfo=UTC)
    )
    resolved_df = resolve_revisits(read_archives(spark, str(archive_dir)))
    assert counts == {"records": 10, "revisits": 4}
    assert collect_sorted_rows(resolved_df, "page_id", "payload") == sort_nulls_last(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    assert collect_sorted_rows(
        resolved_df.filter("refers_to IS NOT NULL"),
        "page_id",
        "refers_to",
        "record_type",
    ) == [(page_id, 3, "revisit") for page_id in (7, 7, 9, None)]

    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    record_headers = [headers for headers, _ in parse_records(io.BytesIO(content))]
    headers_by_id = {headers["warc-record-id"]: headers for headers in record_headers}
    assert content.count(DUPLICATE_PAYLOAD.encode()) == 1 and len(headers_by_id) == len(
        record_headers
    )
    assert {headers["warc-date"] for headers in record_headers} == {
        "2030-01-02T00:00:00Z"
    }
    assert {
        headers_by_id[headers["warc-refers-to"]]["page-id"]
        for headers in record_headers
        if "warc-refers-to" in headers
    } == {"3"}


def test_resolves_skewed_payload_without_broadcast(spark, tmp_path):
    rows = [
        (
            page_id,
            f"http://example.com/{page_id}",
            DUPLICATE_PAYLOAD * (1 if page_id % 3 else page_id),
        )
        for page_id in range(1, 600)
    ]
    with force_large_table_plans(spark):
        assert (
            write_archives(pages(spark, [*rows, rows[0]]), str(tmp_path / "hot"))[
                "revisits"
            ]
            == 400
        )
        resolved_df = resolve_revisits(read_archives(spark, str(tmp_path / "hot")))
        assert collect_sorted_rows(resolved_df.groupBy("refers_to").count()) == [
            (1, 400),
            (None, 200),
        ]


def test_duplicate_capture_is_written_as_revisit(spark, tmp_path):
    rows = [
        *PAGES[:2],
        PAGES[1],
        *[(None, "http://again.example/", "y" * 100)] * 150,
        PAGES[3],
        PAGES[3],
    ]
    with force_large_table_plans(spark):
        assert write_archives(pages(spark, rows), str(tmp_path / "again")) == {
            "records": 155,
            "revisits": 151,
        }
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path / "again")))
    assert collect_sorted_rows(
        resolved_df.filter("record_type = 'response'"), "page_id"
    ) == [(3,), (10,), (10,), (None,)]
    assert collect_sorted_rows(resolved_df, "page_id", "payload") == sort_nulls_last(
        (page_id, html.encode()) for page_id, _, html in rows
    )
    assert len(set(collect_sorted_rows(resolved_df, "record_id"))) == 155


def test_reads_third_party_archives(spark, tmp_path):
    def format_record(block, *header_lines):
        return "\r\n".join(
            [
                "WARC/1.0",
                *header_lines,
                f"content-length: {len(block)}",
                "",
                block,
                "",
                "",
            ]
        )

    (tmp_path / "crawl.warc").write_bytes(
        (
            format_record("GET /", "WARC-Type: request")
            + format_record(
                "body", "warc-type: response", "WARC-Payload-Digest:", "  sha1:A"
            )
            + format_record("", "WARC-Type: revisit", "WARC-Payload-Digest: sha1:A")
            + format_record("", "WARC-Type: revisit", "WARC-Payload-Digest: sha1:LOST")
        ).encode()
    )
    assert collect_sorted_rows(
        resolve_revisits(read_archives(spark, str(tmp_path))),
        "record_type",
        "digest",
        "payload",
    ) == [
        ("response", "sha1:A", b"body"),
        ("revisit", "sha1:A", b"body"),
        ("revisit", "sha1:LOST", None),
    ]


@pytest.mark.parametrize(
    "content",
    [b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut", b"WARC/1.1\r\nWARC-Ty", b"<html>"],
)
def test_corrupt_archive_raises(content):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(content)))


def test_empty_input_writes_no_records_and_existing_directory_raises(spark, tmp_path):
    archive_dir = str(tmp_path / "none")
    assert write_archives(pages(spark, []), archive_dir) == {
        "records": 0,
        "revisits": 0,
    }
    assert resolve_revisits(read_archives(spark, archive_dir)).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, PAGES), archive_dir)


def test_archive_query_matches_reference_sql(spark, data_dir, tmp_path):
    sample_df = queries.read_corpus_table(spark, data_dir, "pages").withColumn(
        "page_id", F.col("page_id") + 100
    )
    sample_df.union(pages(spark, PAGES).select(*sample_df.columns)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    reference_sql = f"WITH pages AS (FROM '{tmp_path}/pages.parquet/*.parquet') FROM ({ARCHIVED_PAGES})"
    assert_matches_sql(
        queries.archive_pages(spark, str(tmp_path)), tmp_path, reference_sql
    )


def test_archive_query_matches_sequential_reference(spark, tmp_path):
    rows = [
        (
            page_id,
            f"https://example.org/{page_id}",
            "é" * (45 + page_id % 9) if page_id % 10 else None,
        )
        for page_id in range(60, 0, -1)
    ]
    create_small_df(spark, rows, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    assert collect_sorted_rows(queries.archive_pages(spark, str(tmp_path))) == expected


def test_resolve_revisits_preserves_other_columns(spark, tmp_path):
    write_archives(pages(spark, PAGES[:4]), str(tmp_path / "archives"))
    extra_columns = dict.fromkeys(("_salt", "original", "refers_to"), -F.col("page_id"))
    with force_large_table_plans(spark):
        resolved_df = resolve_revisits(
            read_archives(spark, str(tmp_path / "archives")).withColumns(extra_columns)
        )
        actual = collect_sorted_rows(resolved_df, "page_id", *extra_columns)
    assert actual == [
        (3, -3, -3, None),
        (7, -7, -7, 3),
        (9, -9, -9, 3),
        (10, -10, -10, None),
    ]
