"""Deduplicated web archives (WARC 1.1): each payload is stored once, and duplicate captures become revisit records.

Only headers are grouped by payload digest. Archives are written and read as streams, with one file per task and one
gzip member per record.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from placegauge.llm.task_files import (
    MANIFEST,
    create_output_folder,
    create_file,
    open_file,
    partition_file_name,
)
from placegauge.llm.texts import CHUNK_BYTES, split_batches, map_batches
from placegauge.operators.lookups import skew_safe_join
from placegauge.storage import files
from placegauge.storage.scratch import materialize, materialized

# Below this payload size, a revisit record's extra headers take more space than deduplication saves.
MIN_REVISIT_BYTES = 100

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "digest": pa.string(),
        "refers_to_id": pa.string(),
        "payload": pa.binary(),
    }
)


def _serialize_record(headers: Mapping[str, Any], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Format a URL as a header value, percent-encoding spaces, line breaks and other characters invalid in a URI."""
    return quote(url or NO_URL, safe="%:/?#[]@!$&'()*+,;=")


def _build_page_record(
    page: Mapping[str, Any], record_id: str, folder: str, date: str
) -> bytes:
    """Build the WARC record for a page. An original's id is derived from its digest, so any task can compute it."""
    original_id = _record_id(folder, page["digest"]) if page["is_shared"] else None
    headers = {
        "WARC-Type": "revisit" if page["is_revisit"] else "response",
        "WARC-Record-ID": record_id if page["is_revisit"] else original_id or record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["is_revisit"]:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return _serialize_record(headers, http_head.encode() + page["payload"])


def _write_archive(
    pages: Iterator[dict], folder: str, date: str, compression_level: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to one archive and yield the record and revisit counts. Skip empty partitions."""
    if (first_page := next(pages, None)) is None:
        return
    file_name = partition_file_name(".warc.gz")
    num_records = 0
    num_revisits = 0
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(folder, file_name),
        "WARC-Date": date,
    }
    warcinfo |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    with create_file(folder, file_name) as archive:
        archive.write(
            gzip.compress(
                _serialize_record(warcinfo, b"software: placegauge\r\n"),
                compression_level,
                mtime=0,
            )
        )
        for page in chain([first_page], pages):
            record = _build_page_record(
                page, _record_id(folder, file_name, num_records), folder, date
            )
            archive.write(gzip.compress(record, compression_level, mtime=0))
            num_records, num_revisits = (
                num_records + 1,
                num_revisits + page["is_revisit"],
            )
    yield pa.record_batch({"records": [num_records], "revisits": [num_revisits]})


def _capture_order(tiebreaker: Column | str) -> Column:
    """Return the sort key for a payload's captures: ``page_id`` with nulls last, then ``tiebreaker``."""
    return F.struct(F.isnull("page_id").alias("unnumbered"), "page_id", tiebreaker)


def _find_original_captures(captures: DataFrame) -> DataFrame:
    """Return ``digest, captures, original, is_tied`` for each duplicated payload.

    ``is_tied`` is true if several captures share the lowest ``page_id``.
    """
    first, last = (
        F.min_by("serial", _capture_order(order))
        for order in (F.col("serial"), -F.col("serial"))
    )
    return (
        captures.select(
            "digest", "page_id", "url", F.monotonically_increasing_id().alias("serial")
        )
        .groupBy("digest")
        .agg(
            F.count("*").alias("captures"),
            F.min(_capture_order("url")).alias("original"),
            (first != last).alias("is_tied"),
        )
        .where("captures > 1")
    )


def _with_record_types(captures: DataFrame, originals: DataFrame) -> DataFrame:
    """Add ``is_shared``, ``original_url`` and ``is_revisit``. All but one capture of a shared payload are revisits."""
    records = (
        skew_safe_join(
            captures, originals, ["digest"], counted=originals, weight="captures"
        )
        .withColumns(
            {
                "is_shared": F.isnotnull("original"),
                "original_url": F.col("original.url"),
            }
        )
        .withColumn(
            "is_revisit",
            F.col("is_shared") & (_capture_order("url") != F.col("original")),
        )
        .drop("original", "captures")
    )
    if originals.where("is_tied").isEmpty():
        return records
    # Identical rows have no natural tiebreaker, so materialize them with unique ids and pick the lowest.
    is_candidate = F.col("is_shared") & F.col("is_tied") & ~F.col("is_revisit")
    candidates = materialize(
        records.where(is_candidate).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    min_serials = materialize(
        candidates.groupBy("digest").agg(F.min("serial").alias("chosen"))
    )
    resolved = skew_safe_join(candidates, min_serials, ["digest"]).withColumn(
        "is_revisit", F.col("serial") != F.col("chosen")
    )
    return records.where(~is_candidate).unionByName(resolved.drop("serial", "chosen"))


def write_archives(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    min_bytes: int = MIN_REVISIT_BYTES,
    level: int = 1,
) -> dict[str, int]:
    """Write one WARC record per ``page_id, url, html`` row to a new folder and return the record and revisit counts.

    Headers are newly generated. Among pages that share a payload of at least ``min_bytes``, the first by id (nulls
    last) and URL is written as the response and the rest as revisits, including exact duplicates of that row.
    ``html`` may be text or bytes of any length, and null is treated as an empty payload. A null or empty URL is
    written as ``about:blank``. Other columns are ignored, and empty input produces a folder with no archives.
    ``date`` defaults to the current time, and ``level`` is the gzip compression level.
    """
    spark = pages.sparkSession
    folder, timestamp = (
        create_output_folder(spark, folder),
        f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col("page_id").cast("long"), F.make_valid_utf8("url"), payload
    )
    captures = captures.toDF("page_id", "url", "payload").withColumns(
        {"digest": F.sha2("payload", 256), "size": F.length("payload")}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "payload")
        )
        return _write_archive(rows, folder, timestamp, level)

    with materialized(
        _find_original_captures(captures.where(F.col("size") >= min_bytes))
    ) as originals:
        stored_payload = F.when(F.col("is_revisit"), F.lit(b"")).otherwise(
            F.col("payload")
        )
        records = (
            _with_record_types(captures, originals)
            .drop("is_tied")
            .withColumn("payload", stored_payload)
        )
        counts = map_batches(records, write_partition, "records long, revisits long")
        totals = counts.agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts.columns)
        ).first()
    files.write_json(spark, f"{folder}/{MANIFEST}", totals.asDict())
    return totals.asDict()


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and content block. Raise ValueError if malformed."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"a record starts with {version[:40]!r} instead of a WARC version"
            )
        headers, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                headers[name] = f"{headers[name]} {line.strip()}".lstrip()
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip()
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"the record {headers.get('warc-record-id')} is cut short")
        yield headers, block


def _read_archive(path: str) -> Iterator[dict]:
    with open_file(path) as stream:
        for headers, block in parse_records(
            gzip.open(stream) if path.endswith(".gz") else stream
        ):
            if headers.get("warc-type") in ("response", "revisit"):
                is_http = headers.get("content-type", "").startswith("application/http")
                yield {
                    "record_id": headers.get("warc-record-id"),
                    "record_type": headers["warc-type"],
                    "page_id": (
                        int(headers["page-id"]) if "page-id" in headers else None
                    ),
                    "url": headers.get("warc-target-uri"),
                    "date": headers.get("warc-date"),
                    "digest": headers.get("warc-payload-digest"),
                    "refers_to_id": headers.get("warc-refers-to"),
                    "payload": block.partition(b"\r\n\r\n")[2] if is_http else block,
                }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records of a folder's ``.warc`` and ``.warc.gz`` files as ``RECORD_SCHEMA``.

    The files may come from any crawler. ``digest`` is the declared digest, including its algorithm prefix.
    ``payload`` is the raw content after the HTTP headers, so it is empty for revisits.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for record in _read_archive(path):
                buffer.append(record)
                buffered_bytes += len(record["payload"]) + 1024
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    # binaryFile lists the files and partitions them by size. Only the path is selected, so it reads no content.
    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return archive_files.select("path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, inherited: tuple[str, ...] = ("payload",)
) -> DataFrame:
    """Fill the ``inherited`` columns of each revisit record from the response with the same digest.

    ``refers_to`` is that response's ``page_id``, and is null for responses. If several responses match, the first
    by ``page_id`` and ``record_id`` is used; if none match, the inherited columns are null. Responses pass through
    without a shuffle, and skewed digests are salted. All other columns are preserved, except that an existing
    ``refers_to`` is overwritten. Empty input returns no rows.
    """
    records = materialize(records.drop("refers_to"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    responses = records.where(~is_revisit)
    original = F.struct(F.col("page_id").alias("refers_to"), *inherited)
    originals = (
        responses.join(revisits.select("digest").distinct(), "digest", "left_semi")
        .groupBy("digest")
        .agg(
            F.min_by(
                original, F.struct(F.isnull("page_id"), "page_id", "record_id")
            ).alias("original")
        )
        .select("digest", "original.*")
    )
    resolved = skew_safe_join(
        revisits.drop(*inherited), materialize(originals), ["digest"]
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
