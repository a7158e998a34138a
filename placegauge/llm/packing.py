"""Pack tokenized documents into fixed-capacity sequences with shortest-pack-first packing (Krell et al., 2021).

The packing plan is built from the histogram of piece lengths, so its size depends on the capacity and not on the
corpus size. Pieces are then assigned to positions in the plan by rank.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegauge.llm.blobs import pack_row
from placegauge.llm.texts import (
    binary_array,
    split_batches,
    map_batches,
    run_positions,
    sanitized_text,
)
from placegauge.llm.tokenizing import CHUNK_BYTES, broadcast_tokenizer
from placegauge.operators.lookups import hashable_columns
from placegauge.operators.ranking import rank_rows
from placegauge.storage.scratch import materialize
from placegauge.storage.tables import create_small_df

CAPACITY = 4096

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_RUNS_SCHEMA = "bucket long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


class PackingPattern(NamedTuple):
    """A layout of ordered ``(length, copies)`` pairs shared by ``count`` sequences, numbered from ``first``."""

    used: int
    first: int
    count: int
    contents: tuple[tuple[int, int], ...]

    def extended(self, length: int, count: int) -> PackingPattern:
        """Return the pattern for the first ``count`` sequences with a piece of ``length`` appended to each."""
        *prefix, (last_length, copies) = self.contents
        contents = (
            (*prefix, (last_length, copies + 1))
            if last_length == length
            else (*self.contents, (length, 1))
        )
        return PackingPattern(self.used + length, self.first, count, contents)


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest sequences, creating new sequences only when none has room.

    Each length splits at most one pattern and creates at most two, so there are at most ``3 * capacity`` patterns.
    """
    patterns: list[PackingPattern] = []
    num_sequences = 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, assigned))
            if assigned < shortest.count:
                heapq.heappush(
                    patterns,
                    shortest._replace(
                        first=shortest.first + assigned, count=shortest.count - assigned
                    ),
                )
            remaining -= assigned
        while remaining:
            copies = min(remaining, capacity // length)
            count, remaining = divmod(remaining, copies)
            heapq.heappush(
                patterns,
                PackingPattern(
                    copies * length, num_sequences, count, ((length, copies),)
                ),
            )
            num_sequences += count
    return patterns


def _runs(
    patterns: Sequence[PackingPattern], ranks_per_bucket: int
) -> Iterator[tuple[int, ...]]:
    """Map runs of piece ranks, longest first, to pattern slots, yielding one row per bucket that a run overlaps."""
    slots = []
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.contents:
            slots.append((-length, pattern.first, offset, copies, pattern.count))
            offset += length * copies
    first_rank = 1
    for _, first_sequence, offset, copies, count in sorted(slots):
        end_rank = first_rank + copies * count
        for bucket in range(
            first_rank // ranks_per_bucket, (end_rank - 1) // ranks_per_bucket + 1
        ):
            yield bucket, first_rank, end_rank, copies, first_sequence, offset
        first_rank = end_rank


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into full-capacity pieces plus any remainder.

    Returns ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, and ``ids`` as little-endian
    unsigned 32-bit integers. A null or empty text yields one piece containing only ``end_id``, and long texts are
    never truncated. Every row is treated as a document, even with a null or duplicate id. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", CHUNK_BYTES):
            ids, offsets = tokenizer().encode(batch["text"], end_id)
            doc_tokens = np.diff(offsets)
            doc_idx = np.repeat(np.arange(len(doc_tokens)), -(-doc_tokens // capacity))
            start = run_positions(doc_idx) * capacity
            bounds = np.append(offsets[doc_idx] + start, len(ids))
            columns = [
                batch["doc_id"].take(doc_idx),
                start,
                np.diff(bounds),
                doc_tokens[doc_idx],
                binary_array(ids, bounds),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text")),
        tokenize_and_split,
        _PIECES_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence; both start at 0 and have no gaps.

    The plan depends only on ``length``. Pieces of equal length are assigned in row hash order, which shuffles the
    corpus independently of partitioning. Duplicate rows each get their own position. All input columns are
    preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Empty input returns no rows.
    """
    row_hash = F.xxhash64(*hashable_columns(pieces)).alias("draw")
    staged = materialize(
        pieces.select(
            pack_row(),
            "length",
            row_hash,
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    histogram = dict(staged.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    patterns = shortest_pack_first(histogram, capacity)

    # Use about as many buckets as runs, so the range join compares each piece with two runs on average.
    ranks_per_bucket = 1 + sum(histogram.values()) // (
        1 + sum(len(pattern.contents) for pattern in patterns)
    )
    runs = create_small_df(
        pieces.sparkSession, _runs(patterns, ranks_per_bucket), _RUNS_SCHEMA
    )
    assignments = (
        rank_rows(
            staged.drop("row"), [F.desc("length"), F.asc("draw"), F.asc("serial")]
        )
        .withColumn("bucket", F.expr(f"rank div {ranks_per_bucket}"))
        .join(F.broadcast(runs), "bucket")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "serial",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )
    rows = staged.select(
        "serial", F.col("row").dropFields("sequence_id", "offset").alias("row")
    )
    return rows.join(assignments, "serial").select("row.*", "sequence_id", "offset")


def build_sequences(
    placed: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to ``capacity`` and its pieces' ``doc_ids`` and ``lengths``.

    A trainer needs the lengths to mask attention across pieces. Every piece from ``pack_pieces`` appears in exactly
    one sequence, even with a null or duplicate id. Other columns are ignored, and empty input returns no rows.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        placed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
