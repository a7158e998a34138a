"""On-disk format for token ids, ranked by frequency and encoded with Stream VByte (Lemire, Kurz and Rupp, 2018).

Each id is replaced by its frequency rank in the corpus. A rank takes one to four bytes, so the 256 most frequent
tokens take one. Lengths are stored separately from the data, two bits each in control bytes, so a whole block can
be decoded with a single table lookup.

A folder contains ``.tokens`` files and a manifest with ``ids_by_rank`` and each file's offset in the corpus. A file
is a sequence of blocks of whole documents. The block layout is (all little-endian):

    uint32 document count, uint64 token count, uint64 data size in bytes
    per document: int64 doc_id, uint8 null flag (1 if the id is null), uint32 token count
    one control byte per four tokens, with the first token in the lowest bits; the last group is zero-padded
    the data bytes
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegauge.llm.task_files import (
    MANIFEST,
    create_output_folder,
    create_file,
    qualify_path,
    open_file,
    partition_file_name,
)
from placegauge.llm.texts import (
    binary_array,
    byte_view,
    split_batches,
    map_batches,
    lengths_to_offsets,
    sanitized_text,
)
from placegauge.llm.tokenizing import CHUNK_BYTES, get_max_token_id, broadcast_tokenizer
from placegauge.storage import files
from placegauge.storage.scratch import materialized

# Each file is read by a single task, so the writer rolls over after the block that reaches this size.
FILE_BYTES = 128 << 20

_HEADER_FORMAT = "<IQQ"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("tokens", "<u4")])
_BLOCK_BYTES = 1 << 19

# Lookup table from a control byte to a mask of which of its four values' 16 bytes are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)[:, :, None]
).reshape(256, 16)


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values as Stream VByte control bytes and data bytes."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, padded.view(np.uint8).take(
        np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
    )


def decode_values(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` values from the output of ``encode_values``."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return padded.view("<u4")[:count]


def _encode_block(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    documents = np.empty(len(lengths), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["is_null"], documents["tokens"] = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        lengths,
    )
    control, data = encode_values(ranks)
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, len(documents), len(ranks), len(data)),
            documents.tobytes(),
            control,
            data,
        ]
    )


def _read_array(stream: BinaryIO, dtype: np.dtype, count: int) -> np.ndarray:
    content = stream.read(count * np.dtype(dtype).itemsize)
    if len(content) < count * np.dtype(dtype).itemsize:
        raise ValueError("a token file is cut short")
    return np.frombuffer(content, dtype)


def _decode_block(stream: BinaryIO) -> tuple[np.ndarray, np.ndarray]:
    """Read the next block and return its document records and token ranks."""
    num_docs, num_tokens, data_bytes = struct.unpack(
        _HEADER_FORMAT, _read_array(stream, np.uint8, struct.calcsize(_HEADER_FORMAT))
    )
    documents = _read_array(stream, _DOCUMENT_DTYPE, num_docs)
    control = _read_array(stream, np.uint8, -(-num_tokens // 4))
    return documents, decode_values(
        control, _read_array(stream, np.uint8, data_bytes), num_tokens
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, dtype: np.dtype
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, plus two tie-breaker columns for ordering rows with the same ``doc_id``."""
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", CHUNK_BYTES):
            ids, offsets = get_tokenizer().encode(batch["text"], end_id)
            yield batch.drop_columns("text").append_column(
                "ids", binary_array(ids.astype(dtype), offsets)
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).withColumn("tie", F.xxhash64("text"))
    tokens = map_batches(texts, tokenize, "doc_id long, tie long, ids binary")
    return tokens.withColumn("serial", F.monotonically_increasing_id())


def _ids_by_frequency(tokens: DataFrame, dtype: np.dtype, vocab_size: int) -> list[int]:
    """Return the observed token ids by descending frequency. Counts are pre-aggregated per task before the shuffle."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                byte_view(batch["ids"])[0].view(dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    frequencies = (
        map_batches(tokens.select("ids"), count_tokens, "id long, uses long")
        .groupBy("id")
        .agg(F.sum("uses").alias("uses"))
    )
    return (
        frequencies.toArrow()
        .sort_by([("uses", "descending"), ("id", "ascending")])["id"]
        .to_pylist()
    )


def _write_sorted_files(
    tokens: DataFrame,
    folder: str,
    dtype: np.dtype,
    rank_by_id: np.ndarray,
    file_bytes: int,
) -> list[dict[str, Any]]:
    """Range-partition by ``doc_id``, write each partition's files, and return their manifest entries in order."""

    def write_file(name: str, blocks: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        num_docs = num_tokens = 0
        with create_file(folder, name) as stream:
            for block in blocks:
                data, offsets = byte_view(block["ids"])
                ranks = rank_by_id.take(data.view(dtype))
                stream.write(
                    _encode_block(
                        block["doc_id"], np.diff(offsets) // dtype.itemsize, ranks
                    )
                )
                num_docs, num_tokens = num_docs + block.num_rows, num_tokens + len(
                    ranks
                )
                if stream.tell() >= file_bytes:
                    break
        return pa.record_batch(
            {"name": [name], "documents": [num_docs], "tokens": [num_tokens]}
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = split_batches(batches, "ids", min(_BLOCK_BYTES, file_bytes))
        for file_idx, first_block in enumerate(blocks):
            yield write_file(
                partition_file_name(f"-{file_idx:08d}.tokens"),
                chain([first_block], blocks),
            )

    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("tie"), F.asc("serial")]
    sorted_tokens = (
        tokens.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "ids")
    )
    file_stats = (
        map_batches(
            sorted_tokens, write_partition, "name string, documents long, tokens long"
        )
        .toArrow()
        .sort_by("name")
    )
    return file_stats.append_column(
        "start", pa.array(lengths_to_offsets(file_stats["tokens"].to_numpy())[:-1])
    ).to_pylist()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new folder in ascending ``doc_id`` order.

    Token frequencies are counted over all documents, with ties broken by token id. A null or empty text yields only
    ``end_id``, and long texts are not truncated. Null ``doc_id`` values sort last; rows with the same ``doc_id`` are
    all written, ordered by text hash. Other columns are ignored, and empty input produces a folder with no token files.
    Files roll over once they reach ``file_bytes``, but never within a document. The driver collects only one count
    per vocabulary entry and one row per file.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be positive")
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    vocab_size = max(get_max_token_id(tokenizer_path), end_id) + 1
    dtype = np.min_scalar_type(vocab_size - 1)
    with materialized(
        _tokenize_documents(docs, tokenizer_path, end_id, dtype)
    ) as tokens:
        ids_by_rank = _ids_by_frequency(tokens, dtype, vocab_size)
        rank_by_id = np.zeros(vocab_size, np.uint32)
        rank_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
        file_entries = _write_sorted_files(
            tokens, folder, dtype, rank_by_id, file_bytes
        )
    files.write_json(
        spark,
        f"{folder}/{MANIFEST}",
        {"end_id": end_id, "files": file_entries, "ids_by_rank": ids_by_rank},
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files as ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds the original tokenizer ids as little-endian unsigned 32-bit integers. Truncated files raise an error.
    """
    manifest = files.read_json(spark, f"{folder}/{MANIFEST}")
    folder = qualify_path(spark, folder)
    file_entries = manifest["files"]
    ids_by_rank = np.array(manifest["ids_by_rank"], "<u4")

    def read_file(entry: dict[str, Any]) -> Iterator[pa.RecordBatch]:
        start = entry["start"]
        end = entry["start"] + entry["tokens"]
        with open_file(f"{folder}/{entry['name']}") as stream:
            while start < end:
                documents, ranks = _decode_block(stream)
                offsets = lengths_to_offsets(documents["tokens"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=documents["is_null"].copy()
                        ),
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_array(ids_by_rank.take(ranks), offsets),
                    }
                )
                start += len(ranks)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_idx in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            yield from read_file(file_entries[file_idx])

    file_indices = spark.range(
        len(file_entries), numPartitions=max(len(file_entries), 1)
    )
    return file_indices.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
