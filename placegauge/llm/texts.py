"""Helpers for processing text in Spark tasks as UTF-8 Arrow arrays, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Tool = TypeVar("Tool")

# Tasks receive Arrow batches of BATCH_BYTES and process them in chunks of CHUNK_BYTES.
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 2 << 20


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive items into slices. A slice's total size may exceed ``limit`` by less than its last item."""
    group_ids = lengths_to_offsets(sizes)[:-1] // limit
    boundaries = [*np.flatnonzero(np.diff(group_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes of ``column``, a non-null string or binary column."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``. The setting is not restored, since plans run lazily.

    Batches are copied several times on the way to Python, so default-sized text batches can exhaust a small executor.
    """
    if spark._jconf.arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with the batch size capped for wide rows."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_text_kernel(
    docs: DataFrame,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Return a column for ``docs`` that applies ``kernel`` to arrays of whole texts. Other columns stay in the JVM."""
    limit_arrow_batch_size(docs.sparkSession)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices_by_size(pc.binary_length(texts).to_numpy(), limit):
                yield kernel(texts[row_slice])

    # Mark the UDF nondeterministic, or a filter on its result would be pushed down and evaluate it twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()(sanitized_text())


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Tool], data: Any
) -> Callable[[], Tool]:
    """Return a getter for tasks that lazily calls ``factory(data)`` once per Python worker and caches the result.

    ``data`` is broadcast, so its size must be bounded (e.g. a vocabulary).
    """
    broadcast_state = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Tool:
        if "tool" not in broadcast_state.value:
            broadcast_state.value["tool"] = factory(broadcast_state.value["data"])
        return broadcast_state.value["tool"]

    return get_or_create


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``items``, with one value per pair of consecutive offsets."""
    offsets_buffer = pa.array(offsets * items.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(items)]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning all words in order and the index of each word's text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        parts.value_parent_indices().filter(is_word).to_numpy(),
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as consecutive zero-based ids, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def run_positions(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its run of equal keys. ``keys`` must be sorted."""
    positions = np.arange(len(keys))
    starts = np.where(
        np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)], positions, 0
    )
    return positions - np.maximum.accumulate(starts)
