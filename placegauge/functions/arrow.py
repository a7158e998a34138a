"""Helpers for batching and factorizing Arrow data and converting it to and from NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Up to this ratio of key range to key count, a direct-address table is faster than hashing.
_SLOTS_PER_KEY = 16


def batch_to_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a float64 matrix with one row per column. Nulls become NaN."""
    matrix = np.empty((len(columns), batch.num_rows))
    for i, name in enumerate(columns):
        matrix[i] = batch[name].to_numpy(zero_copy_only=False)
    return matrix


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def list_array_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert lists of ``width`` doubles to a matrix with one column per list. Nulls become NaN."""
    return np.ascontiguousarray(
        lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width).T
    )


def factorize_keys(keys: np.ndarray, upper_bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of integer keys in ``[0, upper_bound)`` and each key's index into them."""
    if upper_bound > _SLOTS_PER_KEY * len(keys):
        encoded = pa.array(keys).dictionary_encode()
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(
            np.int64
        )
    is_present = np.zeros(upper_bound, bool)
    key_to_index = np.empty(upper_bound, np.int64)
    is_present[keys] = True
    (distinct_keys,) = is_present.nonzero()
    key_to_index[distinct_keys] = np.arange(len(distinct_keys))
    return distinct_keys, key_to_index.take(keys)


def factorize_columns(bit_rows: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Group the identical columns of a boolean matrix; return one column index per group and each column's code."""
    codes = np.zeros(len(bit_rows[0]), np.int64)
    # A code uses at most 31 bits of the int64 key, leaving 32 bits for the next chunk of rows.
    for start in range(0, len(bit_rows), 32):
        for row in bit_rows[start : start + 32]:
            codes += codes
            codes += row
        codes = pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)
    representatives = np.empty(codes.max(initial=-1) + 1, np.int64)
    representatives[codes] = np.arange(len(codes))
    return representatives, codes


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_rows`` rows. The last batch may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)
