"""Conversions between Arrow batches and NumPy matrices inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.Array | pa.ChunkedArray, num_features: int) -> np.ndarray:
    """Convert equal-length arrays of doubles to a ``(num_features, num_rows)`` matrix, with NaN for null.

    Each feature's values are contiguous in memory, matching the access pattern of tree evaluation.
    """
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(list_array), num_features).T)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per column. Inverse of ``to_matrix``."""
    num_features, num_rows = matrix.shape
    offsets = pa.array(np.arange(num_rows + 1) * num_features, pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Rechunk a task's batches into tables of ``max_rows`` rows; the last may have fewer."""
    buffer: list[pa.RecordBatch] = []
    remaining_capacity = max_rows
    for batch in batches:
        while batch.num_rows >= remaining_capacity:
            yield pa.Table.from_batches([*buffer, batch.slice(0, remaining_capacity)])
            batch = batch.slice(remaining_capacity)
            buffer = []
            remaining_capacity = max_rows
        if batch.num_rows:
            buffer.append(batch)
            remaining_capacity -= batch.num_rows
    if buffer:
        yield pa.Table.from_batches(buffer)
