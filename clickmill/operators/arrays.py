"""Arrow and NumPy conversion helpers for operators that run on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_rows`` rows. The last may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def flatten(lists: ListColumn) -> np.ndarray:
    """Flatten a list column into a single array, preserving order."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def lengths(lists: ListColumn) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_matrix(vectors: ListColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix, one row per list."""
    return flatten(vectors).astype(np.float64).reshape(len(vectors), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array, one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def positions_in_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return zero-based indices within consecutive runs: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    starts = np.cumsum(run_lengths) - run_lengths
    return np.arange(run_lengths.sum()) - np.repeat(starts, run_lengths)
