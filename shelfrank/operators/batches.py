"""Conversions between Arrow vector columns and NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of values that a task should compute in one step.
_MAX_VALUES_PER_SLICE = 2_000_000


def iter_slices(
    batch: pa.Table | pa.RecordBatch, values_per_row: int
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Iterate over slices of the batch, sized to keep intermediate results small."""
    slice_size = max(1, _MAX_VALUES_PER_SLICE // values_per_row)
    return (
        batch.slice(start, slice_size) for start in range(0, len(batch), slice_size)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix with one row per array."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    )
