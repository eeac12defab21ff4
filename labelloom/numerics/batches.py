"""Conversions between Arrow list columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a list array to a matrix with one row per list. All lists must have the same length."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_coordinates(index_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-row lists of column indexes to row and column arrays in coordinate (COO) format."""
    lengths = pc.list_value_length(index_lists).to_numpy()
    return (
        np.repeat(np.arange(len(index_lists)), lengths),
        index_lists.flatten().to_numpy(),
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def from_coordinates(
    row_indexes: np.ndarray, values: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group `values` into `row_count` lists by `row_indexes`, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indexes, np.arange(row_count + 1)).astype(np.int32), values
    )
