"""Embedding columns as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrices(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, matrix) for every vector length in ``column``, longer ones later.

    ``places`` are the rows' positions in the column. Vectors that are null or empty, or hold a
    null or a value that isn't finite, are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    starts = column.offsets.to_numpy()[:-1]
    values = column.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == length)
        matrix = values[starts[at][:, None] + np.arange(length)]
        sound = np.isfinite(matrix).all(axis=1)
        yield at[sound], matrix[sound]


def flat(matrix: np.ndarray) -> pa.Array:
    """A matrix as one binary value per row."""
    size = matrix.shape[1] * matrix.itemsize
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(size)
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(offsets), data])


def unflat(column: pa.Array, kind: type) -> np.ndarray:
    """The matrix of a column of binary values of equal size."""
    joined = b"".join(v.as_buffer() for v in column) if len(column) else b""
    return np.frombuffer(joined, kind).reshape(len(column), -1)
