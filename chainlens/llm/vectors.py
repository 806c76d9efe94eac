"""Columns of whole-number vectors as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors of ``dimensions`` components each, none null, as a (rows, dimensions) matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def lists(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    rows, columns = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * columns, pa.int32()), pa.array(values.ravel()))
