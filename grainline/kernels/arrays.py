"""Conversions between Arrow list columns and NumPy matrices."""

import numpy as np
import pyarrow as pa


def to_numpy_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector. Nulls become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_arrow_column(values: np.ndarray) -> pa.Array:
    """Convert to an Arrow array along the first axis: scalars for 1-D input, otherwise flattened lists."""
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values[0].size, values.ravel()
    )
