"""Shared helpers for embedding operators: vector validation and Arrow/NumPy conversion."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null with no null, infinite or NaN components. Never null."""
    return F.forall(vector, lambda component: F.abs(component) < math.inf).eqNullSafe(
        True
    )


def to_matrix(list_array: pa.ListArray, dtype: type) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a writable matrix, one row per list."""
    return list_array.flatten().to_numpy().astype(dtype).reshape(len(list_array), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
