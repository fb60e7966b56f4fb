"""Helpers for embedding columns: validation, quantisation and conversion between Arrow and NumPy."""

from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN component. Never returns null."""
    return F.coalesce(
        F.forall(vector, lambda component: F.abs(component.cast("double")) < inf),
        F.lit(False),
    )


def quantise_vector(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it to a long, clamping on overflow. Null unless ``is_finite``."""
    return F.when(
        is_finite(vector),
        F.transform(
            vector, lambda component: F.floor(component.cast("double") * scale)
        ),
    )


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * num_cols, matrix.ravel())
