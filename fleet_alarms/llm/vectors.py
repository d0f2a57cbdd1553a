"""Shared vector utilities for the embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COMPONENTS_PER_BATCH = 1 << 19


def select_valid_vectors(embeddings: DataFrame, *columns: str) -> DataFrame:
    """Return one row of `vec_id`, `embedding` and `columns` for each id that has a valid vector.

    A valid vector is non-null, non-zero and has only finite components. Duplicate ids keep the one that sorts last.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    by_id = embeddings.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.max(F.struct("embedding", *columns)).alias("vector")).select(
        "vec_id", "vector.*"
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow or underflow. Rows must be non-zero."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def squared_distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute row-wise squared distances between `left[left_rows]` and `right[right_rows]` in bounded memory."""
    distances = np.empty(len(left_rows), left.dtype)
    batch_size = 1 + _COMPONENTS_PER_BATCH // left.shape[1]
    for start in range(0, len(left_rows), batch_size):
        diffs = (
            left[left_rows[start : start + batch_size]]
            - right[right_rows[start : start + batch_size]]
        )
        distances[start : start + batch_size] = np.einsum("ij,ij->i", diffs, diffs)
    return distances
