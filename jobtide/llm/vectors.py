"""Validation, matrix conversion, scaling and hashing utilities for embeddings."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validate_vectors(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by `vec_id` and set invalid embeddings to null.

    A vector is invalid if it is null, empty or all zeros, or contains a null, NaN or infinite component. Rows with
    a null id are dropped. For duplicate ids, the lexicographically smallest valid vector is kept.
    """
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid_embedding = F.when(
        is_finite & F.exists("embedding", lambda value: value != 0), F.col("embedding")
    )
    validated = embeddings.select(
        F.col("vec_id").cast("long"), valid_embedding.alias("embedding")
    ).dropna(subset="vec_id")
    return validated.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    count, dimension = vectors.agg(
        F.count("embedding"), F.max(F.array_size("embedding"))
    ).first()
    return count, dimension or 1


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix with one row per vector, right-padded with zeros to `dimension`."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to a magnitude near 1 to avoid overflow or underflow when squaring. Power-of-two scaling is exact."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def hyperplane_hash(matrix: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Hash each row to an integer with one sign bit per hyperplane in `planes`, most significant bit first."""
    return (matrix @ planes.T > 0) @ (1 << np.arange(len(planes) - 1, -1, -1))
