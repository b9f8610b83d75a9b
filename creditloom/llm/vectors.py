"""Embedding validation in Spark, with helpers for matrix conversion and normalization."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Vectors(NamedTuple):
    """``vec_id, vector`` rows, with the vector dimension and an upper bound on the row count."""

    rows: DataFrame
    dimension: int
    size: int


def select_valid_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> Vectors:
    """Return one vector of doubles for each ``vec_id`` with a valid ``embedding``.

    An embedding is invalid if it or its id is null, it is all zeros, it has a null or non-finite
    component, or its length differs from ``dimension`` (by default the most common length).
    Duplicate ids are resolved by keeping the lexicographically smallest valid embedding.
    """

    def is_finite(component: Column) -> Column:
        return F.abs(component) < float("inf")

    vector = F.col("embedding").cast("array<double>")
    candidates = embeddings.filter(
        F.isnotnull("vec_id")
        & F.forall(vector, is_finite)
        & F.exists(vector, lambda component: component != 0)
    ).select(F.col("vec_id").cast("bigint"), vector.alias("vector"))

    length_counts = candidates.groupBy(F.size("vector").alias("length")).count()
    if dimension is not None:
        length_counts = length_counts.filter(F.col("length") == dimension)
    dimension, size = length_counts.orderBy(F.desc("count"), "length").first() or (
        dimension or 1,
        0,
    )
    valid_df = candidates.filter(F.size("vector") == dimension)
    return Vectors(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")), dimension, size
    )


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(-1, dimension)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    bounds = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(bounds, matrix.ravel())


def rescale_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each row by a power of two and return the scaled rows with their L2 norms.

    The scaling is exact and keeps squared values within floating-point range.
    """
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    return scaled, np.linalg.norm(scaled, axis=1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    scaled, norms = rescale_rows(matrix)
    return scaled / norms[:, None]
