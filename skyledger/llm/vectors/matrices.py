"""Helpers for vectors stored as Spark arrays and numpy matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN elements."""
    return coalesce(forall(vector, lambda x: F.abs(x) < math.inf), lit(False))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row in double precision."""
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between rows; exact for integers with sums below 2**53."""
    distances = -2.0 * left @ right.T
    distances += squared_norms(left)[:, None]
    distances += squared_norms(right)
    return np.maximum(distances, 0, out=distances)
