"""Shared helpers for the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

from tillwatch.llm.arrays import flatten_lists


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite component. Spark orders NaN above infinity."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def as_matrix(vectors: pa.Array, num_dims: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each, zero-padded to ``num_dims`` columns."""
    elements, bounds = flatten_lists(vectors)
    values = elements.to_numpy()
    matrix = np.zeros((len(vectors), num_dims), values.dtype)
    matrix[np.arange(num_dims) < np.diff(bounds)[:, None]] = values
    return matrix
