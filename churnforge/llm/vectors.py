"""Embedding columns: which rows can be compared, and their values as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """True for vectors whose components are all numbers; false for null."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def of_common_width(rows: DataFrame, vector: str = "vector") -> DataFrame:
    """The rows whose vectors have the most frequent width; on ties the smaller."""
    width = rows.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size(vector) == (width.width if width else 0))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row for each vector; all must have the same width."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
