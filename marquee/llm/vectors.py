"""Embeddings as vectors of integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_width(rows: DataFrame) -> int:
    """The length that most vectors of `rows` have (of equally common ones the largest); 0 without vectors."""
    found = rows.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("width")).count() \
        .orderBy(F.desc("count"), F.desc("width")).first()
    return found.width if found else 0


def integer_vectors(rows: DataFrame, scale: int, width: int) -> DataFrame:
    """(vec_id, vector) with floor(scale * x) for each component x of a vector.

    Vectors that are null, hold null or non-finite components, or have another
    length than `width` are left out.
    """
    value = F.col("embedding").cast("array<double>")
    whole = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.size("embedding") == width).where(whole) \
        .select(F.col("vec_id").cast("long").alias("vec_id"),
                F.transform(value, lambda x: F.floor(x * scale).cast("long")).alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of integer vectors as one array, a row for each vector."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
