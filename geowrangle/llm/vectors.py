"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str, dimensions: int | None = None) -> Column:
    """Whether a vector has the given length, only finite components, and one that is not 0."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    sized = F.size(vector) == dimensions if dimensions else F.size(vector) > 0
    return F.coalesce(sized & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def dimensions(rows: DataFrame, vector: str) -> int:
    """The most frequent length of usable vectors, 0 if there are none."""
    counts = rows.filter(usable(vector)).groupBy(F.size(vector).alias("n")).count()
    most = counts.orderBy(F.desc("count"), "n").first()
    return most["n"] if most else 0


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix in double precision."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
