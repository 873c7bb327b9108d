"""Embedding columns: which vectors can be compared, bounded samples of them, and k-means."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(vectors: DataFrame) -> DataFrame:
    """Rows whose `embedding` is finite, not all zero and of the table's most frequent length.

    The vectors become arrays of doubles. Of equally frequent lengths the smaller one is taken.
    """
    rows = vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    value: Column = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(value.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(value, lambda x: x != 0))
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("embedding") == (length["length"] if length else 0))


def sample(vectors: DataFrame, row_id: str, rows: int) -> np.ndarray:
    """At most `rows` vectors, always the same ones, as a matrix."""
    picked = vectors.select("embedding").orderBy(F.xxhash64(row_id), row_id).limit(rows).toArrow()
    return matrix(picked["embedding"].combine_chunks())


def matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((rows**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * rows @ centres.T, 0)


def k_means(rows: np.ndarray, count: int, turns: int = 8) -> np.ndarray:
    """Up to `count` centres of `rows`; the first ones are spread evenly over the rows."""
    centres = rows[:: max(1, len(rows) // count)][:count].copy()
    for _ in range(turns):
        nearest = squared_distances(rows, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres
