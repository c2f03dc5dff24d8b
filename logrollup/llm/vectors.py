"""Vector columns: which vectors are usable, and their form in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_usable_vectors(vectors: DataFrame, vector_col: str, largest: float = float("inf")) -> DataFrame:
    """Add the column ``_vector``: the vector as doubles, or null if it can't be computed with.

    That is so for vectors that are null or empty, hold null or non-finite entries or entries of ``largest``
    and more, or have another length than most (of equally frequent lengths the greatest counts).
    """
    vector = F.transform(F.col(f"`{vector_col}`").cast("array<double>"), lambda x: x + 0.0)  # turns -0.0 into 0.0
    finite = F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest)) & (F.size("_vector") > 0)
    checked = vectors.withColumn("_vector", vector).withColumn("_vector", F.when(finite, F.col("_vector")))
    lengths = checked.filter("_vector is not null").groupBy(F.size("_vector").alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    return checked.withColumn("_vector", F.when(F.size("_vector") == (usual.length if usual else 0), F.col("_vector")))


def hash_pair(column: str) -> list[Column]:
    """128 bits that stand for a value in joins: two hashes with different seeds."""
    return [F.xxhash64(column).alias("k1"), F.xxhash64(F.lit(1), column).alias("k2")]


def matrix(column: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as arrays."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.ascontiguousarray(rows).ravel()))
