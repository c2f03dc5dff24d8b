"""Whitening of embeddings from the covariance of their distinct vectors.

Entries are first rounded down to a grid of whole numbers, so that sums are exact. Identical
vectors are then one row with a count, which weighs it in the covariance (see ``fit``); each distinct vector is
whitened once, and the results are joined back to the rows.

A covariance is the sum of weighted products of centred blocks, one a task. What the driver gets is of the size of one covariance
matrix, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.llm.tables import batch_rows, written
from logrollup.llm.vectors import hash_pair, lists, matrix, with_usable_vectors
from logrollup.session import read_table

#: An entry c becomes floor(GRID * c) + SHIFT.
GRID, SHIFT = 1024, 100_000
#: Larger entries would not leave room for exact sums.
LARGEST = 2.0**30
COMPONENTS = 8
#: Components with a smaller share of the largest variance have none but for rounding.
NO_VARIANCE = 1e-13


def _summed(parts: DataFrame, dtype: type) -> dict[int, np.ndarray]:
    """Sum rows of numbers (as bytes) that tasks made for each key; there are as many keys as a matrix has rows."""
    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), dtype) for x in table["numbers"])
        return pa.table({"key": table["key"][:1], "numbers": pa.array([total.tobytes()], pa.binary())})

    rows = parts.groupBy("key").applyInArrow(add, "key int, numbers binary").collect()
    return {r.key: np.frombuffer(r.numbers, dtype) for r in rows}


def _emit(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(range(len(rows)), pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())], ["key", "numbers"])


def covariance(vectors: DataFrame, dtype: type = np.float64) -> tuple[int, np.ndarray, np.ndarray]:
    """Total weight, weighted sums and covariance (divisor: the total weight) of ``vector`` arrays with a ``weight``.

    Sums are taken in ``dtype``, those of whole numbers exactly. Products are taken after centring, in double precision.
    """
    source = vectors.select("vector", "weight")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                weight = batch.column(1).to_numpy().astype(dtype)
                total = total + np.append(weight.sum(), weight @ matrix(batch.column(0)))
        if not np.isscalar(total):
            yield _emit(total[None])

    totals = _summed(source.mapInArrow(sums, "key int, numbers binary"), dtype)
    if not totals:
        return 0, np.zeros(0, dtype), np.zeros((0, 0))
    n, total = int(totals[0][0]), totals[0][1:]
    mean = total / n

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = matrix(batch.column(0)) - mean
                product += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield _emit(product)

    rows = _summed(source.mapInArrow(products, "key int, numbers binary"), np.float64)
    return n, total, np.array([rows[i] for i in range(len(mean))]).reshape(len(mean), len(mean)) / n


def deviations(x: np.ndarray, n: int, total: np.ndarray) -> np.ma.MaskedArray:
    """Sum over dimensions of (n * x - total)^2 as exact 64-bit whole numbers, masked where it doesn't fit."""
    with np.errstate(over="ignore"):
        exact = (np.int64(n) * x - total) ** 2  # wraps around, and is right again where the sum fits
        return np.ma.array(exact.sum(axis=1), mask=((float(n) * x - total.astype(float)) ** 2).sum(axis=1) > 9.2e18)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS,
           fit: str = "rows") -> DataFrame:
    """Project vectors on the principal components of them all, each scaled to variance 1.

    With ``fit="rows"`` every row counts in the covariance, with ``fit="distinct"`` every distinct vector.
    Returns one row per usable vector (see ``with_usable_vectors``; entries may not reach 2^30): ``id_col``, ``n`` (fitted vectors),
    ``deviation`` (squared distance from the mean, times n^2, of the whole numbers; null beyond 64 bits), ``whitened`` and ``explained``
    (arrays with one entry per component, by falling variance; ``explained`` is its share of the variance)
    and ``identity_error`` (how far the covariance of all ``whitened`` is from the identity).
    Components without variance can't be scaled and are left out, so if all vectors are equal the arrays are
    empty. Repeated rows and ids and null ids are returned as they are.
    """
    if fit not in ("rows", "distinct"):
        raise ValueError("fit must be 'rows' or 'distinct'")
    spark = vectors.sparkSession
    batch_rows(spark, 4096)
    rows = with_usable_vectors(vectors, vector_col, LARGEST).filter("_vector is not null").select(
        F.col(f"`{id_col}`").alias("id"), F.transform("_vector", lambda c: F.floor(c * GRID) + SHIFT).alias("vector"))
    copies = F.count("*") if fit == "rows" else F.lit(1).cast("long")
    distinct = written(rows.groupBy("vector").agg(copies.alias("weight")), "distinct-vectors")

    n, total, spread = covariance(distinct, np.int64)
    variances, axes = np.linalg.eigh(spread) if n else (np.zeros(0), np.zeros((0, 0)))
    largest_first = np.argsort(-variances, kind="stable")[:components]
    chosen = largest_first[variances[largest_first] > NO_VARIANCE * variances.max(initial=0)]
    scaled = axes[:, chosen] / np.sqrt(variances[chosen])
    explained = variances[chosen] / max(np.trace(spread), np.finfo(float).tiny)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(2))
                far = deviations(x, n, total)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), batch.column(3), pa.array(far.data, mask=np.ma.getmaskarray(far)),
                     lists((x - total / n) @ scaled)], ["k1", "k2", "weight", "deviation", "vector"])

    whitened = written(distinct.select(*hash_pair("vector"), "vector", "weight").mapInArrow(
        project, "k1 long, k2 long, weight long, deviation long, vector array<double>"), "whitened-vectors")
    _, _, identity = covariance(whitened)
    error = float(np.abs(identity - np.eye(len(chosen))).max(initial=0))

    # A vector that many rows share makes a skewed key: adaptive execution splits its rows.
    found = rows.select("id", *hash_pair("vector")).join(whitened, ["k1", "k2"])
    return found.select(F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", F.col("vector").alias("whitened"),
                        F.lit(explained.tolist()).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first whitened components of every embedding, one row per component."""
    found = whiten(read_table(spark, sf_dir, "embeddings"))
    return found.select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "n", "deviation", "explained", "identity_error").select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", "at").alias("explained"), "identity_error")
