"""Sharding of documents by extendible hashing.

A directory addresses shards by leading bits of a hash of the document id.
Everything starts in one bucket; a bucket that exceeds the byte limit is split
on one more bit, others stay as they are. Instead of moving documents at each
split, their sizes are summed once in fine cells of the hash space, and the
splits are worked out on those sums. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.llm.tables import source_row, written
from logrollup.session import read_table

SHARD_BYTES = 64 << 20
#: Bits by which a cell of the first pass is finer than an average shard.
FINER_BITS = 6
#: Low hash bits that come from the row, so that repeated ids can be separated too.
ROW_BITS = 20


def _prefix(key: Column, bits: Column | int) -> Column:
    """The leading ``bits`` of a 64-bit key (0 for no bits)."""
    bits = bits if isinstance(bits, Column) else F.lit(bits)
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", key, (F.lit(64) - bits).cast("int")))


def shard(docs: DataFrame, max_bytes: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text",
          rows: bool = False) -> DataFrame:
    """Give every row a shard of at most ``max_bytes`` bytes of text.

    Returns one row per input row: ``id_col``, ``n_bytes`` (UTF-8 bytes of the
    text, 0 for null), ``shard`` (its hash prefix in binary, empty if all fits in one),
    ``depth`` (bits of that prefix), ``shard_bytes`` and ``shard_docs``, and with
    ``rows`` the input row as the struct ``document``. A document above the
    limit gets a shard of its own. Equal ids share a shard until it must be
    split beyond the bits of the id's hash; null ids count as equal.
    """
    by_id = F.xxhash64(F.col(f"`{id_col}`")).bitwiseAND(F.lit(-(1 << ROW_BITS)))
    by_row = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    # The row bits are drawn once and written, so every later pass sees the same keys.
    keyed = written(docs.select(
        F.col(f"`{id_col}`").alias("_id"), by_id.bitwiseOR(by_row).alias("_key"),
        F.coalesce(F.octet_length(F.col(f"`{text_col}`")), F.lit(0)).cast("long").alias("n_bytes"),
        *([source_row(docs)] if rows else [])), "sharding")

    total = keyed.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(64, max(0, math.ceil(math.log2(max(1.0, total / max_bytes)))) + FINER_BITS)
    done, left, above = None, keyed, 0
    while True:
        placed = left.withColumn("_cell", _prefix(F.col("_key"), bits))
        cells = written(_split(placed, above, bits, max_bytes), "sharding-cells")
        shards = placed.join(cells.filter("depth is not null"), "_cell").drop("_cell")
        done = shards if done is None else done.unionByName(shards)
        open_cells = cells.filter("depth is null").select("_cell")
        if open_cells.isEmpty():
            break
        left = placed.join(open_cells, "_cell", "left_semi").drop("_cell")
        above, bits = bits + 1, min(64, bits + 16)
    name = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("_at"), F.col("depth"), F.lit("0")))
    return done.select(F.col("_id").alias(id_col), "n_bytes", name.alias("shard"), "depth", "shard_bytes", "shard_docs",
                       *(["document"] if rows else []))


def _split(placed: DataFrame, above: int, bits: int, max_bytes: int) -> DataFrame:
    """For each cell the first depth from ``above`` to ``bits`` at which its bucket fits, or null."""
    cells = placed.groupBy("_cell").agg(F.sum("n_bytes").alias("_bytes"), F.count("*").alias("_docs"))
    by_depth = (cells.withColumn("depth", F.explode(F.sequence(F.lit(above), F.lit(bits))))
                .withColumn("_at", F.call_function("shiftrightunsigned", F.col("_cell"), F.lit(bits) - F.col("depth"))))
    buckets = by_depth.groupBy("depth", "_at").agg(F.sum("_bytes").alias("shard_bytes"), F.sum("_docs").alias("shard_docs"))
    fits = buckets.filter((F.col("shard_bytes") <= max_bytes) | (F.col("shard_docs") == 1) | (F.col("depth") == 64))
    first = (by_depth.join(fits, ["depth", "_at"]).groupBy("_cell")
             .agg(F.min(F.struct("depth", "_at", "shard_bytes", "shard_docs")).alias("_fit")))
    return cells.select("_cell").join(first, "_cell", "left").select("_cell", "_fit.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows made with ``rows=True``, one folder ``shard=b<prefix>`` of ``document`` structs for each shard."""
    (sharded.select("document", F.concat(F.lit("b"), "shard").alias("shard"))
     .repartition("shard").write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, with the shard's size."""
    return shard(read_table(spark, sf_dir, "documents"))
