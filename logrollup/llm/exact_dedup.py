"""Exact de-duplication by sorting documents on their content.

Rows are range-partitioned on a short prefix and a hash of the text, with
splitters that Spark samples, and sorted inside each partition, so equal texts
lie next to each other; neighbours are then compared in full. Everything runs
as DataFrame operations.

A text that fills a large part of a partition would land in one task. Such
texts are found first by counting hashes; there can be only a few times as many as
partitions. Their rows are dealt over several sort keys, and the few partial
results are put together at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logrollup.llm.tables import shuffle_partitions, source_row, written
from logrollup.session import read_table

#: A text is dealt out when it has more rows than this share of an average partition.
LARGE_SHARE = 0.25


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: bool = False) -> DataFrame:
    """Group rows with identical text; the row with the largest id stays.

    Returns one row per input row: ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``, and with ``rows`` the input row as the struct
    ``document``. A null text counts as empty. Of repeated rows with the same id
    exactly one is kept; a null id is smaller than any other.
    """
    parts = shuffle_partitions(docs.sparkSession)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    source = docs.select(F.col(f"`{id_col}`").alias("_id"), text.alias("_text"), F.xxhash64(text).alias("_hash"),
                         *([F.col(f"`{text_col}`").isNull().alias("_no_text"), source_row(docs.drop(text_col))] if rows else []))

    counts = source.groupBy("_hash").agg(F.count("*").alias("_n"))
    unit = max(1.0, LARGE_SHARE * docs.count() / parts)
    large = counts.filter(F.col("_n") > unit).select("_hash", F.ceil(F.col("_n") / unit).alias("_shares"))

    # `large` has at most parts / LARGE_SHARE rows: more texts of that size do not fit in the table.
    dealt = (source.join(F.broadcast(large), "_hash", "left")
             .withColumn("_share", F.when(F.col("_shares").isNotNull(), F.pmod(F.monotonically_increasing_id(), "_shares")))
             .withColumn("_prefix", F.substring("_text", 1, 16)).drop("_shares"))
    placed = dealt.repartitionByRange("_prefix", "_hash", "_share")
    run = Window.partitionBy("_prefix", "_hash", "_share", "_text")
    # xxhash64 only places a text; the window's groups end where neighbouring texts differ.
    runs = placed.select(
        "*", F.max("_id").over(run).alias("_run_keep"), F.count("*").over(run).alias("_run_size"),
        (F.row_number().over(run.orderBy(F.col("_id").desc_nulls_last())) == 1).alias("_first"),
    ).withColumn("text_sha256", F.sha2(F.col("_text").cast("binary"), 256)).drop("_prefix", "_hash", *([] if rows else ["_text"]))
    runs = written(runs, "exact-dedup")

    whole = (runs.filter(F.col("_first") & F.col("_share").isNotNull()).groupBy("text_sha256")
             .agg(F.max("_run_keep").alias("_keep"), F.sum("_run_size").alias("_size"),
                  F.max_by("_share", F.struct("_run_keep", "_share")).alias("_keeper")))
    spread = F.col("_size").isNotNull()
    return runs.join(F.broadcast(whole), "text_sha256", "left").select(
        F.col("_id").alias(id_col),
        F.when(spread, F.col("_keep")).otherwise(F.col("_run_keep")).alias("keep_id"),
        F.coalesce("_size", "_run_size").alias("group_size"),
        (F.col("_first") & (~spread | (F.col("_share") == F.col("_keeper")))).alias("kept"),
        "text_sha256",
        *([F.struct(*[F.when(~F.col("_no_text"), F.col("_text")).alias(c) if c == text_col else F.col(f"document.`{c}`").alias(c)
                      for c in docs.columns]).alias("document")] if rows else []),
    )


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the row that stays for its text, its group's size and its text's SHA-256."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))
