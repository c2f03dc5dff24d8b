"""Small steps that the document operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logrollup.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back: the lineage ends there."""
    path = scratch_path(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_rows(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python tasks of this session so many rows at a time: documents are large, and a task holds a whole batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def source_row(docs: DataFrame) -> Column:
    """The whole input row as one struct, so that no column of it can clash with a result's name."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")


def fold(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id's text modulo ``folds``; a null id falls in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


#: Bytes of text in a sample of labelled documents.
SAMPLE_BYTES = 64 << 20


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, folds: int, held_out: int,
                    id_col: str = "doc_id", text_col: str = "text", most_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """At most ``rows`` labelled rows of at most ``most_bytes`` in all, outside the held-out fold: ``text`` and ``label``, in a fixed order.

    Rows are drawn by hash, so the sample is the same at every run. Only ids, hashes and lengths travel until the
    rows are chosen. Of rows with the same id and text one can be drawn, and of several labels for an id the largest counts. Rows without id or label are left out.
    """
    drawn = (labels.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{label}`").cast("int").alias("label"))
             .dropna().filter(fold(F.col("_id"), folds) != held_out)
             .groupBy("_id").agg(F.max("label").alias("label"))
             .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").alias("_id"), text.alias("text"), F.xxhash64(text).alias("_text")).join(F.broadcast(drawn), "_id")
    order = [F.xxhash64("_id"), F.col("_id"), F.col("_text")]
    keys = texts.groupBy("_id", "_text").agg(F.max(F.octet_length("text")).cast("long").alias("_bytes")).orderBy(*order).limit(rows)
    chosen = keys.withColumn("_sum", F.sum("_bytes").over(Window.orderBy(*order))).filter(F.col("_sum") <= most_bytes).select("_id", "_text")
    sample = texts.join(F.broadcast(chosen), ["_id", "_text"]).groupBy("_id", "_text").agg(F.min("text").alias("text"), F.max("label").alias("label"))
    return sample.repartition(1).sortWithinPartitions(F.xxhash64("_id"), "text").select("text", "label")


def score_rows(docs: DataFrame, score, result: str, id_col: str = "doc_id", text_col: str = "text", rows: bool = False) -> DataFrame:
    """Apply ``score`` (a text array to a dict of arrays) to every row where it lies.

    Returns the id and ``result``, and with ``rows`` the input row as the struct ``document``.
    """
    batch_rows(docs.sparkSession)
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), *([source_row(docs)] if rows else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = {"id": batch.column(0)} | ({"document": batch.column(2)} if rows else {})
            yield pa.RecordBatch.from_pydict(kept | score(batch.column(1)))

    kept = source.drop("text").schema
    return source.mapInArrow(run, StructType([*kept, *StructType.fromDDL(result)])).withColumnRenamed("id", id_col)
