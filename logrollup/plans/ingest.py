"""Ingest jobs: read raw log files under a folder tree into typed tables.

Each job reads every file below ``root`` with the family's declared schema
(never inferred), names the location as a table for SQL use, and returns the
typed rows. Repeated lines or objects are kept. ``load_json_lines`` writes typed tables instead and sets broken lines aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logrollup.operators.aggregates import materialize
from logrollup.sources import schemas
from logrollup.sources.catalog import register_table
from logrollup.sources.readers import read_cloudtrail_compact, read_vpc, read_waf
from logrollup.sources.store import Store, source_files

#: Column in which Spark's parser keeps a line that it can't read.
BROKEN = "_broken_line"


def ingest_vpc(spark: SparkSession, root: str, name: str = "vpc_flow_logs") -> DataFrame:
    """Space-separated flow-log text files: '-' is NULL in numbers and stays '-' in text."""
    register_table(spark, name, "vpc", root)
    return read_vpc(spark, root)


def ingest_waf(spark: SparkSession, root: str, name: str = "waf_request_logs") -> DataFrame:
    """Web firewall request logs, one nested JSON object per line."""
    register_table(spark, name, "waf", root)
    return read_waf(spark, root)


def ingest_cloudtrail_compact(spark: SparkSession, root: str, name: str = "cloudtrail_compact_logs",
                              records_key: str | None = None) -> DataFrame:
    """Multi-line JSON storage audit events with typed parameters, sizes and booleans."""
    if records_key is None:
        register_table(spark, name, "cloudtrail_compact", root)
    return read_cloudtrail_compact(spark, root, records_key=records_key)


def load_json_lines(store: Store, family: str, path: str) -> None:
    """Load new files of JSON logs, one object per line, with the family's declared schema.

    Whole lines become typed rows of the store's table ``family``, also if none of their fields is known. Lines that can't be read as
    one object, such as cut-off ones, go to the table ``quarantine`` unchanged, with their family. Each line is parsed once.
    """
    spark, ddl = store.spark, schemas.FAMILIES[family][0]
    files = source_files(spark, path).join(store.sources(), "source", "left_anti").collect()
    if not files:
        return
    lines = spark.read.text([r.file for r in files]).where("trim(value) <> ''")
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}
    parsed = lines.select("value", F.from_json("value", f"{ddl}, {BROKEN} string", options).alias("row"))
    whole = F.col("row").isNotNull() & F.col(f"row.{BROKEN}").isNull()
    read = materialize(parsed.select(F.when(~whole, F.col("value")).alias("line"), F.when(whole, F.col("row")).alias("row")), "json-lines")
    rows = read.where("line is null").select("row.*").drop(BROKEN)
    broken = read.where("line is not null").select(F.lit(family).alias("family"), "line")
    today = F.current_date()
    store.commit(store.write(family, rows, today, adds=True, in_place=True), store.write("quarantine", broken, today, adds=True, in_place=True),
                 sources=[r.source for r in files])


def loaded_counts(store: Store, families: list[str]) -> DataFrame:
    """Lines of each family that were loaded and that were set aside; zeros where there are none."""
    loaded = [store.read(f, StructType.fromDDL(schemas.FAMILIES[f][0])).select(F.lit(f).alias("family"), F.lit(True).alias("whole")) for f in families]
    aside = store.read("quarantine", StructType.fromDDL("family string, line string")).select("family", F.lit(False).alias("whole"))
    counts = reduce(DataFrame.unionByName, [*loaded, aside]).groupBy("family").agg(F.count_if("whole").alias("loaded"), F.count_if(~F.col("whole")).alias("quarantined"))
    named = store.spark.createDataFrame([(f,) for f in families], "family string").join(counts, "family", "left").fillna(0)
    return named.select("family", (F.col("loaded") + F.col("quarantined")).alias("lines"), "loaded", "quarantined")
