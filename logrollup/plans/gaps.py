"""Stretches for which a network interface's flow log is missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logrollup.session import read_table

#: Last second of the year 9999.
LAST_SECOND = 253402300799
HOUR, DAY = 3600, 86400


def _covered_before(*within: str) -> Column:
    """The last second that earlier rows of a group cover; null for the first."""
    return F.max("end").over(Window.partitionBy(*within).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))


def log_gaps(flows: DataFrame, min_gap: int = 300) -> DataFrame:
    """Gaps of more than ``min_gap`` seconds between records of the same interface.

    Records are joined into stretches within each hour first, so the pass over a whole interface sees
    a few stretches an hour, however many records it has. Records of status SKIPDATA stand for lost data: they cover
    nothing, and those that start inside a gap are counted.
    """
    used = flows.select(F.col("interfaceId").alias("interface_id"), "start", "end", (F.col("logStatus") == "SKIPDATA").alias("skipped")).where(
        f"start > 0 and end <= {LAST_SECOND} and end >= start")
    local = used.where("not skipped").withColumn("hour", F.floor(F.col("start") / HOUR)).withColumn("before", _covered_before("interface_id", "hour"))
    new = F.when(F.col("before").isNull() | (F.col("start") - F.col("before") > min_gap), 1).otherwise(0)
    numbered = local.withColumn("stretch", F.sum(new).over(Window.partitionBy("interface_id", "hour").orderBy("start", "end")))
    stretches = numbered.groupBy("interface_id", "hour", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    gaps = stretches.withColumn("before", _covered_before("interface_id")).where(F.col("start") - F.col("before") > min_gap).select(
        "interface_id", F.col("before").alias("gap_start"), F.col("start").alias("gap_end"))

    # Lost records meet gaps day by day, not all gaps of their interface.
    day = lambda c: F.floor(F.col(c) / DAY)
    lost = used.where("skipped").groupBy("interface_id", "start").agg(F.count("*").alias("n")).withColumn("day", day("start"))
    days = gaps.withColumn("day", F.explode(F.sequence(day("gap_start"), day("gap_end"))))
    inside = days.join(lost, ["interface_id", "day"]).where("start between gap_start and gap_end").groupBy("interface_id", "gap_start").agg(F.sum("n").alias("n"))
    return gaps.join(inside, ["interface_id", "gap_start"], "left").select(
        "interface_id", F.timestamp_seconds("gap_start").alias("gap_start"), F.timestamp_seconds("gap_end").alias("gap_end"),
        (F.col("gap_end") - F.col("gap_start")).alias("seconds"), F.coalesce("n", F.lit(0)).cast("bigint").alias("skipped_records"))


def flow_log_gaps(spark: SparkSession, base: str, min_gap: int = 300) -> DataFrame:
    """Stretches of over ``min_gap`` seconds that no flow record of an interface covers, before anyone trusts totals over them."""
    return log_gaps(read_table(spark, base, "flow_logs"), min_gap)


# DuckDB statement over the raw table that states what the job returns.
FLOW_LOG_GAPS_SQL = """
WITH u AS (SELECT interfaceId, start AS s, "end" AS e, logStatus = 'SKIPDATA' AS skipped FROM flow_logs
           WHERE start > 0 AND "end" <= 253402300799 AND "end" >= start),
c AS (SELECT interfaceId, s, max(e) OVER (PARTITION BY interfaceId ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM u WHERE NOT skipped)
SELECT interfaceId AS interface_id, make_timestamp(before * 1000000) AS gap_start, make_timestamp(s * 1000000) AS gap_end,
       (s - before)::BIGINT AS seconds,
       (SELECT count(*) FROM u WHERE skipped AND u.interfaceId = c.interfaceId AND u.s BETWEEN c.before AND c.s)::BIGINT AS skipped_records
FROM c WHERE s - before > 300
"""
