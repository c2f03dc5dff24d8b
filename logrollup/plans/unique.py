"""Distinct addresses of any period, from stored views that hold no addresses.

Each five-minute row keeps a sketch of the addresses it saw. Sketches of several rows merge into that of their union, so
an address seen in many windows counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.functions.columns import path
from logrollup.operators.aggregates import materialize
from logrollup.plans.addresses import LOGS
from logrollup.plans.current import StoredRollup, refresh_from_files
from logrollup.session import read_table, stable_path, table_path, use_utc
from logrollup.sources.store import Store

#: The logs and the names they go by among the records of ``addresses``.
NAMES = {"vpc": "flows", "waf": "requests", "cloudtrail": "api_calls"}
#: Binary logarithm of a sketch's slots: at 12 the standard error is 1.6 percent, in 4 KB at most.
SLOTS = 12


def sketch_rollup(log: str, grain: str = "5 minutes") -> StoredRollup:
    """The rollup of one log: records and a sketch of their acting addresses ('-' is none) for each window."""
    _, address, time, _ = LOGS[NAMES[log]]

    def roll(rows: DataFrame) -> DataFrame:
        named = rows.select(time().alias("time"), F.nullif(path(address), F.lit("-")).alias("address")).where("time is not null")
        return named.groupBy(F.window("time", grain).start.alias("start_time")).agg(
            F.count("*").alias("records"), F.hll_sketch_agg("address", F.lit(SLOTS)).alias("addresses"))

    return StoredRollup(roll, lambda rows: merge_sketches(rows, "start_time"), "start_time", "records")


def merge_sketches(rows: DataFrame, *keys) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("records").alias("records"), F.hll_union_agg("addresses").alias("addresses"))


def stored_unique_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Records and the estimated number of different addresses of each log by hour, by day and in all, from its stored view.

    The views are brought up to date first, from new files only. Days merge the hours' sketches, and the whole merges the days'.
    """
    use_utc(spark)
    views = []
    for log, name in NAMES.items():
        table, kept = LOGS[name][0], sketch_rollup(log)
        schema = read_table(spark, base, table).schema
        store = Store(spark, stable_path(spark, f"views/unique_addresses/{log}", base))
        refresh_from_files(store, kept, table_path(base, table), lambda files: spark.read.schema(schema).parquet(*files), whole_table=True)
        columns = kept.roll(spark.createDataFrame([], schema)).schema
        views.append(store.read("view", columns).select(F.lit(log).alias("log"), "start_time", "records", "addresses"))
    hours = materialize(merge_sketches(reduce(DataFrame.unionByName, views), "log", F.date_trunc("hour", "start_time").alias("span_start")), "hours")
    days = merge_sketches(hours, "log", F.date_trunc("day", "span_start").alias("span_start"))
    whole = merge_sketches(hours, "log", F.lit(None).cast("timestamp").alias("span_start"))
    return reduce(DataFrame.unionByName, [
        rows.select("log", F.lit(span).alias("span"), "span_start", "records", F.hll_sketch_estimate("addresses").alias("unique_addresses"))
        for span, rows in {"hour": hours, "day": days, "all": whole}.items()])


# DuckDB statement over the raw tables that states the exact numbers.
_ISO = r"""CASE WHEN regexp_matches({0}, '^\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?(Z|[+-]00:?00)?$')
  THEN TRY_CAST(regexp_replace({0}, '(Z|[+-]00:?00)$', '') AS TIMESTAMP) END"""
EXACT_UNIQUE_ADDRESSES_SQL = f"""
WITH r AS (
  SELECT 'vpc' AS log, srcAddr AS address, make_timestamp(start * 1000000) AS seen FROM flow_logs
  UNION ALL SELECT 'waf', httpRequest.clientIp, CASE WHEN regexp_matches(trim("timestamp"), '^[0-9]+$')
         THEN make_timestamp((TRY_CAST(trim("timestamp") AS BIGINT) // 1000) * 1000000) END FROM waf_requests
  UNION ALL SELECT 'cloudtrail', sourceIPAddress, {_ISO.format('eventTime')} FROM trail_events),
s AS (
  SELECT log, 'hour' AS span, date_trunc('hour', seen) AS span_start, address FROM r WHERE seen IS NOT NULL
  UNION ALL SELECT log, 'day', date_trunc('day', seen), address FROM r WHERE seen IS NOT NULL
  UNION ALL SELECT log, 'all', NULL, address FROM r WHERE seen IS NOT NULL)
SELECT log, span, span_start, count(*)::BIGINT AS records, count(DISTINCT nullif(address, '-'))::BIGINT AS unique_addresses
FROM s GROUP BY ALL
"""
