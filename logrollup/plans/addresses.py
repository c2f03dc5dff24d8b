"""Activity of network addresses over all log families."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.functions.columns import epoch_millis_text, epoch_seconds, iso_text, path
from logrollup.session import read_table

#: For each count: table, acting address, event time, and what marks a refused record.
LOGS = {
    "flows": ("flow_logs", "srcAddr", lambda: epoch_seconds(F.col("start")), ("action", "REJECT")),
    "requests": ("waf_requests", "httpRequest.clientIp", lambda: epoch_millis_text(F.col("timestamp")), ("action", "BLOCK")),
    "api_calls": ("trail_events", "sourceIPAddress", lambda: iso_text(F.col("eventTime")), None),
    "firewall_events": ("firewall_events", "event.src_ip", lambda: iso_text(path("event.timestamp")),
                        ("event.alert.action", "blocked")),
}


def records(log: str, rows: DataFrame) -> DataFrame:
    """The records of one log with an address ('-' is none) and a valid time."""
    _, address, time, refusal = LOGS[log]
    refused: Column = path(refusal[0]) == refusal[1] if refusal else F.lit(False)
    named = rows.select(path(address).alias("address"), time().alias("seen"), refused.alias("refused"), F.lit(log).alias("log"))
    return named.where("address != '-' and seen is not null")


def address_activity(spark: SparkSession, base: str) -> DataFrame:
    """How often each address acted in each log, how often it was refused, and when it was seen.

    All logs share one shuffle; a busy address is combined inside each task first.
    """
    logs = [records(log, read_table(spark, base, table)) for log, (table, *_) in LOGS.items()]
    return reduce(DataFrame.unionByName, logs).groupBy("address").agg(
        *[F.count_if(F.col("log") == log).alias(log) for log in LOGS],
        F.count_if("refused").alias("refused"),
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))


# DuckDB statement over the raw tables that states what the job returns.
_ISO_TIME = r"""CASE WHEN regexp_matches({0}, '^\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?(Z|[+-]00:?00)?$')
  THEN TRY_CAST(regexp_replace({0}, '(Z|[+-]00:?00)$', '') AS TIMESTAMP) END"""
ADDRESS_ACTIVITY_SQL = f"""
WITH r AS (
  SELECT srcAddr AS address, make_timestamp(start * 1000000) AS seen, action = 'REJECT' AS refused, 1 AS log FROM flow_logs
  UNION ALL
  SELECT httpRequest.clientIp, CASE WHEN regexp_matches(trim("timestamp"), '^[0-9]+$')
         THEN make_timestamp((TRY_CAST(trim("timestamp") AS BIGINT) // 1000) * 1000000) END, action = 'BLOCK', 2 FROM waf_requests
  UNION ALL
  SELECT sourceIPAddress, {_ISO_TIME.format('eventTime')}, false, 3 FROM trail_events
  UNION ALL
  SELECT event.src_ip, {_ISO_TIME.format('event."timestamp"')}, event.alert.action = 'blocked', 4 FROM firewall_events)
SELECT address, count(*) FILTER (log = 1)::BIGINT AS flows, count(*) FILTER (log = 2)::BIGINT AS requests,
       count(*) FILTER (log = 3)::BIGINT AS api_calls, count(*) FILTER (log = 4)::BIGINT AS firewall_events,
       count(*) FILTER (refused)::BIGINT AS refused, min(seen) AS first_seen, max(seen) AS last_seen
FROM r WHERE address != '-' AND seen IS NOT NULL GROUP BY address
"""
