"""Table checks, previews, export unwrapping and late-row reports.

These jobs answer "does the raw data match what the views expect?":
column and leaf profiles, a stable preview of the raw search panel, the
reduction a rollup buys, the fields present in exported messages, stored
rollups against their raw rows, and which requests a stream's watermark
would drop.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logrollup.functions.columns import epoch_millis_text_to_ms, is_json_object, parsed_json, path
from logrollup.operators import aggregates as Q
from logrollup.operators.rollup import VPC_SPEC, vpc_rollup
from logrollup.operators.validation import path_coverage, profile_columns, profile_leaves, reconcile, rollup_reduction
from logrollup.plans import waf as waf_plans
from logrollup.session import read_table, scratch_path
from logrollup.sources import schemas
from logrollup.sources.readers import unwrap_export

log = logging.getLogger(__name__)

# Fields of the web firewall rollup, as key paths of a raw request message.
WAF_ROLLUP_PATHS = [
    "timestamp", "webaclId", "action", "httpRequest.clientIp", "httpRequest.country",
    "httpRequest.uri", "httpRequest.httpMethod", "httpSourceId", "terminatingRuleId",
    "terminatingRuleType", "ruleGroupList[].ruleId",
]
# Audit fields every event must carry.
TRAIL_REQUIRED = ("eventTime", "eventSource", "eventName", "eventID")


def flow_preview(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """First n raw flow rows by start (NULLs last), then every other column, numbered from 1."""
    flows = read_table(spark, base, "flow_logs")
    order = [F.col("start").asc_nulls_last()] + [
        F.col(f"`{c}`").asc_nulls_last() for c in flows.columns if c != "start"]
    return Q.preview(flows, n, order)


def flow_log_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, NULLs and '-' placeholders per raw flow column; all_null flags a schema mismatch."""
    return profile_columns(read_table(spark, base, "flow_logs")).select(
        "column_name", "rows", "nulls", "dashes", "all_null")


def trail_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows and NULLs per leaf field of the nested audit table, with required fields flagged."""
    return profile_leaves(read_table(spark, base, "trail_events"), TRAIL_REQUIRED).select(
        "field_path", "rows", "nulls", "all_null", "required")


def vpc_rollup_reduction(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows, stored rollup rows and key cardinalities of the five-minute flow rollup (NULL is one value)."""
    rollup = vpc_rollup(read_table(spark, base, "flow_logs"), unit="bytes")
    dims = {VPC_SPEC.prefix + k.name: k.default for k in VPC_SPEC.keys}
    out = rollup_reduction(rollup, dims, VPC_SPEC.prefix + "total_count")
    return out.withColumn("dimension", F.replace("dimension", F.lit(VPC_SPEC.prefix), F.lit("")))


def waf_field_coverage(spark: SparkSession, base: str, message_field: str = "message") -> DataFrame:
    """Key paths present in exported request messages against those the rollup needs."""
    env = read_table(spark, base, "waf_envelopes")
    return path_coverage(env, message_field, WAF_ROLLUP_PATHS)


def waf_view_reconcile(requests: DataFrame, view: DataFrame) -> DataFrame:
    """A stored request rollup checked against its raw requests, window by window."""
    raw = requests.select(waf_plans.event_time().alias("t"))
    return reconcile(raw, view, raw_time="t", view_time="start_time", view_weight="aws.waf.event_count")


# Request fields an unwrapped export keeps, with their source paths in the message.
EXPORT_FIELDS = [
    ("timestamp", "timestamp"), ("webaclId", "webaclId"), ("action", "action"),
    ("terminatingRuleId", "terminatingRuleId"), ("httpSourceId", "httpSourceId"),
    ("clientIp", "httpRequest.clientIp"), ("country", "httpRequest.country"),
    ("uri", "httpRequest.uri"), ("httpMethod", "httpRequest.httpMethod"),
    ("requestId", "httpRequest.requestId"),
]


def unwrap_requests(envelopes: DataFrame, message_field: str = "message") -> tuple[DataFrame, DataFrame]:
    """(requests, quarantine): readable messages as request rows, the rest set aside unchanged."""
    parsed, quarantine = unwrap_export(envelopes, message_field, schemas.WAF_EXPORT_FIELDS)
    fields = [path("request." + src).alias(name) for name, src in EXPORT_FIELDS]
    return parsed.select("ingestionTime", "logStream", *fields), quarantine


def waf_export_unwrap(spark: SparkSession, base: str, message_field: str = "message",
                      quarantine_path: str | None = None) -> DataFrame:
    """Requests unwrapped from export envelopes; unreadable envelopes go to a quarantine table.

    Messages are parsed in one pass into a table below the shared folder that
    holds the request fields of readable envelopes and the untouched envelope
    of the others; the quarantine (Parquet, below the shared folder unless a
    path is given) and the returned requests are both read from it, and the
    parsed and quarantined counts are logged.
    """
    env = read_table(spark, base, "waf_envelopes")
    msg = F.col(f"`{message_field}`")
    ok = is_json_object(msg)
    fields = [F.when(F.col("_ok"), path("_request." + src)).alias(name) for name, src in EXPORT_FIELDS]
    envelope = [F.when(~F.col("_ok"), F.col(f"`{c}`")).alias("_env_" + c) for c in env.columns]
    parsed = env.select("*", ok.alias("_ok"), parsed_json(msg, schemas.WAF_EXPORT_FIELDS, "_request"))
    split = Q.materialize(parsed.select("_ok", "ingestionTime", "logStream", *fields, *envelope), "export_unwrap")
    target = quarantine_path or scratch_path(spark, "waf_export_quarantine")
    split.where(~F.col("_ok")).select(*[F.col("_env_" + c).alias(c) for c in env.columns]) \
        .write.mode("overwrite").parquet(target)
    counts = unwrap_counts(split.where("_ok"), spark.read.parquet(target))
    log.info("export unwrap: %(parsed)d parsed, %(quarantined)d quarantined envelopes", counts)
    return split.where("_ok").select("ingestionTime", "logStream", *[n for n, _ in EXPORT_FIELDS])


def waf_export_counts(spark: SparkSession, base: str, message_field: str = "message") -> DataFrame:
    """Parsed and quarantined envelope counts of an export, in one aggregate over the envelopes."""
    env = read_table(spark, base, "waf_envelopes")
    msg = F.col(f"`{message_field}`")
    ok = is_json_object(msg)
    return env.agg(F.count_if(ok).alias("parsed"), F.count_if(~ok).alias("quarantined"))


def unwrap_counts(parsed: DataFrame, quarantine: DataFrame) -> dict[str, int]:
    """Parsed and quarantined envelope counts."""
    return {"parsed": parsed.count(), "quarantined": quarantine.count()}


def late_requests(arrivals: DataFrame, *, delay_seconds: int = 60, bucket_seconds: int = 60) -> DataFrame:
    """Requests a watermarked stream drops as late, from arrival order.

    ``arrivals`` has requestId, event_time (timestamp) and ingestion_ms. A
    request is late when its event time is before W - delay, where W is the
    largest event time among requests that arrived strictly earlier.

    The running maximum is computed without a global sort: arrivals are
    reduced to one row per ingestion millisecond, grouped into coarse
    ingestion buckets, and each bucket takes the maximum of all earlier
    buckets (a prefix over bucket summaries, one row per bucket) plus a
    running maximum inside the bucket (a window partitioned by bucket).
    """
    per_ms = arrivals.groupBy("ingestion_ms").agg(F.max("event_time").alias("ms_max"))
    per_ms = per_ms.withColumn("bucket", F.floor(F.col("ingestion_ms") / F.lit(bucket_seconds * 1000)))
    per_bucket = per_ms.groupBy("bucket").agg(F.max("ms_max").alias("bucket_max"))
    earlier_buckets = per_bucket.withColumn(
        "before_bucket",
        F.max("bucket_max").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("bucket", "before_bucket")
    inside = per_ms.withColumn(
        "before_in_bucket",
        F.max("ms_max").over(
            Window.partitionBy("bucket").orderBy("ingestion_ms").rowsBetween(Window.unboundedPreceding, -1)),
    )
    marks = inside.join(earlier_buckets, "bucket").select(
        "ingestion_ms", F.greatest("before_bucket", "before_in_bucket").alias("max_before"))
    watermark = F.col("max_before") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    joined = arrivals.join(marks, "ingestion_ms")
    late = joined.where(F.col("max_before").isNotNull() & (F.col("event_time") < watermark))
    return late.select(
        "requestId", "event_time",
        F.timestamp_millis(F.col("ingestion_ms")).alias("ingestion_time"),
        watermark.alias("watermark"),
        (F.unix_seconds(watermark) - F.unix_seconds(F.col("event_time"))).cast("bigint").alias("lag_seconds"),
    )


def export_arrivals(envelopes: DataFrame, message_field: str = "message") -> DataFrame:
    """Readable exported requests with a whole-ms timestamp, as (requestId, event_time, ingestion_ms)."""
    requests, _ = unwrap_requests(envelopes, message_field)
    ms = epoch_millis_text_to_ms(F.col("timestamp"))
    return requests.select(
        "requestId",
        F.timestamp_seconds(F.floor(ms / F.lit(1000))).alias("event_time"),
        epoch_millis_text_to_ms(F.col("ingestionTime")).alias("ingestion_ms"),
    ).where(F.col("event_time").isNotNull() & F.col("ingestion_ms").isNotNull())


def waf_late_rows(spark: SparkSession, base: str, delay_seconds: int = 60) -> DataFrame:
    """Exported requests that reach the stream after their window has closed.

    The messages are parsed once into a narrow (request id, event time,
    arrival) table written to the shared folder; both passes of the
    running-maximum computation read that instead of parsing JSON twice.
    """
    arrivals = Q.materialize(export_arrivals(read_table(spark, base, "waf_envelopes")), "export_arrivals")
    late = Q.materialize(late_requests(arrivals, delay_seconds=delay_seconds), "late_requests")
    log.info("request export: %d requests dropped as late", late.count())
    return late


# DuckDB statements over the raw tables that state what the jobs return.
FLOW_COLUMNS = [
    ("version", False), ("accountId", True), ("interfaceId", True), ("srcAddr", True), ("dstAddr", True),
    ("srcPort", False), ("dstPort", False), ("protocol", False), ("packets", False), ("bytes", False),
    ("start", False), ("end", False), ("action", True), ("logStatus", True),
]

FLOW_LOG_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS nulls, "
    + (f"count(*) FILTER (WHERE \"{c}\" = '-')::BIGINT" if text else "0::BIGINT")
    + f" AS dashes, count(*) FILTER (WHERE \"{c}\" IS NULL) = count(*) AS all_null FROM flow_logs"
    for c, text in FLOW_COLUMNS
)

VPC_ROLLUP_REDUCTION_SQL = """
WITH r AS (
  SELECT start // 300 AS w, action, srcAddr, dstAddr, protocol, count(*) AS n
  FROM flow_logs WHERE start IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT w, coalesce(action, 'UNKNOWN_ACTION'), coalesce(srcAddr, '0.0.0.0'), coalesce(dstAddr, '0.0.0.0'),
      coalesce(protocol::VARCHAR, 'UNKNOWN_PROTOCOL') FROM r),
t AS (SELECT sum(n)::BIGINT AS raw_rows, (SELECT count(*) FROM s)::BIGINT AS rollup_rows FROM r),
d AS (
  SELECT 'action' AS dimension, count(DISTINCT action) + max(CASE WHEN action IS NULL THEN 1 ELSE 0 END) AS v FROM r
  UNION ALL SELECT 'srcaddr', count(DISTINCT srcAddr) + max(CASE WHEN srcAddr IS NULL THEN 1 ELSE 0 END) FROM r
  UNION ALL SELECT 'dstaddr', count(DISTINCT dstAddr) + max(CASE WHEN dstAddr IS NULL THEN 1 ELSE 0 END) FROM r
  UNION ALL SELECT 'protocol', count(DISTINCT protocol) + max(CASE WHEN protocol IS NULL THEN 1 ELSE 0 END) FROM r
  UNION ALL SELECT '*', count(*) FROM r)
SELECT dimension, v::BIGINT AS distinct_values, raw_rows, rollup_rows, raw_rows::DOUBLE / rollup_rows AS reduction
FROM d, t
"""

_EXPORTED = """env AS (
  SELECT * FROM waf_envelopes
  WHERE message IS NOT NULL AND ltrim(message) LIKE '{%' AND json_valid(message))"""

WAF_EXPORT_UNWRAP_SQL = f"""WITH {_EXPORTED}
SELECT ingestionTime, logStream,
       json_extract_string(message, '$.timestamp') AS timestamp,
       json_extract_string(message, '$.webaclId') AS webaclId,
       json_extract_string(message, '$.action') AS action,
       json_extract_string(message, '$.terminatingRuleId') AS terminatingRuleId,
       json_extract_string(message, '$.httpSourceId') AS httpSourceId,
       json_extract_string(message, '$.httpRequest.clientIp') AS clientIp,
       json_extract_string(message, '$.httpRequest.country') AS country,
       json_extract_string(message, '$.httpRequest.uri') AS uri,
       json_extract_string(message, '$.httpRequest.httpMethod') AS httpMethod,
       json_extract_string(message, '$.httpRequest.requestId') AS requestId
FROM env"""

WAF_LATE_ROWS_SQL = f"""WITH {_EXPORTED},
a AS (
  SELECT json_extract_string(message, '$.httpRequest.requestId') AS requestId,
         trim(json_extract_string(message, '$.timestamp')) AS ts,
         TRY_CAST(trim(ingestionTime) AS BIGINT) AS ingestion_ms
  FROM env),
v AS (
  SELECT requestId, make_timestamp((TRY_CAST(ts AS BIGINT) // 1000) * 1000000) AS event_time, ingestion_ms
  FROM a WHERE regexp_matches(ts, '^[0-9]+$') AND ingestion_ms IS NOT NULL),
m AS (SELECT ingestion_ms, max(event_time) AS mx FROM v GROUP BY ingestion_ms),
w AS (SELECT ingestion_ms,
             max(mx) OVER (ORDER BY ingestion_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi FROM m)
SELECT v.requestId, v.event_time, make_timestamp(v.ingestion_ms * 1000) AS ingestion_time,
       w.hi - INTERVAL 1 MINUTE AS watermark,
       (epoch(w.hi - INTERVAL 1 MINUTE) - epoch(v.event_time))::BIGINT AS lag_seconds
FROM v JOIN w USING (ingestion_ms)
WHERE w.hi IS NOT NULL AND v.event_time < w.hi - INTERVAL 1 MINUTE"""

FLOW_PREVIEW_SQL = """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY start ASC NULLS LAST, version ASC NULLS LAST,
          accountId ASC NULLS LAST, interfaceId ASC NULLS LAST, srcAddr ASC NULLS LAST,
          dstAddr ASC NULLS LAST, srcPort ASC NULLS LAST, dstPort ASC NULLS LAST,
          protocol ASC NULLS LAST, packets ASC NULLS LAST, bytes ASC NULLS LAST,
          "end" ASC NULLS LAST, action ASC NULLS LAST, logStatus ASC NULLS LAST))::INTEGER AS position,
         version, accountId, interfaceId, srcAddr, dstAddr, srcPort, dstPort, protocol, packets,
         bytes, start, "end", action, logStatus
  FROM flow_logs)
WHERE position <= 10
"""

WAF_EXPORT_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE message IS NOT NULL AND ltrim(message) LIKE '{%' AND json_valid(message))::BIGINT AS parsed,
       count(*) FILTER (WHERE NOT (message IS NOT NULL AND ltrim(message) LIKE '{%' AND coalesce(json_valid(message), false)))::BIGINT
         AS quarantined
FROM waf_envelopes
"""
