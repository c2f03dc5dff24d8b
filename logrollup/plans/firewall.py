"""Network firewall jobs: the defaulted rollup and its stored view, the dashboard, and traffic behind alerts.

Event time is ``event.timestamp`` (ISO text with microseconds and a numeric
offset). The rollup keys 18 defaulted fields, so its state and output are
close to one row per flow; it is still one partial-plus-final aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.functions.columns import iso_seconds_text, path
from logrollup.operators import aggregates as Q
from logrollup.operators.filters import apply_controls, time_range
from logrollup.operators.rollup import FIREWALL_SPEC, firewall_rollup
from logrollup.session import read_table, stable_path
from logrollup.sources.views import day_bounds, refresh_days

EVENTS = "firewall_events"


def firewall_rollup_view(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute firewall rollup by 18 defaulted keys: bytes, packets and event count."""
    return firewall_rollup(read_table(spark, base, EVENTS))


def firewall_rollup_refresh(spark: SparkSession, base: str, target: str | None = None,
                            days: tuple[str, str] | None = None) -> DataFrame:
    """Recompute the firewall rollup into its stored view and read it back.

    With ``days`` (first and last UTC date, inclusive) only events of those
    days are aggregated and only those days' partitions are replaced.
    """
    target = target or stable_path(spark, "views/firewall_rollup", base)
    events = read_table(spark, base, EVENTS)
    if days:
        start, end = day_bounds(*days)
        t = F.unix_seconds(FIREWALL_SPEC.event_time())
        events = events.where((t >= F.lit(start)) & (t < F.lit(end)))
    view = firewall_rollup(events)
    return refresh_days(view, target, time_col=FIREWALL_SPEC.time_name, days=days)


def panel_view(events: DataFrame) -> DataFrame:
    """One weighted row per event with a valid time, with the panel columns."""
    cols = {"firewall": "firewall_name", "source": "event.src_ip", "destination": "event.dest_ip", "port": "event.dest_port",
            "app": "event.app_proto", "alert_action": "event.alert.action", "signature": "event.alert.signature",
            "host": "event.http.hostname", "server_name": "event.tls.sni"}
    timed = events.withColumn("_time", FIREWALL_SPEC.event_time()).where("_time is not null")
    return timed.select(
        F.window("_time", "5 minutes").start.alias("start_time"), *[path(src).alias(name) for name, src in cols.items()],
        F.coalesce(path("event.netflow.bytes"), F.lit(0)).alias("bytes"), F.lit(1).cast("bigint").alias("w"))


#: The top-10 panels: their key and what they add up.
TOPS = {
    "by_firewall": ("firewall", "w"), "top_sources": ("source", "bytes"), "top_destinations": ("destination", "bytes"),
    "top_ports": ("port", "w"), "by_app": ("app", "w"), "alert_actions": ("alert_action", "w"),
    "signatures": ("signature", "w"), "hosts": ("host", "w"), "server_names": ("server_name", "w"),
}


def firewall_dashboard(spark: SparkSession, base: str, *, gte=None, lte=None, firewall=None, source=None,
                       destination=None, alert_action=None) -> DataFrame:
    """Every network firewall panel under one time range and control selection, in long form.

    The filtered events are aggregated once with grouping sets; each panel then ranks its own slice.
    """
    chosen = {"firewall": firewall, "source": source, "destination": destination, "alert_action": alert_action}
    selected = apply_controls(time_range(panel_view(read_table(spark, base, EVENTS)), "start_time", gte, lte),
                              {name: (F.col(name), values) for name, values in chosen.items()})
    sets = Q.shared_grouping(
        selected.withColumn("hour", Q.bucket("start_time", "1 hour")),
        {"over_time": ["hour"], **{panel: [key] for panel, (key, _) in TOPS.items()}},
        {"w": F.sum("w"), "bytes": F.sum("bytes")})
    panels = {
        "total": Q.total(sets["over_time"]).select(F.lit(""), "total"),
        "over_time": sets["over_time"].select(iso_seconds_text(F.col("hour")), "w"),
        **{panel: Q.top_n(sets[panel], key, 10, key_name="key", aggs={"value": F.col(measure)}, per_key=True)
           .select(F.col("key").cast("string"), "value") for panel, (key, measure) in TOPS.items()},
    }
    return reduce(DataFrame.unionByName, [
        df.toDF("item", "value").select(F.lit(panel).alias("panel"), "item", "value") for panel, df in panels.items()])


def firewall_alert_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Alerts of each signature and action, and the traffic of the flows that they belong to.

    Repeated rows count once. Alerts and traffic records are each reduced to one row a flow before they
    meet, so several alerts in a flow don't multiply its traffic.
    """
    events = read_table(spark, base, EVENTS)
    flow = path("event.flow_id").alias("flow_id")
    traffic = (
        events.where(path("event.event_type") == "netflow").dropDuplicates()
        .select(flow, path("event.netflow.bytes").alias("bytes"), path("event.netflow.pkts").alias("packets"))
        .where("flow_id is not null").groupBy("flow_id")
        .agg(F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets"), F.lit(True).alias("recorded")))
    keys = ["signature_id", "signature", "action"]
    alerts = (
        events.where(path("event.event_type") == "alert").dropDuplicates()
        .select(*[path(f"event.alert.{k}").alias(k) for k in keys], flow)
        .groupBy(*keys, "flow_id").agg(F.count(F.lit(1)).alias("alerts")))
    return alerts.join(traffic, "flow_id", "left").groupBy(*keys).agg(
        F.sum("alerts").alias("alerts"), F.count("flow_id").alias("flows"), F.count("recorded").alias("flows_with_traffic"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"), F.coalesce(F.sum("packets"), F.lit(0)).alias("packets"))


# DuckDB statements over the raw table that state what the jobs return.
FIREWALL_ALERT_TRAFFIC_SQL = """
WITH e AS (SELECT DISTINCT * FROM firewall_events),
a AS (SELECT event.alert.signature_id AS signature_id, event.alert.signature AS signature, event.alert.action AS action,
             event.flow_id AS flow_id FROM e WHERE event.event_type = 'alert'),
n AS (SELECT event.flow_id AS flow_id, sum(event.netflow.bytes) AS bytes, sum(event.netflow.pkts) AS packets
      FROM e WHERE event.event_type = 'netflow' GROUP BY 1),
f AS (SELECT DISTINCT * FROM a WHERE flow_id IS NOT NULL),
t AS (SELECT signature_id, signature, action, count(*) AS flows, count(n.flow_id) AS with_traffic, sum(bytes) AS bytes,
             sum(packets) AS packets FROM f LEFT JOIN n USING (flow_id) GROUP BY ALL),
c AS (SELECT signature_id, signature, action, count(*) AS alerts FROM a GROUP BY ALL)
SELECT c.signature_id, c.signature, c.action, c.alerts::BIGINT AS alerts, coalesce(t.flows, 0)::BIGINT AS flows,
       coalesce(t.with_traffic, 0)::BIGINT AS flows_with_traffic, coalesce(t.bytes, 0)::BIGINT AS bytes,
       coalesce(t.packets, 0)::BIGINT AS packets
FROM c LEFT JOIN t ON c.signature_id IS NOT DISTINCT FROM t.signature_id
  AND c.signature IS NOT DISTINCT FROM t.signature AND c.action IS NOT DISTINCT FROM t.action
"""

FIREWALL_ROLLUP_REFRESH_SQL = r"""
WITH e AS (
  SELECT *, event."timestamp" AS ts FROM firewall_events
  WHERE regexp_matches(event."timestamp",
        '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$')),
z AS (
  SELECT *,
         TRY_CAST(regexp_replace(ts, '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) AS local_time,
         CASE WHEN regexp_matches(ts, '[+-]\d{2}:?\d{2}$') THEN
           (CASE WHEN regexp_extract(ts, '([+-])\d{2}:?\d{2}$', 1) = '-' THEN -1 ELSE 1 END)
           * (TRY_CAST(regexp_extract(ts, '[+-](\d{2}):?\d{2}$', 1) AS INTEGER) * 60
              + TRY_CAST(regexp_extract(ts, '[+-]\d{2}:?(\d{2})$', 1) AS INTEGER))
         ELSE 0 END AS offset_minutes
  FROM e),
t AS (SELECT *, local_time - to_minutes(offset_minutes) AS event_time FROM z WHERE local_time IS NOT NULL)
SELECT make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS "aws.networkfirewall.event.timestamp",
       coalesce(firewall_name, 'UNKNOWN_FIREWALL') AS "aws.networkfirewall.firewall_name",
       coalesce(event.src_ip, '-') AS "aws.networkfirewall.event.src_ip",
       coalesce(event.src_port, -1) AS "aws.networkfirewall.event.src_port",
       coalesce(event.dest_ip, '-') AS "aws.networkfirewall.event.dest_ip",
       coalesce(event.dest_port, -1) AS "aws.networkfirewall.event.dest_port",
       coalesce(event.proto, 'UNKNOWN_PROTO') AS "aws.networkfirewall.event.proto",
       coalesce(event.app_proto, 'UNKNOWN_APP') AS "aws.networkfirewall.event.app_proto",
       coalesce(event.tcp.tcp_flags, 'NONE') AS "aws.networkfirewall.event.tcp.tcp_flags",
       coalesce(event.tcp.syn, false) AS "aws.networkfirewall.event.tcp.syn",
       coalesce(event.tcp.ack, false) AS "aws.networkfirewall.event.tcp.ack",
       coalesce(event.alert.action, 'UNKNOWN_ACTION') AS "aws.networkfirewall.event.alert.action",
       coalesce(CAST(event.alert.signature_id AS VARCHAR), 'UNKNOWN_SIGID') AS "aws.networkfirewall.event.alert.signature_id",
       coalesce(event.alert.signature, 'UNKNOWN_SIGNATURE') AS "aws.networkfirewall.event.alert.signature",
       coalesce(event.http.hostname, 'UNKNOWN_HOST') AS "aws.networkfirewall.event.http.hostname",
       coalesce(event.http.url, '/') AS "aws.networkfirewall.event.http.url",
       coalesce(event.http.http_user_agent, 'UNKNOWN_AGENT') AS "aws.networkfirewall.event.http.http_user_agent",
       coalesce(event.tls.sni, 'UNKNOWN_SNI') AS "aws.networkfirewall.event.tls.sni",
       coalesce(event.netflow.age, 0) AS "aws.networkfirewall.event.netflow.age",
       sum(coalesce(event.netflow.bytes, 0))::BIGINT AS "aws.networkfirewall.event.netflow.bytes",
       sum(coalesce(event.netflow.pkts, 0))::BIGINT AS "aws.networkfirewall.event.netflow.pkts",
       count(*)::BIGINT AS "aws.networkfirewall.total_count"
FROM t
GROUP BY ALL
"""
