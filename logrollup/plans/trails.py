"""What clients and roles did: jobs for investigations and for narrowing permissions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.functions.columns import epoch_millis_text, epoch_seconds, iso_text, path
from logrollup.session import read_table

#: Error codes of calls that were refused for lack of permission.
REFUSED = ("AccessDenied", "Client.UnauthorizedOperation")


def blocked_client_trail(spark: SparkSession, base: str) -> DataFrame:
    """What each client that the web firewall blocked still reached, in the request, flow and audit logs, from its first block on.

    All logs share one shuffle after the clients are matched. Records are first added up by client and destination, so a busy
    client is combined inside each task and its destinations are counted without gathering its records.
    """
    count = lambda condition: F.when(condition, 1).otherwise(0)
    none = F.lit(0).cast("bigint")
    requests = read_table(spark, base, "waf_requests").select(
        path("httpRequest.clientIp").alias("client_ip"), epoch_millis_text(F.col("timestamp")).alias("seen"), "action")
    blocked = requests.where("action = 'BLOCK' and client_ip <> '-' and seen is not null").groupBy("client_ip").agg(
        F.min("seen").alias("first_blocked"), F.count("*").alias("blocked_requests"))
    flows = read_table(spark, base, "flow_logs").where("action = 'ACCEPT'")
    events = read_table(spark, base, "trail_events")
    logs = [
        requests.where("action = 'ALLOW'").select("client_ip", "seen", F.lit("allowed").alias("kind"), none.alias("bytes"), F.lit(None).cast("string").alias("dst")),
        flows.select(F.col("srcAddr"), epoch_seconds(F.col("start")), F.lit("flow"), F.coalesce("bytes", none), F.nullif("dstAddr", F.lit("-"))),
        events.select("sourceIPAddress", iso_text(F.col("eventTime")), F.lit("call"), none, F.lit(None).cast("string")),
    ]
    after = reduce(DataFrame.union, logs).join(blocked.select("client_ip", "first_blocked"), "client_ip").where("seen >= first_blocked")
    kinds = {"allowed_requests": "allowed", "accepted_flows": "flow", "api_calls": "call"}
    by_destination = after.groupBy("client_ip", "dst").agg(
        *[F.sum(count(F.col("kind") == kind)).alias(name) for name, kind in kinds.items()], F.sum("bytes").alias("accepted_bytes"))
    reached = by_destination.groupBy("client_ip").agg(
        *[F.sum(name).alias(name) for name in (*kinds, "accepted_bytes")], F.count("dst").alias("destinations"))
    columns = ["allowed_requests", "accepted_flows", "accepted_bytes", "destinations", "api_calls"]
    return blocked.join(reached, "client_ip", "left").select(
        "client_ip", "first_blocked", "blocked_requests", *[F.coalesce(c, none).alias(c) for c in columns])


def role_api_use(spark: SparkSession, base: str) -> DataFrame:
    """The API calls that each role makes: how often, how often refused or failed, in how many sessions, and when one last succeeded.

    Redelivered events count once. Calls are added up by session first, so sessions are counted without gathering a role's events.
    """
    role = path("userIdentity.sessionContext.sessionIssuer.arn")
    events = read_table(spark, base, "trail_events").select(
        "eventID", role.alias("role_arn"), F.col("eventSource").alias("service"), F.col("eventName").alias("api"),
        path("userIdentity.arn").alias("session"), "errorCode", iso_text(F.col("eventTime")).alias("time"))
    once = events.where("role_arn is not null and time is not null").dropDuplicates(["eventID"])
    failed = F.col("errorCode").isNotNull()
    refused = F.coalesce(F.col("errorCode").isin(*REFUSED), F.lit(False))
    keys = ["role_arn", "service", "api"]
    by_session = once.groupBy(*keys, "session").agg(
        F.count("*").alias("calls"), F.count_if(refused).alias("refused"), F.count_if(failed & ~refused).alias("failed"),
        F.max(F.when(~failed, F.col("time"))).alias("last_success"))
    return by_session.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("calls", "refused", "failed")], F.count("session").alias("sessions"), F.max("last_success").alias("last_success"))


# DuckDB statements over the raw tables that state what the jobs return.
_WAF_TIME = """CASE WHEN regexp_matches(trim("timestamp"), '^[0-9]+$') THEN make_timestamp((TRY_CAST(trim("timestamp") AS BIGINT) // 1000) * 1000000) END"""
_ISO_TIME = r"""CASE WHEN regexp_matches(eventTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]00:?00)?$')
  THEN TRY_CAST(regexp_replace(eventTime, '(Z|[+-]00:?00)$', '') AS TIMESTAMP) END"""
BLOCKED_CLIENT_TRAIL_SQL = f"""
WITH w AS (SELECT httpRequest.clientIp AS ip, action, {_WAF_TIME} AS seen FROM waf_requests),
b AS (SELECT ip, min(seen) AS first_blocked, count(*)::BIGINT AS n FROM w WHERE action = 'BLOCK' AND ip <> '-' AND seen IS NOT NULL GROUP BY ip),
a AS (SELECT ip, count(*)::BIGINT AS n FROM w JOIN b USING (ip) WHERE action = 'ALLOW' AND seen >= first_blocked GROUP BY ip),
f AS (SELECT ip, count(*)::BIGINT AS n, coalesce(sum(bytes), 0)::BIGINT AS bytes, count(DISTINCT nullif(dstAddr, '-'))::BIGINT AS dst
      FROM flow_logs JOIN b ON srcAddr = ip WHERE action = 'ACCEPT' AND make_timestamp(start * 1000000) >= first_blocked GROUP BY ip),
t AS (SELECT ip, count(*)::BIGINT AS n FROM trail_events JOIN b ON sourceIPAddress = ip WHERE {_ISO_TIME} >= first_blocked GROUP BY ip)
SELECT b.ip AS client_ip, first_blocked, b.n AS blocked_requests, coalesce(a.n, 0) AS allowed_requests, coalesce(f.n, 0) AS accepted_flows,
       coalesce(f.bytes, 0) AS accepted_bytes, coalesce(f.dst, 0) AS destinations, coalesce(t.n, 0) AS api_calls
FROM b LEFT JOIN a USING (ip) LEFT JOIN f USING (ip) LEFT JOIN t USING (ip)
"""
ROLE_API_USE_SQL = f"""
WITH e AS (
  SELECT *, {_ISO_TIME} AS t, userIdentity.sessionContext.sessionIssuer.arn AS role_arn FROM trail_events
  QUALIFY row_number() OVER (PARTITION BY eventID) = 1)
SELECT role_arn, eventSource AS service, eventName AS api, count(*)::BIGINT AS calls,
       count(*) FILTER (errorCode IN ('AccessDenied', 'Client.UnauthorizedOperation'))::BIGINT AS refused,
       count(*) FILTER (errorCode NOT IN ('AccessDenied', 'Client.UnauthorizedOperation'))::BIGINT AS failed,
       count(DISTINCT userIdentity.arn)::BIGINT AS sessions, max(t) FILTER (errorCode IS NULL) AS last_success
FROM e WHERE role_arn IS NOT NULL AND t IS NOT NULL GROUP BY ALL
"""
