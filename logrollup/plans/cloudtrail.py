"""API audit jobs: dashboard panels, nested top users, detail and flat views.

Counted events are rows whose ``eventTime`` is ISO-8601 date-time text that
parses as a timestamp; redelivered copies count each time, as in the
stored rollup. ``start_time`` is the event's five-minute window start.

Panels run on a weighted view (one row per event, ``w`` = 1); the
dashboard aggregates the filtered events once with grouping sets and ranks
each panel's slice; ``rollup_as_view`` lets the same panels read a stored
rollup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.functions.columns import check_interval, iso_seconds_text, iso_text, path
from logrollup.operators import aggregates as Q
from logrollup.operators.detail import cloudtrail_detail
from logrollup.operators.filters import apply_controls, time_range
from logrollup.operators.flatten import flatten, flatten_dotted
from logrollup.operators.rollup import CLOUDTRAIL_SPEC, cloudtrail_rollup, short_names
from logrollup.session import read_table, stable_path
from logrollup.sources.views import day_bounds, refresh_days

EVENTS = "trail_events"
COMPACT = "trail_compact"
_ISSUER = "userIdentity.sessionContext.sessionIssuer."

FIELDS = {
    "identity_type": "userIdentity.type",
    "account_id": "userIdentity.accountId",
    "issuer_name": _ISSUER + "userName",
    "issuer_arn": _ISSUER + "arn",
    "issuer_type": _ISSUER + "type",
    "region": "awsRegion",
    "source_ip": "sourceIPAddress",
    "event_source": "eventSource",
    "event_name": "eventName",
    "category": "eventCategory",
}


def counted(events: DataFrame) -> DataFrame:
    """Events with a valid event time, with ``event_time`` and ``start_time`` added."""
    return (
        events.withColumn("event_time", iso_text(F.col("eventTime")))
        .where(F.col("event_time").isNotNull())
        .withColumn("start_time", F.window("event_time", "5 minutes").start)
    )


def read_flag(c: Column) -> Column:
    """'read', 'write' or NULL from the readOnly text (trimmed, any case)."""
    t = F.lower(F.trim(c))
    return F.when(t == "true", "read").when(t == "false", "write")


def base_view(events: DataFrame, with_read_flag: bool = False) -> DataFrame:
    c = counted(events)
    cols = [F.col("start_time")] + [path(src).alias(name) for name, src in FIELDS.items()]
    if with_read_flag:
        cols.append(read_flag(F.col("readOnly")).alias("access"))
    return c.select(*cols, F.lit(1).cast("bigint").alias("w"))


def rollup_as_view(stored: DataFrame) -> DataFrame:
    """A stored audit rollup as a panel view (its event count is the weight)."""
    cols = {"start_time": "start_time", **FIELDS, "w": "event_count"}
    return stored.select(*[F.col(f"`aws.cloudtrail.{src}`" if name != "start_time" else "start_time").alias(name)
                           for name, src in cols.items()])


def _base(spark: SparkSession, base: str, **kw) -> DataFrame:
    return base_view(read_table(spark, base, EVENTS), **kw)


def _top(view: DataFrame, field: str, n: int, key_name: str, per_key: bool = False) -> DataFrame:
    return Q.top_n(view, field, n, key_name=key_name, aggs={"events": Q.measure("w", per_key)}, per_key=per_key)


# ---------------------------------------------------------------- panels

def total_events(view: DataFrame) -> DataFrame:
    return Q.total(view, "w", "total_events")


def events_over_time(view: DataFrame, interval: str = "1 hour") -> DataFrame:
    return Q.date_histogram(view, "start_time", interval, {"events": F.sum("w")})


def by_account(view: DataFrame, n: int = 10, per_key: bool = False) -> DataFrame:
    return _top(view, "account_id", n, "account_id", per_key)


def by_category(view: DataFrame, n: int = 5, per_key: bool = False) -> DataFrame:
    return _top(view, "category", n, "category", per_key)


def by_region(view: DataFrame, n: int = 10, per_key: bool = False) -> DataFrame:
    return _top(view, "region", n, "region", per_key)


def top_apis(view: DataFrame, n: int = 10, per_key: bool = False) -> DataFrame:
    return _top(view, "event_name", n, "event_name", per_key)


def top_services(view: DataFrame, n: int = 10, per_key: bool = False) -> DataFrame:
    return _top(view, "event_source", n, "event_source", per_key)


def top_source_ips(view: DataFrame, n: int = 10, per_key: bool = False) -> DataFrame:
    return _top(view, "source_ip", n, "source_ip", per_key)


def top_users(view: DataFrame, size: int = 10, materialized: bool = True) -> DataFrame:
    levels = [(n, F.col(n)) for n in ("issuer_name", "issuer_arn", "account_id", "issuer_type")]
    return Q.nested_top_n(view, levels, [size] * 4, value_name="events", materialized=materialized)


def read_write_over_time(view: DataFrame, interval: str = "1 hour") -> DataFrame:
    return Q.date_histogram(view, "start_time", interval, {
        "total_events": F.sum("w"),
        "read_events": F.sum(F.when(F.col("access") == "read", F.col("w")).otherwise(0)),
        "write_events": F.sum(F.when(F.col("access") == "write", F.col("w")).otherwise(0)),
    })


def controls(view: DataFrame, n: int = 5, prefix: str | None = None) -> DataFrame:
    return Q.control_options(view, {
        "account": F.col("account_id"), "region": F.col("region"),
        "category": F.col("category"), "service": F.col("event_source"),
    }, n, prefix=prefix, measure_name="events")


def dashboard(view: DataFrame, *, gte=None, lte=None, account=None, region=None, category=None,
              service=None, interval: str = "1 hour") -> DataFrame:
    """Every audit panel under one time range and control selection, in long form.

    The filtered events are aggregated once with grouping sets (one scan,
    one shuffle); each panel then ranks its own small slice. The user
    levels' set keeps NULLs, so nested ranking still counts them toward
    their parents.
    """
    selected = apply_controls(time_range(view, "start_time", gte, lte), {
        "account": (F.col("account_id"), account), "region": (F.col("region"), region),
        "category": (F.col("category"), category), "service": (F.col("event_source"), service),
    })
    interval = Q.resolve_interval(selected, "start_time", check_interval(interval, 300))
    filtered = selected.withColumn("bucket", Q.bucket("start_time", interval))
    sets = Q.shared_grouping(filtered, {
        "bucket": ["bucket"], "users": ["issuer_name", "issuer_arn", "account_id", "issuer_type"],
        "account": ["account_id"], "category": ["category"], "region": ["region"], "api": ["event_name"],
        "service": ["event_source"], "ip": ["source_ip"],
    }, {"w": F.sum("w")})

    def long(panel: str, df: DataFrame, item: Column, value: str = "events") -> DataFrame:
        return df.select(F.lit(panel).alias("panel"), item.alias("item"), F.col(value).cast("bigint").alias("events"))

    hist = Q.date_histogram(sets["bucket"], "bucket", interval, {"events": F.sum("w")})
    users = top_users(sets["users"], materialized=False)  # the slice is already a written table
    parts = [
        long("total", total_events(sets["bucket"]), F.lit(""), "total_events"),
        long("over_time", hist, iso_seconds_text(F.col("bucket_start"))),
        long("by_account", by_account(sets["account"], per_key=True), F.col("account_id")),
        long("by_category", by_category(sets["category"], per_key=True), F.col("category")),
        long("by_region", by_region(sets["region"], per_key=True), F.col("region")),
        long("top_apis", top_apis(sets["api"], per_key=True), F.col("event_name")),
        long("top_services", top_services(sets["service"], per_key=True), F.col("event_source")),
        long("top_source_ips", top_source_ips(sets["ip"], per_key=True), F.col("source_ip")),
        long("top_users", users, F.concat_ws(" / ", "issuer_name", "issuer_arn", "account_id", "issuer_type")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs

def ct_total_events(spark: SparkSession, base: str, gte=None, lte=None) -> DataFrame:
    """Headline figure: counted events, optionally in a window-start range."""
    return total_events(time_range(_base(spark, base), "start_time", gte, lte))


def ct_events_over_time(spark: SparkSession, base: str, interval: str = "1 hour") -> DataFrame:
    """Events per epoch-aligned bucket (a multiple of five minutes)."""
    return events_over_time(_base(spark, base), check_interval(interval, 300))


def ct_by_account(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top accounts; service-invoked events have none and never appear."""
    return by_account(_base(spark, base), n)


def ct_by_category(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Top event categories."""
    return by_category(_base(spark, base), n)


def ct_by_region(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top regions."""
    return by_region(_base(spark, base), n)


def ct_top_apis(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top API names (one key across services)."""
    return top_apis(_base(spark, base), n)


def ct_top_services(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top called services."""
    return top_services(_base(spark, base), n)


def ct_top_source_ips(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top caller addresses; a service host name is a value like any address."""
    return top_source_ips(_base(spark, base), n)


def ct_top_users(spark: SparkSession, base: str, size: int = 10) -> DataFrame:
    """Nested top users: issuer name, issuer ARN, account, issuer type; top n within each parent."""
    return top_users(_base(spark, base), size)


def ct_read_write_over_time(spark: SparkSession, base: str, interval: str = "1 hour") -> DataFrame:
    """Events per bucket split into read-only and write calls."""
    return read_write_over_time(_base(spark, base, with_read_flag=True), check_interval(interval, 300))


def ct_controls(spark: SparkSession, base: str, n: int = 5, prefix: str | None = None) -> DataFrame:
    """Values offered by the audit dashboard's filter controls."""
    return controls(_base(spark, base), n, prefix)


def ct_dashboard(spark: SparkSession, base: str, **params) -> DataFrame:
    """All audit panels under one filter, in long form (panel, item, events)."""
    return dashboard(_base(spark, base), **params)


def cloudtrail_rollup_view(spark: SparkSession, base: str) -> DataFrame:
    """The defaulted five-minute audit rollup, as the dashboards store it."""
    return cloudtrail_rollup(read_table(spark, base, EVENTS), defaults=True)


def cloudtrail_rollup_refresh(spark: SparkSession, base: str, target: str | None = None,
                              days: tuple[str, str] | None = None) -> DataFrame:
    """Recompute the defaulted audit rollup into its stored view and read it back.

    With ``days`` (first and last UTC date, inclusive) only events of those
    days are aggregated and only those days' partitions are replaced.
    """
    target = target or stable_path(spark, "views/cloudtrail_rollup", base)
    events = read_table(spark, base, EVENTS)
    if days:
        start, end = day_bounds(*days)
        t = F.unix_seconds(iso_text(F.col("eventTime")))
        events = events.where((t >= F.lit(start)) & (t < F.lit(end)))
    view = cloudtrail_rollup(events, defaults=True)
    return refresh_days(view, target, time_col="start_time", days=days)


def cloudtrail_null_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute audit rollup by identity and API that keeps NULL keys."""
    return short_names(cloudtrail_rollup(read_table(spark, base, EVENTS)), CLOUDTRAIL_SPEC)


def cloudtrail_wide_detail(spark: SparkSession, base: str) -> DataFrame:
    """The 41-column audit detail view (issuer, MFA, session creation time, errors, TLS)."""
    return cloudtrail_detail(read_table(spark, base, EVENTS), wide=True)


def cloudtrail_narrow_detail(spark: SparkSession, base: str) -> DataFrame:
    """The 20-column audit detail view."""
    return cloudtrail_detail(read_table(spark, base, EVENTS))


def cloudtrail_compact_flatten(spark: SparkSession, base: str) -> DataFrame:
    """The compact audit table as 33 flat columns (underscore leaves, parallel lists)."""
    return flatten(read_table(spark, base, COMPACT), "_")


def cloudtrail_dotted_flatten(spark: SparkSession, base: str, array_slots: int | None = None) -> DataFrame:
    """The full audit table as dotted leaf columns with numbered list positions.

    Without ``array_slots`` the number of positions is the longest resources
    list in the table, found with one aggregate, so every element gets a
    column; the width grows with that longest list. Where lists can be long,
    ``cloudtrail_compact_flatten``-style parallel lists (``flatten``) keep a
    fixed width instead.
    """
    events = read_table(spark, base, EVENTS)
    if array_slots is None:
        longest = events.agg(F.max(F.size("resources"))).first()[0]
        array_slots = max(1, int(longest or 0))
    return flatten_dotted(events, array_slots)


def cloudtrail_compact_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Audit rollup by identity type, service, API and category only."""
    return cloudtrail_rollup(read_table(spark, base, EVENTS), compact=True)


# DuckDB statements over the raw tables that state what the jobs return.
_COUNTED = r"""counted AS (
  SELECT *, TRY_CAST(eventTime AS TIMESTAMP) AS event_time FROM trail_events
  WHERE regexp_matches(eventTime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$')
    AND TRY_CAST(eventTime AS TIMESTAMP) IS NOT NULL)"""


def _top_sql(expr: str, name: str, n: int) -> str:
    return f"""WITH {_COUNTED}
SELECT {name}, events, rank FROM (
  SELECT {expr} AS {name}, count(*)::BIGINT AS events,
         (row_number() OVER (ORDER BY count(*) DESC, {expr}))::INTEGER AS rank
  FROM counted WHERE {expr} IS NOT NULL GROUP BY {expr})
WHERE rank <= {n}"""


CT_TOTAL_EVENTS_SQL = f"WITH {_COUNTED} SELECT count(*)::BIGINT AS total_events FROM counted"
CT_EVENTS_OVER_TIME_SQL = f"""WITH {_COUNTED}
SELECT date_trunc('hour', event_time) AS bucket_start, count(*)::BIGINT AS events FROM counted GROUP BY 1"""
CT_BY_ACCOUNT_SQL = _top_sql("userIdentity.accountId", "account_id", 10)
CT_BY_CATEGORY_SQL = _top_sql("eventCategory", "category", 5)
CT_BY_REGION_SQL = _top_sql("awsRegion", "region", 10)
CT_TOP_APIS_SQL = _top_sql("eventName", "event_name", 10)
CT_TOP_SERVICES_SQL = _top_sql("eventSource", "event_source", 10)
CT_TOP_SOURCE_IPS_SQL = _top_sql("sourceIPAddress", "source_ip", 10)

CT_READ_WRITE_OVER_TIME_SQL = f"""WITH {_COUNTED}
SELECT date_trunc('hour', event_time) AS bucket_start, count(*)::BIGINT AS total_events,
       count(*) FILTER (WHERE lower(trim(readOnly)) = 'true')::BIGINT AS read_events,
       count(*) FILTER (WHERE lower(trim(readOnly)) = 'false')::BIGINT AS write_events
FROM counted GROUP BY 1"""

CT_CONTROLS_SQL = f"""WITH {_COUNTED},
p AS (
  SELECT 'account' AS control, userIdentity.accountId AS value FROM counted UNION ALL
  SELECT 'region', awsRegion FROM counted UNION ALL
  SELECT 'category', eventCategory FROM counted UNION ALL
  SELECT 'service', eventSource FROM counted)
SELECT control, value, events, rank FROM (
  SELECT control, value, count(*)::BIGINT AS events,
         (row_number() OVER (PARTITION BY control ORDER BY count(*) DESC, value))::INTEGER AS rank
  FROM p WHERE value IS NOT NULL GROUP BY control, value)
WHERE rank <= 5"""

CT_TOP_USERS_SQL = f"""WITH {_COUNTED},
src AS (SELECT userIdentity.sessionContext.sessionIssuer.userName AS issuer_name,
               userIdentity.sessionContext.sessionIssuer.arn AS issuer_arn,
               userIdentity.accountId AS account_id,
               userIdentity.sessionContext.sessionIssuer."type" AS issuer_type FROM counted),
l0 AS (SELECT * FROM (SELECT issuer_name, count(*) AS v,
         row_number() OVER (ORDER BY count(*) DESC, issuer_name) AS r
       FROM src WHERE issuer_name IS NOT NULL GROUP BY 1) WHERE r <= 10),
l1 AS (SELECT * FROM (SELECT issuer_name, issuer_arn, count(*) AS v,
         row_number() OVER (PARTITION BY issuer_name ORDER BY count(*) DESC, issuer_arn) AS r
       FROM src SEMI JOIN l0 USING (issuer_name)
       WHERE issuer_arn IS NOT NULL GROUP BY 1, 2) WHERE r <= 10),
l2 AS (SELECT * FROM (SELECT issuer_name, issuer_arn, account_id, count(*) AS v,
         row_number() OVER (PARTITION BY issuer_name, issuer_arn ORDER BY count(*) DESC, account_id) AS r
       FROM src SEMI JOIN l1 USING (issuer_name, issuer_arn)
       WHERE account_id IS NOT NULL GROUP BY 1, 2, 3) WHERE r <= 10),
l3 AS (SELECT * FROM (SELECT issuer_name, issuer_arn, account_id, issuer_type, count(*) AS v,
         row_number() OVER (PARTITION BY issuer_name, issuer_arn, account_id ORDER BY count(*) DESC, issuer_type) AS r
       FROM src SEMI JOIN l2 USING (issuer_name, issuer_arn, account_id)
       WHERE issuer_type IS NOT NULL GROUP BY 1, 2, 3, 4) WHERE r <= 10)
SELECT issuer_name, issuer_arn, account_id, issuer_type, v::BIGINT AS events FROM l3"""

CLOUDTRAIL_COMPACT_FLATTEN_SQL = """
SELECT eventVersion, userIdentity."type" AS userIdentity_type, userIdentity.invokedBy AS userIdentity_invokedBy,
       eventTime, eventSource, eventName, awsRegion, sourceIPAddress, userAgent,
       requestParameters.bucketName AS requestParameters_bucketName,
       requestParameters.Host AS requestParameters_Host, requestParameters.acl AS requestParameters_acl,
       responseElements,
       additionalEventData.AuthenticationMethod AS additionalEventData_AuthenticationMethod,
       additionalEventData.bytesTransferredIn AS additionalEventData_bytesTransferredIn,
       additionalEventData.bytesTransferredOut AS additionalEventData_bytesTransferredOut,
       additionalEventData.CipherSuite AS additionalEventData_CipherSuite,
       additionalEventData.SignatureVersion AS additionalEventData_SignatureVersion,
       additionalEventData.x_amz_id_2 AS additionalEventData_x_amz_id_2,
       requestID, eventID, readOnly,
       list_transform(resources, lambda r: r.accountId) AS resources_accountId,
       list_transform(resources, lambda r: r.ARN) AS resources_ARN,
       list_transform(resources, lambda r: r."type") AS resources_type,
       eventType, managementEvent, recipientAccountId, sharedEventID, eventCategory,
       tlsDetails.tlsVersion AS tlsDetails_tlsVersion, tlsDetails.cipherSuite AS tlsDetails_cipherSuite,
       tlsDetails.clientProvidedHostHeader AS tlsDetails_clientProvidedHostHeader
FROM trail_compact
"""

_ROLLUP_KEYS = [
    ("userIdentity.type", 'userIdentity."type"', "UNKNOWN_TYPE"),
    ("userIdentity.accountId", "userIdentity.accountId", "UNKNOWN_ID"),
    (_ISSUER + "userName", "userIdentity.sessionContext.sessionIssuer.userName", "UNKNOWN_USERNAME"),
    (_ISSUER + "arn", "userIdentity.sessionContext.sessionIssuer.arn", "UNKNOWN_ARN"),
    (_ISSUER + "type", 'userIdentity.sessionContext.sessionIssuer."type"', "UNKNOWN_TYPE"),
    ("awsRegion", "awsRegion", "UNKNOWN_REGION"),
    ("sourceIPAddress", "sourceIPAddress", "0.0.0.0"),
    ("eventSource", "eventSource", "UNKNOWN_SOURCE"),
    ("eventName", "eventName", "UNKNOWN_NAME"),
    ("eventCategory", "eventCategory", "UNKNOWN_CATEGORY"),
]


def _rollup_sql(keys, defaults: bool) -> str:
    """An audit rollup stated in SQL: five-minute window, keys, event count."""
    cols = ",\n       ".join(
        (f"coalesce({expr}, '{default}')" if defaults else expr) + f' AS "aws.cloudtrail.{name}"'
        for name, expr, default in keys)
    return f"""WITH {_COUNTED}
SELECT make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS start_time,
       {cols},
       count(*)::BIGINT AS "aws.cloudtrail.event_count"
FROM counted GROUP BY ALL"""


CLOUDTRAIL_ROLLUP_REFRESH_SQL = _rollup_sql(_ROLLUP_KEYS, True)
CLOUDTRAIL_NULL_ROLLUP_SQL = _rollup_sql(_ROLLUP_KEYS, False)  # under prefixed names
CLOUDTRAIL_COMPACT_ROLLUP_SQL = _rollup_sql(
    [k for k in _ROLLUP_KEYS if k[0] in ("userIdentity.type", "eventSource", "eventName", "eventCategory")], False)
