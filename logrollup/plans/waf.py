"""Web firewall jobs: dashboard panels, header-derived tops and nested tops.

Counted requests are rows whose ``timestamp`` text, trimmed, is a whole
number of epoch milliseconds; the event time is that instant floored to the
second, and ``start_time`` is its five-minute window start. Redelivered
copies count each time, as in the stored rollup.

Single panels aggregate the per-request weighted view directly (one scan,
one shuffle with a map-side partial aggregate). The dashboard aggregates the
filtered requests once with grouping sets and ranks each panel's slice;
``rollup_as_view`` lets the same panels read a stored rollup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.functions.columns import check_interval, epoch_millis_text, header, iso_seconds_text, path
from logrollup.operators import aggregates as Q
from logrollup.operators.detail import waf_detail
from logrollup.operators.filters import apply_controls, dedupe, match, time_range
from logrollup.operators.rollup import WAF_SPEC, short_names, waf_rollup
from logrollup.session import read_table, stable_path
from logrollup.sources.readers import from_flat
from logrollup.sources.views import day_bounds, refresh_days

REQUESTS = "waf_requests"
COUNTRIES = "country_codes"

# Weighted-view columns and the raw fields they come from.
FIELDS = {
    "webacl_id": "webaclId",
    "action": "action",
    "client_ip": "httpRequest.clientIp",
    "country": "httpRequest.country",
    "uri": "httpRequest.uri",
    "http_method": "httpRequest.httpMethod",
    "source_id": "httpSourceId",
    "rule_id": "terminatingRuleId",
    "rule_type": "terminatingRuleType",
}


def event_time() -> Column:
    return epoch_millis_text(F.col("timestamp"))


def counted(requests: DataFrame) -> DataFrame:
    """Requests with a valid event time, with ``event_time`` and ``start_time`` added."""
    t = event_time()
    return (
        requests.withColumn("event_time", t)
        .where(F.col("event_time").isNotNull())
        .withColumn("start_time", F.window("event_time", "5 minutes").start)
    )


def base_view(requests: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One weighted row per counted request (w = 1) with the panel columns."""
    c = counted(requests)
    cols = [F.col("start_time")] + [path(src).alias(name) for name, src in FIELDS.items()]
    cols += [v.alias(k) for k, v in (extra or {}).items()]
    return c.select(*cols, F.lit(1).cast("bigint").alias("w"))


def rollup_as_view(stored: DataFrame) -> DataFrame:
    """A stored request rollup as a panel view (its event count is the weight)."""
    p = "aws.waf."
    cols = {"start_time": "start_time", "webacl_id": p + "webaclId", "action": p + "action",
            "client_ip": p + "httpRequest.clientIp", "country": p + "httpRequest.country",
            "uri": p + "httpRequest.uri", "http_method": p + "httpRequest.httpMethod",
            "source_id": p + "httpSourceId", "rule_id": p + "terminatingRuleId", "rule_type": p + "RuleType",
            "w": p + "event_count"}
    return stored.select(*[F.col(f"`{src}`").alias(name) for name, src in cols.items()])


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, REQUESTS)


def _base(spark: SparkSession, base: str, extra: dict[str, Column] | None = None) -> DataFrame:
    return base_view(_raw(spark, base), extra)


def _top(view: DataFrame, field: str, n: int, key_name: str, per_key: bool = False, **kw) -> DataFrame:
    return Q.top_n(view, field, n, key_name=key_name, aggs={"requests": Q.measure("w", per_key)},
                   per_key=per_key, **kw)


# ---------------------------------------------------------------- panels

def total_requests(view: DataFrame) -> DataFrame:
    return Q.total(view, "w", "total_requests")


def requests_by_action(view: DataFrame, n: int = 5) -> DataFrame:
    return _top(view, "action", n, "action")


def total_blocked(view: DataFrame) -> DataFrame:
    blocked = match(view, "action", "BLOCK")
    return blocked.groupBy("action").agg(F.sum("w").alias("requests"))


def request_history(view: DataFrame, n: int = 5, interval: str = "1 hour") -> DataFrame:
    return Q.series(view, "start_time", "action", n, interval, key_name="action",
                    scope="global", value_name="requests")


def request_history_by_bucket(view: DataFrame, n: int = 5, interval: str = "1 hour") -> DataFrame:
    return Q.series(view, "start_time", "action", n, interval, key_name="action",
                    scope="bucket", value_name="requests")


def by_acl(view: DataFrame, n: int = 10, per_key: bool = False) -> DataFrame:
    return _top(view, "webacl_id", n, "webacl_id", per_key)


def by_rule(view: DataFrame, n: int = 5, blocked_only: bool = True, per_key: bool = False) -> DataFrame:
    v = match(view, "action", "BLOCK") if blocked_only else view
    return _top(v, "rule_id", n, "rule_id", per_key, other="Other")


def by_source(view: DataFrame, n: int = 5, per_key: bool = False) -> DataFrame:
    return _top(view, "source_id", n, "source_id", per_key)


def country_map(view: DataFrame, countries: DataFrame, n: int = 5, per_key: bool = False) -> DataFrame:
    """Top countries matched to the country table on the two-letter code; of several names for a code the first counts.

    Only the kept codes (at most n, broadcast) select rows of the country
    table; the small result is then attached to the top rows.
    """
    top = _top(view, "country", n, "country_code", per_key)
    names = (
        countries.join(F.broadcast(top.select("country_code")), F.col("iso2") == F.col("country_code"), "left_semi")
        .groupBy(F.col("iso2").alias("country_code")).agg(F.min("name").alias("country_name"))
    )
    return top.join(names, "country_code", "left").select("country_code", "country_name", "requests", "rank")


def top_client_ips(view: DataFrame, n: int = 10, per_key: bool = False) -> DataFrame:
    return _top(view, "client_ip", n, "client_ip", per_key)


def top_rules(view: DataFrame, n: int = 10) -> DataFrame:
    return _top(view, "rule_id", n, "rule_id")


def http_methods(view: DataFrame, n: int = 5, per_key: bool = False) -> DataFrame:
    return _top(view, "http_method", n, "method", per_key, other="Other")


def unique_client_ips(view: DataFrame, exact: bool = False, per_key: bool = False) -> DataFrame:
    return Q.unique_count(view, "client_ip", exact=exact, name="unique_client_ips", per_key=per_key)


def top_countries(view: DataFrame, n: int = 10, per_key: bool = False) -> DataFrame:
    return _top(view, "country", n, "country", per_key)


def top_countries_missing(view: DataFrame, n: int = 5) -> DataFrame:
    return _top(view, "country", n, "country", missing="Missing")


def top_uris(view: DataFrame, n: int = 10, per_key: bool = False) -> DataFrame:
    return _top(view, "uri", n, "uri", per_key)


def controls(view: DataFrame, n: int = 5, prefix: str | None = None) -> DataFrame:
    multi = {"acl": True, "country": True, "source": True, "rule": True, "client_ip": False, "rule_type": False}
    opts = Q.control_options(view, {
        "acl": F.col("webacl_id"), "country": F.col("country"), "source": F.col("source_id"),
        "rule": F.col("rule_id"), "client_ip": F.col("client_ip"), "rule_type": F.col("rule_type"),
    }, n, prefix=prefix, measure_name="requests")
    is_multi = F.col("control").isin([k for k, v in multi.items() if v])
    return opts.select("control", "value", "requests", "rank", is_multi.alias("multi"))


def dashboard(view: DataFrame, countries: DataFrame, *, gte=None, lte=None, acl=None, country=None,
              source=None, rule=None, client_ip=None, rule_type=None, interval: str = "1 hour",
              history_scope: str = "global") -> DataFrame:
    """Every web firewall panel under one time range and control selection, in long form.

    The filtered requests are aggregated once with grouping sets (one scan,
    one shuffle); each panel then ranks its own small slice. The request
    history picks its top actions over the whole range (``history_scope``
    'global') or inside each bucket ('bucket').
    """
    selected = apply_controls(time_range(view, "start_time", gte, lte), {
        "acl": (F.col("webacl_id"), acl), "country": (F.col("country"), country),
        "source": (F.col("source_id"), source), "rule": (F.col("rule_id"), rule),
        "client_ip": (F.col("client_ip"), None if client_ip is None else [client_ip]),
        "rule_type": (F.col("rule_type"), None if rule_type is None else [rule_type]),
    })
    interval = Q.resolve_interval(selected, "start_time", check_interval(interval, 300))
    filtered = selected.withColumn("bucket", Q.bucket("start_time", interval))
    sets = Q.shared_grouping(filtered, {
        "history": ["bucket", "action"], "rules": ["action", "rule_id"], "acl": ["webacl_id"],
        "source": ["source_id"], "country": ["country"], "client": ["client_ip"],
        "method": ["http_method"], "uri": ["uri"],
    }, {"w": F.sum("w")})
    # Slices other than history and rules hold one row per panel key, so panels rank them directly.

    def long(panel: str, df: DataFrame, item: Column, value: str = "requests") -> DataFrame:
        return df.select(F.lit(panel).alias("panel"), item.alias("item"), F.col(value).cast("bigint").alias("requests"))

    history = Q.series(sets["history"], "bucket", "action", 5, interval, key_name="action",
                       scope=history_scope, value_name="requests", materialized=False)
    parts = [
        long("total", total_requests(sets["history"]), F.lit(""), "total_requests"),
        long("by_action", requests_by_action(sets["history"]), F.col("action")),
        long("total_blocked", total_blocked(sets["history"]), F.col("action")),
        long("request_history", history, F.concat_ws(" / ", iso_seconds_text(F.col("bucket_start")), F.col("action"))),
        long("by_acl", by_acl(sets["acl"], per_key=True), F.col("webacl_id")),
        long("by_rule", by_rule(sets["rules"], per_key=True), F.col("rule_id")),
        long("by_source", by_source(sets["source"], per_key=True), F.col("source_id")),
        long("country_map", country_map(sets["country"], countries, per_key=True), F.col("country_code")),
        long("top_client_ips", top_client_ips(sets["client"], per_key=True), F.col("client_ip")),
        long("top_rules", top_rules(sets["rules"]), F.col("rule_id")),
        long("http_methods", http_methods(sets["method"], per_key=True), F.col("method")),
        long("unique_client_ips_exact", unique_client_ips(sets["client"], exact=True, per_key=True), F.lit(""),
             "unique_client_ips"),
        long("top_countries", top_countries(sets["country"], per_key=True), F.col("country")),
        long("top_uris", top_uris(sets["uri"], per_key=True), F.col("uri")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs

def waf_total_requests(spark: SparkSession, base: str, gte=None, lte=None) -> DataFrame:
    """Headline figure: counted requests, optionally in a window-start range."""
    return total_requests(time_range(_base(spark, base), "start_time", gte, lte))


def waf_requests_by_action(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Requests per terminating action, the top n."""
    return requests_by_action(_base(spark, base), n)


def waf_total_blocked(spark: SparkSession, base: str) -> DataFrame:
    """Blocked requests as one action bucket; no row when nothing was blocked."""
    return total_blocked(_base(spark, base))


def waf_request_history(spark: SparkSession, base: str, n: int = 5, interval: str = "1 hour") -> DataFrame:
    """Top n actions over the whole range, then their requests per bucket."""
    return request_history(_base(spark, base), n, check_interval(interval, 300))


def waf_request_history_by_bucket(spark: SparkSession, base: str, n: int = 5,
                                  interval: str = "1 hour") -> DataFrame:
    """Top n actions chosen inside each bucket."""
    return request_history_by_bucket(_base(spark, base), n, check_interval(interval, 300))


def waf_by_acl(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top web ACLs by requests."""
    return by_acl(_base(spark, base), n)


def waf_by_rule(spark: SparkSession, base: str, n: int = 5, blocked_only: bool = True) -> DataFrame:
    """Blocked requests by terminating rule: top n and one Other bucket."""
    return by_rule(_base(spark, base), n, blocked_only)


def waf_by_source(spark: SparkSession, base: str, n: int = 5, weighted: bool = True) -> DataFrame:
    """Top request sources by requests, or by rollup rows when ``weighted`` is false."""
    if weighted:
        return by_source(_base(spark, base), n)
    known = _raw(spark, base).where(path("httpSourceId").isNotNull())
    rows = waf_rollup(known, defaults=True).select(
        F.col("`aws.waf.httpSourceId`").alias("source_id"), F.lit(1).cast("bigint").alias("w"))
    return by_source(rows, n)


def waf_country_map(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Top countries with their names from the country table."""
    return country_map(_base(spark, base), read_table(spark, base, COUNTRIES), n)


def waf_top_client_ips(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top client addresses."""
    return top_client_ips(_base(spark, base), n)


def waf_top_rules(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top terminating rules over all actions."""
    return top_rules(_base(spark, base), n)


def waf_http_methods(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Requests per HTTP method: top n and one Other bucket."""
    return http_methods(_base(spark, base), n)


def waf_unique_client_ips(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct client addresses (HyperLogLog++, 2% relative error)."""
    return unique_client_ips(_base(spark, base))


def waf_unique_client_ips_exact(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct client addresses."""
    return unique_client_ips(_base(spark, base), exact=True)


def waf_top_countries(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top client countries."""
    return top_countries(_base(spark, base), n)


def waf_top_countries_missing(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Top client countries, requests without a country ranked as 'Missing'."""
    return top_countries_missing(_base(spark, base), n)


def waf_top_uris(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top requested paths exactly as sent."""
    return top_uris(_base(spark, base), n)


def waf_top_hosts(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top host names from the first 'host' header (any case)."""
    v = _base(spark, base, {"host": header(path("httpRequest.headers"), "host")})
    return _top(v, "host", n, "host")


def waf_top_user_agents(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top user agents from the first 'user-agent' header (any case)."""
    v = _base(spark, base, {"user_agent": header(path("httpRequest.headers"), "user-agent")})
    return _top(v, "user_agent", n, "user_agent")


def waf_by_matching_rule(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top non-terminating matching rules; a request counts once per distinct rule id."""
    v = _base(spark, base, {"matched": path("nonTerminatingMatchingRules.ruleId")})
    return _top(v, "matched", n, "rule_id", explode=True)


def waf_action_by_host_uri(spark: SparkSession, base: str, sizes=(5, 10, 10)) -> DataFrame:
    """Nested top: actions, hosts within each action, paths within each host."""
    v = _base(spark, base, {"host": header(path("httpRequest.headers"), "host")})
    return Q.nested_top_n(v, [("action", F.col("action")), ("host", F.col("host")), ("uri", F.col("uri"))],
                          list(sizes), value_name="requests")


def waf_labels_by_host_uri(spark: SparkSession, base: str, sizes=(10, 10, 10)) -> DataFrame:
    """Nested top: request labels, hosts within each label, paths within each host."""
    v = _base(spark, base, {
        "labels": F.array_distinct(path("labels.name")),
        "host": header(path("httpRequest.headers"), "host"),
    })
    v = v.withColumn("label", F.explode("labels"))
    return Q.nested_top_n(v, [("label", F.col("label")), ("host", F.col("host")), ("uri", F.col("uri"))],
                          list(sizes), value_name="requests")


def waf_by_uri_args(spark: SparkSession, base: str, sizes=(10, 10)) -> DataFrame:
    """Nested top: paths, then query strings within each path."""
    v = _base(spark, base, {"args": path("httpRequest.args")})
    return Q.nested_top_n(v, [("uri", F.col("uri")), ("args", F.col("args"))], list(sizes),
                          value_name="requests")


def waf_controls(spark: SparkSession, base: str, n: int = 5, prefix: str | None = None) -> DataFrame:
    """Values offered by the web firewall dashboard's filter controls."""
    return controls(_base(spark, base), n, prefix)


def waf_dashboard(spark: SparkSession, base: str, **params) -> DataFrame:
    """All web firewall panels under one filter, in long form (panel, item, requests)."""
    return dashboard(_base(spark, base), read_table(spark, base, COUNTRIES), **params)


def waf_dedupe_rows(spark: SparkSession, base: str, keys: tuple[str, ...] = ("httpRequest.requestId",)) -> DataFrame:
    """Redelivered records dropped: one row per request id; NULL ids kept, exact repeats collapsed."""
    return dedupe(_raw(spark, base), list(keys))


def waf_rollup_view(spark: SparkSession, base: str) -> DataFrame:
    """The defaulted five-minute request rollup, as the dashboards store it."""
    return waf_rollup(_raw(spark, base), defaults=True)


def waf_rollup_refresh(spark: SparkSession, base: str, target: str | None = None,
                       days: tuple[str, str] | None = None) -> DataFrame:
    """Recompute the defaulted request rollup into its stored view and read it back.

    With ``days`` (first and last UTC date, inclusive) only requests of those
    days are aggregated and only those days' partitions are replaced.
    """
    target = target or stable_path(spark, "views/waf_rollup", base)
    requests = _raw(spark, base)
    if days:
        start, end = day_bounds(*days)
        t = F.unix_seconds(event_time())
        requests = requests.where((t >= F.lit(start)) & (t < F.lit(end)))
    view = waf_rollup(requests, defaults=True)
    return refresh_days(view, target, time_col="start_time", days=days)


def waf_null_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute request rollup that keeps NULL keys and the list of rule ids."""
    return short_names(waf_rollup(_raw(spark, base)), WAF_SPEC)


def dotted_rollup(flat: DataFrame) -> DataFrame:
    """The defaulted request rollup of a source whose columns are named ``httpRequest.uri`` and so on."""
    return short_names(waf_rollup(from_flat(flat, "waf"), defaults=True), WAF_SPEC)


def waf_distinct_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Request rollup counting distinct (second, keys) tuples instead of rows."""
    return waf_rollup(_raw(spark, base), distinct=True)


def waf_request_detail(spark: SparkSession, base: str) -> DataFrame:
    """The 21-column web firewall detail view (no defaults; rule lists pass through)."""
    return waf_detail(_raw(spark, base))


# DuckDB statements over the raw tables that state what the jobs return.
_COUNTED = """counted AS (
  SELECT *, make_timestamp((TRY_CAST(trim("timestamp") AS BIGINT) // 1000) * 1000000) AS event_time
  FROM waf_requests WHERE regexp_matches(trim("timestamp"), '^[0-9]+$'))"""


def _top_sql(expr: str, name: str, n: int, where: str = "TRUE") -> str:
    return f"""WITH {_COUNTED}
SELECT {name}, requests, rank FROM (
  SELECT {expr} AS {name}, count(*)::BIGINT AS requests,
         (row_number() OVER (ORDER BY count(*) DESC, {expr}))::INTEGER AS rank
  FROM counted WHERE {expr} IS NOT NULL AND {where} GROUP BY {expr})
WHERE rank <= {n}"""


WAF_TOTAL_REQUESTS_SQL = f"WITH {_COUNTED} SELECT count(*)::BIGINT AS total_requests FROM counted"
WAF_REQUESTS_BY_ACTION_SQL = _top_sql("action", "action", 5)
WAF_BY_ACL_SQL = _top_sql("webaclId", "webacl_id", 10)
WAF_BY_SOURCE_SQL = _top_sql("httpSourceId", "source_id", 5)
WAF_TOP_CLIENT_IPS_SQL = _top_sql("httpRequest.clientIp", "client_ip", 10)
WAF_TOP_RULES_SQL = _top_sql("terminatingRuleId", "rule_id", 10)
WAF_TOP_COUNTRIES_SQL = _top_sql("httpRequest.country", "country", 10)
WAF_TOP_COUNTRIES_MISSING_SQL = _top_sql("coalesce(httpRequest.country, 'Missing')", "country", 5)
WAF_TOP_URIS_SQL = _top_sql("httpRequest.uri", "uri", 10)
_HOST = "list_filter(httpRequest.headers, lambda h: lower(h.name) = 'host')[1].value"
_AGENT = "list_filter(httpRequest.headers, lambda h: lower(h.name) = 'user-agent')[1].value"
WAF_TOP_HOSTS_SQL = _top_sql(_HOST, "host", 10)
WAF_TOP_USER_AGENTS_SQL = _top_sql(_AGENT, "user_agent", 10)

WAF_TOTAL_BLOCKED_SQL = f"""WITH {_COUNTED}
SELECT action, count(*)::BIGINT AS requests FROM counted WHERE action = 'BLOCK' GROUP BY action"""

WAF_UNIQUE_CLIENT_IPS_EXACT_SQL = f"""WITH {_COUNTED}
SELECT count(DISTINCT httpRequest.clientIp)::BIGINT AS unique_client_ips FROM counted"""


def _top_other_sql(expr: str, name: str, n: int, where: str = "TRUE") -> str:
    return f"""WITH {_COUNTED},
g AS (SELECT {expr} AS k, count(*)::BIGINT AS requests FROM counted
      WHERE {expr} IS NOT NULL AND {where} GROUP BY {expr}),
r AS (SELECT k, requests, (row_number() OVER (ORDER BY requests DESC, k))::INTEGER AS rank FROM g)
SELECT k AS {name}, requests, rank FROM r WHERE rank <= {n}
UNION ALL
SELECT 'Other', sum(requests)::BIGINT, NULL FROM r WHERE rank > {n} HAVING count(*) > 0"""


WAF_BY_RULE_SQL = _top_other_sql("terminatingRuleId", "rule_id", 5, "action = 'BLOCK'")
WAF_HTTP_METHODS_SQL = _top_other_sql("httpRequest.httpMethod", "method", 5)

WAF_REQUEST_HISTORY_SQL = f"""WITH {_COUNTED},
top AS (SELECT action FROM counted WHERE action IS NOT NULL GROUP BY action
        ORDER BY count(*) DESC, action LIMIT 5)
SELECT date_trunc('hour', event_time) AS bucket_start, action, count(*)::BIGINT AS requests
FROM counted WHERE action IN (SELECT action FROM top) GROUP BY 1, 2"""

WAF_REQUEST_HISTORY_BY_BUCKET_SQL = f"""WITH {_COUNTED},
g AS (SELECT date_trunc('hour', event_time) AS bucket_start, action, count(*)::BIGINT AS requests
      FROM counted WHERE action IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (SELECT bucket_start, action, requests,
  (row_number() OVER (PARTITION BY bucket_start ORDER BY requests DESC, action))::INTEGER AS rank FROM g)
WHERE rank <= 5"""

WAF_COUNTRY_MAP_SQL = f"""WITH {_COUNTED},
t AS (SELECT * FROM (
  SELECT httpRequest.country AS country_code, count(*)::BIGINT AS requests,
         (row_number() OVER (ORDER BY count(*) DESC, httpRequest.country))::INTEGER AS rank
  FROM counted WHERE httpRequest.country IS NOT NULL GROUP BY 1) WHERE rank <= 5)
SELECT t.country_code, c.name AS country_name, t.requests, t.rank
FROM t LEFT JOIN (SELECT iso2, min(name) AS name FROM country_codes GROUP BY iso2) c ON c.iso2 = t.country_code"""

WAF_BY_MATCHING_RULE_SQL = f"""WITH {_COUNTED},
e AS (SELECT DISTINCT rowid AS rid, unnest(list_distinct(list_transform(nonTerminatingMatchingRules, lambda r: r.ruleId))) AS rule_id
      FROM (SELECT row_number() OVER () AS rowid, * FROM counted))
SELECT * FROM (SELECT rule_id, count(*)::BIGINT AS requests,
  (row_number() OVER (ORDER BY count(*) DESC, rule_id))::INTEGER AS rank
  FROM e WHERE rule_id IS NOT NULL GROUP BY rule_id) WHERE rank <= 10"""

WAF_CONTROLS_SQL = f"""WITH {_COUNTED},
p AS (
  SELECT 'acl' AS control, webaclId AS value FROM counted UNION ALL
  SELECT 'country', httpRequest.country FROM counted UNION ALL
  SELECT 'source', httpSourceId FROM counted UNION ALL
  SELECT 'rule', terminatingRuleId FROM counted UNION ALL
  SELECT 'client_ip', httpRequest.clientIp FROM counted UNION ALL
  SELECT 'rule_type', terminatingRuleType FROM counted)
SELECT control, value, requests, rank, control IN ('acl', 'country', 'source', 'rule') AS multi FROM (
  SELECT control, value, count(*)::BIGINT AS requests,
         (row_number() OVER (PARTITION BY control ORDER BY count(*) DESC, value))::INTEGER AS rank
  FROM p WHERE value IS NOT NULL GROUP BY control, value)
WHERE rank <= 5"""


def _nested_sql(names: list[str], sizes: list[int], source: str) -> str:
    """Nested top-n stated level by level: rank inside kept parents, keep complete paths."""
    ctes = [_COUNTED, f"src AS ({source})"]
    for i, name in enumerate(names):
        keys = ", ".join(names[: i + 1])
        parent = ", ".join(names[:i])
        part = f"PARTITION BY {parent} " if parent else ""
        notnull = " AND ".join(f"{k} IS NOT NULL" for k in names[: i + 1])
        semi = f" SEMI JOIN l{i - 1} USING ({parent})" if i else ""
        ctes.append(
            f"l{i} AS (SELECT * FROM (SELECT {keys}, count(*)::BIGINT AS v, "
            f"row_number() OVER ({part}ORDER BY count(*) DESC, {name}) AS r "
            f"FROM src{semi} WHERE {notnull} GROUP BY {keys}) WHERE r <= {sizes[i]})"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT {', '.join(names)}, v AS requests FROM l{len(names) - 1}"


WAF_ACTION_BY_HOST_URI_SQL = _nested_sql(
    ["action", "host", "uri"], [5, 10, 10],
    f"SELECT action, {_HOST} AS host, httpRequest.uri AS uri FROM counted")
WAF_BY_URI_ARGS_SQL = _nested_sql(
    ["uri", "args"], [10, 10],
    "SELECT httpRequest.uri AS uri, httpRequest.args AS args FROM counted")

WAF_LABELS_BY_HOST_URI_SQL = _nested_sql(
    ["label", "host", "uri"], [10, 10, 10],
    f"SELECT unnest(list_distinct(list_transform(labels, lambda l: l.name))) AS label, {_HOST} AS host, "
    "httpRequest.uri AS uri FROM counted")

_RULE_IDS = "list_transform(ruleGroupList, lambda r: r.ruleId)"


def _rollup_sql(defaults: bool, distinct: bool) -> str:
    """A request rollup stated in SQL; the rule-id list is a key (its text form when defaulted)."""
    keys = [
        ("webaclId", "webaclId", "UNKNOWN_WEBACLID"), ("action", "action", "UNKNOWN_ACTION"),
        ("httpRequest.clientIp", "httpRequest.clientIp", "0.0.0.0"),
        ("httpRequest.country", "httpRequest.country", "UNKNOWN_COUNTRY"),
        ("httpRequest.uri", "httpRequest.uri", "/"),
        ("httpRequest.httpMethod", "httpRequest.httpMethod", "UNKNOWN_METHOD"),
        ("httpSourceId", "httpSourceId", "UNKNOWN_SOURCE"),
        ("terminatingRuleId", "terminatingRuleId", "UNKNOWN_RULEID"),
        ("RuleType", "terminatingRuleType", "UNKNOWN_TYPE"),
    ]
    cols = [(f"coalesce({expr}, '{d}')" if defaults else expr) + f' AS "{name}"' for name, expr, d in keys]
    if defaults:
        text = f"'[' || array_to_string(list_transform({_RULE_IDS}, lambda x: coalesce(x, 'null')), ', ') || ']'"
        cols.append(f"coalesce({text}, 'UNKNOWN_GROUP')" + ' AS "ruleGroupList.ruleId"')
    else:
        cols.append(f'{_RULE_IDS} AS "ruleGroupList.ruleId"')
    names = [n for n, _, _ in keys] + ["ruleGroupList.ruleId"]
    rows = f"SELECT {'DISTINCT ' if distinct else ''}event_time, " + ", ".join(cols) + " FROM counted"
    out = ", ".join(f'"{n}" AS "aws.waf.{n}"' for n in names)
    return f"""WITH {_COUNTED}, r AS ({rows})
SELECT make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS start_time, {out},
       count(*)::BIGINT AS "aws.waf.event_count"
FROM r GROUP BY ALL"""


WAF_ROLLUP_REFRESH_SQL = _rollup_sql(defaults=True, distinct=False)
WAF_NULL_ROLLUP_SQL = _rollup_sql(defaults=False, distinct=False)  # under prefixed names
WAF_DISTINCT_ROLLUP_SQL = _rollup_sql(defaults=False, distinct=True)
