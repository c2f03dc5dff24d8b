"""Flow-log jobs: the defaulted rollup, its dashboard panels and detail views.

Panels are functions of a *weighted view*: rows with the window start, the
raw action, source, destination, protocol and destination port, a weight
``w`` (flows) and summed bytes and packets. A single panel aggregates the
per-flow view directly (one scan, one shuffle after a map-side partial
aggregate); the dashboard aggregates the filtered flows once with grouping
sets and ranks each panel's slice; ``rollup_as_view`` lets the same panels
read a stored rollup instead.

Counted flows are records with a start time, no-data records and repeats
included. Each job takes ``(spark, base)`` where ``base`` is the folder
holding the ``flow_logs`` table, and returns a DataFrame in its documented
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.functions.columns import check_interval, iso_seconds_text, mib
from logrollup.operators import aggregates as Q
from logrollup.operators.detail import vpc_detail
from logrollup.operators.filters import apply_controls, since, time_range
from logrollup.operators.rollup import TIME, VPC_SPEC, project, vpc_rollup
from logrollup.session import read_table, stable_path
from logrollup.sources.readers import EXTENDED_RENAMES
from logrollup.sources.views import day_bounds, refresh_days

FLOWS = "flow_logs"
MEASURES = {"bytes": "total_bytes", "flows": "flows", "packets": "total_packets"}


def base_view(flows: DataFrame) -> DataFrame:
    """One weighted row per counted flow (w = 1) with the panel columns and its window start.

    A single panel aggregates this directly: one scan and one shuffle whose
    map-side partial aggregate already collapses hot keys.
    """
    projected = project(flows, VPC_SPEC, defaults=False, extra=("dstport",))
    return projected.select(
        F.window(F.col(TIME), "5 minutes").start.alias("start_time"), "action", "srcaddr", "dstaddr",
        "protocol", "dstport", F.lit(1).cast("bigint").alias("w"),
        F.col("_in_total_bytes").alias("bytes"), F.col("_in_total_packets").alias("packets"),
    )


def _view(spark: SparkSession, base: str, gte=None, lte=None) -> DataFrame:
    """The panel view; of a time range on window starts, the scan reads only rows that can lie in it."""
    flows = read_table(spark, base, FLOWS)
    if gte is not None:
        flows = flows.where(F.col("start") >= F.unix_seconds(F.lit(gte).cast("timestamp")))
    if lte is not None:
        flows = flows.where(F.col("start") < F.unix_seconds(F.lit(lte).cast("timestamp")) + 300)
    return base_view(flows)


def rollup_as_view(stored: DataFrame) -> DataFrame:
    """A stored flow rollup as a panel view (its count is the weight).

    Panels then read the pre-aggregated rows instead of raw flows. In the
    defaulted rollup, missing keys appear as their default values.
    """
    p = VPC_SPEC.prefix
    cols = {"start_time": "start_time", "action": p + "action", "srcaddr": p + "srcaddr",
            "dstaddr": p + "dstaddr", "protocol": p + "protocol", "dstport": p + "dstport",
            "w": p + "total_count", "bytes": p + "total_bytes", "packets": p + "total_packets"}
    present = set(stored.columns)
    return stored.select(*[
        (F.col(f"`{src}`") if src in present else F.lit(None).cast("int")).alias(name) for name, src in cols.items()
    ])


# ---------------------------------------------------------------- panels

def total_flows(view: DataFrame) -> DataFrame:
    return Q.total(view, "w", "total_flows")


def flows_by_action(view: DataFrame, n: int = 5, per_key: bool = False) -> DataFrame:
    return Q.top_n(view, "action", n, key_name="action", aggs={"flows": Q.measure("w", per_key)}, per_key=per_key)


def over_time(view: DataFrame, interval: str = "1 hour") -> DataFrame:
    return Q.date_histogram(view, "start_time", interval, {
        "flows": F.sum("w"),
        "mib": mib(F.sum("bytes")),
        "packets": F.sum("packets"),
    })


def flow_diagram(view: DataFrame, n: int = 10, per_key: bool = False) -> DataFrame:
    return Q.top_pairs(
        view, "srcaddr", "dstaddr", n, names=("srcaddr", "dstaddr"),
        aggs={"bytes": Q.measure("bytes", per_key, 0), "flows": Q.measure("w", per_key)}, per_key=per_key,
    ).select("srcaddr", "dstaddr", "bytes", "flows", "rank")


def heat_map(view: DataFrame, n: int = 10) -> DataFrame:
    return Q.heat_map(view, "srcaddr", "dstaddr", n, names=("srcaddr", "dstaddr"), value_name="flows")


def _top_addresses(view: DataFrame, field: str, n: int, measure: str, per_key: bool = False) -> DataFrame:
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {sorted(MEASURES)}")
    aggs = {
        "total_bytes": Q.measure("bytes", per_key, 0),
        "flows": Q.measure("w", per_key),
        "total_packets": Q.measure("packets", per_key, 0),
    }
    key = F.coalesce(F.col(field), F.lit("0.0.0.0"))
    top = Q.top_n(view, key, n, key_name="_addr", aggs=aggs, rank_by=MEASURES[measure], per_key=per_key)
    return top.select(F.col("_addr").alias(field), "total_bytes", "flows", "total_packets", "rank")


def top_talkers(view: DataFrame, n: int = 10, measure: str = "bytes", per_key: bool = False) -> DataFrame:
    return _top_addresses(view, "srcaddr", n, measure, per_key)


def top_destinations(view: DataFrame, n: int = 10, measure: str = "bytes", per_key: bool = False) -> DataFrame:
    return _top_addresses(view, "dstaddr", n, measure, per_key)


def top_ports(view: DataFrame, n: int = 10, per_key: bool = False) -> DataFrame:
    return Q.top_n(view, "dstport", n, key_name="dstport", aggs={"flows": Q.measure("w", per_key)},
                   per_key=per_key)


def bytes_per_flow(view: DataFrame) -> DataFrame:
    per = view.where(F.col("action").isNotNull()).groupBy("action").agg(
        F.sum("w").alias("flows"), F.sum("bytes").alias("total_bytes")
    )
    return per.withColumn("avg_bytes", F.try_divide(F.col("total_bytes").cast("double"), F.col("flows")))


def controls(view: DataFrame, n: int = 5, prefix: str | None = None) -> DataFrame:
    return Q.control_options(view, {
        "source": F.col("srcaddr"),
        "destination": F.col("dstaddr"),
        "protocol": F.col("protocol").cast("string"),
        "action": F.col("action"),
    }, n, prefix=prefix, measure_name="flows")


def control_selections(view: DataFrame, source=None, destination=None, protocol=None, action=None):
    return {
        "source": (F.col("srcaddr"), source),
        "destination": (F.col("dstaddr"), destination),
        "protocol": (F.col("protocol").cast("string"), protocol),
        "action": (F.col("action"), action),
    }


def dashboard(view: DataFrame, *, gte=None, lte=None, source=None, destination=None,
              protocol=None, action=None, interval: str = "1 hour") -> DataFrame:
    """Every flow panel under one shared time range and control selection, in long form.

    The filtered flows are aggregated once with grouping sets (one scan, one
    shuffle); each panel then ranks its own small slice.
    """
    selected = apply_controls(
        time_range(view, "start_time", gte, lte),
        control_selections(view, source, destination, protocol, action),
    )
    interval = Q.resolve_interval(selected, "start_time", check_interval(interval, 300))
    filtered = selected.withColumns({
        "bucket": Q.bucket("start_time", interval),
        "src": F.coalesce("srcaddr", F.lit("0.0.0.0")),
        "dst": F.coalesce("dstaddr", F.lit("0.0.0.0")),
    })
    sets = Q.shared_grouping(filtered, {
        "bucket": ["bucket"], "action": ["action"], "pair": ["srcaddr", "dstaddr"],
        "src": ["src"], "dst": ["dst"], "port": ["dstport"],
    }, {"w": F.sum("w"), "bytes": F.sum("bytes"), "packets": F.sum("packets")})
    # Every slice but the bucket one holds one row per panel key, so panels rank it directly.
    talkers = sets["src"].drop("srcaddr").withColumnRenamed("src", "srcaddr")
    destinations = sets["dst"].drop("dstaddr").withColumnRenamed("dst", "dstaddr")

    def long(panel: str, df: DataFrame, item: Column, value: Column) -> DataFrame:
        return df.select(F.lit(panel).alias("panel"), item.alias("item"), value.cast("bigint").alias("value"))

    hist = Q.date_histogram(sets["bucket"].where(F.col("bucket").isNotNull()), "bucket", interval,
                            {"flows": F.sum("w")})
    parts = [
        long("total_flows", total_flows(sets["bucket"]), F.lit(""), F.col("total_flows")),
        long("flows_by_action", flows_by_action(sets["action"], per_key=True), F.col("action"), F.col("flows")),
        long("over_time", hist, iso_seconds_text(F.col("bucket_start")), F.col("flows")),
        long("flow_diagram", flow_diagram(sets["pair"], per_key=True),
             F.concat_ws(" / ", "srcaddr", "dstaddr"), F.col("bytes")),
        long("top_talkers", top_talkers(talkers, per_key=True), F.col("srcaddr"), F.col("total_bytes")),
        long("top_destinations", top_destinations(destinations, per_key=True), F.col("dstaddr"),
             F.col("total_bytes")),
        long("top_ports", top_ports(sets["port"], per_key=True), F.col("dstport").cast("string"), F.col("flows")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs

def vpc_total_flows(spark: SparkSession, base: str, gte=None, lte=None) -> DataFrame:
    """Headline figure: flow records with a start time."""
    return total_flows(time_range(_view(spark, base, gte, lte), "start_time", gte, lte))


def vpc_flows_by_action(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Flow records per action ('-' is a value), top n."""
    return flows_by_action(_view(spark, base), n)


def vpc_over_time(spark: SparkSession, base: str, interval: str = "1 hour") -> DataFrame:
    """Flows, MiB and packets per epoch-aligned bucket (a multiple of five minutes)."""
    return over_time(_view(spark, base), check_interval(interval, 300))


def vpc_flow_diagram(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Heaviest source-to-destination edges by bytes."""
    return flow_diagram(_view(spark, base), n)


def vpc_heat_map(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Flows for the top n sources by the top n destinations, in long form."""
    return heat_map(_view(spark, base), n)


def vpc_top_talkers(spark: SparkSession, base: str, n: int = 10, measure: str = "bytes") -> DataFrame:
    """Sources that sent the most bytes (or flows, or packets), over the five-minute rollup."""
    return top_talkers(_view(spark, base), n, measure)


def vpc_top_destinations(spark: SparkSession, base: str, n: int = 10, measure: str = "bytes") -> DataFrame:
    """Destinations that received the most bytes (or flows, or packets)."""
    return top_destinations(_view(spark, base), n, measure)


def vpc_top_ports(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Destination ports by flow count, from the port-keyed rollup."""
    return top_ports(_view(spark, base), n)


def vpc_bytes_per_flow(spark: SparkSession, base: str) -> DataFrame:
    """Average bytes per flow for each action, from additive rollup parts."""
    return bytes_per_flow(_view(spark, base))


def vpc_controls(spark: SparkSession, base: str, n: int = 5, prefix: str | None = None) -> DataFrame:
    """Values offered by the flow dashboard's filter controls."""
    return controls(_view(spark, base), n, prefix)


def vpc_dashboard(spark: SparkSession, base: str, gte=None, lte=None, **params) -> DataFrame:
    """All flow panels under one filter, in long form (panel, item, value)."""
    return dashboard(_view(spark, base, gte, lte), gte=gte, lte=lte, **params)


def vpc_rollup_view(spark: SparkSession, base: str) -> DataFrame:
    """The defaulted five-minute flow rollup (bytes, not MiB), as the dashboards store it."""
    return vpc_rollup(read_table(spark, base, FLOWS), defaults=True, unit="bytes")


def vpc_rollup_refresh(spark: SparkSession, base: str, target: str | None = None,
                       days: tuple[str, str] | None = None) -> DataFrame:
    """Recompute the defaulted flow rollup into its stored view and read it back.

    With ``days`` (first and last UTC date, inclusive) only flows starting on
    those days are read, through a filter on the raw epoch column that the
    Parquet scan applies, and only those days' partitions are replaced.
    """
    target = target or stable_path(spark, "views/vpc_rollup", base)
    flows = read_table(spark, base, FLOWS)
    if days:
        start, end = day_bounds(*days)
        flows = since(flows, "start", start, end - 1)
    view = vpc_rollup(flows, defaults=True, unit="bytes")
    return refresh_days(view, target, time_col="start_time", days=days)


def vpc_minute_rollup(spark: SparkSession, base: str) -> DataFrame:
    """One-minute flow rollup by action, source and destination, in bytes (NULL keys kept)."""
    return vpc_rollup(read_table(spark, base, FLOWS), grain="1 minute", protocol=False, unit="bytes")


def vpc_port_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute flow rollup that adds the destination port to the keys, in bytes."""
    return vpc_rollup(read_table(spark, base, FLOWS), port=True, unit="bytes")


def vpc_mib_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute flow rollup with NULL keys kept and bytes reported in MiB."""
    return vpc_rollup(read_table(spark, base, FLOWS), unit="mib")


def vpc_flow_detail(spark: SparkSession, base: str, level: str = "protocol") -> DataFrame:
    """Flow detail view with defaults (14 columns, or 16 with version and protocol)."""
    return vpc_detail(read_table(spark, base, FLOWS), level)


def vpc_extended_detail(spark: SparkSession, base: str) -> DataFrame:
    """Flow detail view of the extended table, adding its placement and routing fields."""
    return vpc_detail(read_vpc_extended_table(spark, base), "extended")


def read_vpc_extended_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored extended flow table under the 14-field flow names."""
    return read_table(spark, base, "flow_logs_ext").withColumnsRenamed(EXTENDED_RENAMES)


# DuckDB statements over the raw tables that state what the jobs return.
VPC_TOTAL_FLOWS_SQL = """
SELECT count(*)::BIGINT AS total_flows FROM flow_logs WHERE start IS NOT NULL
"""

VPC_FLOWS_BY_ACTION_SQL = """
SELECT action, flows, rank FROM (
  SELECT action, count(*)::BIGINT AS flows,
         (row_number() OVER (ORDER BY count(*) DESC, action ASC))::INTEGER AS rank
  FROM flow_logs WHERE start IS NOT NULL AND action IS NOT NULL GROUP BY action)
WHERE rank <= 5
"""

VPC_OVER_TIME_SQL = """
SELECT make_timestamp((start // 3600) * 3600 * 1000000) AS bucket_start,
       count(*)::BIGINT AS flows,
       sum(bytes)::DOUBLE / 1048576 AS mib,
       sum(packets)::BIGINT AS packets
FROM flow_logs WHERE start IS NOT NULL GROUP BY 1
"""

VPC_FLOW_DIAGRAM_SQL = """
SELECT srcaddr, dstaddr, bytes, flows, rank FROM (
  SELECT srcAddr AS srcaddr, dstAddr AS dstaddr, coalesce(sum(bytes), 0)::BIGINT AS bytes,
         count(*)::BIGINT AS flows,
         (row_number() OVER (ORDER BY coalesce(sum(bytes), 0) DESC, srcAddr, dstAddr))::INTEGER AS rank
  FROM flow_logs WHERE start IS NOT NULL AND srcAddr IS NOT NULL AND dstAddr IS NOT NULL
  GROUP BY srcAddr, dstAddr)
WHERE rank <= 10
"""

VPC_HEAT_MAP_SQL = """
WITH f AS (SELECT * FROM flow_logs WHERE start IS NOT NULL),
s AS (SELECT srcAddr FROM f WHERE srcAddr IS NOT NULL GROUP BY srcAddr ORDER BY count(*) DESC, srcAddr LIMIT 10),
d AS (SELECT dstAddr FROM f WHERE dstAddr IS NOT NULL GROUP BY dstAddr ORDER BY count(*) DESC, dstAddr LIMIT 10)
SELECT srcAddr AS srcaddr, dstAddr AS dstaddr, count(*)::BIGINT AS flows
FROM f WHERE srcAddr IN (SELECT srcAddr FROM s) AND dstAddr IN (SELECT dstAddr FROM d)
GROUP BY srcAddr, dstAddr
"""

VPC_TOP_TALKERS_SQL = """
SELECT srcaddr, total_bytes, flows, total_packets, rank FROM (
  SELECT coalesce(srcAddr, '0.0.0.0') AS srcaddr, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
         count(*)::BIGINT AS flows, coalesce(sum(packets), 0)::BIGINT AS total_packets,
         (row_number() OVER (ORDER BY coalesce(sum(bytes), 0) DESC, coalesce(srcAddr, '0.0.0.0')))::INTEGER AS rank
  FROM flow_logs WHERE start IS NOT NULL GROUP BY 1)
WHERE rank <= 10
"""

VPC_TOP_DESTINATIONS_SQL = """
SELECT dstaddr, total_bytes, flows, total_packets, rank FROM (
  SELECT coalesce(dstAddr, '0.0.0.0') AS dstaddr, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
         count(*)::BIGINT AS flows, coalesce(sum(packets), 0)::BIGINT AS total_packets,
         (row_number() OVER (ORDER BY coalesce(sum(bytes), 0) DESC, coalesce(dstAddr, '0.0.0.0')))::INTEGER AS rank
  FROM flow_logs WHERE start IS NOT NULL GROUP BY 1)
WHERE rank <= 10
"""

VPC_TOP_PORTS_SQL = """
SELECT dstport, flows, rank FROM (
  SELECT dstPort AS dstport, count(*)::BIGINT AS flows,
         (row_number() OVER (ORDER BY count(*) DESC, dstPort))::INTEGER AS rank
  FROM flow_logs WHERE start IS NOT NULL AND dstPort IS NOT NULL GROUP BY dstPort)
WHERE rank <= 10
"""

VPC_BYTES_PER_FLOW_SQL = """
SELECT action, count(*)::BIGINT AS flows, sum(bytes)::BIGINT AS total_bytes,
       sum(bytes)::DOUBLE / count(*) AS avg_bytes
FROM flow_logs WHERE start IS NOT NULL AND action IS NOT NULL GROUP BY action
"""

VPC_CONTROLS_SQL = """
WITH f AS (SELECT * FROM flow_logs WHERE start IS NOT NULL),
p AS (
  SELECT 'source' AS control, srcAddr AS value FROM f UNION ALL
  SELECT 'destination', dstAddr FROM f UNION ALL
  SELECT 'protocol', CAST(protocol AS VARCHAR) FROM f UNION ALL
  SELECT 'action', action FROM f)
SELECT control, value, flows, rank FROM (
  SELECT control, value, count(*)::BIGINT AS flows,
         (row_number() OVER (PARTITION BY control ORDER BY count(*) DESC, value))::INTEGER AS rank
  FROM p WHERE value IS NOT NULL GROUP BY control, value)
WHERE rank <= 5
"""


def _rollup_sql(grain_seconds: int, keys: list[tuple[str, str]], bytes_expr: str, defaults: bool) -> str:
    """A flow rollup stated in SQL: epoch-aligned window, keys, count, bytes and packets."""
    cols = ",\n       ".join(f'{expr} AS "aws.vpc.{name}"' for name, expr in keys)
    zero = "coalesce({}, 0)" if defaults else "{}"
    return f"""
SELECT make_timestamp((start // {grain_seconds}) * {grain_seconds} * 1000000) AS start_time,
       {cols},
       count(*)::BIGINT AS "aws.vpc.total_count",
       {bytes_expr.format(zero.format('bytes'))} AS "aws.vpc.total_bytes",
       sum({zero.format('packets')})::BIGINT AS "aws.vpc.total_packets"
FROM flow_logs WHERE start IS NOT NULL
GROUP BY ALL
"""


_RAW_KEYS = [("action", "action"), ("srcaddr", "srcAddr"), ("dstaddr", "dstAddr"), ("protocol", "protocol")]

VPC_ROLLUP_REFRESH_SQL = _rollup_sql(300, [
    ("action", "coalesce(action, 'UNKNOWN_ACTION')"), ("srcaddr", "coalesce(srcAddr, '0.0.0.0')"),
    ("dstaddr", "coalesce(dstAddr, '0.0.0.0')"), ("protocol", "coalesce(CAST(protocol AS VARCHAR), 'UNKNOWN_PROTOCOL')"),
], "sum({})::BIGINT", True)
VPC_MINUTE_ROLLUP_SQL = _rollup_sql(60, _RAW_KEYS[:3], "sum({})::BIGINT", False)
VPC_PORT_ROLLUP_SQL = _rollup_sql(300, _RAW_KEYS + [("dstport", "dstPort")], "sum({})::BIGINT", False)
VPC_MIB_ROLLUP_SQL = _rollup_sql(300, _RAW_KEYS, "sum({})::DOUBLE / 1048576", False)

VPC_FLOW_DETAIL_SQL = """
SELECT coalesce(srcPort, 0)::BIGINT AS "aws.vpc.srcport",
       coalesce(srcAddr, '0.0.0.0') AS "aws.vpc.srcaddr",
       coalesce(interfaceId, 'Unknown') AS "aws.vpc.src-interface_uid",
       coalesce(dstPort, 0)::BIGINT AS "aws.vpc.dstport",
       coalesce(dstAddr, '0.0.0.0') AS "aws.vpc.dstaddr",
       coalesce(packets, 0)::BIGINT AS "aws.vpc.packets",
       coalesce(bytes, 0)::BIGINT AS "aws.vpc.bytes",
       make_timestamp(start * 1000000) AS "@timestamp",
       make_timestamp(start * 1000000) AS start_time,
       make_timestamp(start * 1000000) AS interval_start_time,
       make_timestamp("end" * 1000000) AS end_time,
       coalesce(logStatus, 'Unknown') AS "aws.vpc.status_code",
       coalesce(version, 0)::BIGINT AS "aws.vpc.version",
       coalesce(action, 'Unknown') AS "aws.vpc.action",
       coalesce(CAST(protocol AS VARCHAR), 'Unknown') AS "aws.vpc.connection.protocol_num",
       coalesce(accountId, 'Unknown') AS "aws.vpc.account-id"
FROM flow_logs
"""

VPC_EXTENDED_DETAIL_SQL = """
SELECT coalesce(srcport, 0)::BIGINT AS "aws.vpc.srcport",
       coalesce(srcaddr, '0.0.0.0') AS "aws.vpc.srcaddr",
       coalesce(interface_id, 'Unknown') AS "aws.vpc.src-interface_uid",
       coalesce(dstport, 0)::BIGINT AS "aws.vpc.dstport",
       coalesce(dstaddr, '0.0.0.0') AS "aws.vpc.dstaddr",
       coalesce(packets, 0)::BIGINT AS "aws.vpc.packets",
       coalesce(bytes, 0)::BIGINT AS "aws.vpc.bytes",
       make_timestamp(start * 1000000) AS "@timestamp",
       make_timestamp(start * 1000000) AS start_time,
       make_timestamp(start * 1000000) AS interval_start_time,
       make_timestamp("end" * 1000000) AS end_time,
       coalesce(log_status, 'Unknown') AS "aws.vpc.status_code",
       coalesce(version, 0)::BIGINT AS "aws.vpc.version",
       coalesce(action, 'Unknown') AS "aws.vpc.action",
       coalesce(CAST(protocol AS VARCHAR), 'Unknown') AS "aws.vpc.connection.protocol_num",
       coalesce(account_id, 'Unknown') AS "aws.vpc.account-id",
       coalesce(pkt_src_aws_service, 'Unknown') AS "aws.vpc.pkt-src-aws-service",
       coalesce(vpc_id, 'Unknown') AS "aws.vpc.src-vpc_uid",
       coalesce(instance_id, 'Unknown') AS "aws.vpc.src-instance_uid",
       coalesce(subnet_id, 'Unknown') AS "aws.vpc.src-subnet_uid",
       coalesce(pkt_dst_aws_service, 'Unknown') AS "aws.vpc.pkt-dst-aws-service",
       coalesce(flow_direction, 'Unknown') AS "aws.vpc.flow-direction",
       coalesce("type", 'Unknown') AS "aws.vpc.type_name",
       coalesce(traffic_path, 0)::BIGINT AS "aws.vpc.traffic_path",
       coalesce(az_id, 'Unknown') AS "aws.vpc.az_id",
       coalesce(region, 'Unknown') AS "aws.vpc.region",
       coalesce(sublocation_type, 'Unknown') AS "aws.vpc.sublocation_type",
       coalesce(CAST(tcp_flags AS VARCHAR), '0') AS "aws.vpc.connection.tcp_flags",
       coalesce(sublocation_id, 'Unknown') AS "aws.vpc.sublocation_id"
FROM flow_logs_ext
"""
