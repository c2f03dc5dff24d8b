"""Tumbling-window rollups of every log family.

A rollup is one partial-plus-final aggregate: rows are projected to their
event time, dimension keys and measure inputs, grouped by an epoch-aligned
window and the keys, and reduced to additive measures. Spark does the
map-side partial aggregate before the shuffle, so a hot key (one source
sending a third of all flows) is combined inside each task and never lands
whole on one reducer.

Each family is described as data (``FamilySpec``): how to read the event
time, the dimension keys with their defaults, and the measures. Batch and
streaming share the same projection and aggregate; streaming only adds a
watermark in between.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrollup.functions.columns import TIMESTAMP_SECONDS, epoch_millis_text, epoch_seconds, iso_text, path, q

TIME = "_event_time"
#: Raw rows that are grouped together when a whole view is built; their groups fit in a task's memory.
SLICE_ROWS = 500_000


@dataclass(frozen=True)
class Key:
    """A dimension key: output name, raw value, default and the type it is cast to."""

    name: str
    value: Callable[[], Column]
    default: object = None
    cast: str = "string"


@dataclass(frozen=True)
class Measure:
    """An additive measure: ``count`` of rows or ``sum`` of a value."""

    name: str
    kind: str
    value: Callable[[], Column] | None = None
    default: object = 0
    cast: str = "bigint"


@dataclass(frozen=True)
class FamilySpec:
    family: str
    prefix: str
    time_name: str
    event_time: Callable[[], Column]
    keys: tuple[Key, ...]
    measures: tuple[Measure, ...]
    extra_keys: dict[str, Key] = field(default_factory=dict)
    #: What a raw row with a valid time fulfils, in a form that a Parquet scan can apply.
    scan_filter: Callable[[], Column] | None = None


def _vpc_time() -> Column:
    return epoch_seconds(F.col("start"))


def _waf_time() -> Column:
    return epoch_millis_text(F.col("timestamp"))


def _cloudtrail_time() -> Column:
    return iso_text(F.col("eventTime"))


def _firewall_time() -> Column:
    return iso_text(path("event.timestamp"))


def _col(name: str) -> Callable[[], Column]:
    return lambda: path(name)


# Defaults below replace NULL only; they are the values the defaulted views
# and their dashboards use for a missing key.
VPC_SPEC = FamilySpec(
    family="vpc",
    prefix="aws.vpc.",
    time_name="start_time",
    event_time=_vpc_time,
    keys=(
        Key("action", _col("action"), "UNKNOWN_ACTION"),
        Key("srcaddr", _col("srcAddr"), "0.0.0.0"),
        Key("dstaddr", _col("dstAddr"), "0.0.0.0"),
        Key("protocol", _col("protocol"), "UNKNOWN_PROTOCOL"),
    ),
    measures=(
        Measure("total_count", "count"),
        Measure("total_bytes", "sum", _col("bytes")),
        Measure("total_packets", "sum", _col("packets")),
    ),
    extra_keys={"dstport": Key("dstport", _col("dstPort"), 0, "int")},
    scan_filter=lambda: F.col("start").between(*TIMESTAMP_SECONDS),
)

WAF_SPEC = FamilySpec(
    family="waf",
    prefix="aws.waf.",
    time_name="start_time",
    event_time=_waf_time,
    keys=(
        Key("webaclId", _col("webaclId"), "UNKNOWN_WEBACLID"),
        Key("action", _col("action"), "UNKNOWN_ACTION"),
        Key("httpRequest.clientIp", _col("httpRequest.clientIp"), "0.0.0.0"),
        Key("httpRequest.country", _col("httpRequest.country"), "UNKNOWN_COUNTRY"),
        Key("httpRequest.uri", _col("httpRequest.uri"), "/"),
        Key("httpRequest.httpMethod", _col("httpRequest.httpMethod"), "UNKNOWN_METHOD"),
        Key("httpSourceId", _col("httpSourceId"), "UNKNOWN_SOURCE"),
        Key("terminatingRuleId", _col("terminatingRuleId"), "UNKNOWN_RULEID"),
        Key("RuleType", _col("terminatingRuleType"), "UNKNOWN_TYPE"),
        # An array of rule ids, kept whole as a key; the defaulted view casts it to text.
        Key("ruleGroupList.ruleId", _col("ruleGroupList.ruleId"), "UNKNOWN_GROUP", "array"),
    ),
    measures=(Measure("event_count", "count"),),
)

_ISSUER = "userIdentity.sessionContext.sessionIssuer."

CLOUDTRAIL_SPEC = FamilySpec(
    family="cloudtrail",
    prefix="aws.cloudtrail.",
    time_name="start_time",
    event_time=_cloudtrail_time,
    keys=(
        Key("userIdentity.type", _col("userIdentity.type"), "UNKNOWN_TYPE"),
        Key("userIdentity.accountId", _col("userIdentity.accountId"), "UNKNOWN_ID"),
        Key(_ISSUER + "userName", _col(_ISSUER + "userName"), "UNKNOWN_USERNAME"),
        Key(_ISSUER + "arn", _col(_ISSUER + "arn"), "UNKNOWN_ARN"),
        Key(_ISSUER + "type", _col(_ISSUER + "type"), "UNKNOWN_TYPE"),
        Key("awsRegion", _col("awsRegion"), "UNKNOWN_REGION"),
        Key("sourceIPAddress", _col("sourceIPAddress"), "0.0.0.0"),
        Key("eventSource", _col("eventSource"), "UNKNOWN_SOURCE"),
        Key("eventName", _col("eventName"), "UNKNOWN_NAME"),
        Key("eventCategory", _col("eventCategory"), "UNKNOWN_CATEGORY"),
    ),
    measures=(Measure("event_count", "count"),),
    extra_keys={"readOnly": Key("readOnly", _col("readOnly"), "UNKNOWN_READONLY")},
)

# Keys of the compact audit rollup: identity type, service, API and category.
CLOUDTRAIL_COMPACT_KEYS = ("userIdentity.type", "eventSource", "eventName", "eventCategory")

FIREWALL_SPEC = FamilySpec(
    family="firewall",
    prefix="aws.networkfirewall.",
    time_name="aws.networkfirewall.event.timestamp",
    event_time=_firewall_time,
    keys=(
        Key("firewall_name", _col("firewall_name"), "UNKNOWN_FIREWALL"),
        Key("event.src_ip", _col("event.src_ip"), "-"),
        Key("event.src_port", _col("event.src_port"), -1, "int"),
        Key("event.dest_ip", _col("event.dest_ip"), "-"),
        Key("event.dest_port", _col("event.dest_port"), -1, "int"),
        Key("event.proto", _col("event.proto"), "UNKNOWN_PROTO"),
        Key("event.app_proto", _col("event.app_proto"), "UNKNOWN_APP"),
        Key("event.tcp.tcp_flags", _col("event.tcp.tcp_flags"), "NONE"),
        Key("event.tcp.syn", _col("event.tcp.syn"), False, "boolean"),
        Key("event.tcp.ack", _col("event.tcp.ack"), False, "boolean"),
        Key("event.alert.action", _col("event.alert.action"), "UNKNOWN_ACTION"),
        Key("event.alert.signature_id", _col("event.alert.signature_id"), "UNKNOWN_SIGID"),
        Key("event.alert.signature", _col("event.alert.signature"), "UNKNOWN_SIGNATURE"),
        Key("event.http.hostname", _col("event.http.hostname"), "UNKNOWN_HOST"),
        Key("event.http.url", _col("event.http.url"), "/"),
        Key("event.http.http_user_agent", _col("event.http.http_user_agent"), "UNKNOWN_AGENT"),
        Key("event.tls.sni", _col("event.tls.sni"), "UNKNOWN_SNI"),
        Key("event.netflow.age", _col("event.netflow.age"), 0, "int"),
    ),
    measures=(
        Measure("event.netflow.bytes", "sum", _col("event.netflow.bytes")),
        Measure("event.netflow.pkts", "sum", _col("event.netflow.pkts")),
        Measure("total_count", "count"),
    ),
)

SPECS = {s.family: s for s in (VPC_SPEC, WAF_SPEC, CLOUDTRAIL_SPEC, FIREWALL_SPEC)}


def plain(name: str) -> str:
    """An aggregation-safe column name for a dotted output name."""
    return name.replace(".", "__")


def _key_value(k: Key, defaults: bool) -> Column:
    v = k.value()
    if k.cast == "array":
        if defaults:
            # The defaulted view turns the id list into its text form; an empty
            # list becomes '[]', only a missing list takes the default.
            return F.coalesce(v.try_cast("string"), F.lit(k.default))
        return v
    if defaults:
        return F.coalesce(v.try_cast(k.cast), F.lit(k.default).cast(k.cast))
    return v


def project(
    df: DataFrame,
    spec: FamilySpec,
    *,
    defaults: bool = False,
    keys: tuple[str, ...] | None = None,
    extra: tuple[str, ...] = (),
    measures: tuple[str, ...] | None = None,
) -> DataFrame:
    """Project raw rows to event time, keys and measure inputs, dropping rows without a valid time.

    The projection names only the fields the rollup needs, so the Parquet scan
    reads only those columns (nested fields included).
    """
    if spec.scan_filter:
        df = df.where(spec.scan_filter())
    chosen = [k for k in spec.keys if keys is None or k.name in keys]
    chosen += [spec.extra_keys[e] for e in extra]
    cols = [spec.event_time().alias(TIME)]
    cols += [_key_value(k, defaults).alias(plain(k.name)) for k in chosen]
    for m in spec.measures:
        if m.kind == "sum" and (measures is None or m.name in measures):
            v = m.value().try_cast(m.cast)
            if defaults:
                v = F.coalesce(v, F.lit(m.default).cast(m.cast))
            cols.append(v.alias("_in_" + plain(m.name)))
    return df.select(*cols).where(F.col(TIME).isNotNull())


def aggregate(
    projected: DataFrame,
    spec: FamilySpec,
    *,
    grain: str = "5 minutes",
    unit: str = "bytes",
    measures: tuple[str, ...] | None = None,
    prefix: bool = True,
) -> DataFrame:
    """Group projected rows by tumbling window and keys into additive measures."""
    key_cols = [c for c in projected.columns if c != TIME and not c.startswith("_in_")]
    aggs = []
    for m in spec.measures:
        if measures is not None and m.name not in measures:
            continue
        if m.kind == "count":
            aggs.append(F.count(F.lit(1)).alias(plain(m.name)))
        else:
            s = F.sum(F.col("_in_" + plain(m.name)))
            if unit == "mib" and m.name == "total_bytes":
                s = s / F.lit(1048576.0)
            aggs.append(s.alias(plain(m.name)))
    out = projected.groupBy(F.window(F.col(TIME), grain).alias("_w"), *key_cols).agg(*aggs)
    measure_cols = [a for a in out.columns if a not in key_cols and a != "_w"]
    named = [F.col("_w.start").alias(spec.time_name)]
    pre = spec.prefix if prefix else ""
    names = {plain(k.name): k.name for k in spec.keys}
    names.update({plain(k.name): k.name for k in spec.extra_keys.values()})
    names.update({plain(m.name): m.name for m in spec.measures})
    for c in key_cols + measure_cols:
        named.append(F.col(c).alias(pre + names.get(c, c)))
    return out.select(*named)


def rollup(
    df: DataFrame,
    spec: FamilySpec,
    *,
    grain: str = "5 minutes",
    defaults: bool = False,
    keys: tuple[str, ...] | None = None,
    extra: tuple[str, ...] = (),
    unit: str = "bytes",
    distinct: bool = False,
) -> DataFrame:
    """Generic tumbling rollup of a raw log table.

    ``defaults`` replaces NULL keys and measure inputs with the family's
    defaults; ``unit='mib'`` reports summed bytes in MiB; ``distinct`` counts
    distinct (second, keys) tuples instead of rows.
    """
    projected = project(df, spec, defaults=defaults, keys=keys, extra=extra)
    if distinct:
        projected = projected.dropDuplicates()
    return aggregate(projected, spec, grain=grain, unit=unit)


def rollup_by_day(df: DataFrame, spec: FamilySpec) -> DataFrame:
    """The five-minute rollup that keeps NULL keys, laid out for writing by day.

    Keys are close to unique within five minutes, so combining rows before the shuffle saves nothing and fills the memory of
    tasks that read much. Here raw rows are shuffled once, by day and slice of their keys, and grouped where they then are.
    A day has as many slices as its rows need, so tasks stay small however much the logs grow; only the rows of a
    single group, which are of the same five minutes, can't be parted.
    """
    rows = project(df, spec)
    sizes = [r["count"] for r in rows.groupBy(F.to_date(TIME)).count().collect()]
    slices = max(1, -(-max(sizes, default=0) // SLICE_ROWS))
    tasks = df.sparkSession.sparkContext.defaultParallelism + 2 * sum(sizes) // SLICE_ROWS
    keys = [c for c in rows.columns if c != TIME and not c.startswith("_in_")]
    part = F.pmod(F.xxhash64(F.floor(F.unix_seconds(TIME) / 300), *keys), F.lit(slices))  # the same for all rows of a group
    laid = rows.withColumns({"_day": F.to_date(TIME), "_slice": part}).repartition(tasks, "_day", "_slice")
    rolled = aggregate(laid, spec)
    return rolled.select(*[q(c) for c in rolled.columns if c not in (spec.prefix + "_day", spec.prefix + "_slice")])


#: Outer struct levels that short column names leave out.
OUTER_LEVELS = ("httpRequest.", "userIdentity.sessionContext.")


def short_names(rolled: DataFrame, spec: FamilySpec) -> DataFrame:
    """A rollup under plain column names, such as ``clientIp`` for ``aws.waf.httpRequest.clientIp``."""
    def short(name: str) -> str:
        name = name.removeprefix(spec.prefix)
        for level in OUTER_LEVELS:
            name = name.removeprefix(level)
        return name.replace(".", "_")

    return rolled.toDF(*[short(c) for c in rolled.columns])


def vpc_rollup(
    df: DataFrame,
    *,
    defaults: bool = False,
    unit: str = "mib",
    port: bool = False,
    protocol: bool = True,
    grain: str = "5 minutes",
) -> DataFrame:
    """Flow rollup by action, source, destination and protocol: count, bytes and packets.

    The stored view reports bytes in MiB; the defaulted view in bytes. ``port``
    adds the destination port, ``protocol=False`` drops the protocol key.
    """
    keys = ("action", "srcaddr", "dstaddr") + (("protocol",) if protocol else ())
    return rollup(
        df, VPC_SPEC, grain=grain, defaults=defaults, keys=keys,
        extra=("dstport",) if port else (), unit=unit,
    )


def waf_rollup(df: DataFrame, *, defaults: bool = False, distinct: bool = False) -> DataFrame:
    """Web firewall request count by ten keys, one of them the list of rule-group rule ids."""
    return rollup(df, WAF_SPEC, defaults=defaults, distinct=distinct)


def cloudtrail_rollup(df: DataFrame, *, defaults: bool = False, compact: bool = False) -> DataFrame:
    """Audit event count by identity, issuer, region, source address and API keys."""
    keys = CLOUDTRAIL_COMPACT_KEYS if compact else None
    return rollup(df, CLOUDTRAIL_SPEC, defaults=defaults, keys=keys)


def firewall_rollup(df: DataFrame) -> DataFrame:
    """Network firewall rollup by 18 defaulted keys: bytes, packets and event count."""
    return rollup(df, FIREWALL_SPEC, defaults=True)
