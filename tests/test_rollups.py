"""Rollup semantics on small hand-built rows: windows, defaults, NULL keys and refreshes."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from logrollup.operators.detail import vpc_detail
from logrollup.operators.rollup import cloudtrail_rollup, firewall_rollup, vpc_rollup, waf_rollup
from logrollup.operators.validation import reconcile
from logrollup.sources import schemas
from logrollup.sources.views import refresh_view

T0 = 1772409600  # 2026-03-02 00:00:00 UTC


def flows(spark, rows):
    return spark.createDataFrame(rows, schemas.VPC)


def flow(start, action="ACCEPT", src="10.0.0.1", dst="10.0.0.2", proto=6, packets=1, nbytes=100, status="OK"):
    end = None if start is None else start + 5
    return (2, "111122223333", "eni-1", src, dst, 443, 80, proto, packets, nbytes, start, end, action, status)


def test_window_edge_splits_windows(spark):
    df = flows(spark, [flow(T0 + 299), flow(T0 + 300)])
    out = vpc_rollup(df, defaults=True, unit="bytes").orderBy("start_time").collect()
    assert [r["start_time"] for r in out] == [dt.datetime(2026, 3, 2, 0, 0), dt.datetime(2026, 3, 2, 0, 5)]


def test_null_time_dropped_by_rollup_kept_by_detail(spark):
    df = flows(spark, [flow(T0), flow(None)])
    assert vpc_rollup(df).agg(F.sum("`aws.vpc.total_count`")).first()[0] == 1
    assert vpc_detail(df).count() == 2


def test_nodata_record_keeps_dash_keys_and_null_sums(spark):
    # A no-data flow record: '-' in the text fields, NULL numbers.
    nodata = (2, "111122223333", "eni-1", "-", "-", None, None, None, None, None, T0, T0 + 60, "-", "NODATA")
    df = flows(spark, [nodata])
    raw = vpc_rollup(df, unit="bytes").first()
    assert raw["aws.vpc.srcaddr"] == "-" and raw["aws.vpc.action"] == "-"
    assert raw["aws.vpc.protocol"] is None and raw["aws.vpc.total_bytes"] is None
    defaulted = vpc_rollup(df, defaults=True, unit="bytes").first()
    assert defaulted["aws.vpc.srcaddr"] == "-"
    assert defaulted["aws.vpc.protocol"] == "UNKNOWN_PROTOCOL"
    assert defaulted["aws.vpc.total_bytes"] == 0 and defaulted["aws.vpc.total_packets"] == 0


def test_null_keys_take_defaults_only_when_null(spark):
    df = flows(spark, [flow(T0, action=None, src=None, dst="", proto=None)])
    r = vpc_rollup(df, defaults=True, unit="bytes").first()
    assert r["aws.vpc.action"] == "UNKNOWN_ACTION"
    assert r["aws.vpc.srcaddr"] == "0.0.0.0"
    assert r["aws.vpc.dstaddr"] == ""
    assert r["aws.vpc.protocol"] == "UNKNOWN_PROTOCOL"


def test_mib_unit(spark):
    df = flows(spark, [flow(T0, nbytes=1048576), flow(T0 + 1, nbytes=524288)])
    assert vpc_rollup(df, unit="mib").first()["aws.vpc.total_bytes"] == 1.5


def test_one_minute_rollup_rebuckets_to_five_minutes(spark):
    rows = [flow(T0 + i * 37, src=f"10.0.0.{i % 3}") for i in range(40)]
    df = flows(spark, rows)
    five = vpc_rollup(df, unit="bytes", protocol=False)
    one = vpc_rollup(df, unit="bytes", protocol=False, grain="1 minute")
    rebucketed = one.groupBy(
        F.window("start_time", "5 minutes").start.alias("start_time"), "`aws.vpc.action`",
        "`aws.vpc.srcaddr`", "`aws.vpc.dstaddr`",
    ).agg(F.sum("`aws.vpc.total_count`").alias("n"), F.sum("`aws.vpc.total_bytes`").alias("b"))
    a = sorted(tuple(r) for r in rebucketed.collect())
    b = sorted(tuple(r) for r in five.select(
        "start_time", "`aws.vpc.action`", "`aws.vpc.srcaddr`", "`aws.vpc.dstaddr`",
        "`aws.vpc.total_count`", "`aws.vpc.total_bytes`").collect())
    assert a == b


def waf_row(ms, action="BLOCK", rule="rate-limit", groups=None, request_id="r1", country="US"):
    request = ("198.51.100.7", country, [("Host", "shop.example")], "/login", "", "HTTP/1.1", "POST", request_id)
    return (ms, "acl-1", action, 1, request, "src-1", "ALB", 10, 10, rule, "RATE_BASED",
            groups if groups is not None else [], [], [], None, 403, [], None, None, None)


def test_five_blocked_requests_make_one_row(spark):
    base_ms = 1730240336458  # 2024-10-29 22:18:56.458 UTC
    rows = [waf_row(str(base_ms + i * 5000), request_id=f"r{i}") for i in range(5)]
    out = waf_rollup(spark.createDataFrame(rows, schemas.WAF)).collect()
    assert len(out) == 1
    assert out[0]["start_time"] == dt.datetime(2024, 10, 29, 22, 15)
    assert out[0]["aws.waf.event_count"] == 5
    assert out[0]["aws.waf.ruleGroupList.ruleId"] == []


def test_waf_time_text_forms(spark):
    rows = [waf_row(v, request_id=str(i)) for i, v in enumerate(
        [" 1772409600000", "1772409600999", "", None, "not-a-time", "17x2"])]
    df = spark.createDataFrame(rows, schemas.WAF)
    out = waf_rollup(df).agg(F.sum("`aws.waf.event_count`")).first()[0]
    assert out == 2


def test_defaulted_rule_group_ids_become_text(spark):
    rows = [waf_row("1772409600000", groups=None), waf_row("1772409600000", groups=[("g1", "BLOCK")])]
    rows[0] = rows[0][:11] + (None,) + rows[0][12:]  # a missing rule-group list
    df = spark.createDataFrame(rows, schemas.WAF)
    keys = {r["aws.waf.ruleGroupList.ruleId"] for r in waf_rollup(df, defaults=True).collect()}
    assert keys == {"UNKNOWN_GROUP", "[g1]"}


def test_cloudtrail_service_identity_keeps_null_keys(spark):
    # Made-up audit events for the test: one role call and one service call.
    role = {"type": "AssumedRole", "accountId": "123456789012",
            "sessionContext": {"sessionIssuer": {"type": "Role", "arn": "arn:role/ci", "userName": "ci"}}}
    service = {"type": "AWSService", "invokedBy": "logs.example.com"}
    rows = [
        {"eventVersion": "1.08", "userIdentity": role, "eventTime": "2026-03-02T00:01:00Z",
         "eventSource": "s3.example.com", "eventName": "GetObject", "eventID": "a"},
        {"eventVersion": "1.08", "userIdentity": service, "eventTime": "2026-03-02T00:02:00.123Z",
         "eventSource": "sts.example.com", "eventName": "AssumeRole", "eventID": "b"},
        {"eventVersion": "1.08", "userIdentity": service, "eventTime": "yesterday",
         "eventSource": "sts.example.com", "eventName": "AssumeRole", "eventID": "c"},
    ]
    df = spark.read.schema(schemas.CLOUDTRAIL).json(spark.sparkContext.parallelize(
        [json.dumps(r) for r in rows]))
    out = cloudtrail_rollup(df).collect()
    assert sum(r["aws.cloudtrail.event_count"] for r in out) == 2
    accounts = {r["aws.cloudtrail.userIdentity.accountId"] for r in out}
    assert accounts == {"123456789012", None}
    defaulted = {r["aws.cloudtrail.userIdentity.accountId"] for r in cloudtrail_rollup(df, defaults=True).collect()}
    assert defaulted == {"123456789012", "UNKNOWN_ID"}


def test_firewall_defaults_for_a_mostly_null_event(spark):
    full = {"firewall_name": "fw-1", "availability_zone": "az-1", "event_timestamp": "1772409674",
            "event": {"timestamp": "2026-03-02T00:01:14.123456+0000", "event_type": "netflow",
                      "src_ip": "10.0.0.1", "src_port": 5000, "dest_ip": "10.0.0.2", "dest_port": 443,
                      "proto": "TCP", "netflow": {"pkts": 1, "bytes": 44, "age": 0}}}
    bare = {"firewall_name": None, "availability_zone": "az-1", "event_timestamp": "1772409674",
            "event": {"timestamp": "2026-03-02T00:01:14.654321+0000"}}
    df = spark.read.schema(schemas.FIREWALL).json(spark.sparkContext.parallelize([json.dumps(full), json.dumps(bare)]))
    out = {r["aws.networkfirewall.firewall_name"]: r for r in firewall_rollup(df).collect()}
    assert set(out) == {"fw-1", "UNKNOWN_FIREWALL"}
    assert out["fw-1"]["aws.networkfirewall.event.netflow.bytes"] == 44
    b = out["UNKNOWN_FIREWALL"]
    assert b["aws.networkfirewall.event.timestamp"] == dt.datetime(2026, 3, 2, 0, 0)
    assert b["aws.networkfirewall.event.src_port"] == -1
    assert b["aws.networkfirewall.event.tcp.syn"] is False
    assert b["aws.networkfirewall.event.alert.signature_id"] == "UNKNOWN_SIGID"
    assert b["aws.networkfirewall.event.netflow.bytes"] == 0 and b["aws.networkfirewall.total_count"] == 1


def test_refresh_overwrites_and_append_doubles(spark, scratch):
    df = flows(spark, [flow(T0 + i) for i in range(105)])
    view = vpc_rollup(df, defaults=True, unit="bytes")
    target = scratch + "/view"
    refresh_view(view, target, time_col="start_time")
    refresh_view(view, target, time_col="start_time")
    total = spark.read.parquet(target).agg(F.sum("`aws.vpc.total_count`")).first()[0]
    assert total == 105
    refresh_view(view, target, time_col="start_time", mode="append")
    stored = spark.read.parquet(target)
    assert stored.agg(F.sum("`aws.vpc.total_count`")).first()[0] == 210
    raw = df.select(F.timestamp_seconds("start").alias("t"))
    report = reconcile(raw, stored, raw_time="t", view_time="start_time", view_weight="aws.vpc.total_count")
    assert {r["status"] for r in report.collect()} == {"doubled"}


def test_refreshing_some_days_replaces_only_those_days(spark, sf01, scratch):
    from logrollup.plans.vpc import vpc_rollup_refresh
    from logrollup.plans.waf import waf_rollup_refresh

    target = scratch + "/vpc"
    full = vpc_rollup_refresh(spark, sf01, target)
    by_day = {r["d"]: r["n"] for r in full.groupBy(F.to_date("start_time").alias("d")).agg(
        F.sum("`aws.vpc.total_count`").alias("n")).collect()}
    again = vpc_rollup_refresh(spark, sf01, target, days=("2026-03-03", "2026-03-03"))
    assert {r["d"]: r["n"] for r in again.groupBy(F.to_date("start_time").alias("d")).agg(
        F.sum("`aws.vpc.total_count`").alias("n")).collect()} == by_day
    waf_target = scratch + "/waf"
    total = waf_rollup_refresh(spark, sf01, waf_target).agg(F.sum("`aws.waf.event_count`")).first()[0]
    assert waf_rollup_refresh(spark, sf01, waf_target, days=("2026-03-02", "2026-03-04")).agg(
        F.sum("`aws.waf.event_count`")).first()[0] == total


def test_audit_and_firewall_day_refresh_keep_totals(spark, sf01, scratch):
    from logrollup.plans.cloudtrail import cloudtrail_rollup_refresh
    from logrollup.plans.firewall import firewall_rollup_refresh

    ct = cloudtrail_rollup_refresh(spark, sf01, scratch + "/ct").agg(F.sum("`aws.cloudtrail.event_count`")).first()[0]
    assert cloudtrail_rollup_refresh(spark, sf01, scratch + "/ct", days=("2026-03-04", "2026-03-04")).agg(
        F.sum("`aws.cloudtrail.event_count`")).first()[0] == ct
    fw = firewall_rollup_refresh(spark, sf01, scratch + "/fw").agg(
        F.sum("`aws.networkfirewall.total_count`")).first()[0]
    assert firewall_rollup_refresh(spark, sf01, scratch + "/fw", days=("2026-03-02", "2026-03-02")).agg(
        F.sum("`aws.networkfirewall.total_count`")).first()[0] == fw
