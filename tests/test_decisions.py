"""Behaviours chosen where the log formats or panel definitions leave room."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logrollup.operators.detail import cloudtrail_detail, vpc_detail, waf_detail
from logrollup.operators.rollup import waf_rollup
from logrollup.plans import vpc, waf
from logrollup.session import read_table
from logrollup.sources import schemas
from logrollup.streaming.streams import stream_detail


def test_rule_panel_can_count_all_actions(spark, sf01):
    blocked = {r["rule_id"]: r["requests"] for r in waf.waf_by_rule(spark, sf01).collect()}
    every = {r["rule_id"]: r["requests"] for r in waf.waf_by_rule(spark, sf01, blocked_only=False).collect()}
    assert sum(every.values()) >= sum(blocked.values())
    counted = waf.base_view(read_table(spark, sf01, "waf_requests"))
    assert sum(every.values()) == counted.where(F.col("rule_id").isNotNull()).count()


def test_unweighted_sources_count_rollup_rows(spark, sf01):
    got = {r["source_id"]: r["requests"] for r in waf.waf_by_source(spark, sf01, weighted=False).collect()}
    rollup = waf_rollup(read_table(spark, sf01, "waf_requests").where("httpSourceId is not null"), defaults=True)
    per_source = {r[0]: r[1] for r in rollup.groupBy("`aws.waf.httpSourceId`").count().collect() if r[0] is not None}
    top = sorted(per_source.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert got == dict(top)


def test_detail_view_widths(spark, sf01):
    flows = read_table(spark, sf01, "flow_logs")
    assert len(vpc_detail(flows).columns) == 14
    assert len(vpc_detail(flows, "protocol").columns) == 16
    assert len(vpc.vpc_extended_detail(spark, sf01).columns) == 29
    assert len(waf_detail(read_table(spark, sf01, "waf_requests")).columns) == 21
    events = read_table(spark, sf01, "trail_events")
    assert len(cloudtrail_detail(events).columns) == 20
    wide = cloudtrail_detail(events, wide=True).columns
    assert len(wide) == 41
    assert "aws.cloudtrail.tlsDetails.cipher_suite" in wide and "aws.cloudtrail.requestParameter" in wide


def test_protocol_number_is_text_before_its_default(spark):
    df = spark.createDataFrame([(None,), (17,)], "protocol bigint")
    df = df.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "protocol" else F.col("protocol")
                     for f in spark.createDataFrame([], schemas.VPC).schema.fields])
    out = [r["aws.vpc.connection.protocol_num"] for r in vpc_detail(df, "protocol").collect()]
    assert out == ["Unknown", "17"]


def test_distinct_rollup_merges_same_second_tuples(spark):
    request = ("203.0.113.5", "US", [], "/", "", "HTTP/1.1", "GET", None)
    row = ("1772409600100", "acl", "ALLOW", 1, request, "src", "ALB", 0, 0, "Default_Action", "REGULAR",
           [], [], [], None, 200, [], None, None, None)
    later = ("1772409600900",) + row[1:]
    df = spark.createDataFrame([row, later, ("1772409601000",) + row[1:]], schemas.WAF)
    assert waf_rollup(df).first()["aws.waf.event_count"] == 3
    assert waf_rollup(df, distinct=True).first()["aws.waf.event_count"] == 2


def test_streams_need_a_checkpoint(spark, scratch):
    folder = scratch.replace("file:", "") + "/in"
    os.makedirs(folder)
    stream = spark.readStream.schema(schemas.VPC).option("sep", " ").csv(folder)
    with pytest.raises(ValueError):
        stream_detail(stream, vpc_detail, scratch + "/out", "")
