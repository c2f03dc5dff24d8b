"""Readers round-trip real files written from the stored tables; registration is idempotent."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logrollup.operators.flatten import flatten, flatten_dotted
from logrollup.plans import ingest
from logrollup.session import read_table
from logrollup.sources import schemas
from logrollup.sources.catalog import register_table, register_tables
from logrollup.sources.readers import from_flat, read_firewall, read_waf_export, unwrap_export
from tests.helpers import norm


def multiset(df):
    return sorted((repr(norm(tuple(r))) for r in df.collect()))


def test_flow_text_round_trip(spark, sf01, scratch):
    flows = read_table(spark, sf01, "flow_logs")
    root = scratch + "/flows"
    (flows.withColumn("shard", F.pmod(F.xxhash64("interfaceId"), F.lit(3)))
        .write.partitionBy("shard").option("sep", " ").option("nullValue", "-").csv(root))
    got = ingest.ingest_vpc(spark, root, "test_flow_text")
    strings = [f.name for f in flows.schema.fields if f.dataType.simpleString() == "string"]
    expected = flows.withColumns({c: F.coalesce(F.col(c), F.lit("-")) for c in strings})
    assert multiset(got) == multiset(expected)
    assert spark.table("test_flow_text").count() == flows.count()


def test_waf_json_lines_round_trip(spark, sf01, scratch):
    waf = read_table(spark, sf01, "waf_requests")
    root = scratch + "/waf"
    waf.write.json(root + "/a/b")
    got = ingest.ingest_waf(spark, root, "test_waf_lines")
    assert got.schema.simpleString() == spark.createDataFrame([], schemas.WAF).schema.simpleString()
    assert multiset(got) == multiset(waf)


def test_compact_multiline_round_trip_and_flatten(spark, sf01, scratch):
    compact = read_table(spark, sf01, "trail_compact")
    root = scratch + "/compact"
    docs = compact.select(F.to_json(F.struct(*compact.columns)).alias("d"),
                          F.pmod(F.xxhash64("eventID"), F.lit(4)).alias("f"))
    docs.groupBy("f").agg(F.concat(F.lit("[\n"), F.concat_ws(",\n", F.collect_list("d")), F.lit("\n]")).alias("v")) \
        .select("v", "f").write.partitionBy("f").text(root)
    got = ingest.ingest_cloudtrail_compact(spark, root, "test_compact")
    assert multiset(got) == multiset(compact)
    flat = flatten(got)
    assert len(flat.columns) == 33
    r = flat.where(F.col("resources_ARN").isNotNull() & (F.size("resources_ARN") > 0)).first()
    assert isinstance(r["resources_ARN"], list)


def test_firewall_json_array(spark, scratch):
    # Made-up firewall events: one array file, the second event mostly empty.
    text = ('[\n{"firewall_name": "fw", "availability_zone": "az", "event_timestamp": "1",'
            ' "event": {"timestamp": "2026-03-02T00:00:01.000001+0000", "src_port": 5}},\n'
            '{"availability_zone": "az", "event_timestamp": "2", "event": {}}\n]')
    os.makedirs(scratch.replace("file:", ""), exist_ok=True)
    with open(scratch.replace("file:", "") + "/fw.json", "w") as fh:
        fh.write(text)
    rows = read_firewall(spark, scratch).collect()
    assert len(rows) == 2 and rows[0]["event"]["src_port"] == 5 and rows[1]["firewall_name"] is None


def test_export_unwrap_quarantines_bad_messages(spark):
    # Made-up envelopes: a good message, a truncated one, a list, a null.
    env = spark.createDataFrame([
        ("1", "g", "s", '{"timestamp": 1772409600123, "action": "BLOCK", "extra": 1,'
                        ' "httpRequest": {"clientIp": "203.0.113.9", "uri": "/caf\\u00e9"}}'),
        ("2", "g", "s", '{"timestamp": 17724'),
        ("3", "g", "s", "[1, 2]"),
        ("4", "g", "s", None),
    ], schemas.WAF_ENVELOPE)
    parsed, quarantine = unwrap_export(env)
    p = parsed.select("request.*").first()
    assert p["timestamp"] == "1772409600123" and p["httpRequest"]["uri"] == "/café"
    assert sorted(r["ingestionTime"] for r in quarantine.collect()) == ["2", "3", "4"]


def test_waf_export_reader_with_other_message_field(spark, scratch):
    env = spark.createDataFrame([("1", "g", "s", '{"action": "ALLOW"}')], "ingestionTime string, log string, "
                                "logStream string, `@message` string")
    env.write.json(scratch + "/env")
    assert read_waf_export(spark, scratch + "/env", "@message").first()["action"] == "ALLOW"
    assert read_waf_export(spark, scratch + "/env").count() == 0


def test_from_flat_rebuilds_nested_layout(spark):
    flat = spark.createDataFrame([("1772409600000", "ALLOW", "203.0.113.1")],
                                 "timestamp string, action string, `httpRequest.clientIp` string")
    nested = from_flat(flat, "waf")
    r = nested.first()
    assert r["httpRequest"]["clientIp"] == "203.0.113.1" and r["httpRequest"]["uri"] is None
    assert nested.schema["httpRequest"].dataType.simpleString().startswith("struct<clientIp:string")


def test_dotted_rollup_equals_the_nested_one(spark, odd):
    from logrollup.functions.columns import path
    from logrollup.operators.rollup import WAF_SPEC, short_names, waf_rollup
    from logrollup.plans.waf import dotted_rollup

    requests = read_table(spark, odd, "waf_requests")
    fields = ["timestamp", "webaclId", "action", "httpRequest.clientIp", "httpRequest.country", "httpRequest.uri",
              "httpRequest.httpMethod", "httpSourceId", "terminatingRuleId", "terminatingRuleType", "ruleGroupList.ruleId"]
    flat = requests.select(*[path(f).alias(f) for f in fields])
    assert multiset(dotted_rollup(flat)) == multiset(short_names(waf_rollup(requests, defaults=True), WAF_SPEC))


def test_dotted_list_fields_tell_missing_from_empty_lists(spark):
    flat = spark.createDataFrame([(0, ["a", None]), (1, []), (2, None)], "formatVersion int, `ruleGroupList.ruleId` array<string>")
    lists = {r.formatVersion: r.ruleGroupList for r in from_flat(flat, "waf").collect()}
    assert [e.ruleId for e in lists[0]] == ["a", None] and lists[1] == [] and lists[2] is None


def test_dotted_flatten_numbers_list_positions(spark):
    df = spark.createDataFrame([([("arn:1", "111", "T"), ("arn:2", "222", "T")],), ([],)],
                               "resources array<struct<ARN:string,accountId:string,type:string>>")
    out = flatten_dotted(df, 2)
    assert out.columns[:3] == ["resources.0.ARN", "resources.0.accountId", "resources.0.type"]
    rows = out.collect()
    assert rows[0]["resources.1.ARN"] == "arn:2" and rows[1]["resources.0.ARN"] is None


def test_register_twice_changes_nothing(spark, scratch):
    spark.createDataFrame([(1, "a")], "version int, account_id string").write.parquet(scratch + "/ext")
    first = register_tables(spark, {"test_ext_twice": ("vpc_extended", scratch + "/ext")}).collect()
    register_table(spark, "test_ext_twice", "vpc_extended", scratch + "/ext")
    second = register_tables(spark, {"test_ext_twice": ("vpc_extended", scratch + "/ext")}).collect()
    assert first == second
    assert first[0]["column_count"] == 29 and first[0]["row_count"] == 1


def test_read_views_by_list_and_pattern(spark, scratch):
    from logrollup.sources.views import read_views

    spark.createDataFrame([(1, "a")], "n int, k string").write.parquet(scratch + "/views/one")
    spark.createDataFrame([(2, 3.5)], "n int, extra double").write.parquet(scratch + "/views/two")
    listed = read_views(spark, [scratch + "/views/one", scratch + "/views/two"])
    assert sorted(listed.columns) == ["extra", "k", "n"] and listed.count() == 2
    matched = read_views(spark, scratch + "/views/*")
    assert sorted(matched.columns) == ["extra", "k", "n"] and matched.count() == 2


def test_audit_records_envelope_and_extended_flows(spark, sf01, scratch):
    from logrollup.sources.readers import read_cloudtrail, read_vpc_extended

    events = read_table(spark, sf01, "trail_events").limit(50)
    wrapped = events.agg(F.to_json(F.struct(F.collect_list(F.struct(*events.columns)).alias("Records"))).alias("v"))
    wrapped.write.text(scratch + "/records")
    got = read_cloudtrail(spark, scratch + "/records", records_key="Records")
    assert multiset(got) == multiset(events)

    read_table(spark, sf01, "flow_logs_ext").write.parquet(scratch + "/ext")
    ext = read_vpc_extended(spark, scratch + "/ext")
    assert {"accountId", "srcAddr", "logStatus", "pkt_srcaddr", "traffic_path"} <= set(ext.columns)
    assert ext.count() == read_table(spark, sf01, "flow_logs_ext").count()


def test_dotted_source_round_trip_gives_the_same_rollup(spark, sf01):
    from logrollup.operators.rollup import cloudtrail_rollup

    events = read_table(spark, sf01, "trail_events")
    rebuilt = from_flat(flatten_dotted(events, 1), "cloudtrail")
    assert multiset(cloudtrail_rollup(rebuilt, defaults=True)) == multiset(cloudtrail_rollup(events, defaults=True))
