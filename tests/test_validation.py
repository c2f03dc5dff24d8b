"""Data checks compared with brute-force Python over the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import json

from pyspark.sql import functions as F

from logrollup.plans import quality
from logrollup.session import read_table


def key_paths(text):
    """Brute-force key paths of one JSON object text, written with plain Python."""
    if text is None:
        return []
    try:
        doc = json.loads(text)
    except ValueError:
        return []
    if not isinstance(doc, dict):
        return []
    seen = set()

    def walk(value, prefix):
        if isinstance(value, dict):
            for k, v in value.items():
                p = f"{prefix}.{k}" if prefix else k
                seen.add(p)
                walk(v, p)
        elif isinstance(value, list):
            for item in value:
                walk(item, prefix + "[]")

    walk(doc, "")
    return sorted(seen)


def test_key_paths_helper():
    doc = '{"a": 1, "b": {"c": [{"d": null}, {"e": 2}], "f": []}, "g": null}'
    assert key_paths(doc) == ["a", "b", "b.c", "b.c[].d", "b.c[].e", "b.f", "g"]
    assert key_paths("[1, 2]") == [] and key_paths('{"a":') == [] and key_paths(None) == []


def test_key_path_column_on_nested_lists(spark):
    from logrollup.functions.json_paths import json_key_paths

    # Made-up messages: nested lists, a null value, a truncated text and a list at the top.
    texts = ['{"a": 1, "b": {"c": [{"d": null}, {"e": [[{"f": 2}]]}], "g": []}, "h": null}',
             '{"a": {}}', '{"a":', '[1, 2]', None]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = [sorted(r[0]) for r in df.select(json_key_paths(F.col("m"))).collect()]
    assert got == [sorted(key_paths(t)) for t in texts]
    assert got[0] == ["a", "b", "b.c", "b.c[].d", "b.c[].e", "b.c[].e[][].f", "b.g", "h"]


def test_field_coverage_counts_messages_per_path(spark, sf01):
    got = {r["path"]: (r["messages"], r["expected"]) for r in quality.waf_field_coverage(spark, sf01).collect()}
    env = read_table(spark, sf01, "waf_envelopes").select("message").collect()
    counts = collections.Counter()
    for (m,) in env:
        if m is not None and m.lstrip().startswith("{"):
            try:
                json.loads(m)
            except ValueError:
                continue
            counts.update(key_paths(m))
    for path in quality.WAF_ROLLUP_PATHS:
        counts.setdefault(path, 0)
    assert {p: c for p, (c, _) in got.items()} == dict(counts)
    assert {p for p, (_, e) in got.items() if e} == set(quality.WAF_ROLLUP_PATHS)


def brute_late(rows, delay):
    """rows: (requestId, event_time_seconds, ingestion_ms); returns late rows as the stream sees them."""
    out = []
    for rid, ev, ing in rows:
        earlier = [e for _, e, i in rows if i < ing]
        if not earlier:
            continue
        mark = max(earlier) - delay
        if ev < mark:
            out.append((rid, ev, ing, mark, mark - ev))
    return sorted(out, key=repr)


def test_late_rows_match_brute_force(spark, sf01):
    arrivals = quality.export_arrivals(read_table(spark, sf01, "waf_envelopes"))
    rows = [(r["requestId"], int(r["event_time"].replace(tzinfo=dt.timezone.utc).timestamp()), r["ingestion_ms"])
            for r in arrivals.collect()]
    got = quality.late_requests(arrivals, delay_seconds=60, bucket_seconds=60).collect()
    as_tuples = sorted(((r["requestId"], int(r["event_time"].replace(tzinfo=dt.timezone.utc).timestamp()),
                         int(r["ingestion_time"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000 + 0.5),
                         int(r["watermark"].replace(tzinfo=dt.timezone.utc).timestamp()), r["lag_seconds"])
                        for r in got), key=repr)
    assert as_tuples == brute_late(rows, 60)
    assert len(as_tuples) > 0


def test_late_rows_do_not_depend_on_bucket_width(spark, sf01):
    arrivals = quality.export_arrivals(read_table(spark, sf01, "waf_envelopes"))
    a = sorted(tuple(r) for r in quality.late_requests(arrivals, bucket_seconds=60).collect())
    b = sorted(tuple(r) for r in quality.late_requests(arrivals, bucket_seconds=3600).collect())
    assert a == b


def test_profile_flags_a_schema_that_does_not_match(spark):
    # Read flow-shaped rows with a schema whose field name the data lacks.
    df = spark.createDataFrame([("a", None), ("-", None)], "srcAddr string, dstaddr string")
    got = {r["column_name"]: r for r in quality.profile_columns(df).collect()}
    assert got["dstaddr"]["all_null"] and not got["srcAddr"]["all_null"]
    assert got["srcAddr"]["dashes"] == 1


def test_flow_profile_counts(spark, sf01):
    flows = read_table(spark, sf01, "flow_logs")
    got = {r["column_name"]: r for r in quality.flow_log_profile(spark, sf01).collect()}
    assert got["srcAddr"]["nulls"] == flows.where(F.col("srcAddr").isNull()).count()
    assert got["srcAddr"]["dashes"] == flows.where(F.col("srcAddr") == "-").count()
    assert got["bytes"]["dashes"] == 0 and got["bytes"]["rows"] == flows.count()


def test_trail_profile_counts_leaves_under_null_structs(spark, sf01):
    events = read_table(spark, sf01, "trail_events")
    got = {r["field_path"]: r for r in quality.trail_profile(spark, sf01).collect()}
    path = "userIdentity.sessionContext.sessionIssuer.arn"
    assert got[path]["nulls"] == events.where(F.col(path).isNull()).count()
    assert got["eventID"]["required"] and not got[path]["required"]
    assert "userIdentity.sessionContext.webIdFederationData" in got


def test_rollup_reduction_counts_the_stored_rows(spark, scratch):
    flows = "start bigint, action string, srcAddr string, dstAddr string, protocol bigint, bytes bigint, packets bigint"
    rows = [(60, "ACCEPT", source, "10.0.0.2", 6, 1, 1) for source in (None, "0.0.0.0", "10.0.0.1")]
    spark.createDataFrame(rows, flows).write.parquet(scratch + "/flow_logs.parquet")
    got = {r.dimension: r for r in quality.vpc_rollup_reduction(spark, scratch).collect()}
    assert {r.rollup_rows for r in got.values()} == {2}
    assert got["srcaddr"].distinct_values == got["*"].distinct_values == 3


def test_rollup_reduction_is_consistent(spark, sf01):
    got = {r["dimension"]: r for r in quality.vpc_rollup_reduction(spark, sf01).collect()}
    flows = read_table(spark, sf01, "flow_logs").where(F.col("start").isNotNull())
    assert got["*"]["raw_rows"] == flows.count()
    assert got["*"]["distinct_values"] == got["*"]["rollup_rows"]
    assert got["action"]["distinct_values"] == flows.select("action").distinct().count()


def test_export_counts_match_the_quarantine(spark, sf01):
    from logrollup.sources.readers import unwrap_export

    counts = quality.waf_export_counts(spark, sf01).first()
    parsed, quarantine = unwrap_export(read_table(spark, sf01, "waf_envelopes"))
    assert (counts["parsed"], counts["quarantined"]) == (parsed.count(), quarantine.count())
    assert counts["quarantined"] > 0


def test_export_unwrap_writes_the_unreadable_envelopes_unchanged(spark, sf01, odd, scratch):
    for folder in (sf01, odd):
        target = scratch + "/" + folder.rstrip("/").split("/")[-1]
        requests = quality.waf_export_unwrap(spark, folder, quarantine_path=target)
        env = read_table(spark, folder, "waf_envelopes")
        quarantine = spark.read.parquet(target)
        counts = quality.waf_export_counts(spark, folder).first()
        assert (requests.count(), quarantine.count()) == (counts["parsed"], counts["quarantined"])
        assert quarantine.columns == env.columns
        assert quarantine.exceptAll(env).count() == 0


def test_coverage_counts_keys_that_lists_of_mixed_values_hide(spark):
    from logrollup.operators.validation import path_coverage

    texts = ['{"a": [1, {"b": 2}]}', '{"a": [1, {"c": 2}]}', '{"a": [{"b": 1}, {"c": null}]}', '{"a": [{"c": 7}, {"b": 1}]}', '{"x": {"y z": 1}}']
    found = path_coverage(spark.createDataFrame([(t,) for t in texts], "m string"), "m", ["a", "q"])
    assert {r.path: (r.messages, r.expected) for r in found.collect()} == {
        "a": (4, True), "a[].b": (3, False), "a[].c": (3, False), "x": (1, False), "x.y z": (1, False), "q": (0, True)}
