"""Broken lines of raw JSON logs are set aside unchanged; the lines are made up."""

from __future__ import annotations

from pyspark.sql.types import StructType

from logrollup.plans.ingest import load_json_lines, loaded_counts
from logrollup.sources import schemas
from logrollup.sources.store import Store

WHOLE = ['{"action": "ALLOW", "httpRequest": {"uri": "/a"}}', '{"action": "ALLOW", "httpRequest": {"uri": "/a"}}', "{}", '{"unknown": 1}']
BROKEN = ['{"action": "ALLOW", "httpRequest": {"uri": "/a"}', '{"action": "AL', "no json", "[1, 2"]


def test_broken_lines_are_set_aside_unchanged(spark, scratch):
    store = Store(spark, scratch + "/store")
    spark.createDataFrame([(x,) for x in [*WHOLE, "", *BROKEN[:2]]], "value string").write.text(scratch + "/in/a")
    load_json_lines(store, "waf", scratch + "/in")
    spark.createDataFrame([(x,) for x in BROKEN[2:]], "value string").write.text(scratch + "/in/b")
    for _ in range(2):  # loading again changes nothing
        load_json_lines(store, "waf", scratch + "/in")
    rows = store.read("waf", StructType.fromDDL(schemas.WAF))
    assert sorted(r.action or "" for r in rows.collect()) == ["", "", "ALLOW", "ALLOW"]
    aside = store.read("quarantine", StructType.fromDDL("family string, line string"))
    assert sorted((r.family, r.line) for r in aside.collect()) == sorted(("waf", x) for x in BROKEN)
    assert sorted(map(tuple, loaded_counts(store, ["waf", "firewall"]).collect())) == [("firewall", 0, 0, 0), ("waf", 8, 4, 4)]


def test_loaded_lines_are_written_where_they_were_read(spark, scratch):
    store = Store(spark, scratch + "/store")
    spark.createDataFrame([(WHOLE[0],)] * 4000, "value string").repartition(4).write.text(scratch + "/in")
    load_json_lines(store, "waf", scratch + "/in")
    rows = store.read("waf", StructType.fromDDL(schemas.WAF))
    assert rows.count() == 4000 and len(rows.inputFiles()) > 1  # a shuffle would gather equal rows in one file


def test_each_line_is_parsed_once(spark, scratch):
    from logrollup.plans import quality

    plan = quality.unwrap_requests(spark.createDataFrame([], schemas.WAF_ENVELOPE))[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
