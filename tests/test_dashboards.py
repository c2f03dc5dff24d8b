"""Dashboards equal their separate panel queries, and their filters narrow every panel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logrollup.functions.columns import iso_seconds_text
from logrollup.plans import cloudtrail, vpc, waf


def long(df, panel, item, value):
    return {(panel, r[0] or "", r[1]) for r in df.select(item, F.col(value).cast("bigint")).collect()}


def test_flow_dashboard_equals_separate_panels(spark, sf01):
    dash = {(r["panel"], r["item"], r["value"]) for r in vpc.vpc_dashboard(spark, sf01).collect()}
    expected = set()
    expected |= long(vpc.vpc_total_flows(spark, sf01), "total_flows", F.lit(""), "total_flows")
    expected |= long(vpc.vpc_flows_by_action(spark, sf01), "flows_by_action", F.col("action"), "flows")
    expected |= long(vpc.vpc_over_time(spark, sf01), "over_time", iso_seconds_text(F.col("bucket_start")), "flows")
    expected |= long(vpc.vpc_flow_diagram(spark, sf01), "flow_diagram",
                     F.concat_ws(" / ", "srcaddr", "dstaddr"), "bytes")
    expected |= long(vpc.vpc_top_talkers(spark, sf01), "top_talkers", F.col("srcaddr"), "total_bytes")
    expected |= long(vpc.vpc_top_destinations(spark, sf01), "top_destinations", F.col("dstaddr"), "total_bytes")
    expected |= long(vpc.vpc_top_ports(spark, sf01), "top_ports", F.col("dstport").cast("string"), "flows")
    assert dash == expected


def test_waf_dashboard_equals_separate_panels(spark, sf01):
    dash = {(r["panel"], r["item"], r["requests"]) for r in waf.waf_dashboard(spark, sf01).collect()}
    expected = set()
    expected |= long(waf.waf_total_requests(spark, sf01), "total", F.lit(""), "total_requests")
    expected |= long(waf.waf_requests_by_action(spark, sf01), "by_action", F.col("action"), "requests")
    expected |= long(waf.waf_total_blocked(spark, sf01), "total_blocked", F.col("action"), "requests")
    expected |= long(waf.waf_request_history(spark, sf01), "request_history",
                     F.concat_ws(" / ", iso_seconds_text(F.col("bucket_start")), F.col("action")), "requests")
    expected |= long(waf.waf_by_acl(spark, sf01), "by_acl", F.col("webacl_id"), "requests")
    expected |= long(waf.waf_by_rule(spark, sf01), "by_rule", F.col("rule_id"), "requests")
    expected |= long(waf.waf_by_source(spark, sf01), "by_source", F.col("source_id"), "requests")
    expected |= long(waf.waf_country_map(spark, sf01), "country_map", F.col("country_code"), "requests")
    expected |= long(waf.waf_top_client_ips(spark, sf01), "top_client_ips", F.col("client_ip"), "requests")
    expected |= long(waf.waf_top_rules(spark, sf01), "top_rules", F.col("rule_id"), "requests")
    expected |= long(waf.waf_http_methods(spark, sf01), "http_methods", F.col("method"), "requests")
    expected |= long(waf.waf_unique_client_ips_exact(spark, sf01), "unique_client_ips_exact", F.lit(""),
                     "unique_client_ips")
    expected |= long(waf.waf_top_countries(spark, sf01), "top_countries", F.col("country"), "requests")
    expected |= long(waf.waf_top_uris(spark, sf01), "top_uris", F.col("uri"), "requests")
    assert dash == expected


def test_audit_dashboard_equals_separate_panels(spark, sf01):
    dash = {(r["panel"], r["item"], r["events"]) for r in cloudtrail.ct_dashboard(spark, sf01).collect()}
    expected = set()
    expected |= long(cloudtrail.ct_total_events(spark, sf01), "total", F.lit(""), "total_events")
    expected |= long(cloudtrail.ct_events_over_time(spark, sf01), "over_time",
                     iso_seconds_text(F.col("bucket_start")), "events")
    for panel, fn, key in [("by_account", cloudtrail.ct_by_account, "account_id"),
                           ("by_category", cloudtrail.ct_by_category, "category"),
                           ("by_region", cloudtrail.ct_by_region, "region"),
                           ("top_apis", cloudtrail.ct_top_apis, "event_name"),
                           ("top_services", cloudtrail.ct_top_services, "event_source"),
                           ("top_source_ips", cloudtrail.ct_top_source_ips, "source_ip")]:
        expected |= long(fn(spark, sf01), panel, F.col(key), "events")
    expected |= long(cloudtrail.ct_top_users(spark, sf01), "top_users",
                     F.concat_ws(" / ", "issuer_name", "issuer_arn", "account_id", "issuer_type"), "events")
    assert dash == expected


def test_dashboard_filters_apply_to_every_panel(spark, sf01):
    gte, lte = dt.datetime(2026, 3, 3, 0, 0), dt.datetime(2026, 3, 3, 5, 55)
    dash = waf.waf_dashboard(spark, sf01, gte=gte, lte=lte, country=["US", "DE"], rule_type="REGULAR")
    total = dash.where("panel = 'total'").first()["requests"]
    view = waf.base_view(waf.read_table(spark, sf01, "waf_requests"))
    expected = view.where(F.col("start_time").between(gte, lte) & F.col("country").isin("US", "DE")
                          & (F.col("rule_type") == "REGULAR")).count()
    assert total == expected > 0
    by_action = dash.where("panel = 'by_action'").agg(F.sum("requests")).first()[0]
    assert by_action <= total
    countries = {r["item"] for r in dash.where("panel = 'top_countries'").collect()}
    assert countries <= {"US", "DE"}


def test_total_is_zero_when_nothing_matches(spark, sf01):
    dash = cloudtrail.ct_dashboard(spark, sf01, account=["no-such-account"])
    rows = dash.collect()
    assert [(r["panel"], r["events"]) for r in rows] == [("total", 0)]


def test_panels_run_on_stored_rollups(spark, sf01, scratch):
    from logrollup.plans.cloudtrail import cloudtrail_rollup_refresh
    from logrollup.plans.vpc import vpc_rollup_refresh

    stored = vpc_rollup_refresh(spark, sf01, scratch + "/vpc")
    over_rollup = vpc.top_talkers(vpc.rollup_as_view(stored))
    assert sorted(tuple(r) for r in over_rollup.collect()) == sorted(
        tuple(r) for r in vpc.vpc_top_talkers(spark, sf01).collect())
    trail = cloudtrail.rollup_as_view(cloudtrail_rollup_refresh(spark, sf01, scratch + "/ct"))
    assert cloudtrail.total_events(trail).first()[0] == cloudtrail.ct_total_events(spark, sf01).first()[0]
    requests = waf.rollup_as_view(waf.waf_rollup_refresh(spark, sf01, scratch + "/waf"))
    assert waf.total_requests(requests).first()[0] == waf.waf_total_requests(spark, sf01).first()[0]
    assert sorted(tuple(r) for r in waf.top_uris(requests).collect()) == sorted(
        tuple(r) for r in waf.waf_top_uris(spark, sf01).collect())


def test_command_line_lists_and_runs_jobs(spark, sf01, scratch, capsys):
    from logrollup.__main__ import jobs, main

    registry = jobs()
    assert {"vpc_top_talkers", "waf_dashboard", "ct_top_users", "flow_preview"} <= set(registry)
    main(["--list"])
    assert "waf_top_uris" in capsys.readouterr().out
    main(["waf_top_uris", sf01, "--out", scratch + "/uris", "--param", "n=3"])
    assert spark.read.parquet(scratch + "/uris").count() == 3


def test_flow_and_audit_dashboard_filters(spark, sf01):
    gte, lte = dt.datetime(2026, 3, 2, 12, 0), dt.datetime(2026, 3, 3, 12, 0)
    dash = vpc.vpc_dashboard(spark, sf01, gte=gte, lte=lte, protocol=["6"], action=["ACCEPT", "-"])
    view = vpc.base_view(vpc.read_table(spark, sf01, "flow_logs"))
    expected = view.where(F.col("start_time").between(gte, lte) & (F.col("protocol") == 6)
                          & F.col("action").isin("ACCEPT", "-")).count()
    assert dash.where("panel = 'total_flows'").first()["value"] == expected > 0
    assert {r["item"] for r in dash.where("panel = 'flows_by_action'").collect()} <= {"ACCEPT", "-"}

    accounts = [r["account_id"] for r in cloudtrail.ct_by_account(spark, sf01, n=2).collect()]
    audit = cloudtrail.ct_dashboard(spark, sf01, account=accounts)
    got = {r["item"]: r["events"] for r in audit.where("panel = 'by_account'").collect()}
    assert set(got) == set(accounts)
    assert audit.where("panel = 'total'").first()["events"] == sum(got.values())


def test_dashboard_with_automatic_bucket_width(spark, sf01):
    auto = {(r["panel"], r["item"], r["events"]) for r in cloudtrail.ct_dashboard(spark, sf01, interval="auto").collect()}
    hourly = {(r["panel"], r["item"], r["events"]) for r in cloudtrail.ct_dashboard(spark, sf01).collect()}
    assert auto == hourly


def test_request_history_scope_in_dashboard(spark, sf01):
    dash = waf.waf_dashboard(spark, sf01, history_scope="bucket").where("panel = 'request_history'")
    got = {(r["item"], r["requests"]) for r in dash.collect()}
    per_bucket = waf.waf_request_history_by_bucket(spark, sf01)
    expected = {(f"{r['bucket_start']:%Y-%m-%dT%H:%M:%S} / {r['action']}", r["requests"]) for r in per_bucket.collect()}
    assert got == expected
