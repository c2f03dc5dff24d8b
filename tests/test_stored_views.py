"""Dashboards and volumes read from stored rollups agree with the raw logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logrollup.operators.rollup import VPC_SPEC
from logrollup.plans import cloudtrail, firewall, stored, vpc, waf
from logrollup.session import read_table, shared_dir
from tests.helpers import duck, rows_of, sql_rows

RANGE = {"gte": dt.datetime(2026, 3, 3, 4, 0), "lte": dt.datetime(2026, 3, 3, 9, 55)}


@pytest.mark.parametrize("times", [{}, RANGE], ids=["all", "six hours"])
def test_stored_dashboards_equal_those_over_raw_logs(spark, odd, times):
    got = rows_of(stored.stored_view_dashboards(spark, odd, **times))
    raw = [("vpc", vpc.vpc_dashboard(spark, odd, **times).where("panel != 'top_ports'")),
           ("waf", waf.waf_dashboard(spark, odd, **times)), ("cloudtrail", cloudtrail.ct_dashboard(spark, odd, **times))]
    assert got == sorted(((family, *r) for family, df in raw for r in rows_of(df)), key=repr)


def test_a_time_range_reads_only_its_days(spark, odd):
    view = stored.in_days(stored.store_rollup(spark, odd, "vpc"), **RANGE)
    assert [str(r.dt) for r in view.select("dt").distinct().collect()] == ["2026-03-03"]
    assert "PartitionFilters: [isnotnull(dt" in view._jdf.queryExecution().toString()


def test_volumes_over_time_add_up_to_the_raw_logs(spark, odd):
    views = stored.stored_views_over_time(spark, odd)
    totals = {r.view: (r.n, r.b) for r in views.groupBy("view").agg(F.sum("records").alias("n"), F.sum("bytes").alias("b")).collect()}
    flows = read_table(spark, odd, "flow_logs").where("start is not null")
    assert totals["vpc"] == (flows.count(), flows.agg(F.sum("bytes")).first()[0])
    assert totals["waf"] == (waf.waf_total_requests(spark, odd).first()[0], None)
    assert totals["cloudtrail"] == (cloudtrail.ct_total_events(spark, odd).first()[0], None)
    assert totals["firewall"][0] == firewall.panel_view(read_table(spark, odd, "firewall_events")).count()


def test_volumes_of_views_chosen_by_pattern(spark, odd):
    names = {p: {r.view for r in stored.stored_views_over_time(spark, odd, p).select("view").distinct().collect()}
             for p in ("*a*", "vpc", "v_c", "none*")}
    assert names == {"*a*": {"waf", "cloudtrail", "firewall"}, "vpc": {"vpc"}, "v_c": set(), "none*": set()}


def test_empty_logs_give_empty_views_and_zero_totals(spark, odd, scratch):
    for table in ("flow_logs", "waf_requests", "trail_events", "firewall_events"):
        read_table(spark, odd, table).limit(0).write.parquet(f"{scratch}/{table}.parquet")
    read_table(spark, odd, "country_codes").write.parquet(f"{scratch}/country_codes.parquet")
    panels = rows_of(stored.stored_view_dashboards(spark, scratch))
    assert {(family, panel): value for family, panel, _, value in panels} == {
        ("vpc", "total_flows"): 0, ("waf", "total"): 0, ("waf", "unique_client_ips_exact"): 0, ("cloudtrail", "total"): 0}
    assert stored.stored_views_over_time(spark, scratch).count() == 0
    assert rows_of(firewall.firewall_dashboard(spark, scratch)) == [("total", "", 0)]


FIREWALL_TOPS_SQL = """
WITH e AS (SELECT * FROM firewall_events WHERE regexp_matches(event."timestamp", '^\\d{4}-\\d{2}-\\d{2}T[0-9:.]+(Z|[+]0000)?$')),
p AS (
  SELECT 'by_firewall' AS panel, firewall_name AS item, 1 AS v FROM e UNION ALL
  SELECT 'top_sources', event.src_ip, coalesce(event.netflow.bytes, 0) FROM e UNION ALL
  SELECT 'top_destinations', event.dest_ip, coalesce(event.netflow.bytes, 0) FROM e UNION ALL
  SELECT 'by_app', event.app_proto, 1 FROM e UNION ALL
  SELECT 'alert_actions', event.alert.action, 1 FROM e UNION ALL
  SELECT 'signatures', event.alert.signature, 1 FROM e UNION ALL
  SELECT 'hosts', event.http.hostname, 1 FROM e UNION ALL
  SELECT 'server_names', event.tls.sni, 1 FROM e),
g AS (SELECT panel, item, sum(v)::BIGINT AS value FROM p WHERE item IS NOT NULL GROUP BY ALL)
SELECT panel, item, value FROM g QUALIFY row_number() OVER (PARTITION BY panel ORDER BY value DESC, item) <= 10
UNION ALL SELECT 'total', '', count(*)::BIGINT FROM e
UNION ALL (SELECT 'top_ports', event.dest_port::VARCHAR, count(*)::BIGINT FROM e WHERE event.dest_port IS NOT NULL
           GROUP BY event.dest_port ORDER BY count(*) DESC, event.dest_port LIMIT 10)
"""


def test_firewall_dashboard(spark, odd):
    dash = firewall.firewall_dashboard(spark, odd)
    assert rows_of(dash.where("panel != 'over_time'")) == sql_rows(duck(odd), FIREWALL_TOPS_SQL)
    total = dash.where("panel = 'total'").first().value
    assert dash.where("panel = 'over_time'").agg(F.sum("value")).first()[0] == total
    sources = [r.item for r in dash.where("panel = 'top_sources'").limit(2).collect()]
    chosen = firewall.firewall_dashboard(spark, odd, source=sources)
    assert {r.item for r in chosen.where("panel = 'top_sources'").collect()} == set(sources)
    assert 0 < chosen.where("panel = 'total'").first().value < total


def test_time_range_reaches_the_raw_scan(spark, odd):
    plan = vpc.vpc_total_flows(spark, odd, **RANGE)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(start," in plan and "LessThan(start," in plan


def test_dashboard_panels_read_only_their_part_of_the_shared_aggregate(spark, odd):
    plan = waf.waf_dashboard(spark, odd)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(_gid" in plan


def test_refreshing_one_source_leaves_another_readable(spark, odd, sf01):
    first = stored.store_rollup(spark, odd, "vpc")
    stored.store_rollup(spark, sf01, "vpc")
    assert first.agg(F.sum(f"`{VPC_SPEC.prefix}total_count`")).first()[0] == vpc.vpc_total_flows(spark, odd).first()[0]
    assert shared_dir(spark) in first.inputFiles()[0]
