"""Every job with a DuckDB statement returns exactly that statement's rows.

Run on the regular tables and on the copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from logrollup.plans import addresses, cloudtrail, firewall, gaps, quality, trails, unique, vpc, waf
from tests.helpers import duck, rows_of, sql_rows

CASES = [
    (vpc, "vpc_top_talkers"), (vpc, "vpc_top_destinations"), (vpc, "vpc_total_flows"),
    (vpc, "vpc_flows_by_action"), (vpc, "vpc_over_time"), (vpc, "vpc_flow_diagram"),
    (vpc, "vpc_heat_map"), (vpc, "vpc_top_ports"), (vpc, "vpc_bytes_per_flow"), (vpc, "vpc_controls"),
    (waf, "waf_total_requests"), (waf, "waf_requests_by_action"), (waf, "waf_total_blocked"),
    (waf, "waf_request_history"), (waf, "waf_request_history_by_bucket"), (waf, "waf_by_acl"),
    (waf, "waf_by_rule"), (waf, "waf_by_source"), (waf, "waf_country_map"), (waf, "waf_top_client_ips"),
    (waf, "waf_top_rules"), (waf, "waf_http_methods"), (waf, "waf_unique_client_ips_exact"),
    (waf, "waf_top_countries"), (waf, "waf_top_countries_missing"), (waf, "waf_top_uris"),
    (waf, "waf_top_hosts"), (waf, "waf_top_user_agents"), (waf, "waf_by_matching_rule"),
    (waf, "waf_action_by_host_uri"), (waf, "waf_labels_by_host_uri"), (waf, "waf_by_uri_args"),
    (waf, "waf_controls"),
    (cloudtrail, "ct_total_events"), (cloudtrail, "ct_events_over_time"), (cloudtrail, "ct_by_account"),
    (cloudtrail, "ct_by_category"), (cloudtrail, "ct_by_region"), (cloudtrail, "ct_top_apis"),
    (cloudtrail, "ct_top_services"), (cloudtrail, "ct_top_source_ips"), (cloudtrail, "ct_top_users"),
    (cloudtrail, "ct_read_write_over_time"), (cloudtrail, "ct_controls"),
    (cloudtrail, "cloudtrail_compact_flatten"), (quality, "flow_log_profile"),
    (quality, "vpc_rollup_reduction"), (quality, "waf_export_unwrap"), (quality, "waf_late_rows"),
    (firewall, "firewall_rollup_refresh"), (vpc, "vpc_rollup_refresh"), (vpc, "vpc_minute_rollup"),
    (vpc, "vpc_port_rollup"), (vpc, "vpc_mib_rollup"), (cloudtrail, "cloudtrail_rollup_refresh"),
    (cloudtrail, "cloudtrail_compact_rollup"), (waf, "waf_rollup_refresh"), (waf, "waf_distinct_rollup"),
    (vpc, "vpc_flow_detail"), (vpc, "vpc_extended_detail"), (quality, "waf_export_counts"),
    (waf, "waf_null_rollup"), (cloudtrail, "cloudtrail_null_rollup"), (addresses, "address_activity"),
    (firewall, "firewall_alert_traffic"), (trails, "blocked_client_trail"), (trails, "role_api_use"), (gaps, "flow_log_gaps"),
]


@pytest.fixture(scope="module")
def cons(sf01, odd):
    return {"sf0.01": (sf01, duck(sf01)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql(spark, cons, module, name, where):
    folder, con = cons[where]
    got = rows_of(getattr(module, name)(spark, folder))
    expected = sql_rows(con, getattr(module, name.upper() + "_SQL"))
    assert got == expected


def test_flow_preview_matches_sql(spark, cons):
    from logrollup.plans.quality import flow_preview

    for folder, con in cons.values():
        assert rows_of(flow_preview(spark, folder)) == sql_rows(con, quality.FLOW_PREVIEW_SQL)


def test_approximate_unique_clients_within_tolerance(spark, cons):
    for folder, con in cons.values():
        approx = waf.waf_unique_client_ips(spark, folder).first()["unique_client_ips"]
        exact = sql_rows(con, waf.WAF_UNIQUE_CLIENT_IPS_EXACT_SQL)[0][0]
        assert abs(approx - exact) <= 0.15 * exact


def test_stored_unique_addresses_within_tolerance(spark, cons):
    for folder, con in cons.values():
        got = {r[:3]: r[3:] for r in rows_of(unique.stored_unique_addresses(spark, folder))}
        exact = {r[:3]: r[3:] for r in sql_rows(con, unique.EXACT_UNIQUE_ADDRESSES_SQL)}
        assert got.keys() == exact.keys()
        for key, (records, addresses) in exact.items():
            assert got[key][0] == records and abs(got[key][1] - addresses) <= 0.15 * addresses


@pytest.mark.parametrize("measure,order", [("flows", "count(*)"), ("packets", "coalesce(sum(packets), 0)")])
def test_top_talkers_rank_by_any_measure(spark, cons, measure, order):
    folder, con = cons["sf0.01"]
    sql = vpc.VPC_TOP_TALKERS_SQL.replace("ORDER BY coalesce(sum(bytes), 0) DESC", f"ORDER BY {order} DESC")
    assert sql != vpc.VPC_TOP_TALKERS_SQL
    assert rows_of(vpc.vpc_top_talkers(spark, folder, measure=measure)) == sql_rows(con, sql)


def test_controls_with_a_prefix(spark, cons):
    folder, con = cons["sf0.01"]
    sql = vpc.VPC_CONTROLS_SQL.replace("FROM p WHERE value IS NOT NULL", "FROM p WHERE value IS NOT NULL AND starts_with(value, '10.')")
    assert sql != vpc.VPC_CONTROLS_SQL
    got = rows_of(vpc.vpc_controls(spark, folder, prefix="10."))
    assert got == sql_rows(con, sql) and len(got) > 0
