"""Physical plans: one shuffle per rollup, pruned scans, pushed filters, bounded tops, no Python."""

from __future__ import annotations

import contextlib
import io
import re

from logrollup.operators.rollup import vpc_rollup
from logrollup.plans import cloudtrail, vpc, waf
from logrollup.session import read_table


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def shuffles(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange\s*$", text, flags=re.M))


def test_rollup_is_one_shuffle_with_partial_aggregate(spark, sf01):
    text = plan(vpc_rollup(read_table(spark, sf01, "flow_logs"), defaults=True, unit="bytes"))
    assert shuffles(text) == 1
    assert "partial_count" in text and "partial_sum" in text
    assert "PushedFilters: [IsNotNull(start), GreaterThanOrEqual(start,0), LessThanOrEqual(start,253402300799)]" in text


def test_scan_reads_only_the_needed_columns(spark, sf01):
    text = plan(vpc.vpc_top_ports(spark, sf01))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "dstPort" in schema and "interfaceId" not in schema and "accountId" not in schema
    nested = plan(waf.waf_top_uris(spark, sf01))
    assert "ReadSchema: struct<timestamp:string,httpRequest:struct<uri:string>>" in nested


def test_single_top_panel_is_one_shuffle_and_a_bounded_top(spark, sf01):
    text = plan(cloudtrail.ct_top_apis(spark, sf01))
    assert shuffles(text) == 1
    assert "TakeOrderedAndProject" in text


def test_per_parent_tops_limit_before_the_shuffle(spark, sf01):
    text = plan(waf.waf_request_history_by_bucket(spark, sf01))
    first_limit = text.index("WindowGroupLimit")
    assert text.count("WindowGroupLimit") >= 2
    assert "Exchange" in text[first_limit:]


def test_panels_stay_in_the_jvm(spark, sf01):
    for df in (vpc.vpc_top_talkers(spark, sf01), waf.waf_top_hosts(spark, sf01),
               waf.waf_labels_by_host_uri(spark, sf01), cloudtrail.ct_read_write_over_time(spark, sf01)):
        text = plan(df)
        assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_broadcasts_are_bounded_by_requested_sizes(spark, sf01):
    text = plan(vpc.vpc_heat_map(spark, sf01))
    # Both broadcast sides come from a top-10 (TakeOrderedAndProject), never from raw rows.
    assert len(re.findall(r"^\(\d+\) BroadcastExchange", text, flags=re.M)) == 2
    assert len(re.findall(r"^\(\d+\) TakeOrderedAndProject", text, flags=re.M)) == 2


def test_dashboard_panels_read_the_written_aggregate_not_the_raw_table(spark, sf01):
    text = plan(waf.waf_dashboard(spark, sf01))
    locations = re.findall(r"Location: InMemoryFileIndex \[([^\]]*)\]", text)
    assert locations and not any("waf_requests.parquet" in loc for loc in locations)
    # The map's names are looked up where they are returned; the long form has none.
    assert "country_codes.parquet" in plan(waf.waf_country_map(spark, sf01))
