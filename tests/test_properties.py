"""Property checks of the ranking operators against brute force on random small views."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logrollup.operators import aggregates as Q
from logrollup.session import scale_settings

KEYS = st.sampled_from(["a", "b", "c", "d", "e", None, "A", "a "])
ROWS = st.lists(st.tuples(KEYS, KEYS, st.integers(min_value=1, max_value=5)), min_size=0, max_size=40)


def ranked(counter, n):
    return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:n]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, n=st.integers(min_value=1, max_value=4))
def test_top_n_and_nested_top_n(spark, rows, n):
    df = spark.createDataFrame(rows, "k string, j string, w bigint")
    totals = collections.Counter()
    for k, _, w in rows:
        if k is not None:
            totals[k] += w
    got = [(r["k"], r["value"]) for r in Q.top_n(df, "k", n, key_name="k").orderBy("rank").collect()]
    assert got == ranked(totals, n)

    expected = {}
    for k, _ in ranked(totals, n):
        inner = collections.Counter()
        for rk, j, w in rows:
            if rk == k and j is not None:
                inner[j] += w
        for j, v in ranked(inner, n):
            expected[(k, j)] = v
    nested = Q.nested_top_n(df, [("k", F.col("k")), ("j", F.col("j"))], [n, n], materialized=False)
    assert {(r["k"], r["j"]): r["value"] for r in nested.collect()} == expected


def test_scale_settings_size_partitions_from_input():
    conf = scale_settings(100 * 1024 ** 4, cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 24000
    assert conf["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 * 1024)
    assert scale_settings(10, cores=8)["spark.sql.shuffle.partitions"] == "16"


ARRIVALS = st.lists(
    st.tuples(st.integers(min_value=0, max_value=900), st.integers(min_value=0, max_value=40)),
    min_size=0, max_size=30)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ARRIVALS)
def test_late_requests_match_the_watermark_rule(spark, rows):
    import datetime as dt

    from logrollup.plans.quality import late_requests

    base = 1772409600
    data = [(f"r{i}", dt.datetime.fromtimestamp(base + ev, dt.timezone.utc).replace(tzinfo=None), 1000 * ing)
            for i, (ev, ing) in enumerate(rows)]
    df = spark.createDataFrame(data, "requestId string, event_time timestamp, ingestion_ms bigint")
    got = sorted((r["requestId"], r["lag_seconds"]) for r in late_requests(df, delay_seconds=60,
                                                                           bucket_seconds=5).collect())
    expected = []
    for rid, ev, ing in [(f"r{i}", ev, ing) for i, (ev, ing) in enumerate(rows)]:
        earlier = [e for e, i in rows if i < ing]
        if earlier and ev < max(earlier) - 60:
            expected.append((rid, max(earlier) - 60 - ev))
    assert got == sorted(expected)
