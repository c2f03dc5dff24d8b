"""Query-time operators on small weighted views, checked against brute force in Python."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from logrollup.functions.columns import check_interval, header
from logrollup.operators import aggregates as Q
from logrollup.operators.filters import apply_controls, dedupe


def view(spark, rows):
    return spark.createDataFrame(rows, "k string, j string, w bigint")


def brute_top(rows, n):
    totals = collections.Counter()
    for k, _, w in rows:
        if k is not None:
            totals[k] += w
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
    return ranked[:n], ranked[n:]


@pytest.fixture(scope="module")
def random_rows():
    rnd = random.Random(7)
    keys = ["a", "b", "c", "d", "e", "f", "g", None, "B", "a "]
    return [(rnd.choice(keys), rnd.choice(["x", "y", None, "z"]), rnd.randint(1, 4)) for _ in range(400)]


def test_top_n_matches_brute_force_with_ties_and_nulls(spark, random_rows):
    got = Q.top_n(view(spark, random_rows), "k", 4, key_name="k").orderBy("rank").collect()
    top, _ = brute_top(random_rows, 4)
    assert [(r["k"], r["value"], r["rank"]) for r in got] == [(k, v, i + 1) for i, (k, v) in enumerate(top)]


def test_top_n_other_bucket_law(spark, random_rows):
    got = Q.top_n(view(spark, random_rows), "k", 3, key_name="k", other="Other").collect()
    top, rest = brute_top(random_rows, 3)
    other = [r for r in got if r["rank"] is None]
    assert len(other) == 1 and other[0]["value"] == sum(v for _, v in rest)
    assert sum(r["value"] for r in got) == sum(w for k, _, w in random_rows if k is not None)


def test_other_bucket_absent_when_nothing_remains(spark):
    rows = [("a", None, 1), ("b", None, 2)]
    got = Q.top_n(view(spark, rows), "k", 5, key_name="k", other="Other").collect()
    assert {r["k"] for r in got} == {"a", "b"}


def test_missing_bucket_counts_null_keys(spark, random_rows):
    got = {r["k"]: r["value"] for r in Q.top_n(view(spark, random_rows), "k", 20, key_name="k",
                                               missing="Missing").collect()}
    assert got["Missing"] == sum(w for k, _, w in random_rows if k is None)


def test_array_key_counts_once_per_distinct_element(spark):
    df = spark.createDataFrame([(["r1", "r1", "r2"], 1), ([], 1), (None, 1), (["r2", None], 1)],
                               "ids array<string>, w bigint")
    got = {r["id"]: r["value"] for r in Q.top_n(df, "ids", 10, key_name="id", explode=True).collect()}
    assert got == {"r1": 1, "r2": 2}


def brute_nested(rows, sizes):
    """Brute-force nested top-n over (a, b) levels written with plain Python."""
    first = collections.Counter()
    for a, _, w in rows:
        if a is not None:
            first[a] += w
    kept_a = [k for k, _ in sorted(first.items(), key=lambda kv: (-kv[1], kv[0]))[: sizes[0]]]
    out = {}
    for a in kept_a:
        second = collections.Counter()
        for ra, b, w in rows:
            if ra == a and b is not None:
                second[b] += w
        for b, v in sorted(second.items(), key=lambda kv: (-kv[1], kv[0]))[: sizes[1]]:
            out[(a, b)] = v
    return out


def test_nested_top_n_matches_brute_force(spark, random_rows):
    df = view(spark, random_rows)
    got = Q.nested_top_n(df, [("k", F.col("k")), ("j", F.col("j"))], [3, 2]).collect()
    assert {(r["k"], r["j"]): r["value"] for r in got} == brute_nested(random_rows, [3, 2])


def test_nested_null_child_counts_toward_parent_only(spark):
    # 'a' wins level one only through rows whose second level is NULL.
    rows = [("a", None, 10), ("a", "x", 1), ("b", "y", 5)]
    got = Q.nested_top_n(view(spark, rows), [("k", F.col("k")), ("j", F.col("j"))], [1, 5]).collect()
    assert [(r["k"], r["j"], r["value"]) for r in got] == [("a", "x", 1)]


def test_total_is_zero_on_empty_input(spark):
    empty = view(spark, []).where("false")
    assert Q.total(empty, "w", "t").first()["t"] == 0
    assert Q.top_n(empty, "k", 5, key_name="k").count() == 0


def test_control_options_prefix_and_ranking(spark):
    df = spark.createDataFrame(
        [("10.0.0.1", "ACCEPT", 3), ("10.0.0.2", "REJECT", 1), ("192.0.2.1", "ACCEPT", 2), (None, None, 9)],
        "src string, action string, w bigint")
    got = Q.control_options(df, {"source": F.col("src"), "action": F.col("action")}, 5, prefix="10.")
    assert sorted((r["control"], r["value"], r["events"], r["rank"]) for r in got.collect()) == [
        ("source", "10.0.0.1", 3, 1), ("source", "10.0.0.2", 1, 2)]


def test_selection_or_within_and_across_fields_null_matches_nothing(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "x"), ("a", "y"), (None, "x")], "k string, j string")
    picked = apply_controls(df, {"k": (F.col("k"), ["a", "b"]), "j": (F.col("j"), "x")})
    assert sorted(tuple(r) for r in picked.collect()) == [("a", "x"), ("b", "x")]


def test_series_global_and_bucket_scope(spark):
    rows = [("2026-03-02 00:10:00", "ALLOW", 5), ("2026-03-02 00:20:00", "BLOCK", 1),
            ("2026-03-02 01:05:00", "BLOCK", 7), ("2026-03-02 01:06:00", "COUNT", 2)]
    df = spark.createDataFrame(rows, "t string, action string, w bigint").withColumn("t", F.col("t").cast("timestamp"))
    glob = Q.series(df, "t", "action", 1, "1 hour", key_name="action")
    assert sorted((str(r["bucket_start"]), r["action"], r["value"]) for r in glob.collect()) == [
        ("2026-03-02 00:00:00", "BLOCK", 1), ("2026-03-02 01:00:00", "BLOCK", 7)]
    per = Q.series(df, "t", "action", 1, "1 hour", key_name="action", scope="bucket")
    assert sorted((str(r["bucket_start"]), r["action"]) for r in per.collect()) == [
        ("2026-03-02 00:00:00", "ALLOW"), ("2026-03-02 01:00:00", "BLOCK")]


def test_heat_map_omits_empty_cells(spark):
    df = spark.createDataFrame([("s1", "d1", 3), ("s2", "d2", 2), ("s3", "d1", 1)], "s string, d string, w bigint")
    got = Q.heat_map(df, "s", "d", 2, names=("s", "d")).collect()
    assert sorted((r["s"], r["d"], r["value"]) for r in got) == [("s1", "d1", 3), ("s2", "d2", 2)]


def test_header_lookup_ignores_case_and_takes_first(spark):
    df = spark.createDataFrame(
        [([("HOST", "a.example"), ("host", "b.example")],), ([("user-agent", "x")],), (None,)],
        "headers array<struct<name:string,value:string>>")
    got = [r[0] for r in df.select(header(F.col("headers"), "host")).collect()]
    assert got == ["a.example", None, None]


def test_dedupe_is_idempotent_and_keeps_null_keys(spark):
    df = spark.createDataFrame(
        [("r1", 1), ("r1", 1), (None, 2), (None, 2), (None, 3), ("r2", 4)], "rid string, v int")
    once = dedupe(df, ["rid"])
    twice = dedupe(once, ["rid"])
    expected = [(None, 2), (None, 3), ("r1", 1), ("r2", 4)]

    def key(r):
        return (r[0] or "", r[1])

    assert sorted((tuple(r) for r in once.collect()), key=key) == sorted(expected, key=key)
    assert sorted(tuple(r) for r in twice.collect() if r[0]) == sorted(tuple(r) for r in once.collect() if r[0])


def test_histogram_interval_must_be_a_multiple_of_the_grain():
    assert check_interval("1 hour", 300) == "1 hour"
    with pytest.raises(ValueError):
        check_interval("7 minutes", 300)
    assert Q.auto_interval(0, 3600) == "5 minutes"
    assert Q.auto_interval(0, 86400 * 3) == "1 hour"


def test_since_keeps_both_ends_on_the_raw_epoch_column(spark):
    from logrollup.operators.filters import since

    df = spark.createDataFrame([(99,), (100,), (150,), (200,), (201,), (None,)], "start bigint")
    assert sorted(r[0] for r in since(df, "start", 100, 200).collect()) == [100, 150, 200]


def test_table_dedupe_law(spark, sf01):
    from logrollup.plans.waf import waf_dedupe_rows
    from logrollup.session import read_table

    once = waf_dedupe_rows(spark, sf01)
    raw = read_table(spark, sf01, "waf_requests")
    ids = raw.where(F.col("httpRequest.requestId").isNotNull()).select("httpRequest.requestId").distinct().count()
    nulls = raw.where(F.col("httpRequest.requestId").isNull()).distinct().count()
    assert once.count() == ids + nulls
    assert dedupe(once, ["httpRequest.requestId"]).count() == once.count()


def test_namespace_fill_defaults_and_match(spark):
    from logrollup.operators.filters import fill_defaults, match, namespace

    df = spark.createDataFrame([("10.0.0.1", None, "6"), (None, 5, None)], "srcaddr string, port int, proto string")
    named = namespace(df, "aws.vpc.", {"proto": "aws.vpc.protocol"})
    assert named.columns == ["aws.vpc.srcaddr", "aws.vpc.port", "aws.vpc.protocol"]
    filled = fill_defaults(named, {"aws.vpc.srcaddr": ("string", "0.0.0.0"), "aws.vpc.port": ("bigint", 0),
                                   "aws.vpc.protocol": ("bigint", -1)})
    assert [tuple(r) for r in filled.collect()] == [("10.0.0.1", 0, 6), ("0.0.0.0", 5, -1)]
    assert match(df, "srcaddr", "10.0.0.1").count() == 1


def test_auto_histogram_interval(spark):
    rows = [(f"2026-03-02 {h:02d}:00:00", 1) for h in range(24)] + [("2026-03-04 23:00:00", 1)]
    df = spark.createDataFrame(rows, "t string, w bigint").withColumn("t", F.col("t").cast("timestamp"))
    out = Q.date_histogram(df, "t", "auto")
    assert out.count() == 25 and out.agg(F.sum("value")).first()[0] == 25


def test_histogram_jobs_accept_an_automatic_width(spark, sf01):
    from logrollup.plans import cloudtrail

    auto = cloudtrail.ct_events_over_time(spark, sf01, interval="auto")
    hourly = cloudtrail.ct_events_over_time(spark, sf01, interval="1 hour")
    # Three days of events need 1-hour buckets to stay within 100 buckets.
    assert sorted(tuple(r) for r in auto.collect()) == sorted(tuple(r) for r in hourly.collect())


def test_selection_on_an_array_field_matches_any_element(spark):
    df = spark.createDataFrame([(["g1", "g2"],), (["g3"],), ([],), (None,)], "groups array<string>")
    picked = apply_controls(df, {"group": (F.col("groups"), ["g2", "g9"])})
    assert [r[0] for r in picked.collect()] == [["g1", "g2"]]
