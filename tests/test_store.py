"""Stored views change in one step, remember their sources, and rewrite only the days that change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logrollup.operators import rollup as rollups
from logrollup.operators.rollup import VPC_SPEC, rollup
from logrollup.plans import stored, vpc
from logrollup.plans.current import family_rollup, refresh_from_files
from logrollup.session import read_table
from logrollup.sources.store import Store
from logrollup.sources.views import refresh_days
from tests.helpers import rows_of

DAY = [dt.date(2026, 3, d) for d in (1, 2, 3)]


def table(spark, rows):
    return spark.createDataFrame([(d, n) for d, n in rows], "day date, n int")


def test_a_commit_replaces_days_in_one_step_and_keeps_earlier_results(spark, scratch):
    store = Store(spark, scratch)
    rows = table(spark, [(DAY[0], 1), (DAY[1], 2), (DAY[1], 3)])
    read = lambda **kw: rows_of(store.read("t", rows.schema, **kw).select("n", "dt"))
    assert (store.version(), read()) == (0, [])
    store.commit(store.write("t", rows, F.col("day")), sources=["a", "b"])
    first = store.read("t", rows.schema)
    change = store.write("t", table(spark, [(DAY[2], 4)]), F.col("day"), replaces={DAY[1], DAY[2]})
    assert read() == [(1, DAY[0]), (2, DAY[1]), (3, DAY[1])]  # written, but not committed
    store.commit(change, sources=["c"])
    assert read() == [(1, DAY[0]), (4, DAY[2])] and first.count() == 3
    assert read(version=1) == [(1, DAY[0]), (2, DAY[1]), (3, DAY[1])] and read(days={DAY[2]}) == [(4, DAY[2])]
    store.commit(store.write("t", table(spark, [(DAY[0], 5)]), F.col("day"), adds=True), store.write("u", rows, F.col("day")))
    assert read() == [(1, DAY[0]), (4, DAY[2]), (5, DAY[0])] and store.read("u", rows.schema).count() == 3
    assert sorted(r.source for r in store.sources().collect()) == ["a", "b", "c"]
    store.commit(store.write("t", rows.limit(0), F.col("day")), sources=["d"], rebuilt=True)
    assert read() == [] and [r.source for r in store.sources().collect()] == ["d"]
    assert len(store.unused_folders(keep_versions=1)) == 3 and store.unused_folders() == []


def test_a_refresh_leaves_earlier_results_readable_and_drops_emptied_days(spark, scratch):
    day = F.to_timestamp(F.col("day"))
    view = lambda rows: table(spark, rows).select(day.alias("start_time"), "n")
    first = refresh_days(view([(DAY[0], 1), (DAY[1], 2)]), scratch, time_col="start_time")
    second = refresh_days(view([(DAY[0], 3)]), scratch, time_col="start_time", days=("2026-03-01", "2026-03-02"))
    assert sorted(r.n for r in first.collect()) == [1, 2] and [r.n for r in second.collect()] == [3]
    third = refresh_days(view([(DAY[2], 4)]), scratch, time_col="start_time", days=("2026-03-03", "2026-03-03"))
    assert sorted(r.n for r in third.collect()) == [3, 4] and [r.n for r in second.collect()] == [3]


def test_new_files_rewrite_only_the_days_they_touch(spark, odd, scratch):
    flows = read_table(spark, odd, "flow_logs")
    source, store = scratch + "/in", Store(spark, scratch + "/view")
    read = lambda files: spark.read.schema(flows.schema).parquet(*files)
    refresh = lambda: {r.day: r for r in refresh_from_files(store, family_rollup(VPC_SPEC), source, read).collect()}
    by_start = flows.withColumn("_day", F.to_date(F.timestamp_seconds("start")))
    by_start.where("_day <= '2026-03-03' or _day is null").drop("_day").write.parquet(source + "/first")
    assert refresh().keys() >= {DAY[1], DAY[2]}
    folders = store.folders("view")
    assert refresh() == {} and store.version() == 1

    late = by_start.where("_day = '2026-03-03'").drop("_day").limit(9)  # nine repeats, delivered late
    late.coalesce(1).write.parquet(source + "/second")
    changed = refresh()
    day = by_start.where("_day = '2026-03-03'").agg(F.count("*").alias("n"), F.sum("bytes").alias("b")).first()
    assert list(changed) == [DAY[2]]
    assert (changed[DAY[2]].new_records, changed[DAY[2]].day_records) == (9, day.n + 9)
    assert changed[DAY[2]].day_bytes == day.b + (late.agg(F.sum("bytes")).first()[0] or 0)
    assert {d: f for d, f in store.folders("view").items() if d != DAY[2]} == {d: f for d, f in folders.items() if d != DAY[2]}
    schema = rollup(flows, VPC_SPEC).schema
    assert rows_of(store.read("view", schema).drop("dt")) == rows_of(rollup(read([source + "/first", source + "/second"]), VPC_SPEC))


def test_a_whole_view_is_built_with_one_shuffle_in_small_slices(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(rollups, "SLICE_ROWS", 1000)
    for spec, (table, _) in ((s, stored.VIEWS[s.family]) for s in (VPC_SPEC, rollups.WAF_SPEC, rollups.CLOUDTRAIL_SPEC, rollups.FIREWALL_SPEC)):
        raw = read_table(spark, odd, table)
        built = rollups.rollup_by_day(raw, spec)
        assert built._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
        assert built.columns == rollup(raw, spec).columns and rows_of(built) == rows_of(rollup(raw, spec))
    view = stored.store_rollup(spark, odd, "vpc")
    store = Store(spark, scratch)
    flows = read_table(spark, odd, "flow_logs")
    flows.write.parquet(scratch + "/in")
    refresh_from_files(store, family_rollup(VPC_SPEC), scratch + "/in", lambda files: spark.read.schema(flows.schema).parquet(*files))
    assert rows_of(store.read("view", rollup(flows, VPC_SPEC).schema)) == rows_of(view)
    days = [r["count"] for r in flows.groupBy(F.to_date(F.timestamp_seconds("start"))).count().collect()]
    assert len(store.read("view", view.drop("dt").schema).inputFiles()) > len(days)


def test_a_rewritten_table_rebuilds_its_view(spark, odd, scratch):
    flows, target = read_table(spark, odd, "flow_logs"), f"{scratch}/flow_logs.parquet"
    flows.write.parquet(target)
    total = lambda: stored.store_rollup(spark, scratch, "vpc").agg(F.sum("`aws.vpc.total_count`")).first()[0]
    assert total() == vpc.vpc_total_flows(spark, scratch).first()[0]
    flows.limit(100).write.mode("overwrite").parquet(target)
    assert total() == vpc.vpc_total_flows(spark, scratch).first()[0] <= 100


def test_readers_of_stored_views_need_no_raw_log(spark, odd, scratch):
    expected = rows_of(stored.stored_view_dashboards(spark, odd))
    root, countries = stored.views_root(spark, odd), read_table(spark, odd, "country_codes")
    answered = stored.dashboards(spark, root, countries)
    assert rows_of(answered) == expected
    raw = ("flow_logs", "waf_requests", "trail_events")
    for frame in (answered, stored.volumes_over_time(spark, root, "vpc")):
        assert not [f for f in frame.inputFiles() if any(table in f for table in raw)]
    with pytest.raises(ValueError, match="no stored view"):
        stored.stored_rollup(spark, root, "other")
