"""Streams on small files: closed windows only, resume without duplicates, late rows dropped."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from logrollup.operators.rollup import VPC_SPEC, vpc_rollup
from logrollup.sources import schemas
from logrollup.sources.readers import read_vpc
from logrollup.streaming.streams import Trigger, dedupe_stream, held_rows, late_rows, stream_rollup

T0 = 1772409600  # 2026-03-02 00:00:00 UTC


def write_lines(folder: str, name: str, starts: list[int]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        for i, s in enumerate(starts):
            fh.write(f"2 111122223333 eni-1 10.0.0.{i % 2} 10.0.1.1 443 80 6 1 100 {s} {s + 5} ACCEPT OK\n")


def run(spark, src, sink, checkpoint):
    stream = read_vpc(spark, src, streaming=True)
    q = stream_rollup(stream, VPC_SPEC, sink, checkpoint, trigger=Trigger(available_now=True),
                      keys=("action", "srcaddr", "dstaddr"))
    q.awaitTermination()
    return q


def test_stream_writes_closed_windows_once_and_drops_late_rows(spark, scratch):
    local = scratch.replace("file:", "")
    src, sink, ckpt = local + "/in", local + "/out", local + "/ckpt"
    # First batch: events up to 00:10:30, so the watermark reaches 00:09:30.
    write_lines(src, "a.txt", [T0 + 10, T0 + 200, T0 + 310, T0 + 630])
    assert held_rows(spark, ckpt) == 0
    first = run(spark, src, sink, ckpt)
    held = held_rows(spark, ckpt)
    assert held == 2 and late_rows(first, 0, held) == 0
    # Second run on the same checkpoint: five late rows for 00:00, and a row that closes 00:05.
    write_lines(src, "b.txt", [T0 + 20 + i for i in range(5)] + [T0 + 1000])
    second = run(spark, src, sink, ckpt)
    out = spark.read.parquet(sink)
    windows = sorted((r["start_time"], r["n"]) for r in out.groupBy("start_time").agg(
        F.sum("`aws.vpc.total_count`").alias("n")).collect())
    assert windows[0] == (dt.datetime(2026, 3, 2, 0, 0), 2)
    assert windows[1] == (dt.datetime(2026, 3, 2, 0, 5), 1)
    assert all(w < dt.datetime(2026, 3, 2, 0, 15) for w, _ in windows)
    assert late_rows(second, held, held_rows(spark, ckpt)) == 5
    assert held_rows(spark, ckpt) == 1


def test_streamed_table_rollup_keeps_null_keys_and_counts_late_rows_of_each_run(spark, sf01, scratch):
    from logrollup.plans.streams import vpc_stream_rollup
    from logrollup.session import read_table, stable_path

    flows = read_table(spark, sf01, "flow_logs").where(f"start >= {T0}")
    base = scratch + "/tables"
    flows.write.parquet(base + "/flow_logs.parquet")
    first = sorted(map(repr, vpc_stream_rollup(spark, base).collect()))
    latest = flows.agg(F.max("start")).first()[0]
    batch = vpc_rollup(flows).where(F.unix_seconds("start_time") + 300 <= latest - 60)
    assert [r.split("(", 1)[1].split("=", 1)[1] for r in first] == sorted(
        repr(r).split("(", 1)[1].split("=", 1)[1] for r in batch.toDF(*vpc_stream_rollup(spark, base).columns).collect())
    # Late copies of an early window change nothing but the count of the run that drops them.
    flows.where(f"start < {T0 + 300}").limit(7).write.mode("append").parquet(base + "/flow_logs.parquet")
    assert sorted(map(repr, vpc_stream_rollup(spark, base).collect())) == first
    late = spark.read.parquet(stable_path(spark, "streams/vpc_stream_rollup", base) + "/late").orderBy("run_at")
    assert [r.late_rows for r in late.collect()] == [0, 0, 7]


def test_stream_equals_batch_on_closed_windows(spark, scratch):
    local = scratch.replace("file:", "")
    src, sink, ckpt = local + "/in", local + "/out", local + "/ckpt"
    starts = [T0 + i * 41 for i in range(30)]
    write_lines(src, "a.txt", starts)
    run(spark, src, sink, ckpt)
    run(spark, src, sink, ckpt)  # a restart finds no new files and adds nothing
    streamed = spark.read.parquet(sink)
    batch = vpc_rollup(read_vpc(spark, src), defaults=True, unit="bytes", protocol=False)
    watermark = dt.datetime.fromtimestamp(max(starts) - 60, dt.timezone.utc).replace(tzinfo=None)
    closed = batch.where(F.col("start_time") + F.expr("INTERVAL 5 MINUTES") <= F.lit(watermark))
    cols = ["start_time", "`aws.vpc.srcaddr`", "`aws.vpc.total_count`", "`aws.vpc.total_bytes`"]
    assert sorted(tuple(r) for r in streamed.select(*cols).collect()) == sorted(
        tuple(r) for r in closed.select(*cols).collect())


def test_stream_dedupe_drops_copies_across_batches(spark, scratch):
    local = scratch.replace("file:", "")
    src, sink, ckpt = local + "/in", local + "/out", local + "/ckpt"
    os.makedirs(src, exist_ok=True)
    rows1 = [("r1", "a"), ("r2", "b"), (None, "c"), ("r1", "a")]
    rows2 = [("r2", "b"), ("r3", "d"), (None, "c")]
    schema = "rid string, v string"
    spark.createDataFrame(rows1, schema).write.mode("append").parquet(src)

    def once():
        stream = spark.readStream.schema(schema).parquet(src)
        q = (dedupe_stream(stream, "rid", ["rid", "v"]).writeStream.format("parquet")
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start(sink))
        q.awaitTermination()

    once()
    spark.createDataFrame(rows2, schema).write.mode("append").parquet(src)
    once()
    got = sorted((r["rid"] or "", r["v"]) for r in spark.read.parquet(sink).collect())
    assert got == [("", "c"), ("", "c"), ("r1", "a"), ("r2", "b"), ("r3", "d")]


def test_stream_dedupe_forgets_ids_after_the_delay(spark, scratch):
    src, schema = scratch + "/in", "rid string, event_time timestamp"
    at = lambda minute: dt.datetime(2026, 3, 2, 0, minute)

    def once(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        out = dedupe_stream(spark.readStream.schema(schema).parquet(src), "rid", ["rid", "event_time"], within="10 minutes")
        q = out.writeStream.format("parquet").option("checkpointLocation", scratch + "/ckpt").trigger(availableNow=True).start(scratch + "/out")
        q.awaitTermination()
        kept = sorted((r.rid or "", r.event_time.minute) for r in spark.read.parquet(scratch + "/out").collect())
        return kept, q.recentProgress[-1]["stateOperators"][0]["numRowsTotal"]

    assert once(("a", at(0)), ("b", at(1)), ("a", at(2)), (None, at(1))) == ([("", 1), ("a", 0), ("b", 1)], 2)
    assert once(("a", at(8)))[0] == [("", 1), ("a", 0), ("b", 1)]
    assert once(("c", at(50))) == ([("", 1), ("a", 0), ("b", 1), ("c", 50)], 1)


def test_requests_with_a_wrong_clock_close_no_windows(spark, scratch):
    """Made-up requests, minutes after the start; the second and third runs add files."""
    import json

    from logrollup.plans.streams import waf_guarded_windows
    from logrollup.session import stable_path

    def deliver(*minutes):
        rows = [(str((T0 + 60 * came) * 1000), json.dumps({"timestamp": (T0 + 60 * sent) * 1000})) for came, sent in minutes]
        spark.createDataFrame([*rows, (None, "{}"), ("1", '{"timest')], "ingestionTime string, message string").coalesce(1).write.mode(
            "append").parquet(scratch + "/waf_envelopes.parquet")
        return sorted((r.start_time.minute, r.requests) for r in waf_guarded_windows(spark, scratch).collect())

    assert deliver((1, 0), (2, 1), (3, 8), (4, 500_000)) == [(0, 2)]
    assert deliver((8, 7), (12, 17)) == [(0, 2), (5, 2)]
    assert waf_guarded_windows(spark, scratch).count() == 2
    folder = stable_path(spark, "streams/waf_guarded_windows", scratch)
    assert spark.read.parquet(folder + "/misdated").count() == 1
    assert [r.misdated for r in spark.read.parquet(folder + "/misdated_runs").orderBy("run_at").collect()] == [1, 0, 0]


def test_declared_schema_is_kept_for_streams(spark, scratch):
    local = scratch.replace("file:", "")
    write_lines(local + "/in", "a.txt", [T0])
    stream = read_vpc(spark, local + "/in", streaming=True)
    assert stream.isStreaming
    assert stream.schema.simpleString() == spark.createDataFrame([], schemas.VPC).schema.simpleString()


def test_streamed_detail_view_equals_batch(spark, data_root):
    from logrollup.operators.detail import vpc_detail
    from logrollup.plans.streams import vpc_stream_detail
    from logrollup.session import read_table

    folder = os.path.join(data_root, "sf0.001")
    streamed = vpc_stream_detail(spark, folder)
    batch = vpc_detail(read_table(spark, folder, "flow_logs"))
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))


def test_request_stream_keeps_one_copy_per_id(spark, sf01, odd):
    from logrollup.plans import waf
    from logrollup.plans.streams import waf_stream_dedupe
    from logrollup.session import read_table

    for folder in (sf01, odd):
        out = waf_stream_dedupe(spark, folder)
        counted = waf.counted(read_table(spark, folder, "waf_requests")).select(
            F.col("httpRequest.requestId").alias("requestId"), "event_time", "webaclId", "action",
            F.col("httpRequest.clientIp").alias("clientIp"))
        keyed = out.where(F.col("requestId").isNotNull())
        assert keyed.count() == keyed.select("requestId").distinct().count()
        assert keyed.count() == counted.where(F.col("requestId").isNotNull()).select("requestId").distinct().count()
        assert out.where(F.col("requestId").isNull()).count() == counted.where(F.col("requestId").isNull()).count()
        assert out.exceptAll(counted).count() == 0


def test_audit_rollup_stream_from_json_files(spark, scratch):
    import json

    from logrollup.operators.rollup import CLOUDTRAIL_SPEC
    from logrollup.sources.readers import read_cloudtrail

    local = scratch.replace("file:", "")
    os.makedirs(local + "/in")
    # Made-up audit events, one JSON object per file, minutes apart.
    times = ["2026-03-02T00:01:00Z", "2026-03-02T00:02:30.250Z", "2026-03-02T00:07:00Z", "2026-03-02T00:20:00Z"]
    for i, t in enumerate(times):
        with open(f"{local}/in/e{i}.json", "w") as fh:
            json.dump({"eventVersion": "1.08", "userIdentity": {"type": "IAMUser", "accountId": "111122223333"},
                       "eventTime": t, "eventSource": "s3.example.com", "eventName": "GetObject",
                       "eventID": f"id-{i}"}, fh)
    stream = read_cloudtrail(spark, local + "/in", streaming=True)
    q = stream_rollup(stream, CLOUDTRAIL_SPEC, local + "/out", local + "/ckpt", trigger=Trigger(available_now=True))
    q.awaitTermination()
    rows = sorted((r["start_time"], r["aws.cloudtrail.event_count"]) for r in spark.read.parquet(local + "/out").collect())
    assert rows == [(dt.datetime(2026, 3, 2, 0, 0), 2), (dt.datetime(2026, 3, 2, 0, 5), 1)]


def test_keep_view_in_batch_and_as_a_stream(spark, scratch):
    from logrollup.streaming.streams import keep_view

    local = scratch.replace("file:", "")
    write_lines(local + "/in", "a.txt", [T0 + 10, T0 + 200, T0 + 400, T0 + 900])
    keep_view(spark, "vpc", local + "/in", local + "/batch")
    batch = spark.read.parquet(local + "/batch")
    assert batch.agg(F.sum("`aws.vpc.total_count`")).first()[0] == 4
    q = keep_view(spark, "vpc", local + "/in", local + "/stream", auto_refresh=True,
                  checkpoint=local + "/ckpt", trigger=Trigger(available_now=True))
    q.awaitTermination()
    streamed = spark.read.parquet(local + "/stream")
    # Only windows closed by the watermark (00:14:00) are written: 00:00, 00:05.
    assert streamed.agg(F.sum("`aws.vpc.total_count`")).first()[0] == 3
    q = keep_view(spark, "vpc", local + "/in", local + "/detail", kind="detail", auto_refresh=True,
                  checkpoint=local + "/ckpt2", trigger=Trigger(available_now=True))
    q.awaitTermination()
    assert spark.read.parquet(local + "/detail").count() == 4


def test_keep_view_of_export_envelopes(spark, sf01, scratch):
    from logrollup.plans import quality
    from logrollup.session import read_table
    from logrollup.streaming.streams import keep_view

    local = scratch.replace("file:", "")
    read_table(spark, sf01, "waf_envelopes").write.json(local + "/env")
    keep_view(spark, "waf_export", local + "/env", local + "/batch")
    total = spark.read.parquet(local + "/batch").agg(F.sum("`aws.waf.event_count`")).first()[0]
    arrivals = quality.export_arrivals(read_table(spark, sf01, "waf_envelopes"))
    assert total == arrivals.count()
    q = keep_view(spark, "waf_export", local + "/env", local + "/stream", auto_refresh=True,
                  checkpoint=local + "/ckpt", trigger=Trigger(available_now=True))
    q.awaitTermination()
    streamed = spark.read.parquet(local + "/stream").agg(F.sum("`aws.waf.event_count`")).first()[0]
    assert 0 < streamed <= total
