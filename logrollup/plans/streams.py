"""Streaming jobs over stored log tables.

A stored table folder is read as a file stream (new files are picked up as
they land); each job writes to a sink with its own checkpoint below the
shared folder and runs once over what is present (``availableNow``), which
is how a scheduled refresh uses it. The returned DataFrame reads the sink.
"""

from __future__ import annotations

import logging
import os
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.functions.columns import epoch_millis_text, epoch_millis_text_to_ms, is_json_object, path
from logrollup.operators.detail import vpc_detail
from logrollup.operators.rollup import CLOUDTRAIL_SPEC, VPC_SPEC, WAF_SPEC, FamilySpec, rollup, short_names
from logrollup.plans import waf as waf_plans
from logrollup.session import apply_settings, is_local_path, read_table, stable_path, table_path, use_utc
from logrollup.streaming.streams import (
    Trigger, dedupe_stream, held_rows, late_rows, misdated, observed, plausible, run_to_completion, stream_detail,
    stream_rollup,
)

log = logging.getLogger(__name__)

LATE = "run_at timestamp, late_rows bigint"


#: Streams of this module keep their state in RocksDB, which isn't bound by an executor's memory, and the reports of all batches of a run.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.numRecentProgressUpdates": "100000",
}


@contextmanager
def stream_settings(spark: SparkSession):
    """Apply the settings to streams that are started inside."""
    before = {key: spark.conf.get(key) for key in STREAM_SETTINGS}
    apply_settings(spark, STREAM_SETTINGS)
    try:
        yield
    finally:
        apply_settings(spark, before)


def table_stream(spark: SparkSession, base: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stored ``<table>.parquet`` dataset read as a stream, with the table's own schema.

    A dataset folder is streamed directly; a single local file is streamed
    from its folder through a file-name filter.
    """
    use_utc(spark)
    schema = read_table(spark, base, table).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    target = table_path(base, table)
    if is_local_path(target) and os.path.isfile(target.replace("file:", "", 1)):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base)
    return reader.parquet(target)


def waf_stream_dedupe(spark: SparkSession, base: str, sink: str | None = None,
                      checkpoint: str | None = None, within: str | None = None) -> DataFrame:
    """Each request id once in the stream; NULL ids pass through; rows without a valid time left out.

    Unless told otherwise, a source always uses the same sink and checkpoint, so a later call reads
    only new files and still knows the ids of earlier ones. They are kept in RocksDB, beyond memory; with
    ``within``, such as "2 hours", only for so long.
    """
    stream = waf_plans.counted(table_stream(spark, base, "waf_requests")).select(
        path("httpRequest.requestId").alias("requestId"),
        F.col("event_time"),
        F.col("webaclId"), F.col("action"), path("httpRequest.clientIp").alias("clientIp"),
    )
    out = dedupe_stream(stream, "requestId", ["requestId", "event_time", "webaclId", "action", "clientIp"], within=within)
    run = stable_path(spark, "streams/waf_stream_dedupe", base)
    sink = sink or run + "/out"
    checkpoint = checkpoint or run + "/checkpoint"
    q = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    with stream_settings(spark):
        run_to_completion(q.trigger(availableNow=True).start(sink))
    return spark.read.schema(out.schema).parquet(sink)


def keep_closed_windows(stream: DataFrame, spec: FamilySpec, run: str, *, defaults: bool = False, unit: str = "bytes") -> DataFrame:
    """Bring a streamed rollup up to date and read it: closed windows only, each written once.

    A later call with the same folder ``run`` reads only new files. Each adds the number of rows that it dropped as late to
    the table ``late`` in that folder, and logs it; that takes what the stream reports and holds, not the rows read before.
    """
    spark, sink, checkpoint = stream.sparkSession, run + "/out", run + "/checkpoint"
    with stream_settings(spark):
        before = held_rows(spark, checkpoint)
        query = run_to_completion(stream_rollup(stream, spec, sink, checkpoint, trigger=Trigger(available_now=True), defaults=defaults, unit=unit))
        dropped = late_rows(query, before, held_rows(spark, checkpoint))
    spark.createDataFrame([(datetime.now(timezone.utc), dropped)], LATE).write.mode("append").parquet(run + "/late")
    log.info("%s: %d rows dropped as late this run", run, dropped)
    empty = spark.createDataFrame([], stream.schema)
    return spark.read.schema(rollup(empty, spec, defaults=defaults, unit=unit).schema).parquet(sink)


def closed_windows(spark: SparkSession, base: str, table: str, spec: FamilySpec, name: str, **kw) -> DataFrame:
    """The streamed rollup of a stored table; a source always uses the same folder."""
    return keep_closed_windows(table_stream(spark, base, table), spec, stable_path(spark, f"streams/{name}", base), **kw)


def waf_stream_rollup(spark: SparkSession, base: str) -> DataFrame:
    """The defaulted request rollup kept by a stream: closed windows only, late rows dropped."""
    return closed_windows(spark, base, "waf_requests", WAF_SPEC, "waf_stream_rollup", defaults=True)


def vpc_stream_rollup(spark: SparkSession, base: str) -> DataFrame:
    """The flow rollup in MiB kept by a stream, with NULL keys kept: closed windows only, late rows dropped."""
    return short_names(closed_windows(spark, base, "flow_logs", VPC_SPEC, "vpc_stream_rollup", unit="mib"), VPC_SPEC)


def cloudtrail_stream_rollup(spark: SparkSession, base: str) -> DataFrame:
    """The audit rollup kept by a stream, with NULL keys kept: closed windows only, late rows dropped."""
    return short_names(closed_windows(spark, base, "trail_events", CLOUDTRAIL_SPEC, "cloudtrail_stream_rollup"), CLOUDTRAIL_SPEC)


def vpc_stream_detail(spark: SparkSession, base: str, sink: str | None = None,
                      checkpoint: str | None = None, max_files: int = 10) -> DataFrame:
    """The flow detail view kept current by a stream (no state), at most ``max_files`` files per batch.

    Unless told otherwise, a source always uses the same sink and checkpoint, so a later call reads only new files.
    """
    stream = table_stream(spark, base, "flow_logs", max_files=max_files)
    run = stable_path(spark, "streams/vpc_stream_detail", base)
    sink = sink or run + "/out"
    checkpoint = checkpoint or run + "/checkpoint"
    run_to_completion(stream_detail(stream, vpc_detail, sink, checkpoint, Trigger(available_now=True)))
    return spark.read.schema(vpc_detail(spark.createDataFrame([], stream.schema)).schema).parquet(sink)


#: An exported request needs these fields to be counted.
COUNTED_FIELDS = "timestamp string, httpRequest struct<requestId: string>"


def waf_guarded_windows(spark: SparkSession, base: str, most: str = "5 minutes") -> DataFrame:
    """Exported requests per closed five-minute window, safe from senders whose clock runs ahead.

    One request dated next year would close every window until then, and all later requests would be late. Requests dated more than
    ``most`` after their ingestion go to a table of their own, ``misdated``, and don't move the stream's time. Each run
    logs their number and adds it to the table ``misdated_runs``. Both are in the source's folder, which also lets a run resume.
    """
    run = stable_path(spark, "streams/waf_guarded_windows", base)
    envelopes = table_stream(spark, base, "waf_envelopes")
    message = F.col("message")
    request = F.when(is_json_object(message), F.from_json(message, COUNTED_FIELDS))
    read = envelopes.select("*", epoch_millis_text(request.getField("timestamp")).alias("event_time"),
                            F.timestamp_millis(epoch_millis_text_to_ms(F.col("ingestionTime"))).alias("ingested"))
    read = read.where("event_time is not null and ingested is not null")
    time, arrival = F.col("event_time"), F.col("ingested")
    aside = misdated(read, time, arrival, most).observe("misdated", F.count("*").alias("n"))
    windows = plausible(read, time, arrival, most).withWatermark("event_time", "1 minute").groupBy(F.window("event_time", "5 minutes")).agg(
        F.count("*").alias("requests")).select(F.col("window.start").alias("start_time"), "requests")
    with stream_settings(spark):
        for name, frame in {"misdated": aside, "windows": windows}.items():
            writer = frame.writeStream.format("parquet").option("checkpointLocation", f"{run}/{name}-checkpoint")
            query = run_to_completion(writer.trigger(availableNow=True).start(f"{run}/{name}"))
            if name == "misdated":
                found = observed(query, "misdated")
    log.info("exported requests: %d dated ahead of their arrival this run", found)
    spark.createDataFrame([(datetime.now(timezone.utc), found)], "run_at timestamp, misdated bigint").write.mode("append").parquet(run + "/misdated_runs")
    return spark.read.schema("start_time timestamp, requests bigint").parquet(f"{run}/windows")
