"""Keeping views current with Structured Streaming.

* ``stream_detail`` keeps a detail view current as files arrive (no state).
* ``stream_rollup`` is the stateful tumbling rollup: each window is written
  once, in append mode, when event time passes its end plus the watermark
  delay. Rows for a window that has already closed are dropped by the
  watermark; ``late_rows`` tells how many.
* ``dedupe_stream`` processes each keyed event once, holding the keys seen
  in state so a copy arriving in a later micro-batch is dropped as well.
* ``plausible`` and ``misdated`` split a stream by clock: a row dated far ahead
  of its arrival would close all windows up to its own.

Every query requires a checkpoint location, so a restart resumes without
counting a file twice. Keys and the shuffle partition count are fixed for
the life of a checkpoint. A stream's sink folder belongs to it: never run a
batch refresh into the same folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logrollup.functions.columns import q
from logrollup.operators.detail import cloudtrail_detail, vpc_detail, waf_detail
from logrollup.operators.rollup import SPECS, TIME, FamilySpec, aggregate, project, rollup
from logrollup.sources.readers import (
    read_cloudtrail, read_family, read_firewall, read_vpc, read_waf, read_waf_envelopes, unwrap_export,
)
from logrollup.sources.views import refresh_view


@dataclass(frozen=True)
class Trigger:
    """When micro-batches run: every ``interval`` or, with ``available_now``, once over what is there."""

    interval: str | None = "15 minutes"
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def _start(df: DataFrame, sink: str, checkpoint: str, trigger: Trigger, mode: str = "append",
           name: str | None = None) -> StreamingQuery:
    if not checkpoint:
        raise ValueError("a streaming view needs a checkpoint location")
    writer = df.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start(sink)


def stream_detail(stream: DataFrame, view, sink: str, checkpoint: str,
                  trigger: Trigger = Trigger()) -> StreamingQuery:
    """Apply a detail-view function to a stream of raw rows and append to ``sink``."""
    return _start(view(stream), sink, checkpoint, trigger)


def stream_rollup(stream: DataFrame, spec: FamilySpec, sink: str, checkpoint: str, *,
                  trigger: Trigger = Trigger(), grain: str = "5 minutes", watermark: str = "1 minute",
                  defaults: bool = True, name: str | None = None, keys: tuple[str, ...] | None = None,
                  extra: tuple[str, ...] = (), unit: str = "bytes") -> StreamingQuery:
    """Start the stateful rollup, writing each closed window once to ``sink``.

    Each batch reports its rows with a valid time as ``arrived`` and the rows of the windows that it wrote as ``written``.
    """
    arrived = project(stream, spec, defaults=defaults, keys=keys, extra=extra).observe("arrived", F.count("*").alias("n"))
    df = aggregate(arrived.withWatermark(TIME, watermark), spec, grain=grain, unit=unit)
    count = next(m.name for m in spec.measures if m.kind == "count")
    return _start(df.observe("written", F.sum(q(spec.prefix + count)).alias("n")), sink, checkpoint, trigger, "append", name)


def held_rows(spark: SparkSession, checkpoint: str) -> int:
    """Rows in the windows that a streaming rollup still holds open, from its own state; 0 before its first run."""
    try:
        return spark.read.format("statestore").load(checkpoint).agg(F.sum("value.count")).first()[0] or 0
    except PySparkException as e:
        if e.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return 0


def observed(query: StreamingQuery, name: str) -> int:
    """Sum of a number that every batch of a query reported."""
    return sum(p["observedMetrics"][name]["n"] or 0 for p in query.recentProgress if name in p["observedMetrics"])


def late_rows(query: StreamingQuery, held_before: int, held_after: int) -> int:
    """Rows that a run of ``stream_rollup`` dropped because they came too late.

    What arrived was either written, or is held in open windows, or was late. Spark's own progress counts
    late rows after they were partly aggregated. Raise ``spark.sql.streaming.numRecentProgressUpdates`` for runs of over 100 batches.
    """
    return observed(query, "arrived") - observed(query, "written") - (held_after - held_before)


def _ahead(time: Column, arrival: Column, most: str) -> Column:
    return F.coalesce(time > arrival + F.expr(f"interval {most}"), F.lit(False))


def plausible(stream: DataFrame, time: Column, arrival: Column, most: str = "5 minutes") -> DataFrame:
    """Rows that aren't dated more than ``most`` after their arrival."""
    return stream.where(~_ahead(time, arrival, most))


def misdated(stream: DataFrame, time: Column, arrival: Column, most: str = "5 minutes") -> DataFrame:
    """Rows that are dated more than ``most`` after their arrival: their sender's clock is wrong."""
    return stream.where(_ahead(time, arrival, most))


def dedupe_stream(stream: DataFrame, key: str, columns: list[str], time: str = "event_time", within: str | None = None) -> DataFrame:
    """Each non-NULL key once (its first copy in stream order); NULL keys pass through.

    State holds every key seen, so a redelivery in a later micro-batch is
    dropped too. For unbounded key sets use the RocksDB state store provider
    (``spark.sql.streaming.stateStore.providerClass``). Where redeliveries have a known
    bound, ``within`` drops copies whose ``time`` is at most so much later, and forgets keys after it.
    """
    keyed = stream.where(F.col(key).isNotNull())
    once = keyed.withWatermark(time, within).dropDuplicatesWithinWatermark([key]) if within else keyed.dropDuplicates([key])
    return once.select(*columns).unionByName(stream.where(F.col(key).isNull()).select(*columns))


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``available_now`` query to process everything present, then return it."""
    query.awaitTermination()
    return query


def _read_export_requests(spark, source: str, streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """Requests of readable export envelopes, in the request schema (unreadable ones skipped)."""
    envelopes = read_waf_envelopes(spark, source, streaming=streaming, max_files=max_files)
    parsed, _ = unwrap_export(envelopes)
    return parsed.select("request.*")


def keep_view(spark, family: str, source: str, target: str, *, kind: str = "rollup",
              auto_refresh: bool = False, checkpoint: str | None = None, trigger: Trigger = Trigger(),
              max_files: int | None = None, watermark: str = "1 minute"):
    """Keep a detail view or the defaulted rollup of a raw log location current.

    ``family`` 'waf_export' reads log-export envelopes and keeps the request
    rollup of their readable messages. Without ``auto_refresh`` the view is
    recomputed once in batch and stored
    (overwriting); with it, a stream with the given trigger and checkpoint
    keeps appending (detail rows as files land, rollup windows as they
    close) and the running query is returned.
    """
    details = {"vpc": vpc_detail, "waf": waf_detail, "cloudtrail": cloudtrail_detail}
    readers = {"vpc": read_vpc, "waf": read_waf, "cloudtrail": read_cloudtrail, "firewall": read_firewall,
               "waf_export": _read_export_requests}
    if kind not in ("rollup", "detail") or (kind == "detail" and family not in details):
        raise ValueError(f"no {kind} view for family {family!r}")
    spec = SPECS.get("waf" if family == "waf_export" else family)
    if not auto_refresh:
        raw = readers[family](spark, source) if family == "waf_export" else read_family(spark, family, source)
        if kind == "detail":
            details[family](raw).write.mode("overwrite").parquet(target)
        else:
            refresh_view(rollup(raw, spec, defaults=True), target, time_col=spec.time_name)
        return None
    stream = readers[family](spark, source, streaming=True, max_files=max_files)
    if kind == "detail":
        return stream_detail(stream, details[family], target, checkpoint or "", trigger)
    return stream_rollup(stream, spec, target, checkpoint or "", trigger=trigger, watermark=watermark)
