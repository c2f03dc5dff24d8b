"""Keeping stored rollups current as log files arrive.

Rows of a rollup can be merged, so rows of new files are rolled up alone and merged with the stored rows of the
days they touch. Neither old files nor other days are read. The store's ledger tells which files are new.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrollup.functions.columns import q
from logrollup.operators.aggregates import materialize
from logrollup.operators.rollup import FamilySpec, rollup, rollup_by_day
from logrollup.sources.store import Change, Store, source_files

CHANGES = "day date, new_records bigint, day_records bigint, day_bytes bigint"


@dataclass(frozen=True)
class StoredRollup:
    """How raw rows become rows of a view, how rows of a view are merged, and what its columns mean.

    ``build`` is ``roll`` for whole views, whose rows are as large as the logs: its result is laid out for writing by day.
    """

    roll: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    time_col: str
    count_col: str
    bytes_col: str | None = None
    build: Callable[[DataFrame], DataFrame] | None = None


def family_rollup(spec: FamilySpec) -> StoredRollup:
    """The five-minute rollup of a log family that keeps NULL keys. Its measures are sums."""
    measures = [spec.prefix + m.name for m in spec.measures]

    def merge(rows: DataFrame) -> DataFrame:
        keys = [q(c) for c in rows.columns if c not in measures]
        return rows.groupBy(*keys).agg(*[F.sum(q(c)).alias(c) for c in measures]).select(*[q(c) for c in rows.columns])

    count = next(spec.prefix + m.name for m in spec.measures if m.kind == "count")
    size = next((m for m in measures if "bytes" in m), None)
    return StoredRollup(lambda raw: rollup(raw, spec), merge, spec.time_name, count, size, lambda raw: rollup_by_day(raw, spec))


def add_to_days(store: Store, part: str, added: DataFrame, kept: StoredRollup) -> Change:
    """Write the days that some rollup rows touch anew, merged with their stored rows; not committed yet.

    Counts may be negative, to take records out again. Groups that are left without records disappear.
    """
    day = F.to_date(q(kept.time_col))
    days = {r.day for r in added.select(day.alias("day")).distinct().collect()}
    merged = kept.merge(store.read(part, added.schema, days=days).drop("dt").unionByName(added))
    return store.write(part, merged.where(q(kept.count_col) > 0), day, replaces=days)


def refresh_from_files(store: Store, kept: StoredRollup, path: str, read: Callable[[list[str]], DataFrame], *,
                       part: str = "view", whole_table: bool = False) -> DataFrame:
    """Bring the rows of new files below ``path`` into a stored rollup.

    Returns one row for each day that was written anew: ``day``, ``new_records``, and ``day_records`` and ``day_bytes`` of the
    view afterwards. A file that has been read is known by its path, size and time of change. Files may be
    deleted once they were read, unless they are a ``whole_table``: then the view is rebuilt when a known file is gone.
    """
    spark = store.spark
    present, known = source_files(spark, path), store.sources()
    rebuilt = whole_table and not known.join(present, "source", "left_anti").isEmpty()
    new = (present if rebuilt else present.join(known, "source", "left_anti")).orderBy("file").collect()
    if not new and not rebuilt:
        return spark.createDataFrame([], CHANGES)
    raw = read([r.file for r in new])
    day, count, size = F.to_date(q(kept.time_col)), q(kept.count_col), kept.bytes_col
    whole = rebuilt or not store.folders(part)
    if whole and kept.build:
        added = kept.build(raw)
        change = store.write(part, added, day, in_place=True)
    else:
        added = materialize(kept.roll(raw), "new-records")
        change = store.write(part, added, day) if whole else add_to_days(store, part, added, kept)
    store.commit(change, sources=[r.source for r in new], rebuilt=rebuilt)
    if whole:
        added = store.read(part, added.schema).drop("dt")

    news = added.groupBy(day.alias("day")).agg(F.sum(count).alias("new_records"))
    after = store.read(part, added.schema, days=set(change.days)).groupBy(F.col("dt").alias("day")).agg(
        F.sum(count).alias("day_records"), (F.coalesce(F.sum(q(size)), F.lit(0)) if size else F.lit(None).cast("bigint")).alias("day_bytes"))
    return news.join(after, "day")
