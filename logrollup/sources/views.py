"""Stored views: keeping them, finding them and reading them back.

``refresh_days`` replaces a view, or some of its days, in one step (see ``store``). A catalog
beside the views tells readers where each one is and what its columns mean, so dashboards find
them by name and don't touch the raw logs.

``refresh_view`` writes a plain Parquet folder that other tools can read. It overwrites by default, so
refreshing twice leaves the same totals; ``mode='append'`` keeps the old rows as well and doubles
every total, which the reconcile job detects.
"""

from __future__ import annotations

import datetime
import fnmatch
import json
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logrollup.functions.columns import q
from logrollup.sources.store import Store


def refresh_view(df: DataFrame, target: str, *, time_col: str, mode: str = "overwrite",
                 files_per_day: int | None = None) -> None:
    """Recompute a view into ``target`` as Parquet partitioned by date.

    Rows are clustered by (date, salt) before the write: each day is spread
    over ``files_per_day`` hash-chosen slices, so a heavy day is written by
    several tasks in parallel instead of one, while each task still writes
    few files. By default the slice count follows the session's shuffle
    parallelism (an eighth of ``spark.sql.shuffle.partitions``).
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    if files_per_day is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        files_per_day = max(1, partitions // 8)
    out = df.withColumn("dt", F.to_date(q(time_col)))
    salt = F.pmod(F.xxhash64(*[q(c) for c in df.columns]), F.lit(files_per_day))
    out = out.repartition(F.col("dt"), salt)
    out.write.mode(mode).partitionBy("dt").parquet(target)


def refresh_days(rows: DataFrame, target: str, *, time_col: str, days: tuple[str, str] | None = None) -> DataFrame:
    """Recompute a stored view, or its days from the first to the last one given, in one step and read it back.

    Days without rows disappear from the view. A result that was read before the refresh stays as it was.
    """
    store = Store(rows.sparkSession, target)
    replaces = None
    if days:
        first, last = (datetime.date.fromisoformat(d) for d in days)
        replaces = {first + datetime.timedelta(days=i) for i in range((last - first).days + 1)}
    store.commit(store.write("view", rows, F.to_date(q(time_col)), replaces=replaces))
    return store.read("view", rows.schema).drop("dt")


#: What readers need to know of a stored view: where it is, its columns, and which of them hold time, count and bytes.
CATALOG = "name string, path string, columns string, time_col string, count_col string, bytes_col string, registered timestamp"


@dataclass(frozen=True)
class StoredView:
    name: str
    path: str
    columns: StructType
    time_col: str
    count_col: str
    bytes_col: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return Store(spark, self.path).read("view", self.columns)


def find_views(spark: SparkSession, root: str, pattern: str = "*") -> list[StoredView]:
    """Registered views below ``root`` whose name matches; '*' stands for any text."""
    try:
        entries = spark.read.schema(CATALOG).parquet(f"{root}/catalog")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    last = entries.groupBy("name").agg(F.max_by(F.struct("*"), "registered").alias("view")).select("view.*").orderBy("name").collect()
    plain = pattern.replace("[", "[[]").replace("?", "[?]")
    return [StoredView(r.name, r.path, StructType.fromJson(json.loads(r.columns)), r.time_col, r.count_col, r.bytes_col)
            for r in last if fnmatch.fnmatchcase(r.name, plain)]


def register_view(spark: SparkSession, root: str, view: StoredView) -> None:
    """Make a stored view known to readers, unless it is."""
    if view not in find_views(spark, root):
        row = (view.name, view.path, view.columns.json(), view.time_col, view.count_col, view.bytes_col, datetime.datetime.now(datetime.timezone.utc))
        spark.createDataFrame([row], CATALOG).coalesce(1).write.mode("append").parquet(f"{root}/catalog")


def day_bounds(first_day: str, last_day: str) -> tuple[int, int]:
    """Epoch seconds of the start of ``first_day`` and of the day after ``last_day`` (UTC)."""
    start = datetime.datetime.fromisoformat(first_day).replace(tzinfo=datetime.timezone.utc)
    end = datetime.datetime.fromisoformat(last_day).replace(tzinfo=datetime.timezone.utc) + datetime.timedelta(days=1)
    return int(start.timestamp()), int(end.timestamp())


def read_views(spark: SparkSession, views: str | list[str]) -> DataFrame:
    """Read one stored view, several, or all matching a glob pattern, as one table.

    Columns missing in one view become NULL: a list is unioned by name, and a
    pattern is read with Parquet schema merging.
    """
    if isinstance(views, str):
        return spark.read.option("mergeSchema", "true").parquet(views)
    frames = [spark.read.parquet(p) for p in views]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
