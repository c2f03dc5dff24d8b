"""Stored views that are replaced day by day in one step.

A store is a folder with the written rows, which are never changed, and a log of commits. A commit is one small
file that names, for each table and day, the folder that now holds its rows. So a reader sees all of a
commit or nothing, a result that was read before goes on reading its own files, and a
commit rewrites only the days that it touches. A commit also names the source files whose
rows it brought in: that is the ledger by which a refresh finds new files.

One writer at a time may commit to a store. Folders that no recent version needs can be deleted at any
time; ``unused_folders`` lists them.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from logrollup.functions.columns import q

#: ``folder`` is null where a day lost all its rows; ``adds`` keeps the day's earlier folders.
#: Rows with a ``source`` are the ledger; one that doesn't ``add`` starts the ledger anew.
LOG = "version long, committed timestamp, part string, dt date, folder string, adds boolean, source string"


@dataclass(frozen=True)
class Change:
    """Written rows of one table that aren't committed yet, and the days they replace (all days if None)."""

    part: str
    folder: str
    days: frozenset[datetime.date]
    replaces: frozenset[datetime.date] | None
    adds: bool
    rows: int


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    path: str

    def log(self) -> DataFrame:
        """All commits so far; none if the store doesn't exist yet."""
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.path}/log")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def version(self) -> int:
        """Number of the last commit, 0 before the first."""
        return self.log().agg(F.max("version")).first()[0] or 0

    def sources(self) -> DataFrame:
        """Names of the source files whose rows the store holds: column ``source``."""
        entries = self.log().where("source is not null").select("source", "adds", "version").distinct()
        start = entries.agg(F.max(F.when(~F.col("adds"), F.col("version")))).first()[0] or 0
        return entries.where(F.col("version") >= start).select("source").distinct()

    def folders(self, part: str, version: int | None = None) -> dict[datetime.date, list[str]]:
        """The folders that hold each day of a table, as of a version or now. There are as many entries as commits changed days."""
        days: dict[datetime.date, list[str]] = {}
        entries = self.log().where((F.col("part") == part) & F.col("dt").isNotNull()).select("version", "dt", "folder", "adds").collect()
        for r in sorted(entries, key=lambda r: r.version):
            if version is None or r.version <= version:
                held = days.get(r.dt, []) if r.adds else []
                days[r.dt] = held + ([r.folder] if r.folder else [])
        return {day: held for day, held in days.items() if held}

    def read(self, part: str, schema: StructType, version: int | None = None, days: set[datetime.date] | None = None) -> DataFrame:
        """A table with its date ``dt``, as of a version or now; with ``days``, only those."""
        held = self.folders(part, version)
        paths = [f"{self.path}/rows/write={f}/dt={day}" for day, folders in sorted(held.items()) if days is None or day in days for f in folders]
        whole = StructType([*schema.fields, StructField("write", StringType()), StructField("dt", DateType())])
        if not paths:
            return self.spark.createDataFrame([], whole).drop("write")
        return self.spark.read.schema(whole).option("basePath", f"{self.path}/rows").parquet(*paths).drop("write")

    def write(self, part: str, rows: DataFrame, day: Column, *, replaces: set[datetime.date] | None = None, adds: bool = False,
              files_per_day: int | None = None, in_place: bool = False) -> Change:
        """Write rows under the date ``day``, without showing them to readers yet.

        When committed they replace the days in ``replaces``, also those that got no rows, or the whole table if that is
        None; with ``adds`` they replace nothing. A heavy day is spread over several tasks and files. Rows that already lie well for
        writing are written ``in_place``, without a shuffle: each task makes one file for each of its days.
        """
        dated = rows.withColumn("dt", day)
        if not in_place:
            spread = files_per_day or max(1, int(self.spark.conf.get("spark.sql.shuffle.partitions")) // 8)
            hashed = [q(f.name) for f in rows.schema.fields if "map<" not in f.dataType.simpleString()]  # Spark hashes no maps
            dated = dated.repartition("dt", F.pmod(F.xxhash64(*hashed), F.lit(spread)))
        folder = uuid.uuid4().hex
        target = f"{self.path}/rows/write={folder}"
        dated.write.partitionBy("dt").parquet(target)
        written = self.spark.read.schema(StructType([*rows.schema.fields, StructField("dt", DateType())])).parquet(target)
        days = {r.dt: r.n for r in written.groupBy("dt").agg(F.count("*").alias("n")).collect()}
        return Change(part, folder, frozenset(days), None if replaces is None else frozenset(replaces), adds, sum(days.values()))

    def commit(self, *changes: Change, sources: list[str] = (), rebuilt: bool = False) -> int:
        """Show all changes to readers in one step and note the source files they came from.

        With ``rebuilt`` the store holds the rows of these files only.
        """
        version, now, rows = self.version() + 1, datetime.datetime.now(datetime.timezone.utc), []
        for c in changes:
            replaced = frozenset() if c.adds else c.replaces if c.replaces is not None else frozenset(self.folders(c.part))
            rows += [(version, now, c.part, day, c.folder if day in c.days else None, c.adds, None) for day in sorted(c.days | replaced)]
        rows += [(version, now, None, None, None, not rebuilt, source) for source in sources]
        entries = self.spark.createDataFrame(rows, LOG)
        entries.coalesce(1).write.mode("append").parquet(f"{self.path}/log")  # one task, one file: all or nothing
        return version

    def unused_folders(self, keep_versions: int = 10) -> list[str]:
        """Folders of rows that the last ``keep_versions`` versions don't need."""
        last = self.version()
        parts = [r.part for r in self.log().where("part is not null").select("part").distinct().collect()]
        used = {f for part in parts for v in range(max(1, last - keep_versions + 1), last + 1)
                for folders in self.folders(part, v).values() for f in folders}
        written = {r.folder for r in self.log().where("folder is not null").select("folder").distinct().collect()}
        return [f"{self.path}/rows/write={f}" for f in sorted(written - used)]


def source_files(spark: SparkSession, path: str) -> DataFrame:
    """The files below a path as ``source`` (path, size and time of change, so a file that is written anew is a new one) and ``file``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.concat_ws("|", "path", "length", F.unix_millis("modificationTime")).alias("source"), F.col("path").alias("file"))
