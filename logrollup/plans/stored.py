"""Dashboards and volumes over stored rollups instead of raw logs.

Each log family has one stored five-minute rollup that keeps NULL keys, so panels treat a missing key as
they do on raw logs. Refreshing and reading are separate: ``refresh_views`` brings in the rows of new log files and registers the views in
a catalog; the other functions find them there and read nothing else, and of a time range only its days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.functions.columns import q
from logrollup.operators.rollup import CLOUDTRAIL_SPEC, FIREWALL_SPEC, VPC_SPEC, WAF_SPEC
from logrollup.plans import cloudtrail, firewall, vpc, waf
from logrollup.plans.current import family_rollup, refresh_from_files
from logrollup.session import read_table, stable_path, table_path, use_utc
from logrollup.sources.store import Store
from logrollup.sources.views import StoredView, find_views, register_view

#: The stored views: raw table and rollup.
VIEWS = {
    "vpc": (vpc.FLOWS, VPC_SPEC),
    "waf": (waf.REQUESTS, WAF_SPEC),
    "cloudtrail": (cloudtrail.EVENTS, CLOUDTRAIL_SPEC),
    "firewall": (firewall.EVENTS, FIREWALL_SPEC),
}


def views_root(spark: SparkSession, base: str) -> str:
    """Where the stored views of a table folder and their catalog are."""
    return stable_path(spark, "views/rollups", base)


def refresh_views(spark: SparkSession, base: str, names: tuple[str, ...] = tuple(VIEWS)) -> None:
    """Bring the stored rollups up to date with a folder's tables, reading only files that are new since the last time."""
    use_utc(spark)
    for name in names:
        table, kept = VIEWS[name][0], family_rollup(VIEWS[name][1])
        schema = read_table(spark, base, table).schema
        read = lambda files: spark.read.schema(schema).parquet(*files)
        path = f"{views_root(spark, base)}/{name}"
        refresh_from_files(Store(spark, path), kept, table_path(base, table), read, whole_table=True)
        columns = kept.roll(spark.createDataFrame([], schema)).schema
        register_view(spark, views_root(spark, base), StoredView(name, path, columns, kept.time_col, kept.count_col, kept.bytes_col))


def stored_rollup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A registered rollup with its date ``dt``."""
    found = [v for v in find_views(spark, root, name) if v.name == name]
    if not found:
        raise ValueError(f"no stored view {name!r} below {root}")
    return found[0].read(spark)


def store_rollup(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Bring the stored rollup of one family up to date and read it back, with its date ``dt``."""
    refresh_views(spark, base, (name,))
    return stored_rollup(spark, views_root(spark, base), name)


def in_days(view: DataFrame, gte=None, lte=None) -> DataFrame:
    """The date partitions that a time range touches."""
    if gte is not None:
        view = view.where(F.col("dt") >= F.lit(gte).cast("timestamp").cast("date"))
    if lte is not None:
        view = view.where(F.col("dt") <= F.lit(lte).cast("timestamp").cast("date"))
    return view


def dashboards(spark: SparkSession, root: str, countries: DataFrame, gte=None, lte=None) -> DataFrame:
    """The flow, request and audit dashboards, answered from the registered views below ``root`` alone.

    The port is no key of the flow rollup, so its dashboard has no port panel here.
    """
    views = {name: in_days(stored_rollup(spark, root, name), gte, lte) for name in ("vpc", "waf", "cloudtrail")}
    panels = {
        "vpc": vpc.dashboard(vpc.rollup_as_view(views["vpc"]), gte=gte, lte=lte).where("panel != 'top_ports'"),
        "waf": waf.dashboard(waf.rollup_as_view(views["waf"]), countries, gte=gte, lte=lte),
        "cloudtrail": cloudtrail.dashboard(cloudtrail.rollup_as_view(views["cloudtrail"]), gte=gte, lte=lte),
    }
    return reduce(DataFrame.unionByName, [
        df.toDF("panel", "item", "value").select(F.lit(family).alias("family"), "panel", "item", "value")
        for family, df in panels.items()])


def volumes_over_time(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Records and bytes an hour of the registered views whose name matches; '*' stands for any text."""
    volumes = [spark.createDataFrame([], "view string, start_time timestamp, records bigint, bytes bigint")]
    for view in find_views(spark, root, pattern):
        size = F.coalesce(q(view.bytes_col), F.lit(0)) if view.bytes_col else F.lit(None)
        volumes.append(view.read(spark).select(F.lit(view.name).alias("view"), q(view.time_col).alias("start_time"),
                                               q(view.count_col).alias("records"), size.cast("bigint").alias("bytes")))
    hours = reduce(DataFrame.unionByName, volumes).groupBy("view", F.window("start_time", "1 hour").start.alias("bucket_start"))
    return hours.agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes"))


def stored_view_dashboards(spark: SparkSession, base: str, gte=None, lte=None) -> DataFrame:
    """Every dashboard panel from stored rollups, which are brought up to date first."""
    refresh_views(spark, base, ("vpc", "waf", "cloudtrail"))
    return dashboards(spark, views_root(spark, base), read_table(spark, base, waf.COUNTRIES), gte, lte)


def stored_views_over_time(spark: SparkSession, base: str, pattern: str = "*") -> DataFrame:
    """Records and bytes an hour of the stored rollups whose name matches, which are brought up to date first."""
    refresh_views(spark, base)
    return volumes_over_time(spark, views_root(spark, base), pattern)
