"""Naming raw log locations as tables for SQL use.

Registration is idempotent: ``CREATE TABLE IF NOT EXISTS`` over the
location, with the family's declared schema and format, so running it again
changes nothing and raises nothing. The table reads every file below the
location.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logrollup.sources.schemas import FAMILIES

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# Reader options each file format needs for its family.
_OPTIONS = {
    "vpc": {"sep": " ", "header": "false", "mode": "PERMISSIVE"},
    "cloudtrail": {"multiLine": "true"},
    "cloudtrail_compact": {"multiLine": "true"},
    "firewall": {"multiLine": "true"},
}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(spark: SparkSession, name: str, family: str, location: str) -> DataFrame:
    """Name a raw location as a table of the given family, if the name is not taken yet."""
    if not _NAME.match(name):
        raise ValueError(f"invalid table name {name!r}")
    ddl, fmt = FAMILIES[family]
    options = {"path": location, "recursiveFileLookup": "true", **_OPTIONS.get(family, {})}
    opts = ", ".join(f"{_quote(k)} {_quote(v)}" for k, v in options.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt} OPTIONS ({opts})")
    # New files may have landed since the name was first read; list them again.
    spark.catalog.refreshTable(name)
    return spark.table(name)


def register_tables(spark: SparkSession, locations: dict[str, tuple[str, str]]) -> DataFrame:
    """Register several locations ({name: (family, location)}) and report what each name reads.

    One row per name: table_name, family, format, column_count (top-level
    columns of the declared schema) and row_count (rows readable through the
    name). Row counts come from one aggregate per table.
    """
    rows = None
    for name, (family, location) in locations.items():
        table = register_table(spark, name, family, location)
        ddl, fmt = FAMILIES[family]
        width = len(StructType.fromDDL(ddl).fields)
        one = table.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(family).alias("family"), F.lit(fmt).alias("format"),
            F.lit(width).cast("int").alias("column_count"), "row_count",
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows
