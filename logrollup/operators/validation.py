"""Data checks as Spark jobs that return a report table.

Each check is a single aggregate or a join of two small aggregates, so it
runs as one or two shuffles however large the raw table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logrollup.functions.columns import is_json_object

from logrollup.functions.json_paths import json_key_paths
from logrollup.operators.flatten import leaf_paths


def _unpivot(one_row: DataFrame, names: list[str], fields: list[str], key: str,
             shared: tuple[str, ...] = ()) -> DataFrame:
    """Turn one wide row of ``c<i>__<field>`` values into one row per name."""
    items = F.array(*[
        F.struct(F.lit(n).alias(key), *[F.col(f"c{i}__{f}").alias(f) for f in fields],
                 *[F.col(s).alias(s) for s in shared])
        for i, n in enumerate(names)
    ])
    return one_row.select(F.explode(items).alias("_r")).select("_r.*")


def profile_columns(df: DataFrame, dash: str | None = "-") -> DataFrame:
    """Rows, NULLs and dash placeholders per top-level column, in one pass.

    A column that is NULL in every row points at a declared schema that
    does not match the data.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"c{i}__nulls"))
        if dash is not None and isinstance(f.dataType, StringType):
            aggs.append(F.count_if(c == F.lit(dash)).alias(f"c{i}__dashes"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"c{i}__dashes"))
    one = df.agg(*aggs)
    out = _unpivot(one.withColumns({f"c{i}__rows": F.col("_rows") for i in range(len(df.columns))}),
                   df.columns, ["rows", "nulls", "dashes"], "column_name")
    return out.withColumn("all_null", F.col("nulls") == F.col("rows"))


def profile_leaves(df: DataFrame, required: tuple[str, ...] = ()) -> DataFrame:
    """Rows and NULLs per leaf field path; a leaf under a NULL struct counts as NULL."""
    leaves = leaf_paths(df.schema)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(c.isNull()).alias(f"c{i}__nulls") for i, (_, c) in enumerate(leaves)]
    one = df.agg(*aggs).withColumns({f"c{i}__rows": F.col("_rows") for i in range(len(leaves))})
    out = _unpivot(one, [p for p, _ in leaves], ["rows", "nulls"], "field_path")
    return out.withColumns({
        "all_null": F.col("nulls") == F.col("rows"),
        "required": F.col("field_path").isin(list(required)) if required else F.lit(False),
    })


def reconcile(raw_times: DataFrame, view: DataFrame, *, raw_time: str, view_time: str,
              view_weight: str, grain: str = "5 minutes") -> DataFrame:
    """Compare a stored rollup with its raw rows window by window.

    Status: 'ok' when equal, 'doubled' when the view holds twice the raw
    count, 'missing' when only raw rows exist, 'extra' when only the view
    has the window, otherwise 'mismatch'.
    """
    raw = (
        raw_times.where(F.col(raw_time).isNotNull())
        .groupBy(F.window(raw_time, grain).start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("raw_count"))
    )
    stored = view.groupBy(F.col(f"`{view_time}`").alias("window_start")).agg(
        F.sum(F.col(f"`{view_weight}`")).cast("bigint").alias("view_count"))
    joined = raw.join(stored, "window_start", "full_outer").select(
        "window_start",
        F.coalesce("raw_count", F.lit(0)).cast("bigint").alias("raw_count"),
        F.coalesce("view_count", F.lit(0)).cast("bigint").alias("view_count"),
    )
    r, v = F.col("raw_count"), F.col("view_count")
    status = (
        F.when(r == v, "ok")
        .when((v == r * 2) & (r > 0), "doubled")
        .when((v == 0) & (r > 0), "missing")
        .when((r == 0) & (v > 0), "extra")
        .otherwise("mismatch")
    )
    return joined.withColumn("status", status)


def rollup_reduction(rollup: DataFrame, dims: dict[str, object], weight: str, time_col: str = "start_time") -> DataFrame:
    """Raw rows, rollup rows and distinct values per key, from the rollup alone.

    Every raw row falls in exactly one rollup row, so the raw count is the
    summed weight and each key's distinct values can be counted on the much
    smaller rollup. NULL counts as one value. ``dims`` maps each key to the default that replaces NULL in
    the stored rollup, whose rows are counted: there a missing key and its default share a row.
    """
    def distinct_with_null(c: Column) -> Column:
        return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))

    stored_key = [F.coalesce(F.col(f"`{d}`").cast("string"), F.lit(default)) for d, default in dims.items()]
    aggs = [F.sum(F.col(f"`{weight}`")).cast("bigint").alias("raw_rows"),
            F.count_distinct(time_col, *stored_key).alias("rollup_rows"),
            F.count(F.lit(1)).alias(f"c{len(dims)}__distinct_values")]
    aggs += [distinct_with_null(F.col(f"`{d}`")).cast("bigint").alias(f"c{i}__distinct_values")
             for i, d in enumerate(dims)]
    one = rollup.agg(*aggs)
    out = _unpivot(one, [*dims, "*"], ["distinct_values"], "dimension", ("raw_rows", "rollup_rows"))
    return out.select(
        "dimension", "distinct_values", "raw_rows", F.col("rollup_rows").cast("bigint").alias("rollup_rows"),
        F.try_divide(F.col("raw_rows").cast("double"), F.col("rollup_rows")).alias("reduction"),
    )


def path_coverage(messages: DataFrame, text_col: str, expected: list[str]) -> DataFrame:
    """Messages containing each key path, against the paths a view needs.

    Every message that is a complete JSON object contributes each of its
    distinct key paths once (dotted for nested objects, '[]' for list
    elements). Messages of one structure are counted together in Spark and have the same paths, so
    only one of them is walked. A list that mixes objects with other values hides their keys from the
    structure; messages with one are only counted with equal texts.
    """
    text = F.col(text_col)
    objects = messages.where(is_json_object(text)).select(text.alias("text"), F.schema_of_variant(F.parse_json(text)).alias("structure"))
    alike = F.when(F.contains("structure", F.lit("VARIANT")), F.col("text")).otherwise(F.col("structure"))
    structures = objects.groupBy(alike.alias("structure")).agg(F.min("text").alias("text"), F.count("*").alias("n"))
    found = (
        structures.select(F.explode(json_key_paths(F.col("text"))).alias("path"), "n")
        .groupBy("path").agg(F.sum("n").alias("messages"))
    )
    wanted = messages.sparkSession.createDataFrame([(p,) for p in expected], "path string")
    return (
        found.join(wanted.withColumn("expected", F.lit(True)), "path", "full_outer")
        .select("path", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                F.coalesce("expected", F.lit(False)).alias("expected"))
    )
