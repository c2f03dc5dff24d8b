"""Query-time aggregations over a detail view or a rollup.

Every operator works on a *weighted view*: a DataFrame whose weight column
counts how many events a row stands for (1 on raw rows, the count measure on
a rollup). The number of events is therefore ``sum(weight)``, never the
number of rows.

Ranking is by the measure descending, then by key ascending (binary order).
Top-n uses ``row_number() <= n``, which Spark plans as a per-partition group
limit before the single-partition exchange, so only n rows per task move.
Sets that are broadcast (kept keys, kept parent paths) are bounded by the
requested sizes, never by the data.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrollup.session import scratch_path

# Fixed candidate bucket widths for an automatic histogram interval, smallest first.
AUTO_INTERVALS = (
    ("5 minutes", 300), ("10 minutes", 600), ("30 minutes", 1800), ("1 hour", 3600),
    ("3 hours", 10800), ("12 hours", 43200), ("1 day", 86400), ("7 days", 604800),
    ("30 days", 2592000), ("365 days", 31536000),
)
MAX_AUTO_BUCKETS = 100


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def rank_within(
    df: DataFrame, partition: Iterable[str], order: list[Column], n: int, rank_name: str = "rank"
) -> DataFrame:
    """Keep the first n rows of each partition in the given order, numbered from 1.

    Without a partition the n rows are picked first, by a distributed top-k, and only they are numbered.
    """
    partition = list(partition)
    if not partition:
        df = df.orderBy(*order).limit(n)
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def measure(col: str, per_key: bool = False, default=None) -> Column:
    """A panel measure: the sum of ``col`` over a view, or the column itself on a per-key slice."""
    value = F.col(col) if per_key else F.sum(col)
    return value if default is None else F.coalesce(value, F.lit(default))


def total(df: DataFrame, measure: str | Column = "w", name: str = "total") -> DataFrame:
    """One summed value; 0 on empty input."""
    return df.agg(F.coalesce(F.sum(_c(measure)), F.lit(0)).cast("bigint").alias(name))


def row_count(df: DataFrame, by: list[str] | None = None, name: str = "rows") -> DataFrame:
    """Stored rows, unweighted."""
    if by:
        return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.lit(1)).alias(name))


def average(df: DataFrame, measure: str | Column, by: list[str], weight: str | Column = "w",
            name: str = "average") -> DataFrame:
    """Mean per event from additive parts: sum(measure) / sum(weight)."""
    return df.groupBy(*by).agg(F.try_divide(F.sum(_c(measure)).cast("double"), F.sum(_c(weight))).alias(name))


def unique_count(df: DataFrame, field: str | Column, exact: bool = False, name: str = "unique",
                 rsd: float = 0.02, per_key: bool = False) -> DataFrame:
    """Cardinality of a key; HyperLogLog++ unless ``exact``. Empty input gives 0.

    On a per-key slice (one row per value) the exact count is a plain count.
    """
    c = _c(field)
    if per_key and exact:
        agg = F.count(c)
    else:
        agg = F.count_distinct(c) if exact else F.approx_count_distinct(c, rsd)
    return df.agg(agg.cast("bigint").alias(name))


def top_n(
    df: DataFrame,
    key: str | Column,
    n: int,
    *,
    key_name: str,
    aggs: dict[str, Column] | None = None,
    rank_by: str | None = None,
    missing: str | None = None,
    explode: bool = False,
    other: str | None = None,
    per_key: bool = False,
) -> DataFrame:
    """The n keys with the largest measure, with a rank from 1.

    NULL keys are left out unless ``missing`` names a bucket for them. An array
    key counts once per distinct element when ``explode`` is set. ``other``
    adds one row with that label holding the total of the remaining keys, with
    a NULL rank, when any remain. With ``per_key`` the view already holds one
    row per key (a grouping-set slice), ``aggs`` are row expressions (see
    ``measure``) and no second shuffle regroups it.
    """
    aggs = aggs or {"value": measure("w", per_key)}
    rank_by = rank_by or next(iter(aggs))
    k = _c(key)
    if missing is not None:
        k = F.coalesce(k, F.lit(missing))
    keyed = df.withColumn(key_name, F.explode(F.array_distinct(k)) if explode else k)
    present = keyed.where(F.col(key_name).isNotNull())
    if per_key:
        grouped = present.select(key_name, *[a.alias(name) for name, a in aggs.items()])
    else:
        grouped = present.groupBy(key_name).agg(*[a.alias(name) for name, a in aggs.items()])
    if other is not None and not per_key:
        grouped = materialize(grouped, "top_keys")  # read by the top list and the rest
    order = [F.col(rank_by).desc(), F.col(key_name).asc()]
    top = rank_within(grouped, [], order, n)
    if other is None:
        return top
    rest = grouped.join(F.broadcast(top.select(key_name)), key_name, "left_anti")
    other_row = (
        rest.agg(*[F.sum(name).alias(name) for name in aggs], F.count(F.lit(1)).alias("_keys"))
        .where(F.col("_keys") > 0)
        .select(
            F.lit(other).alias(key_name),
            *[F.col(name).cast(grouped.schema[name].dataType).alias(name) for name in aggs],
            F.lit(None).cast("int").alias("rank"),
        )
    )
    return top.unionByName(other_row)


def nested_top_n(
    df: DataFrame,
    levels: list[tuple[str, Column]],
    sizes: list[int],
    *,
    weight: str | Column = "w",
    value_name: str = "value",
    materialized: bool = True,
) -> DataFrame:
    """Top n at each level within its parent, ranked by that level's own total.

    The view is reduced once to the finest key tuple (NULLs kept, so a row with
    a NULL deeper value still counts toward its parent). Each level then ranks
    its non-NULL values inside the kept parent paths; the kept paths are at most
    the product of the sizes, so they are broadcast. Only complete paths are
    returned, with the total of that full path. The finest aggregate is
    materialized once, since every level reads it again.
    """
    names = [n for n, _ in levels]
    fine = (
        df.select(*[c.alias(n) for n, c in levels], _c(weight).alias("_w"))
        .groupBy(*names)
        .agg(F.sum("_w").alias("_v"))
    )
    if materialized:
        fine = materialize(fine, "nested_levels")
    kept = None
    level = None
    for i, name in enumerate(names):
        prefix = names[: i + 1]
        base = fine if kept is None else fine.join(F.broadcast(kept), names[:i], "left_semi")
        level = (
            base.where(reduce(lambda a, b: a & b, [F.col(p).isNotNull() for p in prefix]))
            .groupBy(*prefix)
            .agg(F.sum("_v").alias("_v"))
        )
        level = rank_within(level, names[:i], [F.col("_v").desc(), F.col(name).asc()], sizes[i], "_r")
        kept = level.select(*prefix)
    return level.select(*names, F.col("_v").cast("bigint").alias(value_name))


def bucket(time_col: str | Column, interval: str) -> Column:
    """Start of the epoch-aligned bucket of the given width."""
    return F.window(_c(time_col), interval).start


def date_histogram(
    df: DataFrame, time_col: str | Column, interval: str, aggs: dict[str, Column] | None = None,
    bucket_name: str = "bucket_start",
) -> DataFrame:
    """Re-bucket by time; empty buckets are omitted and partial edge buckets kept.

    ``interval='auto'`` picks the smallest fixed width giving at most 100
    buckets over the data's time range (found with one small aggregate).
    """
    aggs = aggs or {"value": F.sum("w")}
    interval = resolve_interval(df, time_col, interval)
    return (
        df.where(_c(time_col).isNotNull())
        .groupBy(bucket(time_col, interval).alias(bucket_name))
        .agg(*[a.alias(n) for n, a in aggs.items()])
    )


def resolve_interval(df: DataFrame, time_col: str | Column, interval: str) -> str:
    """``interval`` itself, or for 'auto' the width chosen from the data's time range (one small aggregate)."""
    if interval != "auto":
        return interval
    bounds = df.agg(F.min(F.unix_seconds(_c(time_col))), F.max(F.unix_seconds(_c(time_col)))).first()
    return auto_interval(bounds[0] or 0, bounds[1] or 0)


def auto_interval(first_seconds: int, last_seconds: int) -> str:
    """Smallest fixed width giving at most 100 epoch-aligned buckets over the range."""
    for name, seconds in AUTO_INTERVALS:
        if last_seconds // seconds - first_seconds // seconds + 1 <= MAX_AUTO_BUCKETS:
            return name
    return AUTO_INTERVALS[-1][0]


def series(
    df: DataFrame, time_col: str | Column, field: str | Column, n: int, interval: str, *,
    key_name: str, scope: str = "global", weight: str | Column = "w", bucket_name: str = "bucket_start",
    value_name: str = "value", materialized: bool = True,
) -> DataFrame:
    """Histogram split by the top n keys.

    ``scope='global'`` picks the n keys over the whole range first (a bounded
    broadcast semi join) and then buckets them; ``scope='bucket'`` ranks keys
    separately inside each bucket. The counts per bucket and key are written once for both steps of
    'global', unless the input is such a small table already. ``interval='auto'`` works as in ``date_histogram``.
    """
    interval = resolve_interval(df, time_col, interval)
    keyed = df.select(
        bucket(time_col, interval).alias(bucket_name), _c(field).alias(key_name), _c(weight).alias("_w")
    ).where(F.col(key_name).isNotNull() & F.col(bucket_name).isNotNull())
    per = keyed.groupBy(bucket_name, key_name).agg(F.sum("_w").cast("bigint").alias(value_name))
    if scope == "global":
        per = materialize(per, "series") if materialized else per
        top = top_n(per, key_name, n, key_name=key_name, aggs={"_t": F.sum(value_name)})
        return per.join(F.broadcast(top.select(key_name)), key_name, "left_semi").select(bucket_name, key_name, value_name)
    if scope == "bucket":
        return rank_within(per, [bucket_name], [F.col(value_name).desc(), F.col(key_name).asc()], n)
    raise ValueError(f"unknown scope {scope!r}")


def control_options(
    df: DataFrame,
    controls: dict[str, Column],
    n: int = 5,
    *,
    prefix: str | None = None,
    weight: str | Column = "w",
    value_name: str = "value",
    measure_name: str = "events",
) -> DataFrame:
    """Values offered by filter controls, most frequent first, in one pass.

    Each row is fanned out to one (control, value) pair per control, so all
    controls share a single scan and a single shuffle; the partial aggregate
    collapses the pairs inside each task before they move.
    """
    pairs = F.explode(
        F.array(*[
            F.struct(F.lit(name).alias("control"), c.cast("string").alias(value_name))
            for name, c in controls.items()
        ])
    )
    fanned = df.select(pairs.alias("_p"), _c(weight).alias("_w")).select("_p.*", "_w")
    fanned = fanned.where(F.col(value_name).isNotNull())
    if prefix:
        fanned = fanned.where(F.col(value_name).startswith(prefix))
    per = fanned.groupBy("control", value_name).agg(F.sum("_w").cast("bigint").alias(measure_name))
    return rank_within(per, ["control"], [F.col(measure_name).desc(), F.col(value_name).asc()], n)


def top_pairs(
    df: DataFrame, a: str | Column, b: str | Column, n: int, *, names: tuple[str, str],
    aggs: dict[str, Column], rank_by: str | None = None, per_key: bool = False,
) -> DataFrame:
    """Heaviest (a, b) edges; with ``per_key`` the view holds one row per pair already."""
    rank_by = rank_by or next(iter(aggs))
    present = (
        df.withColumns({names[0]: _c(a), names[1]: _c(b)})
        .where(F.col(names[0]).isNotNull() & F.col(names[1]).isNotNull())
    )
    if per_key:
        pairs = present.select(*names, *[x.alias(k) for k, x in aggs.items()])
    else:
        pairs = present.groupBy(*names).agg(*[x.alias(k) for k, x in aggs.items()])
    order = [F.col(rank_by).desc(), F.col(names[0]).asc(), F.col(names[1]).asc()]
    return rank_within(pairs, [], order, n)


def heat_map(
    df: DataFrame, a: str | Column, b: str | Column, n: int, *, names: tuple[str, str],
    weight: str | Column = "w", value_name: str = "value",
) -> DataFrame:
    """Cells for the top n of ``a`` by the top n of ``b``, in long form; empty cells omitted."""
    base = df.groupBy(_c(a).alias(names[0]), _c(b).alias(names[1])).agg(F.sum(_c(weight)).alias("_w"))
    base = materialize(base, "heat_map")  # read by both top lists and the cells
    top_a = top_n(base, names[0], n, key_name=names[0], aggs={"_t": F.sum("_w")}).select(names[0])
    top_b = top_n(base, names[1], n, key_name=names[1], aggs={"_t": F.sum("_w")}).select(names[1])
    cells = (
        base.join(F.broadcast(top_a), names[0], "left_semi")
        .join(F.broadcast(top_b), names[1], "left_semi")
    )
    return cells.select(*names, F.col("_w").cast("bigint").alias(value_name))


def preview(df: DataFrame, n: int = 10, order_by: list[Column] | None = None,
            position: str = "position") -> DataFrame:
    """First n rows in a stable order, numbered from 1 (a distributed top-k, not a sort)."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    order = order_by or [c.asc_nulls_last() for c in cols]
    ranked = rank_within(df, [], order, n, position)
    return ranked.select(position, *cols)


def materialize(df: DataFrame, name: str = "materialized", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Compute an intermediate result once and cut its lineage.

    The rows are written as a Parquet table below the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``) and read back, so later
    passes read them (column-pruned) instead of recomputing from the raw
    scan, and a lost executor does not force a recompute either.
    """
    spark = df.sparkSession
    target = scratch_path(spark, f"tables/{name}")
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def shared_grouping(df: DataFrame, sets: dict[str, list[str]], aggs: dict[str, Column],
                    materialized: bool = True) -> dict[str, DataFrame]:
    """Aggregate several panels' keys in one pass with GROUPING SETS.

    The view is scanned once; Spark expands each row into one row per set,
    combines them map-side and shuffles only the partial aggregates. Each
    returned DataFrame is one set's slice (its keys plus the measures; other
    keys NULL) and can be ranked like a weighted view. The aggregate is
    materialized once, so the panels read it rather than each rescanning the
    view.
    """
    names = list(dict.fromkeys(c for keys in sets.values() for c in keys))
    width = len(names)

    def gid(keys: list[str]) -> int:
        return sum(1 << (width - 1 - i) for i, c in enumerate(names) if c not in keys)

    ids = {name: gid(keys) for name, keys in sets.items()}
    if len(set(ids.values())) != len(ids):
        raise ValueError("grouping sets must differ")
    grouped = df.groupingSets([[F.col(c) for c in keys] for keys in sets.values()], *names).agg(
        *[a.alias(n) for n, a in aggs.items()], F.grouping_id().alias("_gid"))
    if materialized:
        grouped = materialize(grouped, "grouping_sets", ("_gid",))
    return {name: grouped.where(F.col("_gid") == F.lit(i)).drop("_gid") for name, i in ids.items()}
