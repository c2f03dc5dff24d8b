"""Row filters and renames applied before aggregation.

Filters are plain column predicates, so Catalyst pushes the ones on raw
columns down to the Parquet scan. ``since`` compares the raw epoch column
rather than a derived timestamp for that reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def namespace(df: DataFrame, prefix: str, renames: dict[str, str] | None = None,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply the output naming convention ``<prefix><field>`` to every column but ``keep``."""
    renames = renames or {}
    mapping = {c: renames.get(c, prefix + c) for c in df.columns if c not in keep}
    return df.withColumnsRenamed(mapping)


def fill_defaults(df: DataFrame, spec: dict[str, tuple[str, object]]) -> DataFrame:
    """Cast each named column, then replace NULL with its default."""
    return df.withColumns({
        name: F.coalesce(F.col(f"`{name}`").try_cast(t), F.lit(d).cast(t)) for name, (t, d) in spec.items()
    })


def since(df: DataFrame, epoch_col: str, start: int, until: int | None = None) -> DataFrame:
    """Keep rows whose raw epoch value lies in [start, until]; both ends inclusive."""
    c = F.col(epoch_col)
    cond = c >= F.lit(start)
    cond = cond & (c <= (F.lit(until) if until is not None else F.unix_timestamp(F.current_timestamp())))
    return df.where(cond)


def time_range(df: DataFrame, time_col: str | Column, gte=None, lte=None) -> DataFrame:
    """Keep rows whose time (a rollup's window start) lies in [gte, lte]; either end optional."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    if gte is not None:
        df = df.where(c >= F.lit(gte).cast("timestamp"))
    if lte is not None:
        df = df.where(c <= F.lit(lte).cast("timestamp"))
    return df


def match(df: DataFrame, field: str | Column, value) -> DataFrame:
    """Phrase filter on a keyword field: exact equality."""
    c = F.col(field) if isinstance(field, str) else field
    return df.where(c == F.lit(value))


def selection_predicate(df: DataFrame, selections: dict[str, Column | tuple[Column, object]]) -> Column | None:
    """OR within a field, AND across fields. NULL values match nothing.

    Each entry maps a control to ``(column, values)``; ``values`` is a list for
    a multi-select control or a single value for a single-select one. An array
    column matches when it shares any element with the selection.
    """
    preds = []
    for _, (col, values) in selections.items():
        if values is None:
            continue
        vals = list(values) if isinstance(values, (list, tuple, set)) else [values]
        is_array = isinstance(df.select(col).schema[0].dataType, ArrayType)
        if is_array:
            preds.append(F.coalesce(F.arrays_overlap(col, F.array(*[F.lit(v) for v in vals])), F.lit(False)))
        else:
            preds.append(F.coalesce(col.isin(vals), F.lit(False)))
    if not preds:
        return None
    return reduce(lambda a, b: a & b, preds)


def apply_controls(df: DataFrame, selections: dict[str, tuple[Column, object]]) -> DataFrame:
    """Single- and multi-select control filters."""
    pred = selection_predicate(df, selections)
    return df if pred is None else df.where(pred)


def dedupe(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Drop repeated rows before aggregation.

    Without keys, exact repeats collapse. With keys (nested paths allowed),
    one row is kept per distinct non-NULL key; rows whose key is NULL are kept,
    with exact repeats among them collapsed.
    """
    if not keys:
        return df.dropDuplicates()
    key_cols = [_path(k) for k in keys]
    has_key = reduce(lambda a, b: a & b, [c.isNotNull() for c in key_cols])
    names = [f"_k{i}" for i in range(len(keys))]
    keyed = df.where(has_key).withColumns(dict(zip(names, key_cols)))
    with_key = keyed.dropDuplicates(names).drop(*names)
    without_key = df.where(~has_key).dropDuplicates()
    return with_key.unionByName(without_key)


def _path(dotted: str) -> Column:
    parts = dotted.split(".")
    c = F.col(parts[0])
    for p in parts[1:]:
        c = c.getField(p)
    return c
