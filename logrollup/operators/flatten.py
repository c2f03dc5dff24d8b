"""Flattening nested log records into flat columns.

Both forms build one ``select`` from the schema, so they add no shuffle and
keep nested column pruning: a leaf that is not used downstream is not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Struct leaves become ``parent<sep>child`` columns; an array of structs becomes parallel arrays.

    A NULL struct gives NULL in each of its leaves. An array of structs turns
    into one array per field holding that field of every element in order; a
    NULL array gives NULL arrays and an empty one empty arrays.
    """
    cols: list[Column] = []

    def walk(c: Column, name: str, dtype: DataType) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(c.getField(f.name), f"{name}{sep}{f.name}", f.dataType)
        elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
            for f in dtype.elementType.fields:
                # A field of an array of structs is the array of that field.
                cols.append(c.getField(f.name).alias(f"{name}{sep}{f.name}"))
        else:
            cols.append(c.alias(name))

    for f in df.schema.fields:
        walk(F.col(f.name), f.name, f.dataType)
    return df.select(*cols)


def flatten_dotted(df: DataFrame, array_slots: int | dict[str, int] = 1) -> DataFrame:
    """Dotted leaf columns with numbered list positions, such as ``resources.0.ARN``.

    Sources that store records flat with literal dots in their column names
    (the shape some managed log connectors deliver) are matched by this form.
    Lists of structs expand into ``array_slots`` numbered positions (a count
    per list name may be given); a missing position gives NULL. Lists of
    scalars and maps stay whole at their own path.
    """
    cols: list[Column] = []

    def slots_for(name: str) -> int:
        if isinstance(array_slots, dict):
            return array_slots.get(name, 1)
        return array_slots

    def walk(c: Column, name: str, dtype: DataType) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(c.getField(f.name), f"{name}.{f.name}", f.dataType)
        elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
            for i in range(slots_for(name)):
                walk(F.get(c, i), f"{name}.{i}", dtype.elementType)
        else:
            cols.append(c.alias(name))

    for f in df.schema.fields:
        walk(F.col(f.name), f.name, f.dataType)
    return df.select(*cols)


def leaf_paths(schema: StructType) -> list[tuple[str, Column]]:
    """Every leaf field path (structs joined by dots; lists and maps are leaves)."""
    out: list[tuple[str, Column]] = []

    def walk(c: Column, name: str, dtype: DataType) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(c.getField(f.name), f"{name}.{f.name}", f.dataType)
        else:
            out.append((name, c))

    for f in schema.fields:
        walk(F.col(f.name), f.name, f.dataType)
    return out
