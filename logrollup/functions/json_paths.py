"""Key paths present in a JSON object, as an Arrow-batched column function.

Spark has no recursive walk over JSON keys, so this small helper lists the
distinct key paths of each message; grouping and counting stay in Spark.
Nested object keys join with dots and list elements add '[]'. A key counts
as present even when its value is null.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# Ship this helper to Python workers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def key_paths(text: str | None) -> list[str]:
    """Distinct key paths of one JSON object text; [] for anything else."""
    if text is None:
        return []
    try:
        doc = json.loads(text)
    except ValueError:
        return []
    if not isinstance(doc, dict):
        return []
    seen: set[str] = set()

    def walk(value, prefix: str) -> None:
        if isinstance(value, dict):
            for k, v in value.items():
                p = f"{prefix}.{k}" if prefix else k
                seen.add(p)
                walk(v, p)
        elif isinstance(value, list):
            for item in value:
                walk(item, prefix + "[]")

    walk(doc, "")
    return sorted(seen)


@pandas_udf(ArrayType(StringType()))
def _key_paths_udf(texts: pd.Series) -> pd.Series:
    return texts.map(key_paths)


def json_key_paths(text: Column) -> Column:
    """Array of the distinct key paths of a JSON object held as text."""
    return _key_paths_udf(text)
