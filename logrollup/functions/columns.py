"""Column expressions shared by every log family.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where the source allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time text as the audit and firewall logs write it: a 'T' (or a
# space), optional fraction, optional 'Z' or numeric offset. The pattern keeps
# Spark's special words such as 'yesterday' or 'now' from casting to a time.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"
#: Epoch milliseconds of the first and the last moment of the years 1 to 9999.
TIMESTAMP_MILLIS = (-62135596800000, 253402300799999)
#: Epoch seconds of the first and the last moment of the years 1970 to 9999.
TIMESTAMP_SECONDS = (0, 253402300799)
WHOLE_NUMBER = r"^[0-9]+$"
BYTES_PER_MIB = 1048576


def q(name: str) -> Column:
    """A column whose name contains literal dots, such as ``aws.vpc.srcaddr``."""
    return F.col("`" + name.replace("`", "``") + "`")


def path(dotted: str) -> Column:
    """A nested field reached through struct levels, such as ``httpRequest.uri``."""
    parts = dotted.split(".")
    c = F.col(parts[0])
    for p in parts[1:]:
        c = c.getField(p)
    return c


def epoch_seconds(c: Column) -> Column:
    """Epoch seconds to a timestamp; anything outside the years 1970 to 9999, such as milliseconds, gives NULL."""
    return F.timestamp_seconds(F.when(c.between(*TIMESTAMP_SECONDS), c))


def epoch_millis_text(c: Column) -> Column:
    """Epoch milliseconds held as text to a timestamp, dropping the fraction of a second.

    Surrounding spaces are ignored; anything but a whole number within the years 1 to 9999 gives NULL.
    """
    return F.timestamp_seconds(F.floor(epoch_millis_text_to_ms(c) / F.lit(1000)))


def epoch_millis_text_to_ms(c: Column) -> Column:
    t = F.trim(c)
    ms = t.try_cast("long")
    return F.when(t.rlike(WHOLE_NUMBER) & ms.between(*TIMESTAMP_MILLIS), ms)


def is_json_object(text: Column) -> Column:
    """Whether the text is one complete JSON object, with nothing but white space around it; NULL is not.

    Inside brackets, text after the object makes the list invalid or gives it a second element.
    """
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & (F.size(elements) == 1), F.lit(False))


def parsed_json(text: Column, schema: str, alias: str) -> Column:
    """JSON text as a row, to be selected once: however many of its fields are used after, each text is parsed once."""
    return F.explode(F.array(F.from_json(text, schema))).alias(alias)


def iso_text(c: Column) -> Column:
    """ISO-8601 text to a timestamp, keeping fractions; anything else gives NULL."""
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp"))


def header(headers: Column, name: str) -> Column:
    """Value of the first header whose name equals ``name`` ignoring case."""
    wanted = name.lower()
    matches = F.filter(headers, lambda h: F.lower(h.getField("name")) == F.lit(wanted))
    return F.get(matches, 0).getField("value")


def mib(c: Column) -> Column:
    """Bytes to MiB as a double."""
    return c / F.lit(float(BYTES_PER_MIB))


def with_default(c: Column, spark_type: str, default) -> Column:
    """Cast, then replace NULL with the default. The cast never throws."""
    return F.coalesce(c.try_cast(spark_type), F.lit(default).cast(spark_type))


def iso_seconds_text(c: Column) -> Column:
    """A timestamp as 'YYYY-MM-DDTHH:MM:SS' text, as dashboard items show buckets."""
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")


_UNIT_SECONDS = {
    "second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800,
}


def interval_seconds(interval: str) -> int:
    """Length of a duration string such as '5 minutes' or '1 Hour' in seconds."""
    parts = interval.strip().lower().split()
    if len(parts) != 2 or not parts[0].isdigit():
        raise ValueError(f"unsupported interval {interval!r}")
    unit = parts[1].rstrip("s")
    if unit not in _UNIT_SECONDS:
        raise ValueError(f"unsupported interval unit in {interval!r}")
    return int(parts[0]) * _UNIT_SECONDS[unit]


def check_interval(interval: str, grain_seconds: int) -> str:
    """Reject a bucket width that is not a whole multiple of the view's grain.

    'auto' passes: the automatic widths are all multiples of five minutes.
    """
    if interval == "auto":
        return interval
    seconds = interval_seconds(interval)
    if seconds <= 0 or seconds % grain_seconds:
        raise ValueError(f"interval {interval!r} is not a multiple of {grain_seconds} seconds")
    return interval
