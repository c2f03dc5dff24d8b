"""Readers for raw log files, always with a declared schema.

Each reader reads every file below its root (``recursiveFileLookup``) and
returns a batch DataFrame, or a streaming one with ``streaming=True`` that
picks up new files as they arrive. No reader infers a schema.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from logrollup.functions.columns import is_json_object, parsed_json, q
from logrollup.session import use_utc
from logrollup.sources import schemas

# Extended flow columns renamed to the 14-field flow names.
EXTENDED_RENAMES = {
    "account_id": "accountId", "interface_id": "interfaceId", "srcaddr": "srcAddr",
    "dstaddr": "dstAddr", "srcport": "srcPort", "dstport": "dstPort", "log_status": "logStatus",
}


def _reader(spark: SparkSession, ddl: str, streaming: bool, max_files: int | None):
    use_utc(spark)
    r = spark.readStream if streaming else spark.read
    r = r.schema(ddl).option("recursiveFileLookup", "true")
    if streaming and max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r


def read_vpc(spark: SparkSession, path: str, *, streaming: bool = False,
             max_files: int | None = None) -> DataFrame:
    """Space-separated flow records with no header.

    ``-`` in a numeric field becomes NULL (the field alone, in permissive
    mode); string fields keep the text ``-``.
    """
    return (
        _reader(spark, schemas.VPC, streaming, max_files)
        .option("sep", " ")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_vpc_extended(spark: SparkSession, path: str, *, streaming: bool = False,
                      max_files: int | None = None) -> DataFrame:
    """Extended flow records (Parquet, snake_case) under the 14-field flow names."""
    df = _reader(spark, schemas.VPC_EXTENDED, streaming, max_files).parquet(path)
    return df.withColumnsRenamed(EXTENDED_RENAMES)


def read_waf(spark: SparkSession, path: str, *, streaming: bool = False,
             max_files: int | None = None) -> DataFrame:
    """Web firewall requests, one nested JSON object per line."""
    return _reader(spark, schemas.WAF, streaming, max_files).json(path)


def read_waf_envelopes(spark: SparkSession, path: str, *, message_field: str = "message",
                       streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """Log-export envelopes, one JSON object per line; the message field's name is a parameter."""
    ddl = schemas.WAF_ENVELOPE.replace("message STRING", f"`{message_field}` STRING")
    return _reader(spark, ddl, streaming, max_files).json(path)


def unwrap_export(envelopes: DataFrame, message_field: str = "message",
                  schema: str = schemas.WAF) -> tuple[DataFrame, DataFrame]:
    """Split envelopes into (parsed, quarantine).

    ``parsed`` keeps the envelope columns and adds ``request``: the message
    parsed with the request schema (unknown fields ignored, missing ones
    NULL). ``quarantine`` holds the envelopes whose message is NULL,
    truncated or not a JSON object, unchanged.
    """
    msg = q(message_field)
    ok = is_json_object(msg)
    parsed = envelopes.where(ok).select("*", parsed_json(msg, schema, "request"))
    quarantine = envelopes.where(~ok)
    return parsed, quarantine


def read_waf_export(spark: SparkSession, path: str, message_field: str = "message") -> DataFrame:
    """Web firewall requests unwrapped from export envelopes, in the request schema."""
    parsed, _ = unwrap_export(read_waf_envelopes(spark, path, message_field=message_field), message_field)
    return parsed.select("request.*")


def _json_records(spark: SparkSession, ddl: str, path: str, records_key: str | None,
                  streaming: bool, max_files: int | None) -> DataFrame:
    if records_key is None:
        return _reader(spark, ddl, streaming, max_files).option("multiLine", "true").json(path)
    wrapped = f"`{records_key}` ARRAY<STRUCT<{_struct_body(ddl)}>>"
    raw = _reader(spark, wrapped, streaming, max_files).option("multiLine", "true").json(path)
    return raw.select(F.explode(q(records_key)).alias("_r")).select("_r.*")


def _struct_body(ddl: str) -> str:
    return ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in StructType.fromDDL(ddl).fields)


def read_cloudtrail(spark: SparkSession, path: str, *, records_key: str | None = None,
                    streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """Multi-line JSON audit events with the full identity tree.

    Each file holds one event or a JSON array of events; with ``records_key``
    the events sit in that array field of each file's object.
    """
    return _json_records(spark, schemas.CLOUDTRAIL, path, records_key, streaming, max_files)


def read_cloudtrail_compact(spark: SparkSession, path: str, *, records_key: str | None = None,
                            streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """Multi-line JSON storage audit events with typed parameters, sizes and booleans."""
    return _json_records(spark, schemas.CLOUDTRAIL_COMPACT, path, records_key, streaming, max_files)


def read_firewall(spark: SparkSession, path: str, *, streaming: bool = False,
                  max_files: int | None = None) -> DataFrame:
    """Network firewall events: a JSON array (or one object) per file."""
    return _reader(spark, schemas.FIREWALL, streaming, max_files).option("multiLine", "true").json(path)


def read_family(spark: SparkSession, family: str, path: str) -> DataFrame:
    """Read a raw location of the given family with its declared schema and format."""
    readers = {
        "vpc": read_vpc, "vpc_extended": read_vpc_extended, "waf": read_waf,
        "waf_export": read_waf_envelopes, "cloudtrail": read_cloudtrail,
        "cloudtrail_compact": read_cloudtrail_compact, "firewall": read_firewall,
    }
    return readers[family](spark, path)


def from_flat(df: DataFrame, family: str) -> DataFrame:
    """Accept a source whose columns are literally named ``httpRequest.uri`` and so on.

    The family's nested layout is rebuilt from the dotted names; a field the
    source lacks becomes a typed NULL, so every downstream view works on
    either shape. Fields of a list's elements, such as ``ruleGroupList.ruleId``,
    may hold one value or a list of them. A NULL list stays NULL; a single value that is NULL gives an empty list.
    """
    ddl, _ = schemas.FAMILIES[family]
    present = set(df.columns)

    def build(prefix: str, dtype) -> Column:
        if prefix in present:
            return q(prefix).try_cast(dtype)
        if isinstance(dtype, StructType):
            kids = [build(f"{prefix}.{f.name}", f.dataType).alias(f.name) for f in dtype.fields]
            return F.struct(*kids)
        if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
            named = {f.name: f"{prefix}.{f.name}" for f in dtype.elementType.fields if f"{prefix}.{f.name}" in present}
            if named:
                lists = [q(c) if isinstance(df.schema[c].dataType, ArrayType) else F.array_compact(F.array(q(c)))
                         for c in named.values()]
                zipped = F.arrays_zip(*[F.coalesce(x, F.array()).alias(n) for n, x in zip(named, lists, strict=True)])
                elements = F.transform(zipped, lambda e: F.struct(*[
                    (e.getField(f.name) if f.name in named else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in dtype.elementType.fields]))
                return F.when(reduce(or_, [x.isNotNull() for x in lists]), elements)
        return F.lit(None).cast(dtype)

    cols = [build(f.name, f.dataType).alias(f.name) for f in StructType.fromDDL(ddl).fields]
    return df.select(*cols)
