"""A request rollup kept from log-export deliveries.

Exports repeat: a request may come again in a later delivery, and of its copies the one that was ingested first counts. The
store keeps what counts of every request beside the rollup. A delivery adds its new requests to the
windows they fall in and takes out those that an earlier copy now replaces, so any split into deliveries gives the same rollup.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.functions.columns import epoch_millis_text_to_ms, is_json_object, parsed_json, q
from logrollup.operators.aggregates import materialize
from logrollup.operators.rollup import WAF_SPEC, rollup, short_names
from logrollup.plans.current import add_to_days, family_rollup
from logrollup.session import read_table, stable_path, use_utc
from logrollup.sources import schemas
from logrollup.sources.store import Store

log = logging.getLogger(__name__)

ENVELOPES = "waf_envelopes"
GRAIN = "5 minutes"


def export_requests(envelopes: DataFrame, message_field: str = "message") -> DataFrame:
    """The one copy that counts of each request in some envelopes.

    ``id`` is the request's id or, without one, a digest of its message; ``no_time``, ``ingested`` and ``message`` rank its
    copies, and ``dims`` holds its window and keys. Unreadable messages and requests without a valid time are left out.
    """
    message = q(message_field)
    parsed = envelopes.where(is_json_object(message)).select(
        message.alias("message"), epoch_millis_text_to_ms(F.col("ingestionTime")).alias("ingested"),
        parsed_json(message, schemas.WAF, "request"))
    keys = [k.value().alias(k.name) for k in WAF_SPEC.keys]
    request_id = F.col("httpRequest.requestId")
    named = parsed.select("message", "ingested", "request.*").select(
        F.coalesce(F.concat(F.lit("id "), request_id), F.concat(F.lit("text "), F.sha2("message", 256))).alias("id"),
        F.struct(F.col("ingested").isNull().alias("no_time"), "ingested", "message").alias("rank"),
        WAF_SPEC.event_time().alias("time"), F.struct(*keys).alias("keys")).where("time is not null")
    dims = F.struct(F.window("time", GRAIN).start.alias("start_time"), "keys.*")
    return named.withColumn("dims", dims).groupBy("id").agg(F.min_by("dims", "rank").alias("dims"), F.min("rank").alias("rank")).select("id", "rank.*", "dims")


def apply_delivery(store: Store, envelopes: DataFrame, name: str, message_field: str = "message") -> DataFrame:
    """Bring one delivery of envelopes into the stored rollup, unless a delivery of that name is in already.

    Unreadable envelopes go to the table ``quarantine`` of the store unchanged, once each. Returns the new rollup.
    """
    spark = store.spark
    schema = rollup(spark.createDataFrame([], schemas.WAF), WAF_SPEC, grain=GRAIN).schema
    if not store.sources().where(F.col("source") == name).isEmpty():
        return store.read("view", schema)
    arrived = materialize(export_requests(envelopes, message_field).withColumn("digest", F.xxhash64("message")), "export-requests")

    # The copy that counts is the one that was stored last. Texts are only read where copies were ingested at the same time.
    narrow = ["id", "no_time", "ingested", "digest", "dims"]
    held = store.read("requests", arrived.withColumn("turn", F.lit(1).cast("long")).schema)
    known = held.join(arrived.select("id"), "id", "left_semi").groupBy("id").agg(F.max_by(F.struct(*narrow[1:], "turn"), "turn").alias("old"))
    both = materialize(arrived.join(known, "id", "left"), "export-copies")
    level = both.where("old.no_time = no_time and old.ingested <=> ingested and old.digest <> digest").select("id", F.col("old.turn").alias("turn"))
    if level.isEmpty():
        both = both.withColumn("old_message", F.lit(None).cast("string"))
    else:
        both = both.join(held.join(level, ["id", "turn"], "left_semi").select("id", F.col("message").alias("old_message")), "id", "left")
    earlier = F.struct("no_time", "ingested") < F.struct("old.no_time", "old.ingested")
    counts = both.where(F.col("old").isNull() | earlier | (F.col("message") < F.col("old_message")))
    counts = materialize(counts.select(*arrived.columns, F.col("old.dims").alias("old_dims")), "export-changes")

    changed = counts.select("dims", F.lit(1).alias("n")).unionByName(
        counts.where("old_dims is not null").select(F.col("old_dims").alias("dims"), F.lit(-1).alias("n")))
    sums = changed.groupBy("dims").agg(F.sum("n").alias("n")).where("n <> 0")
    added = sums.select("dims.*", "n").toDF(*schema.names)
    turn = F.lit(store.version() + 1).cast("long").alias("turn")
    day = F.to_date("dims.start_time")
    changes = [add_to_days(store, "view", materialize(added, "export-rollup"), family_rollup(WAF_SPEC)),
               store.write("requests", counts.select(*arrived.columns, turn), day, adds=True)]

    broken = envelopes.where(~is_json_object(q(message_field)))
    ingested = F.to_date(F.timestamp_millis(epoch_millis_text_to_ms(F.col("ingestionTime"))))
    ingested = F.coalesce(ingested, F.lit("1970-01-01").cast("date"))
    known = store.read("quarantine", envelopes.schema).select(*envelopes.columns)
    changes.append(store.write("quarantine", broken.exceptAll(known), ingested, adds=True))
    store.commit(*changes, sources=[name])
    log.info("delivery %s: %d requests counted, %d envelopes set aside", name, changes[1].rows, changes[2].rows)
    return store.read("view", schema)


def waf_export_rollup(spark: SparkSession, base: str) -> DataFrame:
    """The request rollup of exported envelopes, brought up to date by deliveries: one for each day of ingestion.

    Deliveries that are in already are left out; one that has grown since is brought in again, which adds its new requests only.
    """
    use_utc(spark)
    envelopes = read_table(spark, base, ENVELOPES)
    day = F.to_date(F.timestamp_millis(epoch_millis_text_to_ms(F.col("ingestionTime"))))
    deliveries = envelopes.groupBy(day.alias("day")).agg(F.count("*").alias("n")).orderBy(F.col("day").asc_nulls_last()).collect()
    store = Store(spark, stable_path(spark, "views/waf_export_rollup", base))
    for r in deliveries:
        apply_delivery(store, envelopes.where(day.eqNullSafe(F.lit(r.day).cast("date"))), f"{r.day} with {r.n} envelopes")
    schema = rollup(spark.createDataFrame([], schemas.WAF), WAF_SPEC, grain=GRAIN).schema
    return short_names(store.read("view", schema).drop("dt"), WAF_SPEC)


# DuckDB statement over the raw tables that states what the job returns.
WAF_EXPORT_ROLLUP_SQL = """
WITH env AS (
  SELECT *, CASE WHEN regexp_matches(trim(ingestionTime), '^[0-9]+$') THEN TRY_CAST(trim(ingestionTime) AS BIGINT) END AS ingested
  FROM waf_envelopes WHERE message IS NOT NULL AND ltrim(message) LIKE '{%' AND json_valid(message)),
r AS (
  SELECT *, trim(json_extract_string(message, '$.timestamp')) AS ts, json_extract_string(message, '$.httpRequest.requestId') AS id FROM env),
v AS (
  SELECT * FROM r WHERE regexp_matches(ts, '^[0-9]+$')
  QUALIFY row_number() OVER (PARTITION BY coalesce('id ' || id, 'text ' || message) ORDER BY ingested NULLS LAST, message) = 1)
SELECT make_timestamp((TRY_CAST(ts AS BIGINT) // 300000) * 300000000) AS start_time,
       json_extract_string(message, '$.webaclId') AS webaclId, json_extract_string(message, '$.action') AS action,
       json_extract_string(message, '$.httpRequest.clientIp') AS clientIp, json_extract_string(message, '$.httpRequest.country') AS country,
       json_extract_string(message, '$.httpRequest.uri') AS uri, json_extract_string(message, '$.httpRequest.httpMethod') AS httpMethod,
       json_extract_string(message, '$.httpSourceId') AS httpSourceId, json_extract_string(message, '$.terminatingRuleId') AS terminatingRuleId,
       json_extract_string(message, '$.terminatingRuleType') AS RuleType,
       CASE WHEN json_type(message, '$.ruleGroupList') = 'ARRAY'
            THEN list_transform(json_extract(message, '$.ruleGroupList[*]'), lambda g: json_extract_string(g, '$.ruleId')) END AS ruleGroupList_ruleId,
       count(*)::BIGINT AS event_count
FROM v GROUP BY ALL
"""
