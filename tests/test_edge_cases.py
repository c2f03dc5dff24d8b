"""Edge cases of readers, time columns, rankings and stored locations, on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from logrollup.functions.columns import epoch_millis_text, is_json_object
from logrollup.operators.aggregates import auto_interval, preview, series
from logrollup.operators.rollup import waf_rollup
from logrollup.plans import streams, vpc
from logrollup.session import use_utc
from logrollup.sources.readers import from_flat


def test_only_complete_json_objects_count(spark):
    use_utc(spark)
    texts = {'{"a": 1}': True, '\n\t {"a": 1} ': True, '{"a": 1, "a": 2}': True, '{"a": 1} trailing': False, '{"a": 1}, {"b": 2}': False,
             '{"a": 1': False, '[{"a": 1}]': False, '"{"': False, "": False, '{"a": 1}, null': False}
    rows = spark.createDataFrame([*[(t,) for t in texts], (None,)], "t string")
    assert dict(rows.select("t", is_json_object(F.col("t"))).collect()) == {**texts, None: False}


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([("99999999999999999",), ("-99999999999999999",), (" 1772409600123 ",)], "t string")
    assert [r[0] is None for r in rows.select(epoch_millis_text(F.col("t"))).collect()] == [True, True, False]


def test_long_previews_are_numbered_without_sorting_everything(spark):
    shown = preview(spark.range(5000).select(F.col("id").alias("x")), n=2000)
    assert [tuple(r) for r in shown.orderBy("position").collect()] == [(k + 1, k) for k in range(2000)]
    assert "TakeOrdered" in (plan := shown._jdf.queryExecution().executedPlan().toString()) or "Limit" in plan


def test_automatic_width_counts_aligned_buckets(spark):
    assert auto_interval(299, 300 * 100) != auto_interval(300, 300 * 100) == "5 minutes"
    rows = spark.sql("SELECT timestamp_seconds(id * 600) AS t, 'x' AS k, 1L AS w FROM range(500)")
    assert 0 < series(rows, "t", "k", 5, "auto", key_name="k2").count() <= 100


def test_dotted_list_fields_keep_rule_ids(spark):
    flat = spark.createDataFrame([("1772409600000", "rule-1"), ("1772409600000", None)], "timestamp string, `ruleGroupList.ruleId` string")
    nested = from_flat(flat, "waf")
    assert [[e.ruleId for e in r.ruleGroupList] for r in nested.collect()] == [["rule-1"], []]
    keys = waf_rollup(nested, defaults=True).columns
    assert any("ruleId" in k for k in keys)


def test_refreshing_another_source_keeps_the_first_readable(spark, data_root):
    first = vpc.vpc_rollup_refresh(spark, f"{data_root}/sf0.001")
    rows = first.count()
    vpc.vpc_rollup_refresh(spark, f"{data_root}/odd").count()
    assert first.count() == rows


def test_stream_dedupe_resumes(spark, data_root, scratch):
    requests = spark.read.parquet(f"{data_root}/sf0.001/waf_requests.parquet")
    source = f"{scratch}/waf_requests.parquet"
    requests.limit(200).write.parquet(source)
    first = streams.waf_stream_dedupe(spark, scratch).filter("requestId is not null").count()
    requests.limit(200).write.mode("append").parquet(source)  # a redelivery of everything
    again = streams.waf_stream_dedupe(spark, scratch).filter("requestId is not null")
    assert again.count() == first == again.select("requestId").distinct().count()


def test_repeated_countries_and_flow_times_in_microseconds_harm_no_query(spark, odd, scratch):
    from pyspark.sql import functions as F

    from logrollup.plans import vpc, waf
    from logrollup.session import read_table

    countries = read_table(spark, odd, "country_codes")
    countries.unionByName(countries.withColumn("name", F.concat("name", F.lit(" (again)")))).write.parquet(scratch + "/country_codes.parquet")
    read_table(spark, odd, "waf_requests").write.parquet(scratch + "/waf_requests.parquet")
    assert sorted(map(repr, waf.waf_country_map(spark, scratch).collect())) == sorted(map(repr, waf.waf_country_map(spark, odd).collect()))

    flows = read_table(spark, odd, "flow_logs")
    wrong = flows.limit(5).withColumn("start", F.lit(1772409600000000))  # made-up rows with a start in microseconds
    flows.unionByName(wrong).write.parquet(scratch + "/flow_logs.parquet")
    assert vpc.vpc_total_flows(spark, scratch).first() == vpc.vpc_total_flows(spark, odd).first()
    assert vpc.vpc_minute_rollup(spark, scratch).count() == vpc.vpc_minute_rollup(spark, odd).count()
