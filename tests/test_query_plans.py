"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoptrail.operators.relational import join_on_keys, lookup_join
from shoptrail.operators.skew import salted_join
from shoptrail.queries import behaviour, dashboard, ingestion, intents, marts, quality
from shoptrail.session import settings
from shoptrail.sources import scratch
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def final_plan(spark, capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def execute_and_explain(df):
        df.collect()
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


def test_funnel_prunes_columns_and_avoids_sort(spark, sample_dir, final_plan):
    plan = final_plan(dashboard.conversion_funnel(spark, sample_dir))
    assert "struct<user_id:string,session_id:string,event_type:string>" in plan
    assert "Sort" not in plan


def test_event_type_filter_is_pushed_down(spark, sample_dir, final_plan):
    assert "EqualTo(event_type,view)" in final_plan(
        ingestion.filter_events(spark, sample_dir)
    )


@pytest.mark.parametrize("query", [ingestion.stg_events, intents.parse_intent_replies])
def test_json_is_parsed_once_without_python_udf_or_shuffle(
    spark, sample_dir, final_plan, query
):
    plan = final_plan(query(spark, sample_dir))
    assert plan.count("allowSingleQuotes") == 1
    assert not re.search("Exchange|Python|Pandas", plan)


def test_session_mart_shuffles_once_with_partial_aggregation(
    spark, sample_dir, final_plan
):
    plan = final_plan(marts.fct_sessions(spark, sample_dir))
    assert plan.count("Exchange") == 1 and "partial_max" in plan


@pytest.mark.parametrize(
    "query", [dashboard.recent_sessions, dashboard.top_users, dashboard.top_products]
)
def test_top_n_queries_avoid_global_sort(spark, sample_dir, final_plan, query):
    assert "TakeOrderedAndProject" in final_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query, scans",
    [
        (behaviour.event_transitions, 1),
        (behaviour.daily_kpis, 1),
        (quality.daily_raw_quality, 1),
    ],
)
def test_plan_branches_reuse_file_scans(spark, sample_dir, final_plan, query, scans):
    assert final_plan(query(spark, sample_dir)).count("FileScan") == scans


def test_lookup_join_splits_skewed_partition(spark, final_plan):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(30_000, numPartitions=8).select(
        key, F.md5(F.col("id").cast("string"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in final_plan(
            lookup_join(df, df.groupBy("key").count(), ["key"])
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_distributes_identical_rows_across_partitions(spark, how):
    key = F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    skewed_df = spark.range(9000, numPartitions=32).select(key)
    lookup_df = skewed_df.where(~F.col("key").eqNullSafe(7)).groupBy("key").count()
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
        actual = collect_rows(joined_df.withColumn("task", F.spark_partition_id()))
        expected = collect_rows(join_on_keys(skewed_df, lookup_df, ["key"], how))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 10


def test_salted_join_distributes_one_percent_hot_key_without_eager_scan(spark):
    key = F.when(F.col("id") % 100 > 0, F.col("id")).otherwise(0).alias("key")
    skewed_df = spark.range(100_000, numPartitions=20).select(key)
    lookup_df = scratch.save(skewed_df.groupBy("key").count())
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "500",
    }
    with settings(spark, shuffle_join_conf):
        fail_on_scan_df = skewed_df.where(
            F.raise_error(F.lit("read too early")).isNull()
        )
        salted_join(fail_on_scan_df, lookup_df, ["key"], "inner", row_count="count")
        joined_df = salted_join(
            skewed_df, lookup_df, ["key"], "inner", row_count="count"
        )
        partition_ids = collect_rows(
            joined_df.withColumn("task", F.spark_partition_id()).where("key = 0"),
            "task",
        )
    assert len(partition_ids) == 1000 and max(Counter(partition_ids).values()) <= 200


def test_anomaly_feed_is_sorted_newest_first(spark, data_dir):
    timestamps = collect_rows(dashboard.anomaly_feed(spark, data_dir), "flagged_at")
    assert timestamps == sorted(timestamps, reverse=True)
