"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from leadlake.operators.joins import salted_join
from leadlake.operators.latest import latest_per_key
from leadlake.operators.sequence import Neighbor, with_window_measures
from leadlake.operators.slicing import find_slice_boundaries
from leadlake.quality.feeds import feed_type_rejects
from leadlake.reports import discover_reports
from leadlake.sources.archive import Archive
from tests.support import settings, slices_of

REPORTS = [
    name
    for name, job in discover_reports().items()
    if re.match(r"leadlake\.(analytics|quality)", job.__module__)
]


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_cross_joins_python_udfs_and_single_partition_sorts(
    spark, sample, plan_of, name
):
    plan = plan_of(discover_reports()[name](spark, sample))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_current_rows_use_partial_group_limit_single_shuffle_and_column_pruning(
    spark, sample, plan_of
):
    plan = plan_of(Archive(spark, sample).current("activities", "user_id"))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "notes" not in plan and "run_id" not in plan


def test_feed_decoding_and_parsing_each_appear_in_one_plan_node(spark, sample, plan_of):
    plan_lines = plan_of(feed_type_rejects(spark, sample)).splitlines()
    assert (
        sum("from_json" in line for line in plan_lines)
        == sum("UrlCodec" in line for line in plan_lines)
        == 1
    )


def test_plan_stays_small_with_thousands_of_slice_boundaries(spark, plan_of):
    df = spark.range(20_000).withColumn("key", F.col("id") % 2)
    with slices_of(spark, 1):
        boundaries = find_slice_boundaries(df.select("key", "id"))
    lagged_df = with_window_measures(
        df, "key", ["id"], boundaries, before=Neighbor("id")
    )
    assert boundaries.longest > 2000 and len(plan_of(lagged_df)) < 30_000
    assert lagged_df.filter("id - before = 2").count() == 19_998


def test_salted_join_with_deduplicated_lookup_splits_skewed_partition(spark, plan_of):
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 3 == 1, F.col("id"))
    df = spark.range(240_000, numPartitions=16).select(
        "id", key.alias("key"), F.xxhash64("id").alias("payload")
    )
    lookup_df = latest_per_key(
        spark.range(1000).selectExpr("id % 500 AS key", "id AS version"),
        ["key"],
        ["version"],
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, skew_join_conf):
        partition_stats_df = (
            salted_join(df, lookup_df, "key")
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max(F.struct("*")))
        )
        max_partition_rows = max(row[1] for row in partition_stats_df.collect())
        assert "skew=true" in plan_of(partition_stats_df)
    assert max_partition_rows < 240_000 / 10
