"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, row_number, spark_partition_id, when

from roadpulse.operators.ordered import (
    assign_range_chunks,
    row_count,
    with_running_aggregates,
)
from roadpulse.operators.skew import find_hot_keys, salted_join
from roadpulse.session import overridden
from tests.compare import assert_rows

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, -1).when(col("id") % 50 > 0, col("id") % 500)
    return spark.range(6000).withColumn("key", key)


def test_find_hot_keys_returns_only_high_frequency_keys(skewed):
    assert_rows(find_hot_keys(skewed.dropna(), "key").select("key"), [(-1,)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(spark, skewed, how):
    right_df = spark.range(-2, 800).select(
        floor(col("id") / 2).alias("key"), col("id").alias("n")
    )
    with overridden(spark, FORCE_SHUFFLE_CONF):
        joined_df = salted_join(skewed, right_df, ["key"], how, spread_by=["id"])
        assert_rows(joined_df, skewed.join(right_df, "key", how).collect())
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(sizes) < sum(sizes) / 7


def test_chunked_running_aggregates_match_window_functions(spark, skewed):
    df = skewed.dropna().withColumn(
        "value", when(col("id") % 7 == 0, F.hash("id") % 100)
    )
    value = col("value")
    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "*",
        row_number().over(window) - 1,
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    with overridden(spark, FORCE_SHUFFLE_CONF):
        chunked_df = assign_range_chunks(df, ["key", "id"])
    assert chunked_df.filter("key = -1").select("chunk").distinct().count() >= 4
    preceding = {"n": row_count(), "high": (F.max, value)}
    following = {"low": (F.min, value)}
    actual_df = with_running_aggregates(
        chunked_df, ["key"], col("chunk"), ["id"], preceding, following
    )
    assert_rows(actual_df.drop("chunk"), expected_df.collect())
