"""Tests for join correctness, broadcast size limits and skew handling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    get_max_partition_fraction,
    get_physical_plan,
)
from txforge.operators.bloom import lookup_with_bloom_filter
from txforge.operators.joins import (
    check_broadcastable,
    lookup,
    lookup_each,
    match,
    split_by_group_size,
)
from txforge.session import get_broadcast_limit, overriding


@pytest.fixture
def facts(spark):
    """Return skewed facts: a third with key 7, a third with null keys, and low-cardinality `value`."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 500)
    return (
        spark.range(24_000, numPartitions=16)
        .select(key, row_id % 2)
        .toDF("key", "value")
    )


@pytest.fixture
def table(spark):
    return spark.range(5, 400).select(
        F.col("id").alias("key"), (F.col("id") % 2).alias("wanted")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(facts, table, either_join, how):
    condition = F.col("value") == F.col("wanted")
    expected_df = facts.join(table, (facts.key == table.key) & condition, how).drop(
        table.key
    )
    assert_rows_equal(lookup(facts, table, ["key"], how, condition), expected_df)


def test_lookup_spreads_hot_and_null_keys(facts, table, without_broadcast, fixed_tasks):
    assert get_max_partition_fraction(facts.join(table, "key", "left")) > 1 / 3
    assert get_max_partition_fraction(lookup(facts, table, ["key"])) < 1 / 4


def test_lookup_each_selects_join_strategy_by_table_size(spark, facts, table):
    small_df = spark.range(2).select(
        F.col("id").alias("value"), F.lit("x").alias("name")
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "500b"}):
        joined_df = lookup_each(facts, [(table, ["key"]), (small_df, ["value"])])
        assert "SortMergeJoin LeftOuter" in get_physical_plan(joined_df)
        expected_df = facts.join(table, "key", "left").join(small_df, "value", "left")
        assert_rows_equal(
            joined_df, expected_df.select("key", "value", "wanted", "name")
        )


@pytest.mark.parametrize(
    ("threshold", "is_screened"),
    [("10m", False), ("500b", True), ("50b", False), ("-1", False)],
)
def test_uses_bloom_filters_when_only_filters_fit_broadcast_limit(
    spark, facts, table, threshold, is_screened
):
    facts = facts.withColumn("narrow", (F.col("key") * 3).cast("int"))
    lookup_df = spark.range(1_000, 1_400).select(
        F.col("id").alias("narrow"), F.lit("x").alias("name")
    )
    expected_df = facts.join(table, "key", "left").join(lookup_df, "narrow", "left")
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = lookup_with_bloom_filter(
            facts, [(table, ["key"]), (lookup_df, ["narrow"])]
        )
        assert ("Union" in get_physical_plan(joined_df)) == is_screened
        assert_rows_equal(
            joined_df, expected_df.select(*facts.columns, "wanted", "name")
        )


def test_size_estimates_account_for_exploded_rows_long_strings_and_arrays(spark):
    single_row_df = spark.range(1)
    large_array = F.sequence(F.lit(1), F.lit(5_000))
    tables = [
        single_row_df,
        single_row_df.select(F.explode(large_array)),
        single_row_df.select(F.struct(large_array.alias("a")).alias("s")),
    ]
    tables += [
        single_row_df.select(F.repeat(F.lit("x"), 20_000).alias("text")),
        single_row_df.filter("id < 0"),
    ]
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert check_broadcastable(*tables) == [True, False, False, False, True]


def test_broadcast_limit_is_capped_and_can_be_disabled(spark):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "4GB"}):
        assert get_broadcast_limit(spark) == 512 * 1024**2
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert check_broadcastable(spark.range(0)) == [False]


def test_match_spreads_key_skewed_on_both_sides(spark, without_broadcast, fixed_tasks):
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("key")
    left_df, right_df = (
        spark.range(600).select(key, F.col("id").alias(name)) for name in "lr"
    )
    joined_df = match(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, left_df.join(right_df, "key"))
    assert get_max_partition_fraction(joined_df) < 1 / 4


def test_groups_are_split_by_size_without_losing_rows(facts, either_join):
    non_null_df = facts.dropna()
    small_groups_df, large_groups_df = split_by_group_size(non_null_df, ["key"], 100)
    assert_rows_equal(small_groups_df, non_null_df.filter("key != 7"))
    assert_rows_equal(large_groups_df, non_null_df.filter("key = 7"))
    assert split_by_group_size(non_null_df, ["key"], 10_000)[1] is None
