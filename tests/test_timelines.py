"""Tests that per-key operators return the same rows whether or not a key's history is bucketed."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    get_max_partition_fraction,
    create_df,
    make_timestamp,
)
from txforge.operators.medians import with_median_and_mad
from txforge.operators.timelines import join_as_of, with_previous_row
from txforge.operators.trailing import compute_trailing_sums
from txforge.session import overriding

DAY = 86_400


def generate_history(seed: int, n_rows: int) -> list[tuple[int, int, float]]:
    """Generate (key, second, value) rows skewed to key 0, many a whole number of days apart."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([0, 0, rng.randrange(8)]),
            rng.randrange(40) * DAY
            + rng.choice([0, 1, 599, 600, 3_599, 3_600, 4_200, DAY - 1]),
            float(rng.randrange(-5, 50)),
        )
        for _ in range(n_rows)
    ]


def create_timestamped_df(spark, rows, ddl="key bigint, time timestamp, value double"):
    return create_df(
        spark,
        [(key, make_timestamp(0, second), *rest) for key, second, *rest in rows],
        ddl,
    )


@pytest.mark.parametrize("short_history", [0, 100, 10_000])
def test_trailing_sums_keep_precision_with_extreme_outlier(spark, short_history):
    rows = [*generate_history(6, 600), (0, 2 * DAY + 7, 1e300)]
    aggs = {"n": F.count("*"), "sum": F.sum("value")}
    actual_df = compute_trailing_sums(
        create_timestamped_df(spark, rows), "key", "time", aggs, [1, 7], short_history
    )

    def count_and_sum(key, end, days):
        values = [
            value
            for k, second, value in rows
            if k == key and 0 <= end - second < days * DAY
        ]
        return len(values), sum(values)

    key_times = {row[:2] for row in rows}
    assert_rows_equal(
        actual_df,
        [
            (k, make_timestamp(0, t), *count_and_sum(k, t, 1), *count_and_sum(k, t, 7))
            for k, t in key_times
        ],
    )


def test_trailing_sums_scale_partitions_with_input_size(spark):
    n_rows = 4_000_000
    df = spark.range(n_rows).selectExpr(
        "id div 4 AS key", "timestamp_seconds(id) AS time"
    )
    with overriding(spark, {"spark.sql.shuffle.partitions": "2"}):
        actual_df = compute_trailing_sums(df, "key", "time", {"n": F.count("*")}, [1])
        assert get_max_partition_fraction(actual_df) * n_rows < 450_000


def test_previous_row_is_found_across_time_buckets(spark):
    rows = sorted(set(generate_history(7, 600)))
    actual_df = with_previous_row(
        create_timestamped_df(spark, rows), "key", "time", "value", 600
    )
    expected = [
        (key, make_timestamp(0, second), value, previous[2])
        for previous, (key, second, value) in zip(rows, rows[1:])
        if previous[0] == key and second - previous[1] <= 600
    ]
    assert_rows_equal(
        actual_df.withColumn("previous", F.col("previous.value")), expected
    )


@pytest.mark.parametrize("versions_per_bucket", [2, 1_000])
def test_as_of_join_matches_each_fact_to_effective_version(
    spark, either_join, versions_per_bucket
):
    versions = {(key, second): value for key, second, value in generate_history(8, 200)}
    facts = [row[:2] for row in generate_history(9, 300)]
    facts += [(0, -1), (1, -1), (0, 99 * DAY), (77, 0), (78, 0)]
    initial_values = {0: 0.5, 77: 0.25}
    actual_df = join_as_of(
        create_timestamped_df(spark, facts, "key bigint, paid timestamp"),
        create_timestamped_df(
            spark, [(*key_time, value) for key_time, value in versions.items()]
        ),
        "key",
        "paid",
        "time",
        create_df(spark, initial_values.items(), "key bigint, value double"),
        versions_per_bucket,
    )

    def get_version_as_of(key, second):
        version_times = [time for k, time in versions if k == key and time <= second]
        if not version_times:
            return None, initial_values.get(key)
        return make_timestamp(0, max(version_times)), versions[key, max(version_times)]

    assert_rows_equal(
        actual_df,
        [
            (key, make_timestamp(0, second), *get_version_as_of(key, second))
            for key, second in facts
        ],
    )


@pytest.mark.parametrize("rows_per_group", [0, 100, 10_000])
def test_medians_are_exact_for_groups_of_any_size(spark, rows_per_group):
    rows = [(key, value) for key, _, value in generate_history(10, 501)] + [
        (20, 1.5),
        (21, 1.0),
        (21, 4.0),
    ]
    df = create_df(spark, rows, "key bigint, value double")

    def compute_median_and_mad(key):
        group = [value for k, value in rows if k == key]
        median = statistics.median(group)
        return median, statistics.median(abs(value - median) for value in group)

    actual_df = with_median_and_mad(df, "key", "value", rows_per_group)
    assert_rows_equal(
        actual_df, [(key, value, *compute_median_and_mad(key)) for key, value in rows]
    )
