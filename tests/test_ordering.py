"""Tests for row numbering, running totals and row replication across partitions."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_max_partition_fraction, create_df
from txforge.operators.ordering import (
    number_rows,
    with_running_totals,
    top_k_per_group,
    zip_in_order,
)
from txforge.operators.rows import replicate_rows


def test_number_rows_spreads_skewed_values_across_partitions(spark):
    rng = random.Random(2)
    values = [rng.choice([None, 50, 50, rng.randrange(100)]) for _ in range(8_000)]
    df = create_df(spark, zip(values), "value int").repartition(32)
    numbered_df = number_rows(df, [F.asc_nulls_last("value")], "number")
    assert_rows_equal(
        numbered_df, enumerate(sorted(values, key=lambda v: (v is None, v)), 1)
    )
    assert get_max_partition_fraction(numbered_df) < 1 / 4


def test_running_totals_accumulate_across_partitions(spark):
    amounts = [random.Random(n).randrange(-5, 2**40) for n in range(500)]
    df = create_df(spark, enumerate(amounts), "step int, amount bigint")
    totals_df = with_running_totals(df, [F.desc("step")], {"so_far": "amount"})
    assert_rows_equal(
        totals_df,
        zip(range(499, -1, -1), amounts[::-1], itertools.accumulate(amounts[::-1])),
    )


def test_zip_in_order_truncates_to_shorter_input(spark):
    left_df = create_df(spark, zip([2**40, -1, 10, 9]), "left bigint")
    right_df = create_df(spark, zip("cab"), "right string")
    zipped_df = zip_in_order(left_df, right_df, ["left"], ["right"])
    assert_rows_equal(zipped_df, [(1, -1, "a"), (2, 9, "b"), (3, 10, "c")])


def test_top_k_keeps_all_rows_of_groups_smaller_than_k(spark):
    df = create_df(spark, [(1, 5), (1, 9), (1, 7), (None, 1)], "key int, value int")
    ranked_df = top_k_per_group(df, ["key"], [F.desc("value")], 2)
    assert_rows_equal(ranked_df, [(1, 9, 1), (1, 7, 2), (None, 1, 1)])


def test_replicate_rows_spreads_copies_across_partitions(spark):
    counts = {1: None, 2: -1, 3: 0, 4: 1, 5: 10, 6: 11, 7: 1_000}
    df = create_df(spark, counts.items(), "key int, n int")
    replicated_df = replicate_rows(df, F.col("n"), "copy", chunk=10)
    expected = [
        (key, n, copy + 1) for key, n in counts.items() for copy in range(n or 0)
    ]
    assert_rows_equal(replicated_df, expected)
    assert get_max_partition_fraction(replicated_df) < 1 / 4
