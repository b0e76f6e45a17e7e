"""Exact per-group medians, including for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txforge.operators.joins import lookup, split_by_group_size
from txforge.operators.ordering import with_running_totals
from txforge.sources.workspace import materialize

MAX_ROWS_PER_GROUP = 500_000

_WithMedian = Callable[[DataFrame, str, Column, str], DataFrame]


def with_median_and_mad(
    rows: DataFrame, key: str, value: str, rows_per_group: int = MAX_ROWS_PER_GROUP
) -> DataFrame:
    """Add the per-group `median` and `mad` (median absolute deviation) of `value`.

    Groups of up to `rows_per_group` rows need one shuffle for both statistics. For larger groups,
    distinct values are counted and sorted across the cluster, and the middle values are selected
    by rank. Keys and values must not be null.
    """

    def add_statistics(df: DataFrame, with_median: _WithMedian) -> DataFrame:
        median_df = with_median(df, key, F.col(value), "median")
        return with_median(median_df, key, F.abs(F.col(value) - F.col("median")), "mad")

    small_groups, large_groups = split_by_group_size(rows, [key], rows_per_group)
    result = add_statistics(small_groups, _with_window_median)
    return (
        result
        if large_groups is None
        else result.unionByName(add_statistics(large_groups, _with_sorted_median))
    )


def _with_window_median(
    rows: DataFrame, key: str, value: Column, name: str
) -> DataFrame:
    return rows.withColumn(name, F.median(value).over(Window.partitionBy(key)))


def _with_sorted_median(
    rows: DataFrame, key: str, value: Column, name: str
) -> DataFrame:
    value_counts = materialize(rows.groupBy(key, value.alias(name)).count())
    first_rank = F.col("_last") - F.col("count") + 1
    last_rank = F.col("_last")
    rank_ranges = materialize(
        with_running_totals(value_counts, [key, name], {"_last": "count"})
    )
    # The sum of a group's first and last ranks is twice the median rank and is always an integer.
    rank_sums = rank_ranges.groupBy(key).agg(
        (F.min(first_rank) + F.max(last_rank)).alias("_ends")
    )
    is_middle_value = F.col("_ends").between(2 * first_rank - 1, 2 * last_rank + 1)
    middle_values = lookup(
        rank_ranges, materialize(rank_sums), [key], "inner", where=is_middle_value
    )
    return lookup(
        rows,
        materialize(middle_values.groupBy(key).agg(F.median(name).alias(name))),
        [key],
    )
