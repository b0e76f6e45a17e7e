"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned and sorted. Each shuffle partition is processed independently, and its
results are then offset by the totals of all preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txforge.functions.common import total
from txforge.session import get_shuffle_partitions
from txforge.sources.workspace import materialize

# `monotonically_increasing_id` stores a row's offset within its partition in this many low bits.
_OFFSET_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Prepend a unique, consecutive, 1-based bigint row number, ordered by `order_by`.

    Args:
        materialize_fn: Materializes the sorted rows. A table uses far less disk than a checkpoint.
    """
    sorted_df = _sort_into_partitions(df, order_by, materialize_fn)
    [preceding_count] = _preceding_partition_totals(sorted_df, [F.lit(1)])
    return sorted_df.select(
        (preceding_count + F.col("_offset") + 1).alias(output_col), *df.columns
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add running totals ordered by `order_by`, including the current row.

    Args:
        sum_cols: Maps each output column name to the integer column to sum.
    """
    sorted_df = _sort_into_partitions(df, order_by)
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_offset")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_totals = _preceding_partition_totals(sorted_df, list(sum_cols.values()))
    running_totals = (
        (preceding_total + F.sum(input_col).over(running_window)).alias(output_col)
        for (output_col, input_col), preceding_total in zip(
            sum_cols.items(), preceding_totals
        )
    )
    return sorted_df.select(*df.columns, *running_totals)


def zip_in_order(
    left_df: DataFrame,
    right_df: DataFrame,
    left_order_by: Sequence[Column | str],
    right_order_by: Sequence[Column | str],
    row_number_col: str = "row_no",
) -> DataFrame:
    """Join two DataFrames on row number, dropping the unmatched rows of the longer one."""
    return number_rows(left_df, left_order_by, row_number_col).join(
        number_rows(right_df, right_order_by, row_number_col), row_number_col
    )


def top_k_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank_no`.

    Spark limits each task to `k` rows per group before the shuffle, so large groups do not
    cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def _sort_into_partitions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Sort `df` and add each row's partition id (`_slice`) and offset within it (`_offset`).

    The input partition id breaks ties, so a skewed sort key can span partitions. Range boundaries
    come from a random sample, so the result is materialized to keep them stable.
    """
    sorted_df = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *order_by, "_source"
        )
        .sortWithinPartitions(*order_by)
    )
    offset = F.monotonically_increasing_id().bitwiseAND(2**_OFFSET_BITS - 1)
    return materialize_fn(
        sorted_df.select(
            *df.columns, F.spark_partition_id().alias("_slice"), offset.alias("_offset")
        )
    )


def _preceding_partition_totals(
    sorted_df: DataFrame, sum_cols: Sequence[Column | str]
) -> list[Column]:
    """Return the total of each of `sum_cols` over all partitions before the current row's."""
    partition_totals = sorted_df.groupBy("_slice").agg(*map(total, sum_cols)).collect()
    max_partition_id = max((row[0] for row in partition_totals), default=0)
    sums = np.zeros((max_partition_id + 2, len(sum_cols)), dtype=np.int64)
    for partition_id, *values in partition_totals:
        sums[partition_id + 1] = values
    return [
        F.get(F.lit(prefix_sums), F.col("_slice"))
        for prefix_sums in sums.cumsum(axis=0).T
    ]
