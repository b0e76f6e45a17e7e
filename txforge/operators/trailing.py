"""Trailing window sums per key, at a cost linear in the row count."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txforge.domain import SECONDS_PER_DAY
from txforge.functions.calendar import time_slot
from txforge.operators.joins import split_by_group_size
from txforge.sources.workspace import materialize

# Spark recomputes a sliding frame for every row, which is cheap only for keys with few rows.
MAX_SHORT_HISTORY_ROWS = 2_000
# Tasks group and sort in memory, so scale the partition count to keep partition size bounded.
ROWS_PER_TASK = 400_000


def compute_trailing_sums(
    df: DataFrame,
    key: str,
    time_col: str,
    aggregates: Mapping[str, Column],
    spans: Sequence[int],
    max_short_history_rows: int = MAX_SHORT_HISTORY_ROWS,
) -> DataFrame:
    """Compute trailing window sums for each distinct key and timestamp in `df`.

    An n-day window ending at timestamp t covers (t - n days, t]. Sums use no subtraction, so a
    very large value cannot cause precision loss in later windows.

    Args:
        time_col: A timestamp column in whole seconds. Neither it nor `key` may be null.
        aggregates: Named aggregates that are additive and never null, such as counts.
        spans: Window lengths in days.

    Returns:
        `key`, `time_col` and a column `<name>_<span>d` for each aggregate and span.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    small_groups, large_groups = split_by_group_size(df, [key], max_short_history_rows)
    timestamp_totals = (
        _repartition_by_row_count(small_groups, df.count(), key)
        .groupBy(key, time_col)
        .agg(*agg_exprs)
    )
    sums = _sum_sliding_windows(
        timestamp_totals, key, time_col, list(aggregates), spans
    )
    if large_groups is None:
        return sums
    timestamp_totals = materialize(large_groups.groupBy(key, time_col).agg(*agg_exprs))
    return sums.unionByName(
        _sum_by_day_buckets(timestamp_totals, key, time_col, list(aggregates), spans)
    )


def _repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(n_rows / ROWS_PER_TASK), n_cores), *keys)


def _sum_sliding_windows(
    df: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    spans: Sequence[int],
) -> DataFrame:
    window = Window.partitionBy(key).orderBy("_second")
    sums = {
        f"{value_col}_{span}d": F.sum(value_col).over(
            window.rangeBetween(1 - span * SECONDS_PER_DAY, 0)
        )
        for span in spans
        for value_col in value_cols
    }
    with_seconds = df.withColumn("_second", F.unix_seconds(time_col))
    return with_seconds.withColumns(sums).select(key, time_col, *sums)


def _sum_by_day_buckets(
    df: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    spans: Sequence[int],
) -> DataFrame:
    """Compute trailing sums partitioned by key and day, to spread hot keys across tasks.

    Each window sum has three parts: the remainder of its first day, the full days in between,
    and the running total of its last day.
    """
    bucketed = df.withColumn("_day", time_slot(F.col(time_col), SECONDS_PER_DAY))
    daily_totals = bucketed.groupBy(key, "_day").agg(
        *(F.sum(value_col).alias(value_col) for value_col in value_cols)
    )
    daily_window = Window.partitionBy(key).orderBy("_day")
    full_day_sums = {
        f"_{value_col}_{span}": F.sum(value_col).over(
            daily_window.rangeBetween(1 - span, -1)
        )
        for span in spans
        for value_col in value_cols
        if span > 1
    }

    # Replicate each row to the days on which it expires from a window, `_age` days later.
    replicated = bucketed.withColumn("_age", F.explode(F.lit([0, *spans]))).withColumns(
        {
            "_day": F.col("_day") + F.col("_age"),
            "_second": F.pmod(F.unix_seconds(time_col), F.lit(SECONDS_PER_DAY)),
        }
    )
    replicated = _repartition_by_row_count(
        replicated, df.count() * (1 + len(spans)), key, "_day"
    )
    intraday_window = Window.partitionBy(key, "_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = intraday_window.orderBy("_second", F.desc("_age"))
    suffix_window = intraday_window.orderBy(F.desc("_second"), "_age")

    def window_sum(value_col: str, span: int) -> Column:
        partial_sums = [
            F.sum(F.when(F.col("_age") == span, F.col(value_col))).over(suffix_window),
            F.col(f"_{value_col}_{span}") if span > 1 else F.lit(0),
            F.sum(F.when(F.col("_age") == 0, F.col(value_col))).over(prefix_window),
        ]
        return sum(map(F.zeroifnull, partial_sums)).alias(f"{value_col}_{span}d")

    # The inner join drops replicas on days that have no original row for their key.
    return (
        replicated.join(
            daily_totals.withColumns(full_day_sums).drop(*value_cols).hint("merge"),
            [key, "_day"],
        )
        .select(
            key,
            time_col,
            "_age",
            *(
                window_sum(value_col, span)
                for span in spans
                for value_col in value_cols
            ),
        )
        .filter(F.col("_age") == 0)
        .drop("_age")
    )
