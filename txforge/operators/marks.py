"""Represent the days covered by compromise marks as bitmasks, periods or daily rows.

A mark is an (id, start_day) row. `key` is the name of the id column used to join to payments.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txforge.functions.common import all_present
from txforge.operators.bloom import lookup_with_bloom_filter
from txforge.operators.joins import lookup
from txforge.sources.workspace import materialize_if_large

# Days are bucketed into blocks of 64 so that a block fits in one bigint, with one bit per day.
_BLOCK_BITS = 6
_BLOCK_DAYS = 2**_BLOCK_BITS


class Coverage(NamedTuple):
    """Marks and the day windows that each mark covers.

    `windows` maps a flag column name to day offsets from `start_day`: `range(28)` is the start
    day and the following 27 days, and `range(-14, 0)` is the preceding 14 days.
    """

    marks: DataFrame
    key: str
    windows: Mapping[str, range]


def flag_covered(payments: DataFrame, *coverages: Coverage) -> DataFrame:
    """Add a boolean column per window, true if a mark with the same id covers the payment day.

    Marks are aggregated into one bitmask per id and block of days. The result has about as many
    rows as the marks and a unique join key, so overlapping marks never duplicate a payment.
    """
    day = F.col("tx_time_days")
    masks = [
        (materialize_if_large(_build_day_masks(*coverage)), [coverage.key, "_block"])
        for coverage in coverages
    ]
    joined = lookup_with_bloom_filter(payments.withColumn("_block", _block(day)), masks)
    bit_index = day.bitwiseAND(_BLOCK_DAYS - 1)
    flag_cols = [name for coverage in coverages for name in coverage.windows]
    flags = {name: F.bit_get(name, bit_index).eqNullSafe(1) for name in flag_cols}
    return joined.withColumns(flags).drop("_block")


def filter_near_signals(
    payments: DataFrame, is_signal: Column, key: str, window: range
) -> DataFrame:
    """Keep payments within a `window` of days around one with the same id that matches `is_signal`.

    When signals are rare, this filters out most payments before a downstream shuffle.
    """
    valid_payments = payments.filter(all_present(key, "tx_time_days"))
    signals = valid_payments.filter(is_signal).select(
        key, F.col("tx_time_days").alias("start_day")
    )
    flagged = flag_covered(valid_payments, Coverage(signals, key, {"_is_near": window}))
    return flagged.filter("_is_near").drop("_is_near")


def expand_days(marks: DataFrame, key: str, n_days: int) -> DataFrame:
    """Expand marks lasting `n_days` into one (id, day_no, n_marks) row per id and covered day.

    Any other column of `marks` is aggregated to its minimum over the marks covering that day.
    """
    days = F.sequence("start_day", F.col("start_day") + (n_days - 1))
    return (
        _count_marks(marks, key)
        .withColumn("day_no", F.explode(days))
        .groupBy(key, "day_no")
        .agg(F.sum("n_marks").alias("n_marks"), *_min_of_other_columns(marks, key))
    )


def merge_periods(marks: DataFrame, key: str, n_days: int) -> DataFrame:
    """Merge overlapping or adjacent windows into disjoint periods per id.

    Returns (id, start_day, end_day, n_marks) plus the per-period minimum of every other column
    of `marks`. Each id's window partition has at most one row per calendar day.
    """
    window_spec = Window.partitionBy(key).orderBy("start_day")
    has_gap = F.col("start_day") - F.lag("start_day").over(window_spec) > n_days
    return (
        _count_marks(marks, key)
        .withColumn("_leaves_gap", has_gap)
        .withColumn("_period", F.count_if("_leaves_gap").over(window_spec))
        .groupBy(key, "_period")
        .agg(
            F.min("start_day").alias("start_day"),
            (F.max("start_day") + (n_days - 1)).alias("end_day"),
            F.sum("n_marks").alias("n_marks"),
            *_min_of_other_columns(marks, key),
        )
        .drop("_period")
    )


def join_periods(payments: DataFrame, periods: DataFrame, key: str) -> DataFrame:
    """Range join payments to the periods with the same id, dropping unmatched payments."""
    day = F.col("tx_time_days")
    start, end = F.col("start_day"), F.col("end_day")
    return lookup(
        payments.withColumn("_block", _block(day)),
        periods.withColumn("_block", _explode_blocks(start, end)),
        [key, "_block"],
        "inner",
        where=day.between(start, end),
    ).drop("_block")


def _count_marks(marks: DataFrame, key: str) -> DataFrame:
    n_marks = F.count("*").alias("n_marks")
    return marks.groupBy(key, "start_day").agg(
        n_marks, *_min_of_other_columns(marks, key)
    )


def _min_of_other_columns(marks: DataFrame, key: str) -> list[Column]:
    return [
        F.min(name).alias(name)
        for name in marks.columns
        if name not in (key, "start_day")
    ]


def _build_day_masks(
    marks: DataFrame, key: str, windows: Mapping[str, range]
) -> DataFrame:
    start = F.col("start_day")
    first_day = start + min(window[0] for window in windows.values())
    last_day = start + max(window[-1] for window in windows.values())
    masks = (
        F.bit_or(_day_range_mask(start + window[0], start + window[-1])).alias(name)
        for name, window in windows.items()
    )
    return (
        marks.withColumn("_block", _explode_blocks(first_day, last_day))
        .groupBy(key, "_block")
        .agg(*masks)
    )


def _block(day: Column) -> Column:
    return F.shiftright(day, _BLOCK_BITS)


def _explode_blocks(first_day: Column, last_day: Column) -> Column:
    return F.explode(F.sequence(_block(first_day), _block(last_day)))


def _day_range_mask(first_day: Column, last_day: Column) -> Column:
    """Build the bitmask for `first_day` through `last_day` within the row's `_block`."""
    block_start = F.col("_block") * _BLOCK_DAYS
    days_before = F.greatest(first_day - block_start, F.lit(0))
    days_after = F.greatest(block_start + (_BLOCK_DAYS - 1) - last_day, F.lit(0))
    full_mask = F.lit(-1).cast("bigint")
    start_mask = F.call_function("shiftleft", full_mask, days_before)
    end_mask = F.call_function("shiftrightunsigned", full_mask, days_after)
    return F.when(
        days_before + days_after < _BLOCK_DAYS, start_mask.bitwiseAND(end_mask)
    )
