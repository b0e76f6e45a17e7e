"""Operators on time-ordered rows per key.

To limit skew, no operator puts a key's full history into one window partition. Hot keys are split
into time buckets, and only one summary row per bucket is sorted per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txforge.domain import SECONDS_PER_DAY
from txforge.functions.calendar import time_slot
from txforge.functions.common import clamp
from txforge.operators.joins import lookup
from txforge.sources.workspace import materialize

VERSIONS_PER_BUCKET = 32

# Each `with_previous_row` bucket spans this many lookback intervals, so few rows are replicated.
_LOOKBACKS_PER_BUCKET = 6
_MAX_TIMESTAMP_MICROS = 2**62


def with_previous_row(
    df: DataFrame, key: str, time_col: str, tiebreak_col: str, lookback_seconds: int
) -> DataFrame:
    """Return the rows that occur within `lookback_seconds` of the previous row for the same key.

    The previous row is added as the struct column `previous`. The combination of `key`,
    `time_col` and `tiebreak_col` must be unique.
    """
    bucket_seconds = max(lookback_seconds, 1) * _LOOKBACKS_PER_BUCKET
    lookback = F.make_dt_interval(secs=F.lit(lookback_seconds))
    row_bucket = time_slot(F.col(time_col), bucket_seconds)
    last_bucket = time_slot(F.col(time_col) + lookback, bucket_seconds)
    window = Window.partitionBy(key, "_stretch").orderBy(time_col, tiebreak_col)
    return (
        df.withColumn("_stretch", F.explode(F.sequence(row_bucket, last_bucket)))
        .withColumn("previous", F.lag(F.struct(*df.drop(key).columns)).over(window))
        .filter(
            (F.col("_stretch") == row_bucket)
            & (F.col(time_col) <= F.col(f"previous.{time_col}") + lookback)
        )
        .drop("_stretch")
    )


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time_col: str,
    version_time_col: str,
    initial: DataFrame | None = None,
    versions_per_bucket: int = VERSIONS_PER_BUCKET,
) -> DataFrame:
    """Left join each fact to the latest version of its key at or before the fact's timestamp.

    Versions are converted to validity intervals and range joined, so facts need no sorting. Keys
    with many versions are split into equal-width time buckets, so each fact is compared only with
    the intervals in one bucket.

    Args:
        versions: At most one row per key and `version_time_col`.
        initial: At most one row per key, valid until the key's first version.
    """
    intervals = materialize(_with_validity_intervals(versions, key, version_time_col))
    key_stats = intervals.groupBy(key).agg(
        F.min("_from").alias("_first"),
        F.max("_from").alias("_last"),
        F.ceil(F.count("*") / versions_per_bucket).alias("_buckets"),
    )
    if initial is not None:
        initial_bounds = {
            "_from": F.lit(-_MAX_TIMESTAMP_MICROS),
            "_until": F.coalesce("_first", F.lit(_MAX_TIMESTAMP_MICROS)),
        }
        initial_intervals = initial.join(key_stats.select(key, "_first"), key, "left")
        initial_intervals = initial_intervals.withColumns(initial_bounds).drop("_first")
        intervals = intervals.unionByName(initial_intervals, allowMissingColumns=True)

    hot_keys = materialize(key_stats.filter(F.col("_buckets") > 1))
    fact_micros = F.unix_micros(fact_time_col)
    join_keys = [key]
    if not hot_keys.isEmpty():

        def assign_bucket(micros: Column) -> Column:
            fraction = (micros - F.col("_first")) / (F.col("_last") - F.col("_first"))
            # Timestamps before the first version, or at or after the last, get separate buckets.
            position = clamp(fraction * F.col("_buckets"), -1.0, F.col("_buckets"))
            return F.zeroifnull(F.floor(position))

        interval_buckets = F.explode(
            F.sequence(assign_bucket(F.col("_from")), assign_bucket(F.col("_until")))
        )
        facts = lookup(facts, hot_keys, [key]).select(
            *facts.columns, assign_bucket(fact_micros).alias("_bucket")
        )
        intervals = lookup(intervals, hot_keys, [key]).select(
            *intervals.columns, interval_buckets.alias("_bucket")
        )
        join_keys.append("_bucket")

    is_valid = (F.col("_from") <= fact_micros) & (fact_micros < F.col("_until"))
    return lookup(facts, intervals, join_keys, where=is_valid).drop(
        "_bucket", "_from", "_until"
    )


def sessionize(intervals: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Add a per-key session number, `run_no`, to the intervals (`first_at`, `last_at`).

    A gap longer than `gap_seconds` starts a new session. The caller must pre-aggregate rows to at
    most a few intervals per key and `gap_seconds` of time, so that window partition size is
    bounded by the time range rather than by the key's row count.
    """
    window = Window.partitionBy(key).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_at") > max_previous_end + F.make_dt_interval(
        secs=F.lit(gap_seconds)
    )
    return (
        intervals.withColumn("_leaves_gap", is_new_session)
        .withColumn("run_no", F.count_if("_leaves_gap").over(window))
        .drop("_leaves_gap")
    )


def _with_validity_intervals(versions: DataFrame, key: str, time_col: str) -> DataFrame:
    """Add each version's timestamp as `_from` and the next one's as `_until`, in microseconds."""
    bucketed = versions.withColumns(
        {
            "_from": F.unix_micros(time_col),
            "_day": time_slot(F.col(time_col), SECONDS_PER_DAY),
        }
    )
    next_day_from = F.lead("_from", default=_MAX_TIMESTAMP_MICROS).over(
        Window.partitionBy(key).orderBy("_day")
    )
    daily_starts = bucketed.groupBy(key, "_day").agg(F.min("_from").alias("_from"))
    next_from_in_day = F.lead("_from").over(
        Window.partitionBy(key, "_day").orderBy("_from")
    )
    return (
        bucketed.join(
            daily_starts.select(key, "_day", next_day_from.alias("_until")).hint(
                "merge"
            ),
            [key, "_day"],
        )
        .withColumn("_until", F.coalesce(next_from_in_day, "_until"))
        .drop("_day")
    )
