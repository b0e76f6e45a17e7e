"""Day, week and event time expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from txforge.domain import START_DATE, SECONDS_PER_DAY

_EPOCH = date(1970, 1, 1)


def event_time(day: Column, second: Column, origin: date = START_DATE) -> Column:
    """Add `day` days and `second` seconds to midnight UTC on `origin`, using 64-bit arithmetic."""
    epoch_day = day.cast("bigint") + (origin - _EPOCH).days
    return F.timestamp_seconds(epoch_day * SECONDS_PER_DAY + second)


def is_within_day(second: Column) -> Column:
    """Check whether `second` is strictly between 0 and `SECONDS_PER_DAY`."""
    return (second > 0) & (second < SECONDS_PER_DAY)


def period_number(day: Column, period_days: int) -> Column:
    """Bucket `day` into periods of `period_days` days. Days and periods are both 1-based."""
    return (F.floor((day - 1) / period_days) + 1).cast("int")


def week_number(day: Column) -> Column:
    """Return the week number: 1 for days 1 to 7, 2 for days 8 to 14, and so on."""
    return period_number(day, 7)


def time_slot(timestamp: Column, slot_seconds: int) -> Column:
    """Return the index of the tumbling window of `slot_seconds` that contains `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / slot_seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000)


def is_in_load_range(*, through: int, after: int | None = None) -> Column:
    """Check whether `load_day` is at most `through` and greater than `after`, if given."""
    within_cutoff = F.col("load_day") <= through
    return (
        within_cutoff if after is None else within_cutoff & (F.col("load_day") > after)
    )
