"""General-purpose column expressions shared across reports."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical AND."""
    return reduce(operator.and_, conditions)


def all_present(*column_names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this pushes down to Parquet scans."""
    return all_of(F.col(name).isNotNull() for name in column_names)


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if either is null or `denominator` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of true conditions, in input order. Null counts as false."""
    empty_array = F.array().cast("array<string>")
    return F.concat(
        *(
            F.when(cond, F.lit([name])).otherwise(empty_array)
            for name, cond in conditions.items()
        )
    )
