"""Approximate frequent values (heavy hitters) of a column, using one small sketch per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch that tracks n values overcounts by at most this many rows per n rows.
_ERROR_PER_TRACKED_VALUE = 3.5 * 0.75
# Sketches are first merged into this many groups so that no single task receives them all.
_MERGE_GROUPS = 512


def find_frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Find the values that account for at least `share` of a column's non-null rows.

    Runs in a single pass: each task builds a fixed-size frequent-items sketch, and only the
    sketches are shuffled. Counts are never underestimated, and are overestimated by at most
    `error` times the row count, so values with a frequency below `share - error` are not reported.

    Returns:
        A DataFrame with columns (column, approx_count, n_total).
    """
    if not 0 < 2 * error < share:
        raise ValueError("the error must lie between 0 and half the share")
    n_tracked = F.lit(math.ceil(_ERROR_PER_TRACKED_VALUE / error))
    top_k = F.lit(math.ceil(1 / (share - error)))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col(column), n_tracked
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), n_tracked)
    top_values = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        df.filter(F.col(column).isNotNull())
        .select(column, (F.spark_partition_id() % _MERGE_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("n_total"))
        # Unlike a global aggregate, grouping by a constant emits no row when there are no sketches.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("n_total").alias("n_total"))
        .select(F.inline(top_values).alias(column, "approx_count"), "n_total")
        .filter(F.col("approx_count") >= share * F.col("n_total"))
    )
