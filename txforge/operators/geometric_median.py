"""Weighted geometric median: the point that minimizes the mean distance to a group's points.

Groups are solved on the executors in vectorized NumPy batches. A group with too many distinct
points for that is first condensed by a Spark aggregation. In both cases, a lower bound on the
optimal mean distance guarantees that the result is within the tolerance.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txforge.operators.joins import lookup, split_by_group_size
from txforge.operators.rows import union_all
from txforge.sources.workspace import materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_POINTS_PER_GROUP = 20_000

# Resolution of the log-polar grid: cells per radian and per unit of log distance from the centre,
# down to a fraction of the mean distance below which differences are negligible.
_CELLS_PER_RADIAN = 16
_NEGLIGIBLE_DISTANCE = 1e-4


def geometric_medians(
    points: DataFrame,
    key: str,
    tolerance: float,
    points_per_group: int = MAX_POINTS_PER_GROUP,
) -> DataFrame:
    """Find a point per group whose mean distance is at most `1 + tolerance` times the optimum.

    Args:
        points: Columns `key` (bigint), `x`, `y` and a positive bigint `weight`.
        tolerance: Relative error allowed in the mean distance. Must be at least 0.001.

    Returns:
        A DataFrame with columns (key, weight, x, y, mean_distance). `weight` is the group's total.
    """
    if tolerance < 0.001:
        raise ValueError("condensed groups cannot prove a tolerance below 0.001")
    small_groups, large_groups = split_by_group_size(
        materialize(points), [key], points_per_group
    )
    results = [
        _solve_small_groups(small_groups, key, tolerance / 2).drop("lower_bound")
    ]
    if large_groups is not None:
        results.extend(_solve_large_groups(large_groups, key, tolerance))
    return union_all(results)


def _solve_small_groups(points: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Collect each bounded-size group into one row and solve it with Weiszfeld's algorithm."""

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, weight = (
                field.to_numpy() for field in batch["points"].flatten().flatten()
            )
            sizes = batch["points"].value_lengths().to_numpy()
            centre, mean_distance, lower_bound = weiszfeld(
                x + 1j * y, weight, sizes, tolerance
            )
            columns = [batch[key], batch["weight"], centre.real, centre.imag]
            yield pa.record_batch([*columns, mean_distance, lower_bound], names=names)

    names = [key, "weight", "x", "y", "mean_distance", "lower_bound"]
    schema = f"{key} bigint, weight bigint, " + ", ".join(
        f"{name} double" for name in names[2:]
    )
    groups = points.groupBy(key).agg(
        F.sum("weight").alias("weight"),
        F.sort_array(F.collect_list(F.struct("x", "y", "weight"))).alias("points"),
    )
    return groups.mapInArrow(solve_batches, schema)


def _solve_large_groups(
    points: DataFrame, key: str, tolerance: float
) -> Iterator[DataFrame]:
    """Yield the groups that converge in each iteration, until none remain.

    Points are aggregated into the cell centroids of a log-polar grid around the current estimate,
    which is fine near the estimate and coarse far from it. This can only reduce the mean distance,
    so the condensed problem's lower bound also holds for the original problem. Its solution
    becomes the next estimate.
    """
    dx = F.col("x") - F.col("_x")
    dy = F.col("y") - F.col("_y")
    distance = F.hypot(dx, dy)
    log_radius = F.log(
        F.greatest(distance, F.col("mean_distance") * _NEGLIGIBLE_DISTANCE)
    )
    cell = [
        F.floor(coord * _CELLS_PER_RADIAN) for coord in (log_radius, F.atan2(dy, dx))
    ]
    total_weight = F.sum("weight").alias("weight")
    is_converged = F.col("mean_distance") <= F.col("lower_bound") * (1 + tolerance)

    estimates = points.groupBy(key).agg(F.min("x"), F.min("y"), F.lit(0.0))
    while True:
        estimates = materialize(estimates.toDF(key, "_x", "_y", "lower_bound"))
        evaluated = materialize(
            lookup(points, estimates, [key], "inner")
            .groupBy(*estimates.columns)
            .agg(total_weight, _weighted_mean(distance).alias("mean_distance"))
        )
        converged = evaluated.filter(is_converged).withColumnsRenamed(
            {"_x": "x", "_y": "y"}
        )
        yield converged.drop("lower_bound")
        if evaluated.filter(~is_converged).isEmpty():
            return
        centroids = (
            lookup(
                points, evaluated.filter(~is_converged).drop("weight"), [key], "inner"
            )
            .groupBy(key, *cell)
            .agg(
                total_weight,
                *(_weighted_mean(F.col(axis)).alias(axis) for axis in "xy"),
            )
        )
        solutions = _solve_small_groups(centroids, key, tolerance / 2)
        estimates = solutions.select(key, "x", "y", "lower_bound")


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("weight")) / F.sum("weight")


def weiszfeld(
    points: np.ndarray, weights: np.ndarray, sizes: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Weiszfeld's algorithm on contiguous groups of `points`, encoded as complex numbers.

    Distances are slightly smoothed so that an estimate cannot get stuck on a data point. The
    per-point gradient terms, shifted to sum to zero, give a feasible dual solution and therefore
    a lower bound on the optimum. A group stops iterating once that bound is within `tolerance`.

    Returns:
        The centre, its mean distance and the lower bound for each group.
    """
    centres = np.empty(len(sizes), complex)
    mean_distances = np.empty(len(sizes))
    lower_bounds = np.empty(len(sizes))

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(sizes) - sizes)

    # Use offsets from each group's first point, which are exactly zero if all its points coincide.
    origins = points[np.cumsum(sizes) - sizes]
    points = points - origins.repeat(sizes)
    norm_weights = weights / sum_by_group(weights).repeat(sizes)
    active_groups = np.arange(len(sizes))
    centre = sum_by_group(norm_weights * points)
    while len(active_groups):
        offsets = points - centre.repeat(sizes)
        distances = np.abs(offsets)
        mean_distance = sum_by_group(norm_weights * distances)
        smoothing = np.where(mean_distance > 0, mean_distance * tolerance / 4, 1.0)
        step_weights = norm_weights / np.hypot(distances, smoothing.repeat(sizes))
        neg_gradient = sum_by_group(step_weights * offsets)
        correction = (neg_gradient.conj() * sum_by_group(norm_weights * offsets)).real
        lower_bound = (
            sum_by_group(step_weights * distances * distances) - correction
        ) / (1 + np.abs(neg_gradient))

        centres[active_groups] = origins[active_groups] + centre
        mean_distances[active_groups], lower_bounds[active_groups] = (
            mean_distance,
            lower_bound,
        )
        is_active = mean_distance > lower_bound * (1 + tolerance)
        centre = (centre + neg_gradient / sum_by_group(step_weights))[is_active]
        points, norm_weights = (
            values[is_active.repeat(sizes)] for values in (points, norm_weights)
        )
        active_groups, sizes = active_groups[is_active], sizes[is_active]
    return centres, mean_distances, lower_bounds
