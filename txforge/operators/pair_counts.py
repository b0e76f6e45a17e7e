"""Estimate the number of point pairs within several radii, with a guaranteed relative error."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txforge.functions.common import clamp, total
from txforge.functions.geometry import BoundingBox, grid_cell
from txforge.operators.joins import match
from txforge.operators.rows import repartition_by_hash
from txforge.operators.spatial import CELL_COLUMNS, with_grid_cell, explode_grid_cells
from txforge.sources.workspace import materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The grid has about _GRID_RESOLUTION / error cells per radius; a tile has _TILE_CELLS per side.
_GRID_RESOLUTION = 3.0
_TILE_CELLS = 512
# Beyond this cell index, double precision cannot reliably assign a point to a cell.
_MAX_EXACT_CELL = 2**40
_ROUNDING_MARGIN_CELLS = 0.01
_REFINEMENT_FACTOR = 4


def estimate_pair_counts(
    left: DataFrame, right: DataFrame, radii: Sequence[float], error: float
) -> dict[float, float]:
    """Estimate the (left, right) pair count strictly within each radius, to a relative `error`.

    Both DataFrames (with columns `x` and `y`) are binned on a grid that is fine relative to the
    radius. Row-wise prefix sums count the points in cells fully or partly within the radius of
    each cell, giving lower and upper bounds without generating any pairs. The estimate is their
    midpoint. If so many pairs lie near the radius that the bounds are too loose, they are refined
    by comparing progressively smaller bounding boxes.
    """
    if not (error > 0 and min(radii) > 0):
        raise ValueError("the error and all radii must be positive")
    estimates: dict[float, float] = {}
    fineness = min(_GRID_RESOLUTION / error, _TILE_CELLS / 2)
    compute_bounds = _bounds_from_prefix_sums
    while pending_radii := [
        float(radius) for radius in set(radii) if radius not in estimates
    ]:
        bounds = compute_bounds(left, right, pending_radii, fineness)
        for radius in pending_radii:
            lower, upper = bounds.get(radius, (0.0, 0.0))
            if upper - lower <= 2 * error * lower:
                estimates[radius] = (lower + upper) / 2
        fineness = fineness * _REFINEMENT_FACTOR
        compute_bounds = _bounds_from_boxes
    return estimates


def _bounds_from_prefix_sums(
    left: DataFrame, right: DataFrame, radii: list[float], fineness: float
) -> dict[float, tuple[float, float]]:
    margin = math.ceil(fineness) + 1

    def compute_tile_bounds(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
        radius, *tile_index = (part.as_py() for part in key)
        is_left = cells["is_left"].to_numpy()
        counts = cells["count"].to_numpy()
        tile_origin = np.array(tile_index) * _TILE_CELLS - margin - 1
        x = cells["x"].to_numpy() - tile_origin[0]
        y = cells["y"].to_numpy() - tile_origin[1]
        prefix_sums = np.zeros((_TILE_CELLS + 2 * margin + 2,) * 2)
        prefix_sums[y[~is_left], x[~is_left]] = counts[~is_left]
        np.cumsum(prefix_sums, axis=1, out=prefix_sums)

        x = x[is_left]
        y = y[is_left]
        counts = counts[is_left]
        bounds = []
        for bound_sign in (-1, 1):
            neighbour_counts = np.zeros(len(counts))
            for dy, half_width in _grid_rows_within_radius(fineness, bound_sign):
                neighbour_counts += (
                    prefix_sums[y + dy, x + half_width]
                    - prefix_sums[y + dy, x - half_width - 1]
                )
            bounds.append(neighbour_counts @ counts)
        if bounds[1] and abs(tile_origin).max() > _MAX_EXACT_CELL:
            bounds = [0.0, math.inf]
        return pa.table(
            {"radius": [radius], "at_least": bounds[:1], "at_most": bounds[1:]}
        )

    points_df = left.select("x", "y", F.lit(True).alias("is_left"))
    points_df = points_df.union(right.select("x", "y", F.lit(False)))
    cell_size = F.col("radius") / fineness
    max_cell_index = 2 * _MAX_EXACT_CELL
    cell_cols = (
        clamp(grid_cell(F.col(axis), cell_size), -max_cell_index, max_cell_index).alias(
            axis
        )
        for axis in "xy"
    )
    grouped_by_cell = points_df.withColumn("radius", F.explode(F.lit(radii))).groupBy(
        "radius", "is_left", *cell_cols
    )
    overlap = F.when(F.col("is_left"), 0).otherwise(margin)
    tiles_df = explode_grid_cells(
        grouped_by_cell.count(), BoundingBox.at("x", "y"), overlap, _TILE_CELLS
    )
    bounds_df = (
        repartition_by_hash(tiles_df, "radius", *CELL_COLUMNS)
        .groupBy("radius", *CELL_COLUMNS)
        .applyInArrow(
            compute_tile_bounds, "radius double, at_least double, at_most double"
        )
        .groupBy("radius")
        .sum("at_least", "at_most")
    )
    return {radius: (lower, upper) for radius, lower, upper in bounds_df.collect()}


def _grid_rows_within_radius(radius: float, bound_sign: int) -> list[tuple[int, int]]:
    """Return (row offset, half-width) cell spans definitely (-1) or possibly (1) within `radius`."""
    radius += bound_sign * _ROUNDING_MARGIN_CELLS
    row_offsets = range(-math.ceil(radius), math.ceil(radius) + 1)
    squared_spans = (
        (dy, radius**2 - max(abs(dy) - bound_sign, 0) ** 2) for dy in row_offsets
    )
    spans = (
        (dy, int(math.sqrt(dx_squared)) + bound_sign)
        for dy, dx_squared in squared_spans
        if dx_squared > 0
    )
    return [(dy, half_width) for dy, half_width in spans if half_width >= 0]


def _bounds_from_boxes(
    left: DataFrame, right: DataFrame, radii: list[float], fineness: float
) -> dict[float, tuple[float, float]]:
    radius = F.col("radius")
    box_size = radius / fineness
    cell_size = radius / 2

    def aggregate_into_boxes(points_df: DataFrame, prefix: str) -> DataFrame:
        per_radius_df = points_df.withColumn("radius", F.explode(F.lit(radii)))
        # Use doubles for cell indices, because integers could overflow on a very fine grid.
        cell_cols = (
            F.rint(F.col(axis) / box_size).alias(name)
            for axis, name in zip("xy", CELL_COLUMNS)
        )
        grouped_by_box = per_radius_df.groupBy("radius", *cell_cols)
        n_points = F.count("*").cast("double").alias(f"{prefix}size")
        return materialize(
            grouped_by_box.agg(
                n_points, *BoundingBox.enclosing("x", "y").columns(prefix)
            ).drop(*CELL_COLUMNS)
        )

    left_box = BoundingBox.stored("left_")
    right_box = BoundingBox.stored("right_")
    left_boxes_df = repartition_by_hash(
        aggregate_into_boxes(left, "left_"), "left_x_min", "left_y_min"
    )
    # A right box is indexed by its minimum corner, which can lie one box width beyond the radius.
    box_pairs_df = match(
        explode_grid_cells(left_boxes_df, left_box, radius + 2 * box_size, cell_size),
        with_grid_cell(
            aggregate_into_boxes(right, "right_"),
            "right_x_min",
            "right_y_min",
            cell_size,
        ),
        ["radius", *CELL_COLUMNS],
    )
    n_pairs = F.col("left_size") * F.col("right_size")
    bounds_df = (
        box_pairs_df.filter(left_box.nearest(right_box) < radius * radius)
        .groupBy("radius")
        .agg(
            total(F.when(left_box.farthest(right_box) < radius * radius, n_pairs)),
            total(n_pairs),
        )
    )
    return {radius: (lower, upper) for radius, lower, upper in bounds_df.collect()}
