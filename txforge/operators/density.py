"""Density-based clustering (DBSCAN) of 2D points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txforge.operators.components import connected_components
from txforge.operators.joins import lookup
from txforge.operators.neighbours import (
    LEAF_SIZE,
    find_keys_within_radius,
    sum_within_radius,
)
from txforge.operators.spatial import CELL_COLUMNS
from txforge.sources.workspace import materialize

# Cell side as a fraction of the radius. Just under 1 / sqrt(2), so any two points in a cell are
# neighbours.
_CLIQUE_SIDE = 0.7
# Beyond this many cells from the origin, rounding could make a cell too wide to be a clique.
_MAX_EXACT_CELLS = 2.0**40


def density_clusters(
    points: DataFrame,
    point_id: str,
    radius: float,
    min_points: int,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Classify points (id, x, y) as 'core', 'border' or 'noise' and assign cluster ids.

    A core point has at least `min_points` points, including itself, strictly within `radius`.
    Connected core points form a cluster, identified by its smallest core id. A border point gets
    the smallest cluster id among its core neighbours.

    The grid is fine enough that each cell is a clique (Gan and Tao, "DBSCAN revisited", 2015).
    All points in a cell with at least `min_points` points are core without any distance check.
    The graph links cells rather than points, so even the densest region has few edges per cell.

    Returns:
        A DataFrame with columns (id, point_kind, cluster_id). `cluster_id` is null for noise.
    """
    binned = points.withColumns(
        {
            cell: _clique_cell_start(axis, radius)
            for cell, axis in zip(CELL_COLUMNS, "xy")
        }
    )
    dense_cells = (
        binned.groupBy(*CELL_COLUMNS).count().filter(F.col("count") >= min_points)
    )
    binned = materialize(lookup(binned, dense_cells, CELL_COLUMNS))

    sparse_points = binned.filter(F.col("count").isNull()).select(point_id, "x", "y")
    unit_weights = points.select("x", "y", F.lit(1).alias("neighbours"))
    counts = sum_within_radius(
        sparse_points,
        point_id,
        unit_weights,
        ["neighbours"],
        radius,
        leaf_size=leaf_size,
    )
    is_core = (F.coalesce("count", "neighbours") >= min_points).alias("is_core")
    classified = binned.join(counts, point_id, "left").select(
        point_id, "x", "y", *CELL_COLUMNS, is_core
    )
    classified = materialize(classified)

    cliques = (
        classified.filter("is_core")
        .groupBy(*CELL_COLUMNS)
        .agg(F.min(point_id).alias("node"))
    )
    cores = materialize(
        lookup(classified.filter("is_core"), cliques, CELL_COLUMNS).drop(*CELL_COLUMNS)
    )
    edges = find_keys_within_radius(
        cores.select(F.col("node").alias("a"), "x", "y").distinct(),
        cores.withColumnRenamed("node", "b"),
        ["a"],
        radius,
        by=["b"],
        leaf_size=leaf_size,
    )
    clusters = connected_components(cliques.select("node"), edges)
    clusters = clusters.select("node", F.col("component").alias("cluster_id"))
    cores = materialize(lookup(cores, clusters, ["node"]))

    non_cores = classified.filter(~F.col("is_core"))
    nearby_clusters = find_keys_within_radius(
        non_cores, cores, [point_id], radius, ["cluster_id"], leaf_size
    )
    borders = nearby_clusters.groupBy(point_id).agg(
        F.min("cluster_id").alias("cluster_id")
    )
    non_core_kind = F.when(F.col("cluster_id").isNull(), "noise").otherwise("border")
    return cores.select(
        point_id, F.lit("core").alias("point_kind"), "cluster_id"
    ).union(
        non_cores.join(borders, point_id, "left").select(
            point_id, non_core_kind, "cluster_id"
        )
    )


def _clique_cell_start(axis: str, radius: float) -> Column:
    """Return the lower bound of a point's cell on one axis.

    Beyond `_MAX_EXACT_CELLS` cells from the origin, each coordinate gets its own cell.
    """
    coord, side = F.col(axis), radius * _CLIQUE_SIDE
    return F.when(
        F.abs(coord) < side * _MAX_EXACT_CELLS, F.floor(coord / side) * side
    ).otherwise(coord)
