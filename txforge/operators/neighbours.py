"""Radius and nearest-neighbour queries that avoid comparing all nearby pairs.

In dense areas with thousands of terminals and customers, candidate pairs far outnumber result
rows. Dense grid cells are therefore split into a tree of bounding boxes, and a query descends
into a box only if its bounds cannot determine the result. When no cell is dense, this reduces
to a plain grid join. All results are exact.

The query and point DataFrames both have columns `x` and `y`; their other column names must differ.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txforge.functions.common import safe_divide
from txforge.functions.geometry import BoundingBox
from txforge.operators.joins import lookup, match
from txforge.operators.ordering import top_k_per_group
from txforge.operators.rows import repartition_by_hash, union_all
from txforge.operators.spatial import CELL_COLUMNS, with_grid_cell, explode_grid_cells
from txforge.sources.workspace import materialize, materialize_as_table

# A cell or box with more distinct positions than this is split _SPLIT_FACTOR ways on each axis.
LEAF_SIZE = 512
_SPLIT_FACTOR = 8

# Takes the (query, node) rows of one tree level; returns their results and the rows to expand.
Visitor = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def find_pairs_within_radius(
    queries_df: DataFrame,
    query_id_col: str,
    points_df: DataFrame,
    point_id_col: str,
    radius: float,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return (query id, point id, distance) for every pair strictly within `radius`.

    Each query is joined to the points in nine cells whose side equals the radius. If any cell is
    dense, positions are deduplicated, only boxes within the radius are expanded, and point ids are
    joined back last. Dense clusters just outside the radius therefore add almost no cost.
    """
    queries_df = repartition_by_hash(queries_df, query_id_col)
    is_within_radius = F.col("_nearest") < radius * radius
    indexed_df = with_grid_cell(points_df, "x", "y", radius)
    if (
        indexed_df.groupBy(*CELL_COLUMNS)
        .count()
        .filter(F.col("count") > leaf_size)
        .isEmpty()
    ):
        query_box = BoundingBox.at("x", "y")
        point_box = BoundingBox.at("_x", "_y")
        indexed_df = indexed_df.withColumnsRenamed({"x": "_x", "y": "_y"})
        pairs_df = match(
            explode_grid_cells(queries_df, query_box, radius, radius),
            indexed_df,
            CELL_COLUMNS,
        )
        pairs_df = pairs_df.withColumn("_nearest", query_box.nearest(point_box)).filter(
            is_within_radius
        )
    else:

        def visit(nodes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
            leaves_df = nodes_df.filter(is_within_radius & F.col("_child").isNull())
            return leaves_df.select(
                query_id_col, "x_min", "y_min", "_nearest"
            ), nodes_df.filter(is_within_radius)

        tree = _BoxTree(points_df.select("x", "y").distinct(), radius, leaf_size)
        matched_df = materialize(tree.search(queries_df, radius, visit))
        pairs_df = match(
            matched_df.toDF(query_id_col, "x", "y", "_nearest"), points_df, ["x", "y"]
        )
    return pairs_df.select(
        query_id_col, point_id_col, F.sqrt("_nearest").alias("distance")
    )


def sum_within_radius(
    queries_df: DataFrame,
    query_id_col: str,
    points_df: DataFrame,
    weights: Sequence[str],
    radius: float,
    by: Sequence[str] = (),
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Sum the `weights` columns over all points strictly within `radius` of each query.

    Queries with no matching points are omitted. If `by` is given, the sums are also grouped by
    those point columns.
    """
    weight_sums = [F.sum(name).alias(name) for name in weights]
    positions_df = points_df.groupBy("x", "y", *by).agg(*weight_sums)
    is_within_radius = F.col("_farthest") < radius * radius

    def visit(nodes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return nodes_df.filter(is_within_radius).select(
            query_id_col, *by, *weights
        ), nodes_df.filter(~is_within_radius)

    tree = _BoxTree(positions_df, radius, leaf_size, by, weights)
    return (
        tree.search(repartition_by_hash(queries_df, query_id_col), radius, visit)
        .groupBy(query_id_col, *by)
        .agg(*weight_sums)
    )


def find_keys_within_radius(
    queries_df: DataFrame,
    points_df: DataFrame,
    keys: Sequence[str],
    radius: float,
    by: Sequence[str] = (),
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return the distinct (query `keys`, point `by`) combinations with a pair within `radius`.

    The search for a combination stops early, across all queries, once one pair is found.
    """
    result_cols = [*keys, *by]
    is_within_radius = F.col("_farthest") < radius * radius

    def visit(nodes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return nodes_df.filter(is_within_radius).select(
            *result_cols
        ).distinct(), nodes_df.filter(~is_within_radius)

    tree = _BoxTree(points_df.select("x", "y", *by).distinct(), radius, leaf_size, by)
    query_positions_df = repartition_by_hash(
        queries_df.select(*keys, "x", "y"), *keys, "x", "y"
    )
    return tree.search(
        query_positions_df, radius, visit, stop_at=result_cols
    ).distinct()


def find_nearest_points(
    queries_df: DataFrame,
    query_id_col: str,
    points_df: DataFrame,
    point_id_col: str,
    k: int,
    initial_radius: float,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Find each query's `k` nearest neighbours at any distance, breaking ties by smaller id.

    Returns (query id, rank_no, point id, distance). The search starts within `initial_radius`;
    queries with too few matches fall back to the whole plane. The radius only affects performance.
    """
    candidates_df = materialize(
        top_k_per_group(points_df, ["x", "y"], [point_id_col], k).drop("rank_no")
    )
    is_leaf = F.col("_child").isNull()

    def visit(nodes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        # Anything beyond the farthest corner of a box with at least k points can be pruned.
        kth_distance_bound = F.min(F.when(F.col("_size") >= k, F.col("_farthest")))
        pruning_bound = F.coalesce(
            kth_distance_bound.over(Window.partitionBy(query_id_col)), F.lit(math.inf)
        )
        boxes_df = nodes_df.filter(~is_leaf).withColumn("_bound", pruning_bound)
        matched_df = nodes_df.filter(is_leaf).select(
            query_id_col, point_id_col, "_nearest"
        )
        return matched_df, boxes_df.filter(F.col("_nearest") <= F.col("_bound"))

    def search_top_k(df: DataFrame, radius: float) -> DataFrame:
        tree = _BoxTree(candidates_df, radius, max(leaf_size, k))
        matched_df = tree.search(repartition_by_hash(df, query_id_col), radius, visit)
        return top_k_per_group(
            matched_df, [query_id_col], ["_nearest", point_id_col], k
        )

    n_matches = F.count("*").over(Window.partitionBy(query_id_col))
    nearby_df = search_top_k(queries_df, initial_radius).withColumn("_found", n_matches)
    ranked_df = materialize(nearby_df.filter(F.col("_found") == k).drop("_found"))
    unresolved_df = materialize(
        queries_df.join(ranked_df.filter("rank_no = 1"), query_id_col, "left_anti")
    )
    if not unresolved_df.isEmpty():
        ranked_df = ranked_df.unionByName(search_top_k(unresolved_df, math.inf))
    return ranked_df.select(
        query_id_col, "rank_no", point_id_col, F.sqrt("_nearest").alias("distance")
    )


class _BoxTree:
    """Spatial grid index that recursively splits dense cells into smaller bounding boxes.

    Each level is a DataFrame of nodes keyed by their parent: the grid cell, the `by` columns and
    the `_path` of splits below the cell. A node is either a point (leaf) or a box. A box stores its
    own path in `_child`, its point count in `_size`, and the sums of its points' `weights`.
    No position may occur more than `leaf_size` times. An infinite `side` gives a single cell.
    """

    def __init__(
        self,
        points_df: DataFrame,
        side: float,
        leaf_size: int,
        by: Sequence[str] = (),
        weights: Sequence[str] = (),
    ) -> None:
        self._side = side
        self._address = [*CELL_COLUMNS, *by, "_path"]
        self._levels: list[DataFrame] = []

        box_aggs = [
            F.count("*").alias("_size"),
            *BoundingBox.enclosing("x", "y").columns(),
        ]
        weight_sums = [F.sum(name).alias(name) for name in weights]
        remaining_df = materialize(
            with_grid_cell(points_df, "x", "y", side).withColumn("_path", F.lit(""))
        )
        while True:
            parents_df = remaining_df.groupBy(*self._address).agg(*box_aggs)
            dense_parents_df = materialize(
                parents_df.filter(F.col("_size") > leaf_size)
            )
            if dense_parents_df.isEmpty():
                break
            joined_df = lookup(remaining_df, dense_parents_df, self._address)
            leaves_df = joined_df.filter(F.col("_size").isNull()).select(
                *remaining_df.columns
            )
            split_df = joined_df.filter(F.col("_size").isNotNull())
            child_path = _child_path().alias("_child")
            split_df = materialize_as_table(
                split_df.select(*remaining_df.columns, child_path)
            )
            boxes_df = materialize(
                split_df.groupBy(*self._address, "_child").agg(*box_aggs, *weight_sums)
            )
            self._levels.append(
                _to_leaf_nodes(leaves_df).unionByName(
                    boxes_df, allowMissingColumns=True
                )
            )
            remaining_df = split_df.withColumn("_path", F.col("_child")).drop("_child")
        self._levels.append(_to_leaf_nodes(remaining_df))

    def search(
        self,
        queries_df: DataFrame,
        radius: float,
        visit: Visitor,
        stop_at: Sequence[str] = (),
    ) -> DataFrame:
        """Traverse the tree level by level and return the union of the results from `visit`.

        `visit` receives the nodes within `radius` of a query, with the squared distances
        `_nearest` and `_farthest`. A query stops early once a result matches its `stop_at` columns.
        """
        queries_df = queries_df.withColumnsRenamed({"x": "_probe_x", "y": "_probe_y"})
        query_box = BoundingBox.at("_probe_x", "_probe_y")
        node_box = BoundingBox.stored()
        squared_distances = {
            "_nearest": query_box.nearest(node_box),
            "_farthest": query_box.farthest(node_box),
        }
        margin = radius if math.isfinite(self._side) else 0.0
        frontier_df = explode_grid_cells(queries_df, query_box, margin, self._side)
        join_keys = list(CELL_COLUMNS)

        result_dfs = []
        for level_df in self._levels:
            nodes_df = match(frontier_df, level_df, join_keys).withColumns(
                squared_distances
            )
            result_df, unresolved_df = visit(
                nodes_df.filter(F.col("_nearest") <= radius * radius)
            )
            if level_df is not self._levels[-1]:
                join_keys = self._address
                boxes_df = unresolved_df.filter(F.col("_child").isNotNull())
                frontier_df = boxes_df.withColumn("_path", F.col("_child")).select(
                    *queries_df.columns, *join_keys
                )
                if stop_at:
                    result_df = materialize(result_df)
                    frontier_df = lookup(frontier_df, result_df, stop_at, "left_anti")
                frontier_df = materialize(frontier_df)
            result_dfs.append(result_df)
        return union_all(result_dfs)


def _to_leaf_nodes(points_df: DataFrame) -> DataFrame:
    return points_df.select(
        *(name for name in points_df.columns if name not in ("x", "y")),
        F.lit(None).cast("string").alias("_child"),
        F.lit(1).cast("bigint").alias("_size"),
        *BoundingBox.at("x", "y").columns(),
    )


def _child_path() -> Column:
    """Return the path of the child box that contains the point."""

    def bucket_index(axis: str) -> Column:
        # Halve the coordinates so that the box width cannot overflow to infinity.
        value, low, high = (
            F.col(name) / 2 for name in (axis, f"{axis}_min", f"{axis}_max")
        )
        return F.least(
            F.floor(safe_divide(value - low, high - low) * _SPLIT_FACTOR),
            F.lit(_SPLIT_FACTOR - 1),
        )

    return F.concat_ws(
        "/",
        "_path",
        (bucket_index("x") * _SPLIT_FACTOR + bucket_index("y")).cast("string"),
    )
