"""Connected components by iterative graph contraction."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txforge.operators.joins import lookup, lookup_each
from txforge.sources.schemas import BIGINT, build_schema
from txforge.sources.workspace import materialize, materialize_as_table

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrow batches that a task holds in memory at once: a million edges at the default batch size.
BATCHES_PER_SUBGRAPH = 100


def connected_components(
    nodes: DataFrame, edges: DataFrame, batches_per_piece: int = BATCHES_PER_SUBGRAPH
) -> DataFrame:
    """Label each node with the smallest node of its component and the component's size.

    Each iteration assigns random priorities and merges every node into the lowest-priority node
    reachable within a subgraph. Even single-edge subgraphs shrink any graph by a constant factor,
    so long chains take a logarithmic number of iterations (Boegeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Larger subgraphs only speed this up.

    Args:
        nodes: Distinct integers, or structs of integers, in column `node`.
        edges: Undirected edges (`a`, `b`) between these nodes. Duplicates and self-loops are
            allowed.

    Returns:
        A DataFrame with columns (node, component, component_size).
    """
    merge_maps = []
    for iteration in itertools.count():
        non_loop_edges = edges.filter(F.col("a") != F.col("b"))
        endpoints = (F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        edges = materialize_as_table(non_loop_edges.select(*endpoints).distinct())
        if edges.isEmpty():
            break
        merge_maps.append(
            materialize(_choose_merges(edges, iteration, batches_per_piece))
        )
        edges = _apply_merges(edges, ["a", "b"], merge_maps[-1])

    node_roots = nodes.select("node", F.col("node").alias("_root"))
    if merge_maps:
        # Compose the mappings in reverse, smallest first, to keep the total work linear.
        root_map = merge_maps.pop()
        for merge_map in reversed(merge_maps):
            root_map = materialize(_apply_merges(merge_map, ["_to"], root_map))
        node_roots = _apply_merges(node_roots, ["_root"], root_map)
    node_roots = materialize(node_roots)
    components = node_roots.groupBy("_root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(node_roots, components, ["_root"], "inner").drop("_root")


def find_component_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node in each node's component, given zero-indexed edges (`a`, `b`)."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots


def _choose_merges(
    edges: DataFrame, iteration: int, batches_per_piece: int
) -> DataFrame:
    """Map every node that has an edge to its merge target, as one (_from, _to) row per node."""

    def contract_subgraphs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while subgraph_batches := list(itertools.islice(batches, batches_per_piece)):
            a, b = pa.Table.from_batches(subgraph_batches).columns
            priorities, nodes = pa.concat_arrays([*a.chunks, *b.chunks]).flatten()
            fields = nodes.flatten() if pa.types.is_struct(nodes.type) else [nodes]
            sort_keys = np.column_stack([priorities, *fields])
            _, first_idx, ranks = np.unique(
                sort_keys, axis=0, return_index=True, return_inverse=True
            )
            root_idx = first_idx[
                find_component_roots(*ranks.reshape(2, -1), len(first_idx))
            ]
            columns = [
                nodes.take(first_idx),
                nodes.take(root_idx),
                priorities.take(root_idx),
            ]
            yield pa.record_batch(columns, names=schema.names)

    node_type = edges.schema["a"].dataType
    schema = build_schema(_from=node_type, _to=node_type, _priority=BIGINT)
    endpoints = (
        F.struct(F.xxhash64(F.lit(iteration), name), F.col(name).alias("node"))
        for name in "ab"
    )
    candidates = (
        edges.select(*endpoints).toDF("a", "b").mapInArrow(contract_subgraphs, schema)
    )
    return candidates.groupBy("_from").agg(F.min_by("_to", "_priority").alias("_to"))


def _apply_merges(
    df: DataFrame, columns: Sequence[str], merge_map: DataFrame
) -> DataFrame:
    """Replace the nodes in `columns` with their merge targets, leaving unmapped nodes unchanged."""
    joined = lookup_each(
        df, [(merge_map.toDF(name, f"_new_{name}"), [name]) for name in columns]
    )
    replacements = {name: F.coalesce(f"_new_{name}", name) for name in columns}
    return joined.withColumns(replacements).select(*df.columns)
