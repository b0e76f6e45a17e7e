"""Personalised PageRank implemented with iterative joins."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txforge.operators.joins import lookup_each
from txforge.operators.rows import repeat_in_place, repartition_by_hash
from txforge.sources.workspace import cached, materialize

EDGES_PER_SHARD = 100_000
# Every forward and reverse pair of passes has the same plan, so Spark compiles it only once.
_STEPS_PER_CHECKPOINT = 2


def bipartite_pagerank(
    edges_df: DataFrame,
    left_col: str,
    right_col: str,
    seeds_df: DataFrame,
    n_iterations: int,
    damping: float,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> tuple[DataFrame, DataFrame]:
    """Run exactly `n_iterations` of personalised PageRank on a weighted bipartite graph.

    Rank is initialised uniformly over the seeds. In each iteration a node distributes a `damping`
    fraction of its rank to its neighbours by edge weight, and the seeds share the remainder.

    Each side's ranks depend only on the other side's ranks from the previous iteration. Each pass
    therefore traverses the edges in one direction and propagates two successive iterations, `now`
    and `next`, which halves the work. Edges are partitioned once; only ranks are shuffled after that.

    Args:
        edges_df: One row per node pair, with `left_col`, `right_col` and a `weight` column.
        seeds_df: Seed ids in `left_col`; seeds without an edge are ignored.

    Returns:
        Two DataFrames: (`left_col`, rank) and (`right_col`, rank).
    """
    if n_iterations < 1:
        raise ValueError("at least one update is needed")
    edges_df = materialize(edges_df)
    left_nodes_df, right_nodes_df = (
        _compute_node_weights(edges_df, node_col, edges_per_shard)
        for node_col in (left_col, right_col)
    )
    seed_flags_df = (
        seeds_df.select(left_col).distinct().withColumn("_is_seed", F.lit(True))
    )
    left_nodes_df = materialize(left_nodes_df.join(seed_flags_df, left_col, "left"))
    seed_share = F.when(
        F.col("_is_seed"), 1 / max(left_nodes_df.filter("_is_seed").count(), 1)
    )
    left_nodes_df = left_nodes_df.withColumn("_seed", seed_share.otherwise(0.0)).drop(
        "_is_seed"
    )
    enriched_edges_df = materialize(
        lookup_each(
            edges_df,
            [(left_nodes_df, [left_col]), (materialize(right_nodes_df), [right_col])],
        )
    )

    # Right nodes start at zero, so after one iteration left nodes hold only the restart term.
    initial_rank = F.col("_seed")
    restart = F.col("_seed") * (1 - damping)
    ranks_df = left_nodes_df.select(
        left_col,
        f"_{left_col}_shards",
        initial_rank.alias("now"),
        restart.alias("next"),
    )
    with (
        cached(
            _build_directed_edges(
                enriched_edges_df.withColumn("_restart", F.lit(0.0)),
                left_col,
                right_col,
            )
        ) as forward_edges_df,
        cached(
            _build_directed_edges(
                enriched_edges_df.withColumn("_restart", restart), right_col, left_col
            )
        ) as reverse_edges_df,
    ):
        passes = itertools.cycle(
            [
                (forward_edges_df, left_col, right_col),
                (reverse_edges_df, right_col, left_col),
            ]
        )
        for iteration, (directed_edges_df, source_col, target_col) in zip(
            range(1, n_iterations + 1), passes
        ):
            previous_ranks_df, ranks_df = ranks_df, _propagate_ranks(
                ranks_df, directed_edges_df, source_col, target_col, damping
            )
            if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration >= n_iterations - 1:
                ranks_df = materialize(ranks_df)
    final_ranks = {
        source_col: previous_ranks_df.select(source_col, F.col("next").alias("rank")),
        target_col: ranks_df.select(target_col, F.col("now").alias("rank")),
    }
    return final_ranks[left_col], final_ranks[right_col]


def _compute_node_weights(
    edges_df: DataFrame, node_col: str, edges_per_shard: int
) -> DataFrame:
    """Compute each node's total edge weight and the number of shards for its edges."""
    return edges_df.groupBy(node_col).agg(
        F.sum("weight").alias(f"_{node_col}_weight"),
        F.ceil(F.count("*") / edges_per_shard).alias(f"_{node_col}_shards"),
    )


def _build_directed_edges(
    edges_df: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Build source-to-target edges, salted by shard to spread high-degree nodes across tasks."""
    directed_edges_df = edges_df.select(
        source_col,
        (F.pmod(F.xxhash64(target_col), f"_{source_col}_shards") + 1).alias("_shard"),
        (F.col("weight") / F.col(f"_{source_col}_weight")).alias("_share"),
        target_col,
        f"_{target_col}_shards",
        "_restart",
    )
    return repartition_by_hash(directed_edges_df, source_col, "_shard")


def _propagate_ranks(
    ranks_df: DataFrame,
    directed_edges_df: DataFrame,
    source_col: str,
    target_col: str,
    damping: float,
) -> DataFrame:
    """Propagate source ranks along the edges to get the target ranks one iteration later."""
    sharded_ranks_df = repeat_in_place(
        ranks_df, F.col(f"_{source_col}_shards"), "_shard"
    )
    rank_aggs = (
        (F.col("_restart") + damping * F.sum(F.col(name) * F.col("_share"))).alias(name)
        for name in ("now", "next")
    )
    return (
        directed_edges_df.join(
            sharded_ranks_df.hint("shuffle_hash"), [source_col, "_shard"]
        )
        .groupBy(target_col, f"_{target_col}_shards", "_restart")
        .agg(*rank_aggs)
        .drop("_restart")
    )
