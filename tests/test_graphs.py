"""Test connected components and PageRank against reference results, including hubs and long chains."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, create_df
from txforge.operators.components import connected_components, find_component_roots
from txforge.operators.pagerank import bipartite_pagerank
from txforge.session import overriding


def reference_components(nodes, edges) -> dict[int, set[int]]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_component_roots_match_reference(edges):
    a, b = np.array(edges, int).reshape(-1, 2).T
    expected = [
        min(members) for members in reference_components(range(30), edges).values()
    ]
    assert find_component_roots(a, b, 30).tolist() == expected


@pytest.mark.parametrize("edges_per_piece", [3, 10_000])
def test_components_of_chain_star_and_isolated_nodes(
    spark, either_join, edges_per_piece
):
    nodes = (np.random.default_rng(4).permutation(400) * 2**33 - 2**40).tolist()
    chain = itertools.pairwise(nodes[:150])
    star = itertools.product([nodes[150]], nodes[150:390])
    edges = [*chain, *star, (nodes[1], nodes[0]), (nodes[395], nodes[395])]
    with overriding(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_piece)}
    ):
        result_df = connected_components(
            create_df(spark, zip(nodes), "node bigint"),
            create_df(spark, edges, "a bigint, b bigint"),
            batches_per_piece=1,
        )
    expected = reference_components(nodes, edges)
    assert_rows_equal(
        result_df,
        [(node, min(members), len(members)) for node, members in expected.items()],
    )


@pytest.mark.parametrize("steps", [1, 2, 7])
def test_pagerank_with_sharded_hubs(spark, steps):
    rng = np.random.default_rng(5)
    weights = rng.integers(1, 9, (20, 30)) * (rng.random((20, 30)) < 0.1)
    weights[0, :] = weights[:, 0] = 2
    edges = [
        (left, right, weights[left, right]) for left, right in np.argwhere(weights)
    ]
    left_ranks_df, right_ranks_df = bipartite_pagerank(
        create_df(spark, edges, "card bigint, shop bigint, weight bigint"),
        "card",
        "shop",
        create_df(spark, zip([0, 3, 3, 99]), "card bigint"),
        steps,
        damping=0.8,
        edges_per_shard=6,
    )

    adjacency = np.block(
        [[np.zeros((20, 20)), weights], [weights.T, np.zeros((30, 30))]]
    )
    ranks = restart = np.isin(np.arange(50), [0, 3]) / 2
    for _ in range(steps):
        ranks = 0.2 * restart + 0.8 * adjacency @ (ranks / adjacency.sum(axis=0))
    assert_rows_equal(left_ranks_df, enumerate(ranks[:20].tolist()))
    assert_rows_equal(right_ranks_df, enumerate(ranks[20:].tolist()))
