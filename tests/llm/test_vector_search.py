"""The index achieves high recall, verifies few candidates and returns exact cosine scores."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from txforge.llm.queries import read_table, search_embeddings
from txforge.llm.vector_search import (
    CollisionCountingConfig,
    CollisionIndex,
    nearest_neighbours,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(hits, vectors, query_ids):
    """Validate the ranks and scores of the hits, and return recall against brute-force search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    n_true_positives = 0
    for query_id in query_ids:
        similarities = dict(zip(ids, unit_vectors @ unit_vectors[ids == query_id][0]))
        del similarities[query_id]
        ranks, hit_ids, scores = zip(
            *sorted(hit[1:] for hit in hits if hit[0] == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [similarities[vec_id] for vec_id in hit_ids], abs=1e-14
        )
        n_true_positives += len(
            {*hit_ids} & {*sorted(similarities, key=similarities.get)[-5:]}
        )
    return n_true_positives / len(hits)


def test_recall_holds_across_shards_and_blocks(spark):
    rng = np.random.default_rng(11)
    vectors = dict(
        enumerate((rng.normal(size=(3000, 24)) * rng.uniform(1, 9, (3000, 1))).tolist())
    )
    df = create_df(spark, vectors.items(), VECTOR_SCHEMA)
    hits = nearest_neighbours(
        df.filter("vec_id % 20 = 0"), df, shard_size=1100, block_size=60
    )
    assert (
        compute_recall(collect_sorted_rows(hits), vectors, range(0, 3000, 20)) >= 0.95
    )


def test_search_verifies_small_fraction_of_vectors():
    vectors = np.random.default_rng(12).normal(size=(8000, 32))
    index = CollisionIndex(np.arange(8000), vectors, CollisionCountingConfig())
    verified_fractions = [
        index.search(vectors[row], row, 5)[2].mean() for row in range(30)
    ]
    assert np.mean(verified_fractions) < 0.1


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (id_, [x, 0.0])
        for id_, x in ((1, 1.0), (9, 1e300), (4, 2.0), (4, 2.0), (5, -3.0))
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        *([1.0, x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    ignored_rows = [
        (None, [1.0, 0.0]),
        (30, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_conflicting_columns(
        create_df(spark, valid_rows + ignored_rows, VECTOR_SCHEMA)
    )
    hits = nearest_neighbours(df.filter("vec_id IS NULL OR vec_id NOT IN (5, 9)"), df)
    first_query_hits = [(1, 1, 4, 1.0), (1, 2, 9, 1.0), (1, 3, 5, -1.0)]
    assert_rows_equal(
        hits, [*first_query_hits, (4, 1, 1, 1.0), (4, 2, 9, 1.0), (4, 3, 5, -1.0)]
    )


def test_identical_vectors_return_smallest_ids(spark):
    df = create_df(
        spark, [(id_, [0.1, 0.7, -0.3]) for id_ in range(900)], VECTOR_SCHEMA
    )
    hits = nearest_neighbours(df.filter("vec_id = 2"), df, shard_size=200)
    assert collect_sorted_rows(hits.select("rank", "vec_id")) == list(
        enumerate([0, 1, 3, 4, 5], 1)
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    single_row_df = create_df(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert (
        nearest_neighbours(single_row_df, empty_df).count()
        == nearest_neighbours(empty_df, single_row_df).count()
        == 0
    )


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(
        collect_sorted_rows(
            read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
        )
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert (
        compute_recall(
            collect_sorted_rows(search_embeddings(spark, data_dir)), vectors, query_ids
        )
        >= 0.95
    )
