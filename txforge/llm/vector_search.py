"""Approximate nearest neighbour search by cosine similarity, using collision-counting LSH.

Unit vectors are projected onto random lines, with one sorted array of projections per line. A
vector collides with a query on a line if it falls in a window centred on the query's projection.
Vectors that reach the collision threshold become candidates and are scored exactly. The windows
widen with the search radius (virtual rehashing) until the k-th neighbour found is within that
radius (Huang et al., "Query-aware locality-sensitive hashing for approximate nearest neighbor
search", 2015).

The vectors are indexed in shards of bounded size, and every query block searches every shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txforge.llm.arrays import is_run_start
from txforge.operators.ordering import top_k_per_group
from txforge.operators.rows import repartition_by_hash

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_TILE_KEYS = ("dimensions", "shard", "block")


@dataclass(frozen=True)
class CollisionCountingConfig:
    """LSH index parameters. Radii are distances between unit vectors, so they are at most 2.

    Attributes:
        n_lines: Number of random projections. More projections separate near and far vectors
            better, leaving fewer candidates to score.
        half_width: Half-width of the collision window, as a multiple of the search radius.
        miss_rate: Maximum probability that a vector within the radius misses the threshold.
        first_radius, growth: Initial search radius and its maximum growth factor per iteration.
    """

    n_lines: int = 160
    half_width: float = 1.2
    miss_rate: float = 0.03
    first_radius: float = 0.25
    growth: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.first_radius <= 0 or self.growth <= 1:
            raise ValueError(
                "the radius must start above 0 and grow by a factor above 1"
            )

    @property
    def threshold(self) -> int:
        """Minimum collisions for a candidate, from the binomial distribution at the radius."""
        p_collision = 2 * NormalDist().cdf(self.half_width) - 1
        cdf = 0.0
        for count in range(self.n_lines):
            coefficient = math.comb(self.n_lines, count)
            cdf += (
                coefficient
                * p_collision**count
                * (1 - p_collision) ** (self.n_lines - count)
            )
            if cdf > self.miss_rate:
                return count
        return self.n_lines


class CollisionIndex:
    """LSH index holding the sorted random projections of one shard of vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, method: CollisionCountingConfig
    ):
        self._ids = ids
        self._method = method
        self._threshold = method.threshold
        self._vectors, self._norms = _rescale_with_norms(vectors)
        shape = method.n_lines, vectors.shape[1]
        self._lines = np.random.default_rng(method.seed).standard_normal(shape)
        projections = self._lines @ (self._vectors / self._norms[:, None]).T
        order = np.argsort(projections)
        self._places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)

        # Shift each line into a disjoint range and concatenate, so one call searches all lines.
        self._limit = np.linalg.norm(self._lines, axis=1).max() + 1
        self._origins = np.arange(method.n_lines) * 2 * self._limit
        sorted_projections = np.take_along_axis(projections, order, axis=1)
        self._sorted = (sorted_projections + self._origins[:, None]).ravel()

    def search(
        self, query: np.ndarray, exclude_id: int | None, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top `k` ids found, their cosine similarities and a mask of scored vectors."""
        [query], [norm] = _rescale_with_norms(query[None])
        centres = self._lines @ (query / norm)
        is_pending = self._ids != exclude_id
        is_scored = np.zeros_like(is_pending)
        ids = self._ids[:0]
        scores = np.empty(0)
        radius = self._method.first_radius
        while is_pending.any():
            rows = np.flatnonzero(
                is_pending & (self._collisions(centres, radius) >= self._threshold)
            )
            is_pending[rows], is_scored[rows] = False, True
            cosines = (self._vectors[rows] * query).sum(axis=1) / (
                self._norms[rows] * norm
            )
            ids, scores = _select_top_k(
                np.append(ids, self._ids[rows]), np.append(scores, cosines), k
            )
            kth_distance = (
                math.sqrt(max(2 - 2 * scores[-1], 0)) if len(ids) == k else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(radius * self._method.growth, kth_distance)
        return ids, scores, is_scored

    def _collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Count, for each vector, the projections that fall in the window around the query."""
        half_width = self._method.half_width * radius
        edges = (
            np.clip(
                [centres - half_width, centres + half_width], -self._limit, self._limit
            )
            + self._origins
        )
        ranks = np.searchsorted(self._sorted, edges) - np.arange(len(centres)) * len(
            self._ids
        )
        start, end = ranks.astype(self._places.dtype)[:, :, None]
        # Unsigned ranks before the window wrap around to large values, so one comparison is enough.
        in_window = self._places - start < end - start
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(centres))
        )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    method: CollisionCountingConfig = CollisionCountingConfig(),
    skip_own_id: bool = True,
    shard_size: int = 16_384,
    block_size: int = 512,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query by cosine similarity.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Rows are dropped if their
    id is null, or their vector is null, zero, or has a null or non-finite component. Only vectors
    of the same dimension are compared. Results are deduplicated by id, keeping the highest score.
    If there are fewer than `k` candidates, all of them are returned.

    Args:
        skip_own_id: Exclude vectors with the same id as the query.
        shard_size, block_size: Approximate number of vectors per shard and queries per block. A
            task processes one shard-block pair at a time.

    Returns:
        (query_id, rank, vec_id, score). Ranks start at 1, with ties broken by ascending id. The
        score is the exact cosine similarity in double precision.
    """
    n_shards = max(math.ceil(vectors.count() / shard_size), 1)
    n_blocks = max(math.ceil(queries.count() / block_size), 1)

    def partition_by_tile(df: DataFrame, hash_key: str, replica_key: str) -> DataFrame:
        n_buckets = {"shard": n_shards, "block": n_blocks}
        bucket = F.pmod(F.xxhash64("vec_id", "embedding"), n_buckets[hash_key]).cast(
            "int"
        )
        bucketed = _filter_valid_vectors(df).withColumns(
            {"dimensions": F.size("embedding"), hash_key: bucket}
        )
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_buckets[replica_key] - 1)))
        return repartition_by_hash(
            bucketed.withColumn(replica_key, replica_id), *_TILE_KEYS
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(block) and len(shard):
            index = CollisionIndex(
                shard["vec_id"].to_numpy(), _to_embedding_matrix(shard), method
            )
            for query_id, query in zip(
                block["vec_id"].to_numpy(), _to_embedding_matrix(block)
            ):
                ids, scores, _ = index.search(
                    query, query_id if skip_own_id else None, k
                )
                hits.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            [*map(np.concatenate, zip(*hits))], ["query_id", "vec_id", "score"]
        )

    blocks = partition_by_tile(queries, "block", "shard").groupBy(*_TILE_KEYS)
    shards = partition_by_tile(vectors, "shard", "block").groupBy(*_TILE_KEYS)
    hits = blocks.cogroup(shards).applyInArrow(search_tile, _HITS_SCHEMA)
    unique_hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = top_k_per_group(unique_hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("rank_no").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # NaN sorts above infinity, and nulls sort first.
    low = F.get(F.sort_array("embedding"), 0)
    high = F.array_max("embedding")
    is_finite = (low > -math.inf) & (high < math.inf)
    valid = df.filter(
        F.col("vec_id").isNotNull() & is_finite & ((low != 0) | (high != 0))
    )
    return valid.select(F.col("vec_id").cast("bigint"), "embedding").toDF(
        "vec_id", "embedding"
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().cast(pa.float64())
    return values.to_numpy().reshape(len(table), -1)


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by powers of two so squaring cannot overflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.linalg.norm(scaled, axis=1)


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` distinct ids and their scores, in descending score order."""
    order = np.lexsort((-scores, ids))
    order = order[is_run_start(ids[order])]
    order = order[np.argsort(-scores[order], stable=True)[:k]]
    return ids[order], scores[order]
