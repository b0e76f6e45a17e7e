"""Test spatial searches on dense point sets against brute-force results."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_to_tables,
    create_df,
    collect_sorted_rows,
    run_sql,
)
from txforge.domain import CUSTOMER, TERMINAL
from txforge.operators import neighbours, pair_counts
from txforge.operators.density import density_clusters
from txforge.operators.geometric_median import geometric_medians
from txforge.operators.joins import match
from txforge.operators.neighbours import (
    find_keys_within_radius,
    find_nearest_points,
    find_pairs_within_radius,
    sum_within_radius,
)
from txforge.operators.pair_counts import estimate_pair_counts
from txforge.operators.spatial import select_positions
from txforge.plans.geography.places import estimate_customer_homes, terminal_districts
from txforge.plans.geography.reach import radius_pairs
from txforge.sources.tables import TableReader
from txforge.statements import load_statement

# Small enough to split the dense cluster below across several levels of the spatial index.
LEAF_SIZE = 12


def generate_points(seed: int) -> np.ndarray:
    """Generate a dense cluster, duplicate points, grid points with tied distances, and outliers."""
    rng = np.random.default_rng(seed)
    cluster = rng.normal(2.0, 0.3, (150, 2))
    duplicates = np.full((60, 2), -3.0)
    return np.vstack(
        [
            cluster,
            duplicates,
            rng.integers(-9, 9, (80, 2)),
            rng.uniform(-1e6, 1e6, (4, 2)),
        ]
    )


PROBES = generate_points(1)
POINTS = generate_points(2)
SQUARED_DISTANCES = ((PROBES[:, None] - POINTS[None]) ** 2).sum(axis=2)


@pytest.fixture
def probes(spark):
    return create_df(
        spark, zip(range(len(PROBES)), *PROBES.T), "probe bigint, x double, y double"
    )


@pytest.fixture
def points(spark):
    return create_df(
        spark, zip(range(len(POINTS)), *POINTS.T), "point bigint, x double, y double"
    )


def find_min_mean_distance(positions: np.ndarray, weights: np.ndarray) -> float:
    """Find the minimum weighted mean distance by grid refinement; convexity ensures convergence."""
    best = positions[0]
    width = np.abs(positions - positions[0]).max()
    offsets = np.linspace(-1, 1, 9)
    for _ in range(25):
        grid = (best + width * (offsets[:, None] + 1j * offsets)).ravel()
        means = np.average(np.abs(grid[:, None] - positions), axis=1, weights=weights)
        best, width = grid[means.argmin()], width * 0.6
    return means.min()


def assert_near_optimal(actual: list[tuple], weighted_points: list[tuple]) -> None:
    groups = {}
    for key, x, y, weight in weighted_points:
        groups.setdefault(key, []).append((complex(x, y), weight))
    assert sorted(row[0] for row in actual) == sorted(groups)
    for key, total_weight, x, y, mean_distance in actual:
        positions, weights = map(np.array, zip(*groups[key]))
        expected_distance = np.average(
            np.abs(positions - complex(x, y)), weights=weights
        )
        assert total_weight == weights.sum() and mean_distance == pytest.approx(
            expected_distance
        )
        assert mean_distance <= 1.005 * find_min_mean_distance(positions, weights)


def test_radius_boundary_is_exclusive(spark, tmp_path):
    terminals = [
        (1, -3.0, -4.0),
        (2, 0.0, 0.0),
        (3, 0.0, 0.0),
        (4, -4.999, 0.0),
        (5, 0.0, None),
    ]
    customers = [(1, 0.0, 0.0, 9.0, 4.5, 1.0), (2, None, 0.0, 9.0, 4.5, 1.0)]
    data_dir = append_to_tables(
        tmp_path, customer_profiles=customers, terminal_profiles=terminals
    )
    assert_rows_equal(
        radius_pairs(spark, data_dir), [(1, 2, 0.0), (1, 3, 0.0), (1, 4, 4.999)]
    )
    assert radius_pairs(spark, data_dir, radius=5.001).count() == 4
    with pytest.raises(ValueError, match="must be positive"):
        radius_pairs(spark, data_dir, radius=0)


def test_radius_pairs_with_multilevel_index(probes, points, either_join):
    pairs_df = find_pairs_within_radius(
        probes, "probe", points, "point", 5.0, LEAF_SIZE
    )
    expected_pairs = map(tuple, np.argwhere(SQUARED_DISTANCES < 25).tolist())
    assert_rows_equal(
        pairs_df,
        [(*pair, float(np.sqrt(SQUARED_DISTANCES[pair]))) for pair in expected_pairs],
    )


@pytest.mark.parametrize("jitter", [0.0, 0.4])
def test_dense_clusters_just_outside_radius_avoid_pairwise_comparison(spark, jitter):
    def create_cluster_df(id_col, x):
        coordinates = (F.rand(1) * jitter + x).alias("x"), (
            F.rand(2) * jitter + 1
        ).alias("y")
        return spark.range(20_000).select(F.col("id").alias(id_col), *coordinates)

    with mock.patch.object(neighbours, "match", wraps=match) as mock_match:
        assert find_pairs_within_radius(
            create_cluster_df("probe", 1),
            "probe",
            create_cluster_df("point", 7),
            "point",
            5.0,
        ).isEmpty()
    assert (
        sum(match(*call.args).count() for call in mock_match.call_args_list)
        <= 64 * 20_000
    )


def test_sum_within_radius(probes, points, either_join):
    sums_df = sum_within_radius(
        probes, "probe", points, ["point"], 5.0, leaf_size=LEAF_SIZE
    )
    neighbours_by_probe = enumerate(map(np.flatnonzero, SQUARED_DISTANCES < 25))
    assert_rows_equal(
        sums_df,
        [(probe, int(ids.sum())) for probe, ids in neighbours_by_probe if len(ids)],
    )


def test_distinct_keys_within_radius(probes, points):
    coloured_df = points.withColumn("colour", F.col("point") % 3)
    result_df = find_keys_within_radius(
        probes, coloured_df, ["probe"], 2.0, ["colour"], LEAF_SIZE
    )
    assert_rows_equal(
        result_df,
        {
            (probe, point % 3)
            for probe, point in np.argwhere(SQUARED_DISTANCES < 4).tolist()
        },
    )


def test_nearest_points_at_any_distance(probes, points, either_join):
    result_df = find_nearest_points(probes, "probe", points, "point", 3, 1.0, LEAF_SIZE)
    expected = [
        (probe, rank, point, float(np.sqrt(squared_distances[point])))
        for probe, squared_distances in enumerate(SQUARED_DISTANCES)
        for rank, point in enumerate(
            squared_distances.argsort(stable=True)[:3].tolist(), 1
        )
    ]
    assert_rows_equal(result_df, expected)


def test_pair_counts_stay_within_tight_error_bound(probes, points):
    estimates = estimate_pair_counts(probes, points, [0.1, 1, 5, 7], error=0.01)
    exact = {radius: (SQUARED_DISTANCES < radius**2).sum() for radius in (0.1, 1, 5, 7)}
    assert estimates == pytest.approx(exact, rel=0.01)


def test_pair_counts_avoid_join_on_typical_data(spark, sample_dir):
    tables = TableReader(spark, sample_dir)
    customers_df = select_positions(tables.customers, CUSTOMER)
    terminals_df = select_positions(tables.terminals, TERMINAL)
    with mock.patch.object(pair_counts, "match") as mock_match:
        estimates = estimate_pair_counts(
            customers_df, terminals_df, [5, 20], error=0.045
        )
    assert not mock_match.called
    exact = {
        radius: radius_pairs(spark, sample_dir, radius=radius).count()
        for radius in (5, 20)
    }
    assert estimates == pytest.approx(exact, rel=0.01)


def test_density_clusters_with_multilevel_index(spark, tmp_path):
    rng = np.random.default_rng(3)
    linear_cluster = np.column_stack(
        [rng.uniform(0, 60, 400), rng.normal(20, 0.3, 400)]
    )
    positions = np.vstack([POINTS, linear_cluster, rng.uniform(1e19, 1e20, (12, 2))])
    profiles = list(zip(rng.permutation(len(positions)), *positions.T))
    data_dir = append_to_tables(tmp_path, terminal_profiles=profiles)
    terminals_df = select_positions(TableReader(spark, data_dir).terminals, TERMINAL)
    clusters_df = density_clusters(terminals_df, TERMINAL.id, 1.0, 10, LEAF_SIZE)
    districts_df = clusters_df.withColumnRenamed("cluster_id", "district_id")
    assert_matches_sql(districts_df, data_dir, load_statement(terminal_districts))


@pytest.mark.parametrize("points_per_group", [1, 1_000])
def test_geometric_medians_handle_edge_cases(spark, points_per_group):
    groups = [
        [(0.1, 0.7, 3)] * 3,
        [(0.0, 0.0, 100), (9.0, 0.0, 101)],
        [(0.0, 0.0, 1), (-1.0, 0.0, 6), (3.0, 0.0, 2)],
        [(5.0, 5.0, 10**9), (1e6, 0.0, 1)],
        [(x, y, 1 + n % 4) for n, (x, y) in enumerate(POINTS[:-4])],
    ]
    rows = [(key, *point) for key, group in enumerate(groups) for point in group]
    weighted_df = create_df(
        spark, rows, "key bigint, x double, y double, weight bigint"
    )
    assert_near_optimal(
        collect_sorted_rows(
            geometric_medians(weighted_df, "key", 0.004, points_per_group)
        ),
        rows,
    )


def test_estimated_homes_are_near_optimal(spark, any_dir):
    visits_sql = """
        SELECT customer_id, x_terminal_id, y_terminal_id, count(*)
        FROM card_transactions JOIN terminal_profiles USING (terminal_id)
        WHERE customer_id IS NOT NULL AND x_terminal_id + y_terminal_id IS NOT NULL GROUP BY ALL
    """
    homes_df = estimate_customer_homes(spark, any_dir)
    assert_near_optimal(
        collect_sorted_rows(homes_df), collect_sorted_rows(run_sql(any_dir, visits_sql))
    )
