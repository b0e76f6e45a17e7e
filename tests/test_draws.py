"""Test that keyed random columns are correctly distributed and determined by seed, stream and key."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_mean,
    assert_rows_equal,
    collect_numpy_columns,
    append_to_tables,
    collect_sorted_rows,
)
from txforge.functions.draws import KeyedRandom
from txforge.plans.generation.transactions import seeded_random_columns


def test_streams_and_seeds_are_uniform_and_independent(spark):
    # These IDs share the same low 32 bits.
    ids_df = spark.range(50_000).select((F.col("id") * 2**32 + 7).alias("id"))
    streams = [
        KeyedRandom(seed, "id").uniform(name) for seed in (1, 2) for name in "ab"
    ]
    columns = list(
        collect_numpy_columns(ids_df.select(*streams).toDF(*"wxyz")).values()
    )
    for values in columns:
        assert 0 < values.min() and values.max() < 1
        assert_mean(values, 1 / 2)
        assert_mean((values - 0.5) ** 2, 1 / 12)
        assert_mean((values[1:] - 0.5) * (values[:-1] - 0.5), 0)
    for left, right in itertools.combinations(columns, 2):
        assert_mean((left - 0.5) * (right - 0.5), 0)


def test_normal_has_expected_moments(spark):
    samples_df = spark.range(100_000).select(
        KeyedRandom(3, "id").normal("z", 10.0, 2.0).alias("z")
    )
    z_scores = (collect_numpy_columns(samples_df)["z"] - 10) / 2
    for power, moment in enumerate([0, 1, 0, 3], 1):
        assert_mean(z_scores**power, moment)


@pytest.mark.parametrize("mean", [0.01, 3.9, 25.0, 500.0, 501.0, 1e7])
def test_poisson_has_expected_mean_and_variance(spark, mean):
    samples_df = spark.range(20_000).select(
        KeyedRandom(4, "id").poisson("n", F.lit(mean)).alias("n")
    )
    counts = collect_numpy_columns(samples_df)["n"]
    assert_mean(counts, mean)
    assert_mean((counts - mean) ** 2, mean)


@pytest.mark.parametrize(
    "mean", [1e-9, 0.05, 0.5, 1.0, 4.0, 8.0, 8.05, 9.0, 63.5, 500.0, 501.0, 20_000.0]
)
def test_poisson_matches_exact_distribution_across_means(spark, mean):
    samples_df = spark.range(200_000).select(
        KeyedRandom(6, "id").poisson("n", F.lit(mean)).alias("n")
    )
    observed = np.bincount(collect_numpy_columns(samples_df)["n"])
    log_pmf = [
        count * math.log(mean) - mean - math.lgamma(count + 1)
        for count in range(len(observed))
    ]
    expected = observed.sum() * np.exp(log_pmf)
    assert (abs(observed - expected) <= 5 * np.sqrt(expected) + 2).all()
    assert abs((observed - expected).cumsum()).max() < 2 * math.sqrt(observed.sum())


def test_element_samples_uniformly_and_returns_null_for_empty_array(spark):
    rng = KeyedRandom(5, "id")
    ids = [2**33 + 7, 7, -1]
    samples_df = spark.range(30_000).select(
        rng.element("pick", F.lit(ids)).alias("pick"),
        rng.element("pick", F.array().cast("array<bigint>")).alias("none"),
    )
    columns = collect_numpy_columns(samples_df)
    assert np.isnan(columns["none"]).all()
    for value in ids:
        assert_mean(columns["pick"] == value, 1 / 3)


def test_seeded_columns_handle_edge_case_rates_and_ignore_other_rows(spark, tmp_path):
    rates = {1: 0.0, 2: None, 3: -1.0, 2**40: 30.0}
    profiles = [(key, None, None, None, None, rate) for key, rate in rates.items()]
    all_customers_df = seeded_random_columns(
        spark, append_to_tables(tmp_path / "all", customer_profiles=profiles)
    )
    rows = collect_sorted_rows(all_customers_df)
    counts = {key: [row[4] for row in rows if row[0] == key] for key in rates}
    assert counts[1] == [0] * 182 and counts[2] == counts[3] == [None] * 182
    assert_mean(np.array(counts[2**40]), 30)

    single_customer_dir = append_to_tables(
        tmp_path / "one", customer_profiles=profiles[-1:]
    )
    expected = [row for row in rows if row[0] == 2**40 and row[1] <= 9]
    assert_rows_equal(
        seeded_random_columns(spark, single_customer_dir, n_days=9), expected
    )
