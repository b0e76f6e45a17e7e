"""Test that generated profiles, payments and compromise lists follow the payment model."""

from __future__ import annotations

import itertools
import math
import shutil
from collections import Counter
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_mean,
    assert_rows_equal,
    get_max_partition_fraction,
    collect_numpy_columns,
    append_to_tables,
    create_df,
    make_timestamp,
    collect_sorted_rows,
    transaction,
)
from txforge.operators.reach import (
    paginate_terminals,
    with_available_terminals,
    with_terminal_pages,
)
from txforge.operators.synthesis import generate_payments_from_pages, generate_payments
from txforge.plans.generation.compromises import pick_compromised_ids
from txforge.plans.generation.dataset import build_labelled_dataset
from txforge.plans.generation.profiles import associate_terminals, generate_profiles
from txforge.plans.generation.transactions import (
    generate_transactions,
    write_transactions,
)
from txforge.sources import schemas

NORMAL = NormalDist()
DAY_BOUNDARY_Z_SCORE = 43_199.5 / 20_000
WITHIN_DAY_FRACTION = 2 * NORMAL.cdf(DAY_BOUNDARY_Z_SCORE) - 1

TERMINALS = [(7, 0.0, 0.0), (2**33 + 7, 1.0, 1.0), (9, 3.0, 4.0), (10, None, 0.0)]
CUSTOMERS = [(1, 0.0, 0.0, 100.0, 50.0, 2.0), (2**34 + 1, 0.5, 0.5, 20.0, 0.0, 0.5)]


def create_customer_list_df(spark, rows):
    return create_df(spark, rows, schemas.CUSTOMER_LIST.toDDL())


def write_id_only_profiles(data_dir, customer_ids, terminal_ids):
    return append_to_tables(
        data_dir,
        customer_profiles=[(key, *[None] * 5) for key in customer_ids],
        terminal_profiles=[(key, None, None) for key in terminal_ids],
    )


@pytest.fixture
def small_dir(tmp_path):
    return append_to_tables(
        tmp_path / "data",
        customer_profiles=CUSTOMERS,
        terminal_profiles=TERMINALS,
        compromised_terminals=[(7, None, 100, 100)],
        compromised_customers=[(None, 1, 120, 120)],
    )


def test_profiles_follow_expected_distributions_and_list_nearby_terminals(
    spark, tmp_path
):
    ids = [i * 2**32 + 7 for i in range(1_600)]
    profiles_df = generate_profiles(
        spark, write_id_only_profiles(tmp_path, ids[:1_000], ids)
    )
    customers = collect_numpy_columns(
        profiles_df.filter("kind = 'customer'").sort("entity_id")
    )
    terminals = collect_numpy_columns(
        profiles_df.filter("kind = 'terminal'").sort("entity_id")
    )
    assert (
        list(customers["entity_id"]) == ids[:1_000]
        and list(terminals["entity_id"]) == ids
    )
    assert (customers["std_amount"] == customers["mean_amount"] / 2).all()
    assert np.isnan(terminals["mean_amount"]).all()

    scaled_columns = [
        profiles[axis][:1_000] / 40
        for profiles in (customers, terminals)
        for axis in "xy"
    ]
    scaled_columns += [
        (customers["mean_amount"] - 5) / 95,
        customers["mean_nb_tx_per_day"] / 4,
    ]
    for values in scaled_columns:
        assert 0 <= values.min() and values.max() < 1
        assert_mean(values, 1 / 2)
        assert_mean((values - 0.5) ** 2, 1 / 12)
    for left, right in itertools.combinations(scaled_columns, 2):
        assert_mean((left - 0.5) * (right - 0.5), 0)

    for x, y, terminal_ids in zip(
        customers["x"], customers["y"], customers["available_terminals"]
    ):
        is_near = (terminals["x"] - x) ** 2 + (terminals["y"] - y) ** 2 < 25
        assert list(terminal_ids) == list(terminals["entity_id"][is_near])


def test_profiles_depend_on_seed_but_not_id_order(spark, tmp_path):
    ids = list(range(30))
    expected = collect_sorted_rows(
        generate_profiles(spark, write_id_only_profiles(tmp_path / "one", ids, ids))
    )
    write_id_only_profiles(tmp_path / "two", ids[:9:-1], ids[:9:-1])
    reordered_dir = write_id_only_profiles(tmp_path / "two", ids[:10], ids[:10])
    assert collect_sorted_rows(generate_profiles(spark, reordered_dir)) == expected
    assert (
        collect_sorted_rows(generate_profiles(spark, reordered_dir, seed=1)) != expected
    )


@pytest.mark.parametrize("job", [generate_profiles, associate_terminals])
def test_existing_customer_list_raises_and_leaves_output_unchanged(
    spark, small_dir, tmp_path, job
):
    output_dir = tmp_path / "out"
    job(spark, small_dir, output_dir=str(output_dir))
    original_paths = set(output_dir.rglob("*"))
    with pytest.raises((FileExistsError, AnalysisException), match="already exists"):
        job(spark, small_dir, output_dir=str(output_dir))
    assert set(output_dir.rglob("*")) == original_paths


def test_payment_counts_times_amounts_and_terminals_follow_expected_distributions(
    spark,
):
    terminals = [7, 2**33 + 7, 2**34 + 7]
    customers = [(key, 0.0, 0.0, 40.0, 20.0, 2.5, terminals) for key in range(300)]
    payments = collect_numpy_columns(
        generate_payments(create_customer_list_df(spark, customers), n_days=100)
    )

    assert set(payments["tx_time_days"]) == set(range(1, 101))
    customer_day_indices = payments["customer_id"] * 100 + payments["tx_time_days"] - 1
    residuals = (
        np.bincount(customer_day_indices, minlength=30_000) - 2.5 * WITHIN_DAY_FRACTION
    )
    assert_mean(residuals, 0)
    assert_mean(residuals**2, 2.5 * WITHIN_DAY_FRACTION)
    assert_mean(residuals[1:] * residuals[:-1], 0)

    seconds = payments["tx_time_seconds"]
    assert 0 < seconds.min() and seconds.max() < 86_400
    assert_mean(seconds, 43_200)
    truncated_variance = (
        1
        - 2
        * DAY_BOUNDARY_Z_SCORE
        * NORMAL.pdf(DAY_BOUNDARY_Z_SCORE)
        / WITHIN_DAY_FRACTION
    )
    assert_mean(((seconds - 43_200) / 20_000) ** 2, truncated_variance)

    amounts = payments["tx_amount"]
    resampled_fraction = NORMAL.cdf(-2)
    assert amounts.min() > 0
    assert_mean(amounts, 40 + 20 * NORMAL.pdf(2))
    assert_mean(
        amounts < 20, NORMAL.cdf(-1) - resampled_fraction + resampled_fraction / 4
    )
    assert_mean((amounts - amounts.mean()) * (seconds - 43_200), 0)
    for terminal in terminals:
        assert_mean(payments["terminal_id"] == terminal, 1 / 3)


def test_paginated_sampling_matches_for_stored_and_computed_terminal_lists(spark):
    customers_df = create_df(
        spark,
        [(1, 0.0, 0.0, 40.0, 20.0, 50.0)],
        schemas.CUSTOMER_PROFILE_SCHEMA.toDDL(),
    )
    terminals_df = create_df(
        spark,
        [(key, 1.0, 1.0) for key in range(7)],
        schemas.TERMINAL_PROFILE_SCHEMA.toDDL(),
    )
    pages_df = with_terminal_pages(customers_df, terminals_df, page_size=3)
    assert_rows_equal(
        pages_df.select("page", "terminals"), enumerate([[0, 1, 2], [3, 4, 5], [6]])
    )
    stored_pages_df = paginate_terminals(
        with_available_terminals(customers_df, terminals_df), page_size=3
    )
    assert_rows_equal(
        generate_payments_from_pages(stored_pages_df, n_days=100),
        generate_payments_from_pages(pages_df, n_days=100),
    )

    terminal_ids = collect_numpy_columns(
        generate_payments_from_pages(pages_df, n_days=100)
    )["terminal_id"]
    assert abs(len(terminal_ids) - 5_000 * WITHIN_DAY_FRACTION) < 5 * math.sqrt(5_000)
    for terminal in range(7):
        assert_mean(terminal_ids == terminal, 1 / 7)


def test_invalid_customers_generate_no_payments(spark):
    valid = (0.0, 0.0, 40.0, 0.0, 2.0, [7])
    invalid_fields = [
        (2, 0.0),
        (2, None),
        (3, -1.0),
        (3, None),
        (4, 0.0),
        (4, -1.0),
        (4, None),
        (5, []),
    ]
    rows = [
        (n, *valid[:index], value, *valid[index + 1 :])
        for n, (index, value) in enumerate(invalid_fields)
    ]
    payments_df = generate_payments(
        create_customer_list_df(spark, [*rows, (99, *valid)]), n_days=20
    )
    assert_rows_equal(
        payments_df.select("customer_id", "tx_amount").distinct(), [(99, 40.0)]
    )


def test_timestamps_are_correct_over_five_centuries(spark):
    customers_df = create_customer_list_df(
        spark, [(1, 0.0, 0.0, 40.0, 20.0, 0.01, [7])]
    )
    rows = collect_sorted_rows(generate_payments(customers_df, n_days=182_000))
    assert 180_000 < max(row[5] for row in rows) <= 182_000
    assert all(
        timestamp == make_timestamp(day, second) for timestamp, *_, second, day in rows
    )
    assert_rows_equal(
        generate_payments(customers_df, n_days=5_000),
        [row for row in rows if row[5] <= 5_000],
    )


def test_high_volume_customer_is_spread_across_partitions(spark):
    customers_df = create_customer_list_df(
        spark, [(1, 0.0, 0.0, 40.0, 20.0, 40_000.0, [7])]
    )
    payments_df = generate_payments(customers_df, n_days=2)
    expected = 80_000 * WITHIN_DAY_FRACTION
    assert abs(payments_df.count() - expected) < 5 * math.sqrt(expected)
    assert get_max_partition_fraction(payments_df) < 0.25


def test_reads_customer_list_with_int32_ids_and_uppercase_column_names(spark, tmp_path):
    ddl = "CUSTOMER_ID bigint, mean_amount double, std_amount double, mean_nb_tx_per_day double"
    customers_df = create_df(
        spark, [(5, 10.0, 5.0, 3.0, [7])], f"{ddl}, available_terminals array<int>"
    )
    customers_df.write.parquet(str(tmp_path / "list"))
    payments_df = write_transactions(
        spark, str(tmp_path / "list"), str(tmp_path / "out"), n_days=9
    )
    assert_rows_equal(
        payments_df.select("customer_id", "terminal_id").distinct(), [(5, 7)]
    )


@pytest.mark.parametrize(
    "job",
    [
        generate_profiles,
        generate_transactions,
        pick_compromised_ids,
        build_labelled_dataset,
    ],
)
def test_empty_input_produces_readable_empty_output(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_increasing_reports_per_day_preserves_existing_reports(spark, tmp_path):
    data_dir = write_id_only_profiles(tmp_path / "data", range(5_000), range(5_000))
    append_to_tables(tmp_path / "data", card_transactions=[transaction(day=30)])
    one_per_day = collect_sorted_rows(pick_compromised_ids(spark, data_dir))
    three_per_day = collect_sorted_rows(
        pick_compromised_ids(spark, data_dir, reports_per_day=3)
    )
    assert set(one_per_day) < set(three_per_day) and len(set(three_per_day)) == 180
    assert Counter(row[:2] for row in three_per_day) == {
        row[:2]: 3 for row in one_per_day
    }
    assert all(first_id != second_id for *_, first_id, second_id in three_per_day)
