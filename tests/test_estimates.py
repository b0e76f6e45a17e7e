"""Test that approximate results stay within their documented error bounds."""

from __future__ import annotations

import bisect
import itertools
from collections import Counter

import numpy as np
import pytest

from tests.support import create_df, collect_sorted_rows, run_sql
from txforge.operators.frequent import find_frequent_values
from txforge.plans.estimates import summaries
from txforge.plans.marking.windows import expand_compromise_days
from txforge.statements import load_statement


def test_approx_distinct_customers_per_period_and_overall(spark, any_dir):
    sql = """
        SELECT terminal_id, (tx_time_days - 1) // 28 + 1 AS period, count(*),
            count(DISTINCT customer_id)
        FROM card_transactions WHERE COLUMNS('_id|_days') IS NOT NULL
        GROUP BY terminal_id, ROLLUP (period)
    """
    exact = collect_sorted_rows(run_sql(any_dir, sql))
    actual = collect_sorted_rows(summaries.approx_terminal_customers(spark, any_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=1
    )


def test_busiest_terminals_have_full_recall_and_bounded_count_error(spark, any_dir):
    sql = "SELECT terminal_id, count(terminal_id) FROM card_transactions GROUP BY ALL"
    exact = dict(collect_sorted_rows(run_sql(any_dir, sql)))
    n_rows = sum(exact.values())
    actual = collect_sorted_rows(summaries.approx_busiest_terminals(spark, any_dir))
    assert {row[0] for row in actual} >= {
        key for key, n in exact.items() if n >= n_rows / 1_000
    }
    for terminal, approx_tx, n_total in actual:
        assert n_total == n_rows
        assert abs(approx_tx - exact[terminal]) <= n_rows / 2_000 <= exact[terminal]


@pytest.mark.parametrize("n_tasks", [1, 40])
def test_saturated_sketches_find_all_frequent_values_with_bounded_overcount(
    spark, n_tasks
):
    rng = np.random.default_rng(1)
    boundary_values = [-1] * 2_000 + [-2] * 1_000 + [-3] * 599
    values = [
        *boundary_values,
        *rng.zipf(1.5, 30_000).tolist(),
        *range(2**40, 2**40 + 66_401),
    ]
    df = create_df(spark, [(value,) for value in [*values, None]], "value bigint")
    actual = collect_sorted_rows(
        find_frequent_values(df.repartition(n_tasks), "value", share=0.01, error=0.004)
    )

    exact = Counter(values)
    assert {row[0] for row in actual} >= {
        value for value, n in exact.items() if n >= 1_000
    }
    for value, approx_count, n_total in actual:
        assert n_total == 100_000
        assert 0 <= approx_count - exact[value] <= 400 and exact[value] >= 600


def test_blocklist_filter_has_no_false_negatives_and_bounded_size(
    spark, any_dir, tmp_path
):
    blocked = collect_sorted_rows(
        run_sql(any_dir, load_statement(expand_compromise_days))
    )
    blocked = {row[1:3] for row in blocked if row[0] == "terminal"}
    sql = """
        SELECT terminal_id, tx_time_days, count(*) FROM card_transactions
        WHERE terminal_id IS NOT NULL AND tx_time_days IS NOT NULL GROUP BY ALL
    """
    actual = collect_sorted_rows(
        summaries.approx_blocklist_screen(spark, any_dir, output_dir=str(tmp_path))
    )
    assert [row[:3] for row in actual] == collect_sorted_rows(run_sql(any_dir, sql))
    assert all(row[3] for row in actual if row[:2] in blocked)
    false_positive_flags = [row[3] for row in actual if row[:2] not in blocked]
    assert sum(false_positive_flags) <= len(false_positive_flags) / 100 + 10
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert stored_bytes <= 2 * len(blocked) + 1_024


def test_radius_sweep_is_within_five_percent(spark, any_dir):
    def load_coordinates(kind):
        sql = f"SELECT x_{kind}_id x, y_{kind}_id y FROM {kind}_profiles WHERE x + y IS NOT NULL"
        return np.array(collect_sorted_rows(run_sql(any_dir, sql))).reshape(-1, 2)

    customers = load_coordinates("customer")
    terminals = load_coordinates("terminal")
    squared_distances = ((customers[:, None] - terminals[None]) ** 2).sum(axis=2)
    actual = sorted(collect_sorted_rows(summaries.approx_radius_sweep(spark, any_dir)))
    assert [row[:2] for row in actual] == [
        (radius, len(customers)) for radius in (1, 2, 5, 10, 20)
    ]
    for radius, n_customers, mean in actual:
        n_pairs = (squared_distances < radius**2).sum()
        assert mean == (
            pytest.approx(n_pairs / n_customers, rel=0.05) if n_customers else None
        )
