"""Test score calibration, card blocking and fraud rate targeting against reference results."""

from __future__ import annotations

import itertools
from fractions import Fraction

import pytest

from tests.support import (
    assert_rows_equal,
    append_to_tables,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
    transaction,
)
from txforge.plans.detection.policies import (
    calibrate_fraud_scores,
    replay_card_blocking,
)
from txforge.plans.generation.imbalance import compromise_to_target_rate
from txforge.statements import with_shared_views


def test_calibration_satisfies_isotonic_optimality_conditions(
    spark, any_dir, fixed_tasks
):
    sql = "SELECT ratio, count(*), sum(tx_fraud)::BIGINT FROM rated GROUP BY ratio"
    score_counts = sorted(collect_sorted_rows(run_sql(any_dir, with_shared_views(sql))))
    bins = sorted(collect_sorted_rows(calibrate_fraud_scores(spark, any_dir)))
    assert [row[0] for row in bins] == list(range(1, len(bins) + 1))
    assert sum(row[3] for row in bins) == sum(row[1] for row in score_counts)
    assert all(a[2] < b[1] and a[5] < b[5] for a, b in itertools.pairwise(bins))
    for _, low, high, n_tx, n_fraud, probability in bins:
        _, tx_counts, fraud_counts = zip(
            *(row for row in score_counts if low <= row[0] <= high)
        )
        assert (sum(tx_counts), sum(fraud_counts), n_fraud / n_tx) == (
            n_tx,
            n_fraud,
            probability,
        )
        prefix_rates = map(
            Fraction,
            itertools.accumulate(fraud_counts),
            itertools.accumulate(tx_counts),
        )
        assert min(prefix_rates) == Fraction(n_fraud, n_tx)


def test_declined_payments_neither_trigger_nor_extend_a_block(spark, tmp_path):
    history = [(1, 0, 30.0), (2, 0, 31.0), (2, 0, 40.0), (9, 0, 300.0), (16, 0, 50.0)]
    history += [(16, 1, 250.0), (17, 0, 5.0), (17, 0, 5.0)]
    data_dir = append_to_tables(
        tmp_path,
        card_transactions=[
            transaction(amount=a, day=d, second=s) for d, s, a in history
        ],
        customer_profiles=[(1, 0.0, 0.0, 10.0, 5.0, 1.0)],
    )
    expected = [
        (1, make_timestamp(2, 0), False, 1, 1, 300.0),
        (1, make_timestamp(16, 1), True, 0, 2, 0.0),
    ]
    assert_rows_equal(replay_card_blocking(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("options", "expected"),
    [({}, [3, 3]), ({"terminals_per_day": 5, "customers_per_day": 1}, [1, 5])],
    ids=["unreachable target", "fixed numbers"],
)
def test_compromises_are_capped_by_profile_count_or_daily_limit(
    spark, tmp_path, options, expected
):
    data_dir = append_to_tables(
        tmp_path,
        card_transactions=[transaction(customer=99, terminal=99)],
        customer_profiles=[(key, *[None] * 5) for key in range(3)],
        terminal_profiles=[(key, None, None) for key in range(6)],
    )
    compromised_df = compromise_to_target_rate(spark, data_dir, **options).select(
        "kind", "entity_id"
    )
    assert_rows_equal(
        compromised_df.distinct().groupBy("kind").count(),
        zip(("customer", "terminal"), expected),
    )


def test_empty_input_produces_no_compromises(spark, empty_dir):
    assert collect_sorted_rows(compromise_to_target_rate(spark, empty_dir)) == []
