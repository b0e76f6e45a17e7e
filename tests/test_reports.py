"""Tests that compare reports with hand-calculated results for a small set of payments."""

from __future__ import annotations

import math

import pytest

from tests.support import assert_rows_equal, append_to_tables, transaction
from txforge.plans.detection.baselines import detector_cost_curve
from txforge.plans.quality.labels import (
    compute_label_maturity,
    compute_per_match_inflation,
)
from txforge.plans.quality.monitoring import compute_weekly_amount_drift


@pytest.fixture
def data_dir(tmp_path):
    """Write data with a card compromised on days 1-14 and a terminal, reported twice, on days 10-37."""
    amounts = {2: 10.0, 12: 10.0, 20: 15.0, 36: 25.0, 40: 12.0, 41: 300.0}
    return append_to_tables(
        tmp_path,
        card_transactions=[
            transaction(amount=amount, day=day) for day, amount in amounts.items()
        ],
        customer_profiles=[(1, 0.0, 0.0, 10.0, 5.0, 1.0)],
        compromised_customers=[(1, None, 1, 32)],
        compromised_terminals=[(1, None, 10, 22), (None, 1, 10, 50)],
    )


def test_label_maturity_uses_earliest_matching_report(spark, data_dir):
    expected = [(0, 1, 1, 0.25), (2, 1, 2, 0.5), (10, 1, 3, 0.75), (30, 1, 4, 1.0)]
    assert_rows_equal(compute_label_maturity(spark, data_dir), expected)


def test_overlapping_reports_double_count_matching_payments(spark, data_dir):
    unmatched = [(0, 1, 0, 1, 12.0, 12.0), (1, 1, 0, 1, 300.0, 300.0)]
    matched = [(2, 2, 2, 4, 40.0, 80.0), (3, 2, 1, 3, 100.0, 150.0)]
    assert_rows_equal(compute_per_match_inflation(spark, data_dir), unmatched + matched)


def test_higher_threshold_trades_false_alerts_for_missed_fraud(spark, data_dir):
    curve_df = detector_cost_curve(
        spark, data_dir, step_pct=100, max_pct=300, false_alert_cost=20.0
    )
    alert_on_all = [(0, 5, 1, 0, 20.0, False), (100, 5, 1, 0, 20.0, False)]
    assert_rows_equal(
        curve_df,
        [*alert_on_all, (200, 4, 0, 1, 15.0, True), (300, 3, 0, 2, 40.0, False)],
    )


def test_drift_is_zero_until_amount_changes_bin(spark, tmp_path):
    payments = [
        transaction(amount=amount, day=day)
        for day, amount in ((1, 1.0), (8, 2.0), (15, 1e4))
    ]
    drift_df = compute_weekly_amount_drift(
        spark, append_to_tables(tmp_path, card_transactions=payments), baseline_weeks=1
    )
    # Smoothing adds 0.5 to each of the 12 bins, so two bins swap proportions of 0.5/7 and 1.5/7.
    assert_rows_equal(drift_df, [(1, 1, 0.0), (2, 1, 0.0), (3, 1, 2 * math.log(3) / 7)])
