"""Tests for fraud labelling window boundaries and query plans."""

from __future__ import annotations

import random

import pytest

from tests.support import assert_rows_equal, create_df, get_physical_plan, transaction
from txforge.operators.marks import Coverage, flag_covered
from txforge.plans.fraud.balance import daily_class_balance

CARD, SHOP = 2**34 + 3, 2**33 + 7
LABEL_COLUMNS = ("tx_amount", "tx_fraud_scenario", "tx_fraud")


@pytest.fixture
def marking_files(tmp_path):
    """Write sample payments and both compromise lists; return their paths and the output path."""
    file_contents = {
        "payments": f"2021-12-17T15:00:00.000+03:00,{CARD},{SHOP},50.5,43200,10\n",
        "terminals": f"ter_1,ter_2,day\n{SHOP},{SHOP},9\n",
        "customers": f"cust_1,cust_2,day\n,{CARD},10\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    return [str(tmp_path / name) for name in (*file_contents, "labelled")]


def test_day_masks_match_brute_force(spark, either_join):
    rng = random.Random(1)
    compromises = [(rng.randrange(6), rng.randrange(1, 400)) for _ in range(15)]
    payments = [(key, day) for key in range(7) for day in range(-70, 560)]
    windows = {
        "one": range(1),
        "block": range(64),
        "long": range(150),
        "before": range(-65, 0),
    }
    coverage = Coverage(
        create_df(spark, compromises, "id bigint, start_day int"), "id", windows
    )
    flagged_df = flag_covered(
        create_df(spark, payments, "id bigint, tx_time_days int"), coverage
    )

    def get_expected_flags(key, day):
        day_offsets = [
            day - start_day for entity_id, start_day in compromises if entity_id == key
        ]
        return (
            any(offset in window for offset in day_offsets)
            for window in windows.values()
        )

    assert_rows_equal(
        flagged_df, [(*payment, *get_expected_flags(*payment)) for payment in payments]
    )


def test_broadcasts_small_lists_and_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(daily_class_balance(spark, sample_dir))
    assert "SortMergeJoin" not in plan and "tx_datetime" not in plan
