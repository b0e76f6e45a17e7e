"""Test that building training features shuffles few rows relative to the input payments."""

from __future__ import annotations

from tests.support import (
    assert_matches_sql,
    append_to_tables,
    count_shuffled_rows,
    transaction,
)
from txforge.models.features import describe_with_label_delay
from txforge.models.generated import train_on_generated_data
from txforge.plans.generation.dataset import build_labelled_dataset
from txforge.sources.tables import TableReader
from txforge.statements import load_statement


def test_history_features_shuffle_only_payments_affected_by_fraud_signals(
    spark, tmp_path
):
    payments = [
        transaction(id_, id_, day=day) for id_ in range(500) for day in range(1, 41)
    ]
    data_dir = append_to_tables(
        tmp_path,
        card_transactions=payments,
        customer_profiles=[(id_, 0.0, 0.0, 10.0, 5.0, 1.0) for id_ in range(500)],
        compromised_terminals=[(1, None, 10, 10)],
        compromised_customers=[(2, None, 10, 10)],
    )

    def build_and_check_features():
        features_df = describe_with_label_delay(TableReader(spark, data_dir))
        assert_matches_sql(
            features_df, data_dir, load_statement(describe_with_label_delay)
        )

    assert 0 < count_shuffled_rows(spark, build_and_check_features) < len(payments) / 4
