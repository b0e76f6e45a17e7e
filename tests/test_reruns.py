"""Tests that jobs which persist tables lose no rows and are idempotent and restartable."""

from __future__ import annotations

import random

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_job_matches_sql,
    assert_matches_sql,
    assert_rows_equal,
    append_to_tables,
    create_df,
    simulate_interrupted_write,
    collect_sorted_rows,
    transaction,
)
from txforge.operators.reach import with_available_terminals
from txforge.plans.loading import lines, terminals
from txforge.plans.marking import deliveries
from txforge.plans.quality.validation import validate_transactions
from txforge.sources import schemas
from txforge.sources.tables import TableReader
from txforge.statements import load_statement


@pytest.mark.parametrize(
    "job",
    [
        lines.ingest_transaction_lines,
        lines.ingest_compromise_lines,
        terminals.upsert_terminal_profiles,
        deliveries.append_labelled_deliveries,
        deliveries.relabel_after_late_reports,
    ],
)
def test_rerun_recovers_from_interrupted_write_and_is_idempotent(
    spark, awkward_dir, tmp_path, job
):
    job(spark, awkward_dir, output_dir=str(tmp_path))
    simulate_interrupted_write(
        max(tmp_path.rglob("commit=*"), key=lambda path: path.stat().st_mtime_ns)
    )
    for _ in range(2):
        assert_job_matches_sql(job, spark, awkward_dir, output_dir=str(tmp_path))


def test_incremental_ingest_appends_only_new_lines(spark, tmp_path):
    backlog = generate_edge_case_tables()["transaction_lines"]
    for batch in (backlog[::2], backlog[1::2]):
        data_dir = append_to_tables(tmp_path / "data", transaction_lines=batch)
        assert_job_matches_sql(
            lines.ingest_transaction_lines, spark, data_dir, output_dir=str(tmp_path)
        )


@pytest.mark.parametrize(
    ("job", "quarantine"),
    [
        (lines.merge_backlog_lines, "quarantined_payments"),
    ],
)
def test_rejected_lines_are_quarantined_unchanged(
    spark, awkward_dir, tmp_path, job, quarantine
):
    valid_df = job(spark, awkward_dir, output_dir=str(tmp_path))
    rejected_df = TableReader(spark, awkward_dir).transaction_lines.join(
        valid_df, "line_id", "left_anti"
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / quarantine)).drop("status", "commit"),
        rejected_df,
    )


def test_invalid_report_lines_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic input with deliberately malformed lines.
    good_file = [" DAY ,ter_2,Ter_1", "5,,7", "day,ter_2,ter_1", "5,6", None]
    raw_lines = [("good", text) for text in good_file] + [
        ("bad", "1,2,3"),
        ("bad", "ter_1,ter_2,day"),
    ]
    backlog = [(line_id, *line) for line_id, line in enumerate(raw_lines)]
    data_dir = append_to_tables(tmp_path / "data", compromise_lines=backlog)
    entries_df = lines.ingest_compromise_lines(
        spark, data_dir, output_dir=str(tmp_path)
    )
    assert_rows_equal(entries_df, [(1, "terminal", 7, None, 5)])
    reasons = ["bad_value", "field_count", "blank", "bad_file", "bad_file"]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_reports")).drop(
        "commit"
    )
    assert_rows_equal(
        quarantined_df, [(*line, reason) for line, reason in zip(backlog[2:], reasons)]
    )


def test_backlog_merge_is_idempotent(spark, awkward_dir, tmp_path):
    def merge_and_count_outcomes():
        merged_df = lines.merge_backlog_lines(
            spark, awkward_dir, output_dir=str(tmp_path)
        )
        return dict(collect_sorted_rows(merged_df.groupBy("outcome").count()))

    first_run_counts = merge_and_count_outcomes()
    assert merge_and_count_outcomes() == {"present": sum(first_run_counts.values())}
    original_df = TableReader(spark, awkward_dir).transactions
    stored_df = spark.read.parquet(str(tmp_path / "transactions")).drop("commit")
    next_day = max(row[-1] for row in collect_sorted_rows(original_df)) + 1
    assert_rows_equal(stored_df.filter(stored_df.load_day != next_day), original_df)
    assert (
        stored_df.filter(stored_df.load_day == next_day).count()
        == first_run_counts["inserted"]
    )


@pytest.mark.parametrize("reports_come_first", [False, True])
def test_incremental_loads_are_labelled_exactly_once(
    spark, tmp_path, reports_come_first
):
    payments = [transaction(day=day) for day in range(1, 151)]
    reports = [
        (1, None, 5, 25),
        (1, None, 20, 100),
        (1, None, 40, 125),
        (1, None, 110, 160),
    ]
    data_path = tmp_path / "data"
    log_dir = str(tmp_path / "log")
    relabelled_dir = str(tmp_path / "revised")
    append_to_tables(
        data_path, compromised_customers=reports if reports_come_first else []
    )
    for start, end in ((0, 0), (0, 30), (30, 130), (130, 200)):
        new_reports = [
            row for row in reports if start < row[-1] <= end and not reports_come_first
        ]
        append_to_tables(
            data_path,
            card_transactions=payments[start:end],
            compromised_customers=new_reports,
        )
        assert_job_matches_sql(
            deliveries.relabel_after_late_reports,
            spark,
            data_path,
            output_dir=relabelled_dir,
        )
        log_df = deliveries.append_labelled_deliveries(
            spark, str(data_path), output_dir=log_dir
        )
        expected_runs = [
            (day, 1 + (day > 60) + (day > 120)) for *_, day in payments[:end]
        ]
        assert_rows_equal(log_df.select("tx_time_days", "run_no"), expected_runs)

    append_to_tables(data_path, card_transactions=[transaction(day=3)])
    with pytest.raises(ValueError, match="up to day 150, which are done"):
        deliveries.append_labelled_deliveries(spark, str(data_path), output_dir=log_dir)


def test_relabel_appends_late_rows_and_rewrites_only_changed_labels(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path / "data",
        card_transactions=[transaction(day=day) for day in (1, 50, 60)],
        compromised_customers=[(1, None, 45, 45), (1, None, 50, 130)],
    )
    labelled_df = deliveries.relabel_after_late_reports(
        spark, data_dir, output_dir=str(tmp_path)
    )
    actual_df = labelled_df.select(
        "tx_time_days", "tx_amount", "tx_fraud_scenario", "old_scenario"
    )
    assert_rows_equal(actual_df, [(1, 10.0, 0, 0), (50, 50.0, 3, 3), (60, 50.0, 3, 0)])

    append_to_tables(
        tmp_path / "data", card_transactions=[transaction(day=50, load_day=140)]
    )
    deliveries.relabel_after_late_reports(spark, data_dir, output_dir=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "payments")).count() == 4
    assert spark.read.parquet(str(tmp_path / "corrections" / "changes")).count() == 1


def test_terminal_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    updates = generate_edge_case_tables()["terminal_updates"]
    random.Random(11).shuffle(updates)
    state_table = terminals.TerminalStateTable(spark, str(tmp_path))
    state_table.initialise(TableReader(spark, awkward_dir).terminals)
    for batch in (updates[0::3], updates[1::3], updates[2::3], updates[0::3]):
        state_table.apply(
            create_df(spark, batch, schemas.TERMINAL_UPDATE_SCHEMA.toDDL())
        )
    reference_sql = load_statement(terminals.upsert_terminal_profiles)
    assert_matches_sql(state_table.read(), awkward_dir, reference_sql)


def test_available_terminals_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    def refresh():
        return terminals.refresh_available_terminals(
            spark, awkward_dir, output_dir=str(tmp_path)
        )

    assert refresh().count() > 0
    assert refresh().count() == 0
    terminals_df = terminals.upsert_terminal_profiles(spark, awkward_dir)
    rebuilt_df = with_available_terminals(
        TableReader(spark, awkward_dir).customers, terminals_df
    )
    assert_rows_equal(
        terminals.CustomerProfileTable(spark, str(tmp_path / "customers")).read(),
        rebuilt_df,
    )


def test_terminal_is_removed_from_previous_customer_after_each_move(spark, tmp_path):
    profiles = [
        (customer_id, 100.0 * customer_id, 0.0, 9.0, 4.5, 1.0)
        for customer_id in range(3)
    ]

    def create_terminal_df(x):
        return create_df(spark, [(7, x, 0.0)], schemas.TERMINAL_PROFILE_SCHEMA.toDDL())

    table = terminals.CustomerProfileTable(spark, str(tmp_path))
    table.initialise(
        create_df(spark, profiles, schemas.CUSTOMER_PROFILE_SCHEMA.toDDL()),
        create_terminal_df(0.0),
    )
    for customer_id in (1, 2):
        moved_df = create_terminal_df(100.0 * customer_id)
        assert_rows_equal(
            table.refresh(moved_df, moved_df),
            [(customer_id - 1, [], [7], 0), (customer_id, [7], [], 1)],
        )


def test_clean_and_quarantined_transactions_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    quarantined_df = validate_transactions(spark, awkward_dir, output_dir=str(tmp_path))
    clean_df = spark.read.parquet(
        str(tmp_path / "checked_transactions" / "verdict=clean")
    )
    combined_df = clean_df.select(*schemas.PAYMENT_SCHEMA.names).union(
        quarantined_df.drop("faults")
    )
    assert_rows_equal(combined_df, TableReader(spark, awkward_dir).payments)
