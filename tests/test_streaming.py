"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pytest
from tests.support import (
    assert_rows_equal,
    append_to_tables,
    create_df,
    make_timestamp,
    simulate_interrupted_write,
    transaction,
)
from txforge.session import overriding
from txforge.sources import files
from txforge.sources.schemas import PAYMENT_SCHEMA
from txforge.streaming import aggregates, bursts, matches, payments
from txforge.streaming.sinks import TRIGGER_SETTING


def remove_last_commit(output_path: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    last_commit = max(
        (output_path / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_stream_with_trigger_interval_processes_new_files(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path / "data", card_transactions=[transaction(amount=10.0)]
    )
    with overriding(
        spark, {TRIGGER_SETTING: "200 milliseconds"}
    ), ThreadPoolExecutor() as pool:
        future = pool.submit(payments.stream_mark_frauds, spark, data_dir)
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            append_to_tables(
                tmp_path / "data", card_transactions=[transaction(amount=300.0)]
            )
            # The first call may return based on a file listing that started before the append.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        assert_rows_equal(
            future.result().select("tx_amount", "tx_fraud"), [(10.0, 0), (300.0, 1)]
        )


def test_late_payments_merge_and_extend_bursts(spark, tmp_path):
    def append_and_run(*seconds):
        rows = [transaction(second=second) for second in seconds]
        data_dir = append_to_tables(tmp_path / "data", card_transactions=rows)
        return bursts.stream_payment_bursts(
            spark, data_dir, output_dir=str(tmp_path / "out")
        )

    def make_burst(start, end, n_tx):
        return (1, make_timestamp(1, start), make_timestamp(1, end), n_tx, 10.0 * n_tx)

    initial_bursts = [make_burst(1_000, 1_600, 3), make_burst(2_800, 2_802, 3)]
    assert_rows_equal(
        append_and_run(1_000, 1_000, 1_600, 2_800, 2_801, 2_802, 3_403), initial_bursts
    )
    assert_rows_equal(append_and_run(2_200), [make_burst(1_000, 2_802, 7)])
    assert_rows_equal(append_and_run(400), [make_burst(400, 2_802, 8)])


def test_late_report_matches_payments_after_crash_recovery(spark, tmp_path):
    output_path = tmp_path / "out"

    def append_and_run(**tables):
        data_dir = append_to_tables(tmp_path / "data", **tables)
        matched_df = matches.stream_report_matches(
            spark, data_dir, output_dir=str(output_path)
        )
        return matched_df.select("tx_time_days", "start_day")

    assert_rows_equal(
        append_and_run(
            card_transactions=[transaction(day=day) for day in (19, 20, 47, 48)]
        ),
        [],
    )
    append_and_run(compromised_terminals=[(1, 1, 20, 900)])
    simulate_interrupted_write(output_path / "matches" / "commit=1")
    remove_last_commit(output_path)
    assert_rows_equal(
        append_and_run(compromised_terminals=[(None, 1, 20, 901)]), [(20, 20), (47, 20)]
    )


def test_matcher_makes_constant_filesystem_calls_per_batch(spark, tmp_path):
    matcher = matches.ReportMatcher(spark, str(tmp_path), 28)
    call_counts = []
    for batch_id in range(4):
        payment = transaction(day=10)[:6]
        report = (None, None, 1, None, None, None)
        rows = [(*payment, None), (*report, 2 + batch_id)]
        with mock.patch.object(files, "_locate", wraps=files._locate) as mock_locate:
            matcher.add(
                create_df(spark, rows, f"{PAYMENT_SCHEMA.toDDL()}, start_day int"),
                batch_id,
            )
        call_counts.append(mock_locate.call_count)
    assert len(set(call_counts)) == 1
    assert matcher.read().count() == 4 * 4


def test_velocity_alerts_support_window_not_divisible_by_slide(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path, card_transactions=[transaction(second=s) for s in (7_200, 7_499)]
    )
    alerts_df = aggregates.stream_velocity_alerts(
        spark, data_dir, min_payments=2, window_minutes=25, slide_minutes=10
    )
    assert_rows_equal(
        alerts_df,
        [(1, make_timestamp(1, start), 2, 10.0) for start in (6_000, 6_600, 7_200)],
    )
