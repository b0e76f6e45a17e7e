"""Incrementally maintain a labelled table as new transactions and reports arrive.

Each run uses the latest `load_day` it found as its commit number, never a future day. That number
is the high-water mark of processed batches and makes reruns and restarts idempotent. A daily batch
must be complete before a run reads it; payments added to an already committed day fail the job
instead of being skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import DEFAULT_RULES, ENTITY_TYPES, FraudRules
from txforge.functions.calendar import is_in_load_range, week_number
from txforge.operators.bloom import lookup_with_bloom_filter
from txforge.operators.labelling import label_payments
from txforge.operators.rows import union_all
from txforge.sources.commits import AppendTable, KeyedTable
from txforge.sources.reports import CompromiseReports
from txforge.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    LABELLED_PAYMENT_SCHEMA,
    build_schema,
)
from txforge.sources.tables import TableReader
from txforge.sources.workspace import resolve_output_dir

_MAX_DAY = 2**31 - 1


class AppendOnlyLabelTable:
    """Payments labelled with the reports available at load time. Labels are never updated."""

    def __init__(
        self, spark: SparkSession, path: str, rules: FraudRules = DEFAULT_RULES
    ) -> None:
        self._table = AppendTable(
            spark, path, build_schema(LABELLED_PAYMENT_SCHEMA, run_no=INT)
        )
        self._rules = rules

    def catch_up(
        self,
        transactions: DataFrame,
        reports: CompromiseReports,
        through_day: int,
        run_no: int,
    ) -> None:
        """Label and append the transactions loaded since the last run, up to `through_day`."""
        batch_df, max_load_day = _get_incremental_batch(
            self._table, transactions, through_day
        )
        if max_load_day is not None:
            labelled_df = label_payments(
                batch_df, reports.delivered(through=through_day), self._rules
            )
            self._table.append(
                labelled_df.withColumn("run_no", F.lit(run_no)), max_load_day
            )

    def read(self) -> DataFrame:
        """Return all labelled payments with the `run_no` that added them."""
        return self._table.read()


class RevisableLabelTable:
    """Payments whose labels are corrected by late-arriving reports.

    Payments are append-only and partitioned by week. New reports trigger relabelling of the weeks
    they cover, and only rows whose label changes are upserted as corrections, merged on read.
    Original amounts are retained so that the fraud multiplier is never applied twice.
    """

    _KEY = ("load_day", "row_no")
    _LABELS = ("tx_amount", "tx_fraud_scenario", "tx_fraud", "old_scenario")
    _SCHEMA = build_schema(
        LABELLED_PAYMENT_SCHEMA,
        old_scenario=INT,
        original_amount=DOUBLE,
        load_day=INT,
        row_no=BIGINT,
        week_no=INT,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        as_of_day: int,
        rules: FraudRules = DEFAULT_RULES,
    ) -> None:
        """Initialize the table. `old_scenario` is the label from data loaded up to `as_of_day`."""
        self._payments = AppendTable(spark, f"{path}/payments", self._SCHEMA)
        correction_schema = build_schema(
            self._SCHEMA[name] for name in self._KEY + self._LABELS
        )
        self._corrections = KeyedTable(
            spark, f"{path}/corrections", correction_schema, self._KEY
        )
        self._as_of_day = as_of_day
        self._rules = rules

    def catch_up(self, transactions: DataFrame, reports: CompromiseReports) -> None:
        """Merge the reports and transactions loaded since the last run."""
        for through_day in (self._as_of_day, _MAX_DAY):
            self._correct(reports, through_day)
            self._append(transactions, reports, through_day)

    def read(self) -> DataFrame:
        """Return current labels with `old_scenario`, `original_amount`, `load_day` and `week_no`."""
        return self._corrected(self._payments.read())

    def _correct(self, reports: CompromiseReports, through_day: int) -> None:
        new_reports = reports.delivered(
            after=self._corrections.last_commit(), through=through_day
        )
        max_load_day = _get_max_load_day(
            union_all(
                new_reports.of(entity).select("load_day") for entity in ENTITY_TYPES
            )
        )
        if max_load_day is None:
            return
        affected_df = self._payments.read().filter(
            F.col("week_no").isin(self._weeks_of(new_reports))
        )
        current_df = self._corrected(affected_df).withColumn(
            "stored", F.col("tx_fraud_scenario")
        )
        changed_df = self._label(current_df, reports, max_load_day).filter(
            "tx_fraud_scenario != stored"
        )
        self._corrections.upsert(changed_df, max_load_day)

    def _append(
        self, transactions: DataFrame, reports: CompromiseReports, through_day: int
    ) -> None:
        batch_df, max_load_day = _get_incremental_batch(
            self._payments, transactions, through_day
        )
        if max_load_day is None:
            return
        payments = batch_df.withColumns(
            {
                "old_scenario": F.lit(None).cast("int"),
                "original_amount": F.col("tx_amount"),
                "week_no": week_number(F.col("tx_time_days")),
            }
        )
        # New rows must use the same reports as existing rows, even those after `through_day`.
        report_watermark = max(self._corrections.last_commit() or 0, self._as_of_day)
        for day in sorted({min(through_day, report_watermark), report_watermark}):
            payments = self._label(payments, reports, day)
        row_no = F.monotonically_increasing_id()
        keyed_df = payments.hint("rebalance", "week_no").withColumn("row_no", row_no)
        self._payments.append(keyed_df, max_load_day, ["week_no"])

    def _label(
        self, payments: DataFrame, reports: CompromiseReports, day: int
    ) -> DataFrame:
        """Label payments from their original amounts, using the reports loaded up to `day`."""
        restored_df = payments.withColumn("tx_amount", F.col("original_amount"))
        labelled_df = label_payments(
            restored_df, reports.delivered(through=day), self._rules
        )
        if day > self._as_of_day:
            return labelled_df
        loaded_by_cutoff = is_in_load_range(through=self._as_of_day)
        return labelled_df.withColumn(
            "old_scenario", F.when(loaded_by_cutoff, F.col("tx_fraud_scenario"))
        )

    def _corrected(self, payments: DataFrame) -> DataFrame:
        labels = F.struct(*self._LABELS)
        corrections = self._corrections.read().select(
            *self._KEY, labels.alias("correction")
        )
        current_labels = {
            name: F.coalesce("correction", labels)[name] for name in self._LABELS
        }
        joined_df = lookup_with_bloom_filter(payments, [(corrections, self._KEY)])
        return joined_df.withColumns(current_labels).drop("correction")

    def _weeks_of(self, reports: CompromiseReports) -> list[int]:
        week_dfs, start = [], F.col("start_day")
        for entity in ENTITY_TYPES:
            weeks = F.sequence(
                week_number(start), week_number(start + self._rules.days(entity) - 1)
            )
            week_dfs.append(
                reports.marks(entity).select(F.explode(weeks).alias("week_no"))
            )
        return [row.week_no for row in union_all(week_dfs).distinct().collect()]


def append_labelled_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_days: Sequence[int] = (60, 120),
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Label each new batch with the reports available at the time and append it exactly once.

    There is one run per day in `run_days` and a final run for all later data, numbered from 1.
    A run whose days have not all been loaded resumes on the next call.
    """
    tables = TableReader(spark, data_dir)
    label_table = AppendOnlyLabelTable(
        spark, resolve_output_dir(spark, output_dir, "deliveries"), rules
    )
    transactions = tables.transactions
    reports = tables.reports
    for run_no, day in enumerate((*sorted(run_days), _MAX_DAY), 1):
        label_table.catch_up(transactions, reports, day, run_no)
    return label_table.read()


def relabel_after_late_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_run_day: int = 120,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Label the data loaded by `first_run_day`, then merge all later transactions and reports.

    `old_scenario` is a payment's scenario as of that day, or null if it arrived later.
    """
    tables = TableReader(spark, data_dir)
    table_path = resolve_output_dir(spark, output_dir, "relabelling")
    label_table = RevisableLabelTable(spark, table_path, first_run_day, rules)
    label_table.catch_up(tables.transactions, tables.reports)
    return label_table.read().select(*LABELLED_PAYMENT_SCHEMA.names, "old_scenario")


def _get_incremental_batch(
    table: AppendTable, transactions: DataFrame, through_day: int
) -> tuple[DataFrame, int | None]:
    """Return unprocessed transactions up to `through_day` and their latest `load_day`, if any."""
    watermark = table.last_commit()
    is_new = is_in_load_range(after=watermark, through=through_day)
    max_load_day, n_expected = transactions.agg(
        F.max(F.when(is_new, F.col("load_day"))),
        F.count_if(F.col("load_day") <= F.lit(watermark)),
    ).first()
    if n_expected and n_expected > table.read().count():
        raise ValueError(
            f"payments were added to the deliveries up to day {watermark}, which are done"
        )
    return transactions.filter(is_new), max_load_day


def _get_max_load_day(df: DataFrame) -> int | None:
    return df.agg(F.max("load_day")).first()[0]
