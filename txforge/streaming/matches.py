"""Incrementally join a payment stream with a stream of terminal compromise reports.

Reports can arrive arbitrarily late, so every payment must be retained. A stream-stream join would
hold them all as row-level state on executor disks. Instead, payments and reports are stored in
Parquet tables partitioned by period, and each batch reads only the partitions its own rows fall
in, regardless of how long the stream has been running.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txforge.domain import DEFAULT_RULES, TERMINAL, FraudRules
from txforge.functions.calendar import period_number
from txforge.functions.common import all_present
from txforge.operators.marks import join_periods
from txforge.sources import files
from txforge.sources.commits import AppendTable
from txforge.sources.schemas import BIGINT, INT, PAYMENT_SCHEMA, build_schema
from txforge.sources.tables import StreamingTableReader
from txforge.sources.workspace import resolve_output_dir
from txforge.streaming.sinks import for_each_batch

_PERIOD_DAYS = 28
_REPORT_SCHEMA = build_schema(terminal_id=BIGINT, start_day=INT)


class _PeriodArchive:
    """A table partitioned by `period=<p>/batch=<n>`. Replays overwrite their own partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark, self._path = spark, path
        self._schema = build_schema(schema, period=INT, batch=BIGINT)

    def add(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.withColumn("batch", F.lit(batch_id)).hint("rebalance", "period")
        writer = batch_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("period", "batch").parquet(self._path)

    def before(self, batch_id: int, periods: Iterable[int]) -> DataFrame:
        """Read the rows in `periods` from batches before `batch_id`, which are fully written."""
        partition_paths = (f"{self._path}/period={period}" for period in periods)
        reader = self._spark.read.schema(self._schema)
        if existing_paths := [
            path for path in partition_paths if files.exists(self._spark, path)
        ]:
            reader = reader.option("basePath", self._path)
        return (
            reader.parquet(*existing_paths)
            .filter(F.col("batch") < batch_id)
            .drop("batch")
        )


class ReportMatcher:
    """Stores incoming payments and deduplicated reports, and maintains the matches between them."""

    def __init__(self, spark: SparkSession, path: str, window_days: int) -> None:
        self._payments = _PeriodArchive(spark, f"{path}/payments", PAYMENT_SCHEMA)
        self._reports = _PeriodArchive(spark, f"{path}/reports", _REPORT_SCHEMA)
        self._matches = AppendTable(
            spark, f"{path}/matches", build_schema(PAYMENT_SCHEMA, start_day=INT)
        )
        self._end_day = F.col("start_day") + (window_days - 1)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a batch and append its matches. Rows with a non-null `start_day` are reports.

        Matches are committed last, under `batch_id`, so replaying a batch is idempotent.
        """
        if self._matches.has_commit(batch_id):
            return
        is_report = F.col("start_day").isNotNull()
        tx_day = F.col("tx_time_days")
        day_bounds = F.coalesce("start_day", tx_day), F.coalesce(self._end_day, tx_day)
        periods = F.sequence(
            *(period_number(bound, _PERIOD_DAYS) for bound in day_bounds)
        )
        batch_df = batch_df.withColumn("period", F.explode(periods))
        has_reports = dict(
            batch_df.groupBy("period").agg(F.bool_or(is_report)).collect()
        )

        payments = batch_df.filter(~is_report).select(*PAYMENT_SCHEMA.names, "period")
        existing_reports = self._reports.before(batch_id, has_reports)
        self._payments.add(payments, batch_id)
        matches = self._match(payments, existing_reports)
        if report_periods := [period for period in has_reports if has_reports[period]]:
            new_reports = (
                batch_df.filter(is_report)
                .select(*existing_reports.columns)
                .subtract(existing_reports)
            )
            self._reports.add(new_reports, batch_id)
            candidate_payments = self._payments.before(batch_id + 1, report_periods)
            matches = matches.unionByName(self._match(candidate_payments, new_reports))
        self._matches.append(matches, batch_id)

    def read(self) -> DataFrame:
        """Return one row per payment and matching report, including the report's `start_day`."""
        return self._matches.read()

    def _match(self, payments: DataFrame, reports: DataFrame) -> DataFrame:
        """Join payments to reports, deduplicating reports that span multiple periods."""
        distinct_reports = reports.drop("period").distinct()
        return join_periods(
            payments, distinct_reports.withColumn("end_day", self._end_day), TERMINAL.id
        )


def stream_report_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Join payments to their terminal's compromise reports, regardless of arrival order."""
    tables = StreamingTableReader(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir, "report-matches")
    matcher = ReportMatcher(spark, output_root, rules.terminal_days)
    payments = tables.payments.filter(all_present("terminal_id", "tx_time_days"))
    events = payments.unionByName(
        tables.reports.marks(TERMINAL), allowMissingColumns=True
    )
    for_each_batch(events, matcher.add, output_root)
    return matcher.read()
