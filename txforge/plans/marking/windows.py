"""Convert compromise reports into blocklists by day or by period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txforge.domain import DEFAULT_RULES, FraudRules
from txforge.operators.marks import expand_days, merge_periods
from txforge.operators.rows import union_entity_kinds
from txforge.sources.tables import TableReader


def expand_compromise_days(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per entity and compromised day, with the number of windows covering it."""
    reports = TableReader(spark, data_dir).reports
    return union_entity_kinds(
        lambda entity: expand_days(reports.marks(entity), entity.id, rules.days(entity))
    )


def merge_compromise_windows(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Merge overlapping or adjacent compromise windows for each terminal and customer."""
    reports = TableReader(spark, data_dir).reports
    return union_entity_kinds(
        lambda entity: merge_periods(
            reports.marks(entity), entity.id, rules.days(entity)
        )
    )
