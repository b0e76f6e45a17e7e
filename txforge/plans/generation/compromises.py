"""Generate the daily lists of compromised terminals and customers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import CUSTOMER, DEFAULT_SEED, ENTITY_TYPES, TERMINAL, EntityType
from txforge.operators.rows import union_entity_kinds
from txforge.operators.synthesis import generate_compromise_reports
from txforge.sources import csv, layout, schemas
from txforge.sources.tables import TableReader
from txforge.sources.workspace import resolve_output_dir

LIST_FOLDERS = {
    CUSTOMER: layout.COMPROMISED_CUSTOMERS,
    TERMINAL: layout.COMPROMISED_TERMINALS,
}


def write_compromise_lists(
    payments: DataFrame,
    profiles: Mapping[EntityType, DataFrame],
    root: str,
    seed: int = DEFAULT_SEED,
    reports_per_day: int = 1,
) -> DataFrame:
    """Overwrite both lists under `root` with reports for each day up to the last payment day.

    Returns both lists as read back from storage: (kind, start_day, id_1, id_2).
    """
    last_day = payments.agg(F.max("tx_time_days")).first()[0] or 0

    def write_list(entity_type: EntityType) -> DataFrame:
        reports = generate_compromise_reports(
            profiles[entity_type], entity_type, last_day, seed, reports_per_day
        )
        stored_reports = csv.write_report_list(
            reports, f"{root}/{LIST_FOLDERS[entity_type]}", entity_type
        )
        return stored_reports.select("start_day", *entity_type.report_ids).toDF(
            "start_day", "id_1", "id_2"
        )

    return union_entity_kinds(write_list)


def compromise_population(
    spark: SparkSession,
    dataset_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    reports_per_day: int = 1,
) -> DataFrame:
    """Add both compromise lists to a generated dataset that has profiles and transactions."""
    profile_sources = {
        CUSTOMER: (schemas.CUSTOMER_PROFILE_SCHEMA, layout.CUSTOMER_LIST),
        TERMINAL: (schemas.TERMINAL_PROFILE_SCHEMA, layout.TERMINAL_LIST),
    }
    profiles = {
        entity_type: spark.read.schema(schema).parquet(f"{dataset_dir}/{folder}")
        for entity_type, (schema, folder) in profile_sources.items()
    }
    payments = csv.read_payments(spark, f"{dataset_dir}/{layout.TRANSACTIONS}")
    return write_compromise_lists(
        payments, profiles, dataset_dir, seed, reports_per_day
    )


def pick_compromised_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    reports_per_day: int = 1,
) -> DataFrame:
    """Sample two compromised terminals and two compromised customers for each day in the dataset.

    Args:
        reports_per_day: Number of pairs to sample per day and entity type. Increase it to
            maintain the fraud rate in a larger population.
    """
    tables = TableReader(spark, data_dir)
    profiles = {
        entity_type: tables.profiles(entity_type) for entity_type in ENTITY_TYPES
    }
    root = resolve_output_dir(spark, output_dir, "compromises")
    return write_compromise_lists(
        tables.transactions, profiles, root, seed, reports_per_day
    )
