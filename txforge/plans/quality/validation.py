"""Row-level validation of transactions, profiles and compromise reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import (
    CUSTOMER,
    DAILY_RATE_RANGE,
    MEAN_AMOUNT_RANGE,
    START_DATE,
    REACH_RADIUS,
    STD_TO_MEAN_RATIO,
    TERMINAL,
    EntityType,
)
from txforge.functions.calendar import event_time, is_within_day
from txforge.functions.common import all_present, matching_condition_names, total
from txforge.functions.geometry import has_position
from txforge.operators.joins import lookup_each
from txforge.operators.neighbours import find_keys_within_radius
from txforge.operators.rows import union_entity_kinds
from txforge.operators.spatial import select_positions
from txforge.sources import schemas
from txforge.sources.files import write_parquet
from txforge.sources.tables import TableReader
from txforge.sources.workspace import resolve_output_dir

_STD_TOLERANCE = 1e-9


def with_payment_faults(
    payments: DataFrame,
    customers: DataFrame,
    terminals: DataFrame,
    origin: date = START_DATE,
) -> DataFrame:
    """Add a `faults` column listing failed checks. Checks that evaluate to null are skipped."""
    day = F.col("tx_time_days")
    second = F.col("tx_time_seconds")
    checks = {
        "amount_not_positive": F.col("tx_amount") <= 0,
        "missing_field": ~all_present(*schemas.PAYMENT_SCHEMA.names),
        "outside_day": ~is_within_day(second),
        "time_mismatch": F.col("tx_datetime") != event_time(day, second, origin),
        "unknown_customer": F.col("is_unknown_customer_id"),
        "unknown_terminal": F.col("is_unknown_terminal_id"),
    }
    flagged_df = _flag_unknown_ids(
        payments, customers.select(CUSTOMER.id), terminals.select(TERMINAL.id)
    )
    return flagged_df.select(
        *payments.columns, matching_condition_names(checks).alias("faults")
    )


def validate_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    origin: date = START_DATE,
) -> DataFrame:
    """Write clean and quarantined transactions, and return the latter with their failed checks.

    A single write routes each row to the `verdict=clean` or `verdict=quarantine` partition, so the
    two partitions always reconcile with the input.
    """
    tables = TableReader(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir, 'validation')}/checked_transactions"
    validated_df = with_payment_faults(
        tables.transactions, tables.customers, tables.terminals, origin
    )
    status = F.when(F.size("faults") == 0, "clean").otherwise("quarantine")
    written_df = write_parquet(
        validated_df.withColumn("verdict", status), path, partition_by=["verdict"]
    )
    return written_df.filter(F.col("verdict") == "quarantine").select(
        *schemas.PAYMENT_SCHEMA.names, "faults"
    )


def validate_profiles(
    spark: SparkSession, data_dir: str, *, radius: float = REACH_RADIUS
) -> DataFrame:
    """Find profiles with missing coordinates, out-of-range values or no terminal within `radius`."""
    tables = TableReader(spark, data_dir)
    customer_coords = select_positions(tables.customers, CUSTOMER)
    terminal_coords = select_positions(tables.terminals, TERMINAL)
    in_range_df = find_keys_within_radius(
        customer_coords, terminal_coords, [CUSTOMER.id], radius
    ).withColumn("is_served", F.lit(True))
    std_diff = F.abs(F.col("std_amount") - F.col("mean_amount") * STD_TO_MEAN_RATIO)
    customer_checks = {
        "bad_mean": _is_missing_or_outside("mean_amount", *MEAN_AMOUNT_RANGE),
        "bad_rate": _is_missing_or_outside("mean_nb_tx_per_day", *DAILY_RATE_RANGE),
        "bad_std": F.col("std_amount").isNull() | (std_diff > _STD_TOLERANCE),
        "no_terminal": has_position(CUSTOMER) & F.col("is_served").isNull(),
    }

    def find_violations(entity: EntityType) -> DataFrame:
        profiles = tables.profiles(entity)
        checks = {"no_position": ~has_position(entity)}
        if entity == CUSTOMER:
            profiles = profiles.join(in_range_df, entity.id, "left")
            checks = checks | customer_checks
        return profiles.select(
            entity.id, F.explode(matching_condition_names(checks)).alias("fault")
        )

    return union_entity_kinds(find_violations)


def validate_compromise_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compromise reports with missing values, unknown ids or duplicates."""
    tables = TableReader(spark, data_dir)
    key_cols = ["id_1", "id_2", "start_day"]
    checks = {
        "missing_day": F.col("start_day").isNull(),
        "missing_id": ~all_present("id_1", "id_2"),
        "repeated": F.col("n_copies") > 1,
        "same_id": F.col("id_1") == F.col("id_2"),
        "unknown_id": F.col("is_unknown_id_1") | F.col("is_unknown_id_2"),
    }

    def validate_reports(entity: EntityType) -> DataFrame:
        reports = (
            tables.reports.of(entity)
            .select(*entity.report_ids, "start_day")
            .toDF(*key_cols)
        )
        entries = reports.groupBy(*key_cols).agg(F.count("*").alias("n_copies"))
        known_ids = tables.profiles(entity).select(entity.id)
        entries = _flag_unknown_ids(
            entries, known_ids.toDF("id_1"), known_ids.toDF("id_2")
        )
        return entries.select(
            *key_cols, "n_copies", matching_condition_names(checks).alias("faults")
        )

    return union_entity_kinds(validate_reports).filter(F.size("faults") > 0)


def find_int32_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that collide when truncated to 32 bits downstream, with their transaction counts."""
    tables = TableReader(spark, data_dir)

    def aggregate_by_int32_id(entity: EntityType) -> DataFrame:
        low_bits = F.shiftright(F.shiftleft(entity.id, 32), 32).cast("int")
        tx_counts = tables.transactions.groupBy(entity.id).count()
        return (
            tables.profiles(entity)
            .join(tx_counts, entity.id, "left")
            .groupBy(low_bits.alias("id_32"))
            .agg(
                F.count("*").alias("n_ids"),
                F.min(entity.id).alias("smallest_id"),
                F.max(entity.id).alias("largest_id"),
                total("count").alias("n_tx"),
            )
        )

    return union_entity_kinds(aggregate_by_int32_id).filter(F.col("n_ids") > 1)


def _flag_unknown_ids(df: DataFrame, *reference_dfs: DataFrame) -> DataFrame:
    """Add `is_unknown_<column>` for each single-column DataFrame of unique reference ids.

    Null ids are not flagged as unknown.
    """
    flags = {
        ref_df.columns[0]: f"is_unknown_{ref_df.columns[0]}" for ref_df in reference_dfs
    }
    lookups = [
        (ref_df.withColumn(flag, F.lit(False)), ref_df.columns)
        for ref_df, flag in zip(reference_dfs, flags.values())
    ]
    return lookup_each(df, lookups).withColumns(
        {flag: F.coalesce(flag, F.isnotnull(column)) for column, flag in flags.items()}
    )


def _is_missing_or_outside(col_name: str, low: float, high: float) -> Column:
    return (
        F.col(col_name).isNull() | (F.col(col_name) < low) | (F.col(col_name) >= high)
    )
