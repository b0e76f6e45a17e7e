"""Proximity reports for customers and terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txforge.domain import (
    CUSTOMER,
    DEFAULT_RULES,
    ENTITY_TYPES,
    REACH_RADIUS,
    TERMINAL,
    FraudRules,
)
from txforge.functions.common import all_present, safe_divide, total
from txforge.functions.geometry import squared_customer_terminal_distance
from txforge.operators.joins import lookup_each
from txforge.operators.marks import merge_periods
from txforge.operators.neighbours import find_nearest_points, sum_within_radius
from txforge.operators.reach import find_customer_terminal_pairs
from txforge.operators.spatial import select_positions
from txforge.plans.quality.monitoring import count_days
from txforge.sources.tables import TableReader


def radius_pairs(
    spark: SparkSession, data_dir: str, *, radius: float = REACH_RADIUS
) -> DataFrame:
    """Return all customer-terminal pairs closer than `radius`, with their distance."""
    tables = TableReader(spark, data_dir)
    return find_customer_terminal_pairs(tables.customers, tables.terminals, radius)


def nearest_terminals(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 3,
    usual_distance: float = REACH_RADIUS / 2,
) -> DataFrame:
    """Find each customer's `k` nearest terminals at any distance.

    Serves as a fallback for remote customers. The search is fastest when most customers have `k`
    terminals within `usual_distance`.
    """
    tables = TableReader(spark, data_dir)
    customer_positions = select_positions(tables.customers, CUSTOMER)
    terminal_positions = select_positions(tables.terminals, TERMINAL)
    return find_nearest_points(
        customer_positions,
        CUSTOMER.id,
        terminal_positions,
        TERMINAL.id,
        k,
        usual_distance,
    )


def out_of_reach_payments(
    spark: SparkSession, data_dir: str, *, radius: float = REACH_RADIUS
) -> DataFrame:
    """Aggregate payments for each customer-terminal pair that is at least `radius` apart."""
    tables = TableReader(spark, data_dir)
    pair_totals = (
        tables.transactions.filter(all_present(CUSTOMER.id, TERMINAL.id))
        .groupBy(CUSTOMER.id, TERMINAL.id)
        .agg(F.count("*").alias("n_tx"), total("tx_amount").alias("total_amount"))
    )
    position_lookups = [
        (
            select_positions(tables.profiles(kind), kind).toDF(kind.id, kind.x, kind.y),
            [kind.id],
        )
        for kind in ENTITY_TYPES
    ]
    squared_distance = squared_customer_terminal_distance()
    joined = lookup_each(pair_totals, position_lookups, "inner")
    return joined.filter(squared_distance >= radius * radius).select(
        CUSTOMER.id,
        TERMINAL.id,
        F.sqrt(squared_distance).alias("distance"),
        "n_tx",
        "total_amount",
    )


def terminal_expected_load(
    spark: SparkSession, data_dir: str, *, radius: float = REACH_RADIUS
) -> DataFrame:
    """Compare each terminal's observed and expected daily transaction counts.

    The expected count splits each customer's daily rate evenly over the terminals within `radius`.
    """
    tables = TableReader(spark, data_dir)
    rate = F.greatest("mean_nb_tx_per_day", F.lit(0.0)).alias("rate")
    customer_positions = select_positions(tables.customers, CUSTOMER, rate)
    terminal_positions = select_positions(tables.terminals, TERMINAL)

    terminal_counts = sum_within_radius(
        customer_positions,
        CUSTOMER.id,
        terminal_positions.withColumn("n", F.lit(1)),
        ["n"],
        radius,
    )
    demand = customer_positions.join(terminal_counts, CUSTOMER.id).withColumns(
        {"n_in_reach": F.lit(1), "expected_per_day": F.col("rate") / F.col("n")}
    )
    expected = sum_within_radius(
        terminal_positions,
        TERMINAL.id,
        demand,
        ["n_in_reach", "expected_per_day"],
        radius,
    )
    observed = tables.transactions.groupBy(TERMINAL.id).agg(
        F.count("tx_time_days").alias("n_tx")
    )
    return (
        tables.terminals.join(expected, TERMINAL.id, "left")
        .join(observed, TERMINAL.id, "left")
        .select(
            TERMINAL.id,
            F.coalesce("n_in_reach", F.lit(0)).alias("n_in_reach"),
            F.coalesce("expected_per_day", F.lit(0.0)).alias("expected_per_day"),
            safe_divide("n_tx", count_days(tables.transactions)).alias(
                "observed_per_day"
            ),
        )
    )


def compromised_days_in_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    radius: float = REACH_RADIUS,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Count nearby compromised terminals, days of exposure and peak concurrency per customer.

    Uses a sweep line: each compromise period emits +1 on its first day and -1 after its last. The
    deltas are summed per customer and day, and their running total is the concurrent count.
    """
    tables = TableReader(spark, data_dir)
    periods = merge_periods(
        tables.reports.marks(TERMINAL), TERMINAL.id, rules.terminal_days
    )
    is_first = (
        F.row_number().over(Window.partitionBy(TERMINAL.id).orderBy("start_day")) == 1
    )
    start_event = (F.col("start_day"), F.lit(1), F.col("is_first").cast("int"))
    end_event = (F.col("end_day") + 1, F.lit(-1), F.lit(0))
    deltas = (
        periods.withColumn("is_first", is_first)
        .join(select_positions(tables.terminals, TERMINAL), TERMINAL.id)
        .select(
            "x",
            "y",
            F.stack(F.lit(2), *start_event, *end_event).alias(
                "day", "change", "debuts"
            ),
        )
    )

    customer_positions = select_positions(tables.customers, CUSTOMER)
    daily_deltas = sum_within_radius(
        customer_positions,
        CUSTOMER.id,
        deltas,
        ["change", "debuts"],
        radius,
        by=["day"],
    )
    window = Window.partitionBy(CUSTOMER.id).orderBy("day")
    sweep_columns = {
        "level": F.sum("change").over(window),
        "until": F.lead("day").over(window),
    }
    exposure = (
        daily_deltas.withColumns(sweep_columns)
        .filter(F.col("level") > 0)
        .groupBy(CUSTOMER.id)
        .agg(
            F.sum("debuts").alias("n_terminals"),
            F.sum(F.col("until") - F.col("day")).alias("n_days"),
            F.max("level").alias("peak_terminals"),
        )
    )
    return (
        tables.customers.select(CUSTOMER.id)
        .join(exposure, CUSTOMER.id, "left")
        .fillna(0)
    )
