"""Location reports for payments, fraud, terminals and customer homes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import DEFAULT_RULES, TERMINAL, FraudRules
from txforge.functions.common import all_present
from txforge.operators.density import density_clusters
from txforge.operators.geometric_median import geometric_medians
from txforge.operators.joins import lookup
from txforge.operators.labelling import label_payments
from txforge.operators.ordering import top_k_per_group
from txforge.operators.spatial import CELL_COLUMNS, with_grid_cell, select_positions
from txforge.operators.timelines import join_as_of
from txforge.sources.tables import TableReader


def payment_location_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to its terminal's location as of the payment time.

    `terminal_state` is 'initial' before any update, then 'updated' or 'closed', and 'unknown' for
    a terminal that has neither a profile nor an earlier update.
    """
    tables = TableReader(spark, data_dir)
    is_open = ~F.col("is_closed")
    dedup_keys = [TERMINAL.id, "changed_at"]
    updates = top_k_per_group(
        tables.terminal_updates, dedup_keys, [F.desc("update_id")], 1
    ).select(
        *dedup_keys,
        F.when(is_open, "updated").otherwise("closed").alias("terminal_state"),
        *(
            F.when(is_open, F.col(axis)).alias(axis)
            for axis in (TERMINAL.x, TERMINAL.y)
        ),
    )
    initial_state = tables.terminals.withColumn("terminal_state", F.lit("initial"))

    columns = ["tx_datetime", "customer_id", "terminal_id"]
    payments = tables.transactions.filter(
        all_present("terminal_id", "tx_datetime")
    ).select(*columns)
    joined = join_as_of(
        payments, updates, TERMINAL.id, "tx_datetime", "changed_at", initial_state
    )
    state = F.coalesce("terminal_state", F.lit("unknown")).alias("terminal_state")
    return joined.select(*columns, state, TERMINAL.x, TERMINAL.y)


def fraud_map_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    cell_side: float = 5.0,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Count payments and frauds per grid cell, grouping unknown positions into a null cell."""
    tables = TableReader(spark, data_dir)
    cells = with_grid_cell(
        select_positions(tables.terminals, TERMINAL), "x", "y", cell_side
    )
    return (
        label_payments(tables.payments, tables.reports, rules)
        .groupBy(TERMINAL.id)
        .agg(F.count("*").alias("n_tx"), F.sum("tx_fraud").alias("n_fraud"))
        .join(cells, TERMINAL.id, "left")
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.count(TERMINAL.id).alias("n_terminals"),
            F.sum("n_tx").alias("n_tx"),
            F.sum("n_fraud").alias("n_fraud"),
        )
        .withColumn("fraud_rate", F.col("n_fraud") / F.col("n_tx"))
    )


def terminal_districts(
    spark: SparkSession, data_dir: str, *, radius: float = 1.0, min_terminals: int = 10
) -> DataFrame:
    """Find shopping districts by density-based clustering of terminal positions."""
    terminal_positions = select_positions(
        TableReader(spark, data_dir).terminals, TERMINAL
    )
    clusters = density_clusters(terminal_positions, TERMINAL.id, radius, min_terminals)
    return clusters.withColumnRenamed("cluster_id", "district_id")


def estimate_customer_homes(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.004
) -> DataFrame:
    """Estimate each customer's home as the geometric median of their payment locations.

    Unlike the mean, the median is robust to outliers such as online or holiday payments.
    """
    tables = TableReader(spark, data_dir)
    payment_counts = (
        tables.transactions.filter(all_present("customer_id", "terminal_id"))
        .groupBy("customer_id", "terminal_id")
        .agg(F.count("*").alias("weight"))
    )
    points = lookup(
        payment_counts,
        select_positions(tables.terminals, TERMINAL),
        [TERMINAL.id],
        "inner",
    )
    medians = geometric_medians(points.drop(TERMINAL.id), "customer_id", tolerance)
    return medians.withColumnsRenamed({"weight": "n_tx", "x": "home_x", "y": "home_y"})
