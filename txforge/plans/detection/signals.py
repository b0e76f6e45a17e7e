"""Behavioural features and anomaly signals on cards and terminals, for detectors and analysts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txforge.domain import (
    DEFAULT_RULES,
    LABEL_DELAY_DAYS,
    REACH_RADIUS,
    TERMINAL,
    FraudRules,
)
from txforge.functions.calendar import seconds_between
from txforge.functions.common import all_present, safe_divide, total
from txforge.functions.geometry import squared_length
from txforge.operators.joins import lookup
from txforge.operators.labelling import label_payments
from txforge.operators.medians import with_median_and_mad
from txforge.operators.spatial import select_positions
from txforge.operators.timelines import with_previous_row
from txforge.operators.trailing import compute_trailing_sums
from txforge.sources.tables import TableReader

WINDOW_DAYS = (1, 7, 30)

# The median absolute deviation of a standard normal variable.
_NORMAL_MAD = 0.6745


def customer_spending_windows(
    spark: SparkSession, data_dir: str, *, spans: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Compute the trailing payment count and mean amount per card and payment timestamp."""
    payments = (
        TableReader(spark, data_dir)
        .transactions.filter(all_present("customer_id", "tx_datetime"))
        .select("customer_id", "tx_datetime", "tx_amount")
    )
    aggregates = {
        "n": F.count("*"),
        "n_amounts": F.count("tx_amount"),
        "amount": total("tx_amount"),
    }
    sums = compute_trailing_sums(
        payments, "customer_id", "tx_datetime", aggregates, spans
    )
    columns = []
    for span in spans:
        mean = F.try_divide(f"amount_{span}d", f"n_amounts_{span}d")
        columns += [f"n_{span}d", mean.alias(f"mean_{span}d")]
    return sums.select("customer_id", "tx_datetime", *columns)


def terminal_risk_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    spans: Sequence[int] = WINDOW_DAYS,
    delay_days: int = LABEL_DELAY_DAYS,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the trailing payment count and fraud rate per terminal and day.

    The windows end `delay_days` earlier to avoid leakage, as newer labels would not be known yet.
    """
    tables = TableReader(spark, data_dir)
    payments = tables.payments.filter(all_present("terminal_id", "tx_time_days"))
    daily_counts = (
        label_payments(payments, tables.reports, rules)
        .groupBy("terminal_id", "tx_time_days")
        .agg(F.count("*").alias("n_tx"), F.sum("tx_fraud").alias("n_fraud"))
    )
    daily_window = Window.partitionBy("terminal_id").orderBy("tx_time_days")
    columns = []
    for span in spans:
        delayed_window = daily_window.rangeBetween(1 - delay_days - span, -delay_days)
        n_tx = F.sum("n_tx").over(delayed_window)
        n_fraud = F.sum("n_fraud").over(delayed_window)
        columns.append(F.coalesce(n_tx, F.lit(0)).alias(f"n_{span}d"))
        columns.append(safe_divide(n_fraud, n_tx).alias(f"risk_{span}d"))
    return daily_counts.select("terminal_id", "tx_time_days", *columns)


def impossible_travel(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: int = 600,
    min_distance: float = 2 * REACH_RADIUS,
) -> DataFrame:
    """Flag consecutive card uses within `within_seconds` that are at least `min_distance` apart."""
    tables = TableReader(spark, data_dir)
    visit_cols = ["customer_id", "tx_datetime", "terminal_id"]
    payments = tables.transactions.filter(all_present(*visit_cols)).select(*visit_cols)
    terminal_positions = select_positions(tables.terminals, TERMINAL)
    visits = lookup(payments, terminal_positions, ["terminal_id"], "inner").distinct()
    squared_distance = squared_length(
        F.col("x") - F.col("previous.x"), F.col("y") - F.col("previous.y")
    )
    gap_seconds = seconds_between(F.col("previous.tx_datetime"), F.col("tx_datetime"))
    return (
        with_previous_row(visits, *visit_cols, within_seconds)
        .filter(squared_distance >= min_distance * min_distance)
        .select(
            *visit_cols,
            F.col("previous.terminal_id").alias("previous_terminal_id"),
            gap_seconds.alias("gap_seconds"),
            F.sqrt(squared_distance).alias("distance"),
        )
    )


def amount_outliers(
    spark: SparkSession, data_dir: str, *, min_z: float = 3.5
) -> DataFrame:
    """Flag payments with a high per-customer robust z-score, which a fixed threshold can miss."""
    payments = (
        TableReader(spark, data_dir)
        .transactions.filter(all_present("customer_id", "tx_amount"))
        .select("customer_id", "tx_datetime", "terminal_id", "tx_amount")
    )
    robust_z = F.try_divide(_NORMAL_MAD * (F.col("tx_amount") - F.col("median")), "mad")
    return (
        with_median_and_mad(payments, "customer_id", "tx_amount")
        .withColumns({"median_amount": F.col("median"), "robust_z": robust_z})
        .filter(F.col("robust_z") > min_z)
        .drop("median", "mad")
    )
