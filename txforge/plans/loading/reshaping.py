"""Assign row numbers, zip tables by position and rebuild event timestamps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import START_DATE
from txforge.functions.calendar import event_time, is_within_day, seconds_between
from txforge.operators.ordering import number_rows, zip_in_order
from txforge.sources.tables import TableReader


def number_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 1-based surrogate key in time order, using the other columns as tie-breakers."""
    transactions = TableReader(spark, data_dir).transactions
    order_by = [F.asc_nulls_last(name) for name in transactions.columns]
    return number_rows(transactions, order_by, "tx_no")


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the n-th smallest customer id with the n-th smallest terminal id."""
    tables = TableReader(spark, data_dir)
    return zip_in_order(
        tables.customers.select("customer_id"),
        tables.terminals.select("terminal_id"),
        ["customer_id"],
        ["terminal_id"],
    )


def rebuild_event_time(
    spark: SparkSession, data_dir: str, *, origin: date = START_DATE
) -> DataFrame:
    """Recompute timestamps from day and second, dropping null days and out-of-range seconds.

    `shift_seconds` is the stored timestamp minus the recomputed one.
    """
    day = F.col("tx_time_days")
    second = F.col("tx_time_seconds")
    rebuilt_time = event_time(day, second, origin)
    shift_seconds = seconds_between(rebuilt_time, F.col("tx_datetime"))
    return (
        TableReader(spark, data_dir)
        .payments.filter(day.isNotNull() & is_within_day(second))
        .withColumns({"tx_datetime": rebuilt_time, "shift_seconds": shift_seconds})
    )
