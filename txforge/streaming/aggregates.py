"""Streaming aggregations upserted into tables, so late-arriving rows update earlier results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import DEFAULT_RULES, FraudRules
from txforge.functions.common import all_present, total
from txforge.sources.tables import StreamingTableReader
from txforge.sources.workspace import resolve_output_dir
from txforge.streaming.sinks import upsert_into_table

_WINDOWS_PER_BLOCK = 12


def stream_terminal_hourly_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain the payment count, high-amount count and total amount per terminal and UTC hour."""
    hourly_totals = (
        StreamingTableReader(spark, data_dir)
        .payments.filter(all_present("terminal_id", "tx_datetime"))
        .groupBy(
            F.window("tx_datetime", "1 hour").start.alias("hour_start"), "terminal_id"
        )
        .agg(
            F.count("*").alias("n_tx"),
            F.count_if(F.col("tx_amount") > rules.threshold).alias("n_high"),
            total("tx_amount").alias("total_amount"),
        )
        .select("terminal_id", "hour_start", "n_tx", "n_high", "total_amount")
    )
    output_root = resolve_output_dir(spark, output_dir, "hourly-totals")
    return upsert_into_table(hourly_totals, ["terminal_id", "hour_start"], output_root)


def stream_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_payments: int = 5,
    window_minutes: int = 60,
    slide_minutes: int = 15,
) -> DataFrame:
    """Upsert an alert for each customer and sliding window with at least `min_payments` payments.

    Each state row holds a block of consecutive windows, so a payment usually updates a single row
    rather than one row per overlapping window.
    """
    window_seconds = window_minutes * 60
    slide_seconds = slide_minutes * 60
    block_seconds = slide_seconds * _WINDOWS_PER_BLOCK
    tx_epoch = F.unix_seconds("tx_datetime")
    first_start = (
        F.floor((tx_epoch - window_seconds) / slide_seconds) + 1
    ) * slide_seconds
    block_ids = F.sequence(
        F.floor(first_start / block_seconds), F.floor(tx_epoch / block_seconds)
    )

    def aggregate_window(window_index: int) -> Column:
        start = F.col("block") * block_seconds + window_index * slide_seconds
        is_in_window = tx_epoch.between(start, start + (window_seconds - 1))
        return F.struct(
            F.timestamp_seconds(start).alias("window_start"),
            F.count_if(is_in_window).alias("n_tx"),
            F.max(F.when(is_in_window, F.col("tx_amount"))).alias("max_amount"),
        )

    alerts = (
        StreamingTableReader(spark, data_dir)
        .payments.filter(all_present("customer_id", "tx_datetime"))
        .withColumn("block", F.explode(block_ids))
        .groupBy("block", "customer_id")
        .agg(
            F.array(*map(aggregate_window, range(_WINDOWS_PER_BLOCK))).alias("windows")
        )
        .select("customer_id", F.inline("windows"))
        .filter(F.col("n_tx") >= max(min_payments, 1))
    )
    output_root = resolve_output_dir(spark, output_dir, "velocity-alerts")
    return upsert_into_table(alerts, ["customer_id", "window_start"], output_root)


def stream_customer_profiles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain each customer's running amount statistics and latest payment time and terminal."""
    latest_payment = F.max(F.struct("tx_datetime", "terminal_id"))
    profiles = (
        StreamingTableReader(spark, data_dir)
        .payments.filter(
            all_present("customer_id", "tx_datetime") & (F.col("tx_amount") > 0)
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_tx"),
            F.avg("tx_amount").alias("mean_amount"),
            F.stddev_samp("tx_amount").alias("std_amount"),
            latest_payment.tx_datetime.alias("last_at"),
            latest_payment.terminal_id.alias("last_terminal_id"),
        )
    )
    output_root = resolve_output_dir(spark, output_dir, "running-profiles")
    return upsert_into_table(profiles, ["customer_id"], output_root)
