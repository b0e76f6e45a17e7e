"""Compact small CSV files into a typed table partitioned by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.functions.calendar import week_number
from txforge.sources import csv, files


def compact_payment_files(
    spark: SparkSession, transactions_path: str, table_path: str
) -> DataFrame:
    """Overwrite a week-partitioned Parquet table with CSV payments and return control totals.

    The rebalance hint minimises the file count per week while splitting skewed weeks across files.
    """
    payments = csv.read_payments(spark, transactions_path)
    payments_with_week = payments.withColumn(
        "week_no", week_number(F.col("tx_time_days"))
    )
    rebalanced = payments_with_week.hint("rebalance", "week_no")
    table = files.write_parquet(rebalanced, table_path, "overwrite", ["week_no"])

    n_read = payments.count()
    n_written = table.count()
    if n_read != n_written:
        raise RuntimeError(
            f"read {n_read} payments, but {table_path} holds {n_written}"
        )
    return table.groupBy("week_no").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("tx_amount").alias("total_amount"),
        F.min("tx_datetime").alias("first_at"),
        F.max("tx_datetime").alias("last_at"),
    )
