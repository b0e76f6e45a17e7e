"""Generate a transaction table from customer spending profiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import DEFAULT_DAYS, DEFAULT_SEED, START_DATE, REACH_RADIUS
from txforge.functions.draws import KeyedRandom
from txforge.operators.reach import with_terminal_pages
from txforge.operators.rows import replicate_rows
from txforge.operators.synthesis import (
    generate_payments_from_pages,
    generate_payments,
    is_valid_profile,
)
from txforge.sources import csv, layout, schemas
from txforge.sources.tables import TableReader
from txforge.sources.workspace import resolve_output_dir


def write_transactions(
    spark: SparkSession,
    customers_path: str,
    transactions_path: str,
    *,
    n_days: int = DEFAULT_DAYS,
    origin: date = START_DATE,
    seed: int = DEFAULT_SEED,
    compress: bool = False,
) -> DataFrame:
    """Generate payments from a stored customer list and overwrite the CSV output directory."""
    customer_list = spark.read.schema(schemas.CUSTOMER_LIST).parquet(customers_path)
    payments = generate_payments(customer_list, n_days, origin, seed)
    return csv.write_payments(payments, transactions_path, compress=compress)


def generate_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_days: int = DEFAULT_DAYS,
    origin: date = START_DATE,
    radius: float = REACH_RADIUS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate each customer's payments at terminals within `radius` and write headerless CSV.

    The directory is overwritten in a single write, so a restart does not create duplicates.
    """
    tables = TableReader(spark, data_dir)
    pages = with_terminal_pages(
        tables.customers.filter(is_valid_profile()), tables.terminals, radius
    )
    path = (
        f"{resolve_output_dir(spark, output_dir, 'transactions')}/{layout.TRANSACTIONS}"
    )
    return csv.write_payments(
        generate_payments_from_pages(pages, n_days, origin, seed), path
    )


def seeded_random_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    n_days: int = DEFAULT_DAYS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a reproducible uniform `u`, normal `z` and Poisson `n` per customer and day.

    `n` uses the customer's daily rate. Each row depends only on its own customer and day.
    """
    rates = TableReader(spark, data_dir).customers.select(
        "customer_id", "mean_nb_tx_per_day"
    )
    rng = KeyedRandom(seed, "customer_id", "day")
    return replicate_rows(rates, F.lit(n_days), "day").select(
        "customer_id",
        F.col("day").cast("int").alias("day_no"),
        rng.uniform("u").alias("u"),
        rng.normal("z").alias("z"),
        rng.poisson("n", F.col("mean_nb_tx_per_day")).alias("n"),
    )
