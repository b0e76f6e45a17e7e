"""Publish a generated dataset as tables for downstream reports and models."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import CUSTOMER, TERMINAL, EntityType
from txforge.operators.rows import union_all
from txforge.sources import csv, files, layout, schemas

_log = logging.getLogger(__name__)


def publish_dataset(
    spark: SparkSession,
    dataset_dir: str,
    tables_dir: str,
    *,
    report_delay_days: int = 0,
) -> DataFrame:
    """Write a generated dataset as Parquet tables, so `tables_dir` can be used as a `data_dir`.

    The CSV is parsed once here instead of by every report, and the conversion needs no shuffle.
    A payment's `load_day` is its transaction day. Missing sources are skipped; a partially written
    source or an existing target table fails the job before anything is written.

    Args:
        report_delay_days: Days between a compromise report's `start_day` and its `load_day`.

    Returns:
        (table_name, n_rows) for each table written.
    """
    if report_delay_days < 0:
        raise ValueError("a report cannot be delivered before its start day")

    def read_payments(path: str) -> DataFrame:
        return csv.read_payments(spark, path).withColumn(
            "load_day", F.col("tx_time_days")
        )

    def read_reports(kind: EntityType, path: str) -> DataFrame:
        load_day = F.col("start_day") + report_delay_days
        return csv.read_report_list(spark, path, kind).withColumn("load_day", load_day)

    read_customers = spark.read.schema(schemas.CUSTOMER_PROFILE_SCHEMA).parquet
    read_terminals = spark.read.schema(schemas.TERMINAL_PROFILE_SCHEMA).parquet
    table_sources: dict[str, tuple[str, Callable[[str], DataFrame]]] = {
        "customer_profiles": (layout.CUSTOMER_LIST, read_customers),
        "terminal_profiles": (layout.TERMINAL_LIST, read_terminals),
        "card_transactions": (layout.TRANSACTIONS, read_payments),
        "compromised_customers": (
            layout.COMPROMISED_CUSTOMERS,
            partial(read_reports, CUSTOMER),
        ),
        "compromised_terminals": (
            layout.COMPROMISED_TERMINALS,
            partial(read_reports, TERMINAL),
        ),
    }

    tables = {}
    for name, (folder, read) in table_sources.items():
        source, target = f"{dataset_dir}/{folder}", f"{tables_dir}/{name}.parquet"
        if not files.exists(spark, source):
            _log.warning("there is no %s, so %s is left out", source, name)
        elif not files.has_success_marker(spark, source):
            raise ValueError(
                f"{source} is half-written; run the job that makes it again"
            )
        elif files.exists(spark, target):
            raise FileExistsError(f"{target} exists already")
        else:
            tables[name] = read(source), target
    if not tables:
        raise FileNotFoundError(f"{dataset_dir} holds no generated dataset")

    published = {
        name: files.write_parquet(df, target) for name, (df, target) in tables.items()
    }
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in published.items()
    )
