"""Resumable pipeline that generates labelled payments from customer and terminal profiles."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import (
    DEFAULT_DAYS,
    DEFAULT_RULES,
    DEFAULT_SEED,
    START_DATE,
    REACH_RADIUS,
    FraudRules,
)
from txforge.operators.labelling import label_payments
from txforge.operators.reach import with_available_terminals
from txforge.plans.generation.transactions import write_transactions
from txforge.sources import csv, files, layout
from txforge.sources.tables import TableReader
from txforge.sources.workspace import resolve_output_dir

_log = logging.getLogger(__name__)


def build_labelled_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_days: int = DEFAULT_DAYS,
    origin: date = START_DATE,
    radius: float = REACH_RADIUS,
    seed: int = DEFAULT_SEED,
    rules: FraudRules = DEFAULT_RULES,
    compress: bool = False,
) -> DataFrame:
    """Associate terminals with customers, generate payments and label them.

    Each stage reads the previous stage's output. A rerun on the same `output_dir` skips completed
    stages and recomputes everything from the first incomplete one. Resuming with different
    parameters raises a ValueError.

    Args:
        compress: Gzip the CSV files. This does not affect the rows or how they are read.
    """
    tables = TableReader(spark, data_dir)
    root = resolve_output_dir(spark, output_dir, "dataset")
    customers_path = f"{root}/{layout.CUSTOMER_LIST}"
    transactions_path = f"{root}/{layout.TRANSACTIONS}"
    labelled_path = f"{root}/{layout.LABELLED_TRANSACTIONS}"
    parameters = {
        "n_days": n_days,
        "origin": str(origin),
        "radius": radius,
        "seed": seed,
    }
    _record_or_validate_parameters(
        spark, f"{root}/parameters", parameters | asdict(rules)
    )

    def run_association() -> None:
        customer_list = with_available_terminals(
            tables.customers, tables.terminals, radius
        )
        files.write_parquet(customer_list, customers_path, "overwrite")

    def run_generation() -> None:
        settings = {
            "n_days": n_days,
            "origin": origin,
            "seed": seed,
            "compress": compress,
        }
        write_transactions(spark, customers_path, transactions_path, **settings)

    def run_labelling() -> None:
        payments = label_payments(
            csv.read_payments(spark, transactions_path), tables.reports, rules
        )
        csv.write_labelled(payments, labelled_path, "overwrite", compress)

    is_up_to_date = True
    for path, stage in (
        (customers_path, run_association),
        (transactions_path, run_generation),
        (labelled_path, run_labelling),
    ):
        is_up_to_date = is_up_to_date and files.has_success_marker(spark, path)
        _log.info("%s %s", "keeping" if is_up_to_date else "writing", path)
        if not is_up_to_date:
            stage()
    return csv.read_labelled(spark, labelled_path)


def _record_or_validate_parameters(
    spark: SparkSession, path: str, parameters: dict[str, object]
) -> None:
    """Record the parameters on the first run and validate that later runs match them."""
    if not files.has_success_marker(spark, path):
        record = spark.range(1, numPartitions=1).select(F.lit(json.dumps(parameters)))
        files.build_writer(record, path, "overwrite").format("text").save()
    elif (
        stored_parameters := json.loads(spark.read.text(path).first()[0])
    ) != parameters:
        raise ValueError(
            f"this dataset was started with {stored_parameters}; use another output folder"
        )
