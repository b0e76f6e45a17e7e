"""Create the customer and terminal lists used to generate payments."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import (
    CUSTOMER,
    DEFAULT_SEED,
    PLANE_SIZE,
    REACH_RADIUS,
    TERMINAL,
    EntityType,
)
from txforge.operators.reach import with_available_terminals
from txforge.operators.synthesis import (
    generate_customer_profiles,
    generate_terminal_profiles,
)
from txforge.sources import files, layout
from txforge.sources.tables import TableReader
from txforge.sources.workspace import resolve_output_dir


def write_customer_list(
    customers: DataFrame, terminals: DataFrame, path: str, radius: float = REACH_RADIUS
) -> DataFrame:
    """Write each customer with the terminals within `radius`. Fails if `path` already exists."""
    return files.write_parquet(
        with_available_terminals(customers, terminals, radius), path
    )


def write_profiles(
    customer_ids: DataFrame,
    terminal_ids: DataFrame,
    customers_path: str,
    terminals_path: str,
    *,
    side: float = PLANE_SIZE,
    radius: float = REACH_RADIUS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a profile per id, write both lists and return the union of the written data.

    The terminal list is overwritten. If the customer list already exists, the job fails before
    writing anything, because that list would be inconsistent with the new terminals.
    """
    if files.exists(customer_ids.sparkSession, customers_path):
        raise FileExistsError(f"the customer list {customers_path} already exists")
    profiles = generate_terminal_profiles(terminal_ids, side, seed)
    terminals = files.write_parquet(profiles, terminals_path, "overwrite")
    profiles = generate_customer_profiles(customer_ids, side, seed)
    customers = write_customer_list(profiles, terminals, customers_path, radius)
    return _as_entities(customers, CUSTOMER).unionByName(
        _as_entities(terminals, TERMINAL), allowMissingColumns=True
    )


def create_population(
    spark: SparkSession,
    output_dir: str,
    *,
    n_customers: int = 5_000,
    n_terminals: int = 10_000,
    side: float = PLANE_SIZE,
    radius: float = REACH_RADIUS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate and write the profiles for a new dataset, with sequential ids starting at 0."""
    return write_profiles(
        spark.range(n_customers).toDF(CUSTOMER.id),
        spark.range(n_terminals).toDF(TERMINAL.id),
        f"{output_dir}/{layout.CUSTOMER_LIST}",
        f"{output_dir}/{layout.TERMINAL_LIST}",
        side=side,
        radius=radius,
        seed=seed,
    )


def generate_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    radius: float = REACH_RADIUS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate new profiles for the existing ids and write the terminal and customer lists.

    The plane is sized for one terminal per unit of area, so that the number of terminals within a
    customer's radius does not grow with the dataset.
    """
    tables = TableReader(spark, data_dir)
    root = resolve_output_dir(spark, output_dir, "profiles")
    return write_profiles(
        tables.customers,
        tables.terminals,
        f"{root}/{layout.CUSTOMER_LIST}",
        f"{root}/{layout.TERMINAL_LIST}",
        side=math.sqrt(tables.terminals.count()),
        radius=radius,
        seed=seed,
    )


def associate_terminals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    radius: float = REACH_RADIUS,
) -> DataFrame:
    """Add `available_terminals` to each existing customer profile and write the customer list."""
    tables = TableReader(spark, data_dir)
    path = (
        f"{resolve_output_dir(spark, output_dir, 'association')}/{layout.CUSTOMER_LIST}"
    )
    return write_customer_list(tables.customers, tables.terminals, path, radius)


def _as_entities(profiles: DataFrame, kind: EntityType) -> DataFrame:
    renamed = profiles.withColumnsRenamed(
        {kind.id: "entity_id", kind.x: "x", kind.y: "y"}
    )
    return renamed.select(F.lit(kind.name).alias("kind"), "*")
