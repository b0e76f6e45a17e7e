"""Incrementally update terminal state and each customer's available terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import REACH_RADIUS
from txforge.operators.ordering import top_k_per_group
from txforge.operators.reach import (
    find_customer_terminal_pairs,
    with_available_terminals,
)
from txforge.sources import schemas
from txforge.sources.commits import AppendTable, KeyedTable
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize, resolve_output_dir


class TerminalStateTable:
    """Stores the latest state of each terminal.

    Each row keeps the version (`changed_at`, `update_id`) of its last update, and closed terminals
    are soft-deleted. Late or duplicate updates are thus detected as stale in any batch order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, schemas.TERMINAL_UPDATE_SCHEMA, ["terminal_id"]
        )

    def initialise(self, profiles: DataFrame) -> None:
        """Write `profiles` as the initial state, unless the table already has a commit."""
        default_columns = {
            "update_id": F.lit(None).cast("bigint"),
            "is_closed": F.lit(False),
            "changed_at": F.lit(None).cast("timestamp"),
        }
        if self._table.last_commit() is None:
            self._table.upsert(profiles.withColumns(default_columns))

    def apply(self, updates: DataFrame) -> None:
        """Upsert each terminal's latest update if it is newer than the stored version."""
        newest_first = [F.desc("changed_at"), F.desc("update_id")]
        version = F.struct("changed_at", "update_id")
        stored = self._table.read().filter(F.col("update_id").isNotNull())
        newer_updates = materialize(
            top_k_per_group(updates, ["terminal_id"], newest_first, 1)
            .join(
                stored.select("terminal_id", version.alias("stored")),
                "terminal_id",
                "left",
            )
            .filter(F.col("stored").isNull() | (version > F.col("stored")))
        )
        if not newer_updates.isEmpty():
            self._table.upsert(newer_updates)

    def read(self) -> DataFrame:
        """Return the open terminals with their current position and `last_update_id`."""
        open_terminals = self._table.read().filter(~F.col("is_closed"))
        last_update_id = F.col("update_id").alias("last_update_id")
        return open_terminals.select(
            *schemas.TERMINAL_PROFILE_SCHEMA.names, last_update_id
        )


class CustomerProfileTable:
    """Stores customer profiles with their `available_terminals`.

    Every terminal position is logged before any customer's list depends on it. Customers affected
    by a change can therefore be found by position, without scanning other customers' lists.
    """

    def __init__(
        self, spark: SparkSession, path: str, radius: float = REACH_RADIUS
    ) -> None:
        self._table = KeyedTable(spark, path, schemas.CUSTOMER_LIST, ["customer_id"])
        self._sites = AppendTable(
            spark, f"{path}/sites", schemas.TERMINAL_PROFILE_SCHEMA
        )
        self._radius = radius

    def initialise(self, customers: DataFrame, terminals: DataFrame) -> None:
        """Write all customers with their terminals, unless the table already has a commit."""
        if self._table.last_commit() is None:
            self._sites.append(terminals)
            self._table.upsert(
                with_available_terminals(customers, terminals, self._radius)
            )

    def refresh(self, terminals: DataFrame, changed_ids: DataFrame) -> DataFrame:
        """Sync `available_terminals` with the current `terminals`, considering only `changed_ids`.

        Only customers whose list has changed are upserted. Returns those customers with their
        `gained` and `lost` terminal ids and their new `n_available`.
        """
        customers = self.read()
        changed_ids = materialize(changed_ids.select("terminal_id").distinct())
        current_positions = materialize(
            terminals.join(changed_ids, "terminal_id", "left_semi").select(
                *self._sites.schema.names
            )
        )
        position_history = self._sites.read().join(
            changed_ids, "terminal_id", "left_semi"
        )
        previous_positions = materialize(position_history.distinct())
        if not (
            new_positions := current_positions.subtract(previous_positions)
        ).isEmpty():
            self._sites.append(new_positions)

        def collect_nearby_ids(
            terminal_positions: DataFrame, output_col: str
        ) -> DataFrame:
            pairs = find_customer_terminal_pairs(
                customers, terminal_positions, self._radius
            )
            return pairs.groupBy("customer_id").agg(
                F.collect_set("terminal_id").alias(output_col)
            )

        affected_customers = collect_nearby_ids(previous_positions, "once").join(
            collect_nearby_ids(current_positions, "now"), "customer_id", "full"
        )
        previous_ids, current_ids = (
            F.coalesce(name, F.array()) for name in ("once", "now")
        )
        diff_columns = {
            "gained": F.sort_array(F.array_except(current_ids, "available_terminals")),
            "lost": F.array_intersect(
                "available_terminals", F.array_except(previous_ids, current_ids)
            ),
        }
        refreshed_ids = F.sort_array(
            F.concat(F.array_except("available_terminals", "lost"), "gained")
        )
        updated_customers = materialize(
            customers.join(affected_customers.hint("merge"), "customer_id")
            .withColumns(diff_columns)
            .filter("size(gained) + size(lost) > 0")
            .withColumn("available_terminals", refreshed_ids)
        )
        if not updated_customers.isEmpty():
            self._table.upsert(updated_customers)
        n_available = F.size("available_terminals").cast("bigint").alias("n_available")
        return updated_customers.select("customer_id", "gained", "lost", n_available)

    def read(self) -> DataFrame:
        """Return each customer's current profile and available terminals."""
        return self._table.read()


def upsert_terminal_profiles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert openings, moves and closures into the terminal table and return the open terminals."""
    tables = TableReader(spark, data_dir)
    root = resolve_output_dir(spark, output_dir, "terminals")
    state_table = TerminalStateTable(spark, f"{root}/terminals")
    state_table.initialise(tables.terminals)
    state_table.apply(tables.terminal_updates)
    return state_table.read()


def refresh_available_terminals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    radius: float = REACH_RADIUS,
) -> DataFrame:
    """Apply terminal updates to the stored `available_terminals` and return changed customers."""
    tables = TableReader(spark, data_dir)
    root = resolve_output_dir(spark, output_dir, "terminals")
    customer_table = CustomerProfileTable(spark, f"{root}/customers", radius)
    customer_table.initialise(tables.customers, tables.terminals)
    terminals = upsert_terminal_profiles(spark, data_dir, output_dir=root)
    return customer_table.refresh(terminals, tables.terminal_updates)
