"""Radius joins between customers and terminals, returned as pairs or arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txforge.domain import CUSTOMER, REACH_RADIUS, TERMINAL
from txforge.operators.neighbours import find_pairs_within_radius
from txforge.operators.spatial import select_positions

TERMINALS_PER_PAGE = 4096


def find_customer_terminal_pairs(
    customers_df: DataFrame, terminals_df: DataFrame, radius: float = REACH_RADIUS
) -> DataFrame:
    """Return (customer_id, terminal_id, distance) for every pair strictly within `radius`."""
    if not radius > 0:
        raise ValueError(f"the radius must be positive, not {radius}")
    customer_positions_df = select_positions(customers_df, CUSTOMER)
    terminal_positions_df = select_positions(terminals_df, TERMINAL)
    return find_pairs_within_radius(
        customer_positions_df, CUSTOMER.id, terminal_positions_df, TERMINAL.id, radius
    )


def with_available_terminals(
    customers_df: DataFrame, terminals_df: DataFrame, radius: float = REACH_RADIUS
) -> DataFrame:
    """Add `available_terminals`: the ascending terminal ids within `radius`, empty if none."""
    available_df = (
        find_customer_terminal_pairs(customers_df, terminals_df, radius)
        .groupBy(CUSTOMER.id)
        .agg(F.sort_array(F.collect_list(TERMINAL.id)).alias("available_terminals"))
    )
    return customers_df.join(
        available_df.hint("merge"), CUSTOMER.id, "left"
    ).withColumn("available_terminals", F.coalesce("available_terminals", F.array()))


def with_terminal_pages(
    customers_df: DataFrame,
    terminals_df: DataFrame,
    radius: float = REACH_RADIUS,
    page_size: int = TERMINALS_PER_PAGE,
) -> DataFrame:
    """Paginate each customer's available terminals without collecting them all into one row.

    Returns a row per customer and 0-based `page`, with its `terminals` and the total `n_available`.
    """
    customer_window = Window.partitionBy(CUSTOMER.id)
    page = F.floor(
        (F.row_number().over(customer_window.orderBy(TERMINAL.id)) - 1) / page_size
    )
    pages_df = (
        find_customer_terminal_pairs(customers_df, terminals_df, radius)
        .withColumn("page", page.cast("int"))
        .groupBy(CUSTOMER.id, "page")
        .agg(F.sort_array(F.collect_list(TERMINAL.id)).alias("terminals"))
        .withColumn("n_available", F.sum(F.size("terminals")).over(customer_window))
    )
    return customers_df.join(pages_df.hint("merge"), CUSTOMER.id)


def paginate_terminals(
    customer_list_df: DataFrame, page_size: int = TERMINALS_PER_PAGE
) -> DataFrame:
    """Split existing `available_terminals` arrays into the `with_terminal_pages` format."""
    terminal_ids = F.col("available_terminals")
    page_starts = F.when(
        F.size(terminal_ids) > 0,
        F.sequence(F.lit(1), F.size(terminal_ids), F.lit(page_size)),
    )
    pages = F.posexplode(
        F.transform(page_starts, lambda start: F.slice(terminal_ids, start, page_size))
    )
    with_count_df = customer_list_df.withColumn(
        "n_available", F.size(terminal_ids).cast("bigint")
    )
    return with_count_df.select("*", pages.alias("page", "terminals")).drop(
        "available_terminals"
    )
