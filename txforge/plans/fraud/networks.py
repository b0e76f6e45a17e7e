"""Analysis of the bipartite customer-terminal payment graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import (
    CUSTOMER,
    DEFAULT_RULES,
    ENTITY_TYPES,
    TERMINAL,
    FraudRules,
    EntityType,
)
from txforge.functions.common import all_present
from txforge.operators.components import connected_components
from txforge.operators.joins import lookup_each
from txforge.operators.marks import Coverage, flag_covered
from txforge.operators.pagerank import bipartite_pagerank
from txforge.operators.rows import union_all, union_entity_kinds
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize


def fraud_rings(
    spark: SparkSession,
    data_dir: str,
    *,
    hub_share: float = 0.05,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Group compromised customers and terminals into fraud rings using connected components.

    A payment forms an edge between two reported entities if either was compromised that day.
    Terminals with more than `hub_share` of all payments get no edges, because they would connect
    unrelated customers. A ring is identified by its first member, customers before terminals.
    """
    tables = TableReader(spark, data_dir)
    terminal_counts = tables.transactions.groupBy(TERMINAL.id).count()
    share = F.col("count") / terminal_counts.agg(F.sum("count")).scalar()
    hubs = materialize(terminal_counts.filter(share > hub_share).select(TERMINAL.id))
    reports = {
        entity_type: tables.reports.marks(entity_type) for entity_type in ENTITY_TYPES
    }
    nodes = union_all(
        reports[entity_type].select(_graph_node(entity_type).alias("node"))
        for entity_type in ENTITY_TYPES
    ).distinct()

    # There are fewer than 1 / hub_share hubs, so they are safe to broadcast.
    reports[TERMINAL] = reports[TERMINAL].join(
        F.broadcast(hubs), TERMINAL.id, "left_anti"
    )
    coverages = (
        Coverage(
            reports[entity_type],
            entity_type.id,
            {f"{entity_type.name}_hit": range(rules.days(entity_type))},
        )
        for entity_type in ENTITY_TYPES
    )
    hits = flag_covered(tables.payments, *coverages).filter(
        "customer_hit OR terminal_hit"
    )
    pairs = materialize(hits.select(CUSTOMER.id, TERMINAL.id).distinct())
    reported_lookups = [
        (reports[entity_type].select(entity_type.id).distinct(), [entity_type.id])
        for entity_type in ENTITY_TYPES
    ]
    reported_pairs = lookup_each(pairs, reported_lookups, "left_semi")

    edges = reported_pairs.select(
        _graph_node(CUSTOMER).alias("a"), _graph_node(TERMINAL).alias("b")
    )
    type_names = F.lit([entity_type.name for entity_type in ENTITY_TYPES])
    return connected_components(nodes, edges).select(
        F.get(type_names, "node.kind").alias("kind"),
        F.col("node.id").alias("entity_id"),
        F.get(type_names, "component.kind").alias("ring_kind"),
        F.col("component.id").alias("ring_id"),
        F.col("component_size").alias("ring_size"),
    )


def risk_propagation(
    spark: SparkSession, data_dir: str, *, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score card and terminal risk with personalized PageRank, seeded from the reported cards."""
    tables = TableReader(spark, data_dir)
    edges = (
        tables.transactions.filter(all_present(CUSTOMER.id, TERMINAL.id))
        .groupBy(CUSTOMER.id, TERMINAL.id)
        .agg(F.count("*").alias("weight"))
    )
    seeds = tables.reports.listed(CUSTOMER)
    customer_ranks, terminal_ranks = bipartite_pagerank(
        edges, CUSTOMER.id, TERMINAL.id, seeds, steps, damping
    )
    ranks = {CUSTOMER: customer_ranks, TERMINAL: terminal_ranks}
    return union_entity_kinds(ranks.get).withColumnRenamed("rank", "risk")


def _graph_node(entity_type: EntityType) -> Column:
    """Build a node key that is unique across entity types and sorts customers first."""
    return F.struct(
        F.lit(ENTITY_TYPES.index(entity_type)).alias("kind"),
        F.col(entity_type.id).alias("id"),
    )
