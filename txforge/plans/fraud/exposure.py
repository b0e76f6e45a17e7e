"""Exposure from compromised cards and terminals, and likely points of compromise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import CUSTOMER, DEFAULT_RULES, TERMINAL, FraudRules, EntityType
from txforge.functions.common import all_present
from txforge.operators.labelling import flag_compromised
from txforge.operators.marks import Coverage, flag_covered, join_periods, merge_periods
from txforge.operators.rows import union_entity_kinds
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize


def compromise_window_losses(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate payments per compromise period, and count those made before it was reported."""
    tables = TableReader(spark, data_dir)

    def compute_losses(entity_type: EntityType) -> DataFrame:
        counterparty = TERMINAL if entity_type == CUSTOMER else CUSTOMER
        reports = tables.reports.marks(entity_type, "load_day")
        periods = materialize(
            merge_periods(reports, entity_type.id, rules.days(entity_type)).drop(
                "n_marks"
            )
        )
        totals = (
            join_periods(tables.payments, periods, entity_type.id)
            .groupBy(entity_type.id, "start_day")
            .agg(
                F.count("*").alias("n_tx"),
                F.count_distinct(counterparty.id).alias("n_partners"),
                F.sum("tx_amount").alias("total_amount"),
                F.count_if(F.col("tx_time_days") < F.col("load_day")).alias(
                    "n_before_report"
                ),
            )
        )
        return (
            periods.drop("load_day")
            .join(totals, [entity_type.id, "start_day"], "left")
            .fillna(0)
        )

    return union_entity_kinds(compute_losses)


def exposed_customers(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """List the cards used at a terminal while it was compromised.

    `next_listed_day` is the start day of the card's earliest report on or after its first exposure.
    """
    tables = TableReader(spark, data_dir)
    payments = tables.payments.filter(all_present("customer_id"))
    exposed = (
        flag_compromised(payments, tables.reports, [TERMINAL], rules)
        .filter("terminal_hit")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_tx"),
            F.count_distinct("terminal_id").alias("n_terminals"),
            F.min("tx_time_days").alias("first_day"),
            F.max("tx_time_days").alias("last_day"),
        )
    )
    subsequent_start_day = F.when(
        F.col("start_day") >= F.col("first_day"), F.col("start_day")
    )
    return (
        exposed.join(tables.reports.marks(CUSTOMER).distinct(), "customer_id", "left")
        .groupBy(*exposed.columns)
        .agg(F.min(subsequent_start_day).alias("next_listed_day"))
    )


def common_points_of_purchase(
    spark: SparkSession, data_dir: str, *, lead_days: int = 14, min_victims: int = 3
) -> DataFrame:
    """Find likely breach sources: terminals used by many cards shortly before their compromise."""
    tables = TableReader(spark, data_dir)
    payments = tables.payments.filter(
        all_present("customer_id", "terminal_id", "tx_time_days")
    )
    window = {"is_victim": range(-lead_days, 0)}
    lookback_coverage = Coverage(tables.reports.marks(CUSTOMER), CUSTOMER.id, window)
    reported_terminals = (
        tables.reports.listed(TERMINAL).distinct().withColumn("is_listed", F.lit(True))
    )
    return (
        flag_covered(payments, lookback_coverage)
        .groupBy("terminal_id", "customer_id")
        .agg(F.bool_or("is_victim").alias("is_victim"))
        .groupBy("terminal_id")
        .agg(
            F.count_if("is_victim").alias("n_victims"),
            F.count("*").alias("n_customers"),
        )
        .filter(F.col("n_victims") >= min_victims)
        .withColumn("victim_share", F.col("n_victims") / F.col("n_customers"))
        .join(reported_terminals, "terminal_id", "left")
        .fillna({"is_listed": False})
    )
