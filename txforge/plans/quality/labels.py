"""Label quality metrics: label maturity and inflation from overlapping compromise windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import DEFAULT_RULES, ENTITY_TYPES, FraudRules
from txforge.operators.labelling import label_and_count_matches, with_earliest_marks
from txforge.operators.ordering import with_running_totals
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize


def compute_label_maturity(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Measure the days from a payment to its first matching report, to choose the label delay.

    Returns one row per `delay_days`, which is 0 if the report was available on the payment day.
    `known_share` is the cumulative share of all reported payments known within that delay.
    """
    tables = TableReader(spark, data_dir)
    compromises = {
        entity: tables.reports.marks(entity, "load_day") for entity in ENTITY_TYPES
    }
    delay = F.least(*(f"{entity.name}_load_day" for entity in ENTITY_TYPES)) - F.col(
        "tx_time_days"
    )
    delay_counts = materialize(
        with_earliest_marks(tables.payments, compromises, "load_day", rules)
        .filter(delay.isNotNull())
        .groupBy(F.greatest(delay, F.lit(0)).alias("delay_days"))
        .agg(F.count("*").alias("n_tx"))
    )
    known_share = F.col("n_known") / delay_counts.agg(F.sum("n_tx")).scalar()
    cumulative_df = with_running_totals(
        delay_counts, ["delay_days"], {"n_known": "n_tx"}
    )
    return cumulative_df.withColumn("known_share", known_share)


def compute_per_match_inflation(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Measure how much per-match labelling inflates row counts and amounts in each scenario.

    This reconciles per-payment and per-match labels without materializing the duplicate rows.
    """
    tables = TableReader(spark, data_dir)
    amount = F.zeroifnull("tx_amount")
    n_matches = F.col("n_matches")
    return (
        label_and_count_matches(tables.payments, tables.reports, rules)
        .groupBy(F.col("tx_fraud_scenario").alias("scenario"))
        .agg(
            F.count("*").alias("n_tx"),
            F.count_if(n_matches > 1).alias("n_repeated"),
            F.sum(n_matches).alias("n_rows_per_match"),
            F.sum(amount).alias("total_amount"),
            F.sum(amount * n_matches).alias("amount_per_match"),
        )
    )
