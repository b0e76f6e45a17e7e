"""Evaluate baseline detectors that need no training: amount, and its ratio to the card's mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import DEFAULT_RULES, FraudRules
from txforge.functions.common import all_present
from txforge.operators.joins import lookup
from txforge.operators.labelling import label_payments
from txforge.operators.ordering import top_k_per_group
from txforge.operators.scoring import (
    FALSE_ALERT_COST,
    compute_alert_costs,
    compute_ranking_metrics,
)
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize


def load_payments_with_ratio(
    tables: TableReader, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Load labelled payments with `ratio`, the amount divided by the customer's profile mean.

    Payments without an amount or a positive profile mean are dropped.
    """
    customer_means = tables.customers.filter(F.col("mean_amount") > 0).select(
        "customer_id", "mean_amount"
    )
    payments = tables.payments.filter(all_present("tx_amount"))
    enriched = lookup(payments, customer_means, ["customer_id"], "inner")
    ratio = F.try_divide("tx_amount", "mean_amount")
    return label_payments(enriched, tables.reports, rules).withColumn("ratio", ratio)


def detector_cost_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    step_pct: int = 25,
    max_pct: int = 1000,
    false_alert_cost: float = FALSE_ALERT_COST,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the cost of false positives and false negatives at each ratio threshold."""
    thresholds = [percent / 100 for percent in range(0, max_pct + 1, step_pct)]
    scored = load_payments_with_ratio(
        TableReader(spark, data_dir), rules
    ).withColumnRenamed("ratio", "score")
    curve = materialize(
        spark.range(len(thresholds), numPartitions=1)
        .toDF("threshold_no")
        .join(
            compute_alert_costs(scored, [], thresholds, false_alert_cost),
            "threshold_no",
            "left",
        )
        .fillna(0)
    )
    best_threshold_no = (
        curve.orderBy("total_cost", "threshold_no")
        .select("threshold_no")
        .limit(1)
        .scalar()
    )
    return curve.select(
        (F.col("threshold_no") * step_pct).cast("int").alias("threshold_pct"),
        "n_caught",
        "n_false",
        "n_missed",
        "total_cost",
        (F.col("threshold_no") == best_threshold_no).alias("is_best"),
    )


def detector_ranking_quality(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each detector's exact ROC AUC and average precision, which suits imbalanced data."""
    scores = load_payments_with_ratio(
        TableReader(spark, data_dir), rules
    ).withColumnRenamed("tx_amount", "amount")
    detectors = ["amount", "ratio"]
    scored = scores.unpivot("tx_fraud", detectors, "detector", "score")
    return (
        spark.tvf.explode(F.lit(detectors))
        .toDF("detector")
        .join(compute_ranking_metrics(scored, ["detector"]), "detector", "left")
        .fillna(0, ["n_tx", "n_fraud"])
    )


def daily_card_precision(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute daily card precision@k: the share of the `k` top-scoring cards that had fraud."""
    card_scores = materialize(
        load_payments_with_ratio(TableReader(spark, data_dir), rules)
        .filter(all_present("tx_time_days"))
        .groupBy("tx_time_days", "customer_id")
        .agg(F.max("ratio").alias("score"), F.max("tx_fraud").alias("defrauded"))
    )
    daily_totals = card_scores.groupBy("tx_time_days").agg(
        F.sum("defrauded").alias("n_defrauded")
    )
    return (
        top_k_per_group(
            card_scores, ["tx_time_days"], [F.desc("score"), "customer_id"], k
        )
        .groupBy("tx_time_days")
        .agg(F.count("*").alias("n_reviewed"), F.sum("defrauded").alias("n_found"))
        .join(daily_totals, "tx_time_days")
        .select("tx_time_days", "n_reviewed", "n_defrauded", "n_found")
        .withColumn("card_precision", F.col("n_found") / F.col("n_reviewed"))
    )
