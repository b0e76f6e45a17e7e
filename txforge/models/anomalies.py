"""Unsupervised anomaly scoring for payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import CUSTOMER, DEFAULT_RULES, FraudRules
from txforge.models.detector import SCORING_COLUMNS
from txforge.operators.joins import lookup
from txforge.operators.labelling import label_payments
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize

# Histogram bins are 5% wide, so even the full range of a double needs fewer than 15,000 bins.
_BINS_PER_LOG_UNIT = 20
_MIN_AMOUNT = 0.01

# The weight of a card's own baseline grows with its payment count, but is capped so that globally
# large amounts still score as anomalous on high-spending cards.
_SHRINKAGE_PRIOR_COUNT = 2
_MAX_CARD_WEIGHT = 0.75


def with_anomaly_scores(payments: DataFrame) -> DataFrame:
    """Add `anomaly_score`: the log ratio of the payment amount to its card's baseline.

    The baseline is the card's upper quartile, shrunk towards the global upper quartile. Quartiles
    are robust to fraudulent outliers and are computed from histograms of bounded size. Missing
    amounts, refunds and amounts below a cent are scored as one cent.
    """
    log_amount = F.log(F.greatest("tx_amount", F.lit(_MIN_AMOUNT)))
    log_bin = F.round(log_amount * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT
    positive = payments.filter(F.col("tx_amount") > 0)
    histograms = materialize(
        positive.groupBy(CUSTOMER.id, log_bin.alias("level")).count()
    )

    global_histogram = histograms.groupBy("level").agg(F.sum("count").alias("count"))
    upper_quartile = F.percentile("level", 0.75, F.col("count")).alias("level")
    global_baseline = global_histogram.agg(upper_quartile).first()[0] or 0.0
    card_weight = _MAX_CARD_WEIGHT * F.col("n") / (F.col("n") + _SHRINKAGE_PRIOR_COUNT)
    offset = (card_weight * (F.col("level") - global_baseline)).alias("_offset")
    card_stats = histograms.groupBy(CUSTOMER.id).agg(
        upper_quartile, F.sum("count").alias("n")
    )
    score = log_amount - global_baseline - F.coalesce("_offset", F.lit(0.0))
    return (
        lookup(
            payments, materialize(card_stats.select(CUSTOMER.id, offset)), [CUSTOMER.id]
        )
        .withColumn("anomaly_score", score)
        .drop("_offset")
    )


def unsupervised_anomaly_scores(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Score labelled payments for anomalies. The fraud scenario is kept for evaluation only."""
    tables = TableReader(spark, data_dir)
    labelled = label_payments(tables.payments, tables.reports, rules)
    return with_anomaly_scores(
        materialize(labelled.select(*SCORING_COLUMNS, "tx_fraud_scenario"))
    )
