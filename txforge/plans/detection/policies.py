"""Fraud score calibration and backtesting of a card-blocking policy."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import CUSTOMER, DEFAULT_RULES, SECONDS_PER_DAY, FraudRules
from txforge.functions.common import all_present, total
from txforge.operators.joins import lookup
from txforge.operators.labelling import label_payments
from txforge.plans.detection.baselines import load_payments_with_ratio
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize, materialize_as_table

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ISOTONIC_STEPS_SCHEMA = (
    "score_from double, score_to double, n_tx bigint, n_fraud bigint"
)


def calibrate_fraud_scores(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Calibrate the ratio of amount to card mean into a fraud probability by isotonic regression.

    Returns one row per step of the non-decreasing function that best fits the labels. Scores are
    not binned. Adjacent violators are first pooled within each range partition, which preserves
    the global solution. Only the few remaining steps are pooled again in a single partition.
    """
    score_counts = load_payments_with_ratio(
        TableReader(spark, data_dir), rules
    ).groupBy("ratio")
    score_counts = score_counts.agg(F.max("ratio"), F.count("*"), F.sum("tx_fraud"))
    initial_steps = materialize(
        score_counts.toDF("score_from", "score_to", "n_tx", "n_fraud")
    )

    def pool_within_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("score_from").mapInArrow(
            _pool_adjacent_violators, _ISOTONIC_STEPS_SCHEMA
        )

    steps = pool_within_partitions(
        materialize(
            pool_within_partitions(initial_steps.repartitionByRange("score_from"))
        ).coalesce(1)
    )
    step_no = (F.monotonically_increasing_id() + 1).cast("int").alias("step_no")
    return steps.select(
        step_no, "*", (F.col("n_fraud") / F.col("n_tx")).alias("probability")
    )


def replay_card_blocking(
    spark: SparkSession,
    data_dir: str,
    *,
    trigger_ratio: float = 3.0,
    block_days: int = 14,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Backtest blocking a card after a high-value payment, and report the impact of each block.

    A payment above `trigger_ratio` times the card's mean is approved, but all of the card's
    payments in the next `block_days` are declined and cannot trigger another block.
    `is_justified` is true if a payment that triggered the block was fraudulent.
    """
    tables = TableReader(spark, data_dir)
    block_seconds = block_days * SECONDS_PER_DAY
    timestamped = tables.payments.filter(all_present("tx_datetime"))
    customer_means = tables.customers.filter(F.col("mean_amount") > 0).select(
        CUSTOMER.id, "mean_amount"
    )
    payments = lookup(
        label_payments(timestamped, tables.reports, rules),
        customer_means,
        [CUSTOMER.id],
        "inner",
    )
    epoch_seconds = F.col("second")
    amount = F.col("tx_amount")
    is_fraud = F.col("tx_fraud") == 1
    payments = materialize_as_table(
        payments.select(
            CUSTOMER.id,
            F.unix_seconds("tx_datetime").alias("second"),
            "tx_amount",
            "tx_fraud",
            (amount > trigger_ratio * F.col("mean_amount")).alias("is_high"),
        )
    )

    # Only this step is sequential per card, on at most one row for each second with an alert.
    alerts = payments.filter("is_high").groupBy(
        CUSTOMER.id, epoch_seconds.alias("start")
    )
    alerts = alerts.agg(F.bool_or(is_fraud).alias("is_justified"))
    sorted_alerts = alerts.repartition(CUSTOMER.id).sortWithinPartitions(
        CUSTOMER.id, "start"
    )
    blocks = materialize(
        sorted_alerts.mapInArrow(
            lambda batches: _filter_unblocked_alerts(batches, block_seconds),
            alerts.schema,
        )
    )

    start = F.col("start")
    block_buckets = F.explode(
        F.array(F.floor(start / block_seconds), F.floor(start / block_seconds) + 1)
    )
    declined = lookup(
        payments.withColumn("slot", F.floor(epoch_seconds / block_seconds)),
        blocks.select(CUSTOMER.id, "start", block_buckets.alias("slot")),
        [CUSTOMER.id, "slot"],
        "inner",
        where=(epoch_seconds > start) & (epoch_seconds <= start + block_seconds),
    )
    block_metrics = declined.groupBy(CUSTOMER.id, "start").agg(
        F.count_if(is_fraud).alias("n_fraud_stopped"),
        F.count_if(~is_fraud).alias("n_genuine_declined"),
        total(F.when(is_fraud & (amount > 0), amount)).alias("amount_saved"),
    )
    results = blocks.join(block_metrics, [CUSTOMER.id, "start"], "left").fillna(0)
    return results.withColumn("start", F.timestamp_seconds(start)).withColumnRenamed(
        "start", "blocked_at"
    )


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent steps until fraud rates are strictly increasing, using integer arithmetic."""
    steps = []
    for batch in batches:
        for score_from, score_to, n_tx, n_fraud in zip(
            *(column.to_numpy().tolist() for column in batch.columns)
        ):
            while steps and steps[-1][3] * n_tx >= n_fraud * steps[-1][2]:
                score_from, _, prev_n_tx, prev_n_fraud = steps.pop()
                n_tx = n_tx + prev_n_tx
                n_fraud = n_fraud + prev_n_fraud
            steps.append((score_from, score_to, n_tx, n_fraud))
    if steps:
        yield pa.record_batch(list(zip(*steps)), batch.schema.names)


def _filter_unblocked_alerts(
    batches: Iterator[pa.RecordBatch], block_seconds: int
) -> Iterator[pa.RecordBatch]:
    """Keep alerts whose card is not already blocked. Input must be sorted by card and time."""
    blocked_card = blocked_until = None
    for batch in batches:
        trigger_mask = []
        for card, start in zip(
            batch["customer_id"].to_pylist(), batch["start"].to_pylist()
        ):
            trigger_mask.append(card != blocked_card or start > blocked_until)
            if trigger_mask[-1]:
                blocked_card = card
                blocked_until = start + block_seconds
        yield batch.filter(pa.array(trigger_mask, pa.bool_()))
