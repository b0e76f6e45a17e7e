"""Metrics for how well a score separates fraudulent from genuine payments.

The operators require non-null `score` and `tx_fraud` columns and evaluate each `group_keys` group
independently. The keys should have low cardinality, such as detectors, models or periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txforge.functions.common import total
from txforge.operators.joins import lookup
from txforge.operators.ordering import with_running_totals
from txforge.sources.workspace import materialize

FALSE_ALERT_COST = 10.0


def compute_ranking_metrics(
    scored_df: DataFrame, group_keys: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Compute exact (n_tx, n_fraud, roc_auc, average_precision) for each group.

    Rows are counted per distinct score, and running totals in descending score order give the
    number of frauds and rows at or above each score. Ties count half towards ROC AUC. ROC AUC and
    average precision are null unless both classes are present.

    Args:
        count_col: Column with the number of payments each row represents; one per row if omitted.
    """
    n_payments = F.col(count_col) if count_col else F.lit(1)
    score_counts_df = scored_df.groupBy(*group_keys, "score").agg(
        F.sum(n_payments).alias("rows"),
        F.sum(n_payments * F.col("tx_fraud")).alias("frauds"),
    )
    sum_cols = {"rows_so_far": "rows", "frauds_so_far": "frauds"}
    score_counts_df = materialize(
        with_running_totals(score_counts_df, [*group_keys, F.desc("score")], sum_cols)
    )

    # The running totals are global, so subtract the totals of all preceding groups.
    group_offsets_df = score_counts_df.groupBy(*group_keys).agg(
        *(
            F.min(F.col(total_col) - F.col(value_col)).alias(f"{value_col}_before")
            for total_col, value_col in sum_cols.items()
        )
    )
    n_fraud = F.col("frauds").cast("double")
    n_genuine = F.col("rows") - F.col("frauds")
    cumulative_frauds = F.col("frauds_so_far") - F.col("frauds_before")
    cumulative_rows = F.col("rows_so_far") - F.col("rows_before")
    n_pairs = F.sum(n_fraud) * F.sum(n_genuine)
    roc_auc = F.sum(n_genuine * (cumulative_frauds - n_fraud / 2)) / n_pairs
    average_precision = F.sum(n_fraud * cumulative_frauds / cumulative_rows) / F.sum(
        n_fraud
    )
    return (
        lookup(score_counts_df, group_offsets_df, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("n_tx"),
            F.sum("frauds").alias("n_fraud"),
            F.when(n_pairs > 0, roc_auc).alias("roc_auc"),
            F.when(n_pairs > 0, average_precision).alias("average_precision"),
        )
    )


def compute_alert_costs(
    scored_df: DataFrame,
    group_keys: Sequence[str],
    thresholds: Sequence[float],
    false_alert_cost: float = FALSE_ALERT_COST,
) -> DataFrame:
    """Compute the outcomes and cost of alerting on scores above each of the ascending `thresholds`.

    A false alert has a fixed cost, and a missed fraud costs its `tx_amount` if that is positive.
    Rows are pre-aggregated into buckets between thresholds, so extra thresholds add no shuffle.

    Returns:
        (group_keys, threshold_no, n_caught, n_false, n_missed, total_cost); `threshold_no` is 0-based.
    """
    is_fraud = F.col("tx_fraud") == 1
    bucket = F.when(F.col("score") <= thresholds[0], 0)
    for index, threshold in enumerate(thresholds[1:], 1):
        bucket = bucket.when(F.col("score") <= threshold, index)
    buckets_df = scored_df.groupBy(
        *group_keys, bucket.otherwise(len(thresholds)).alias("band")
    ).agg(
        F.count_if(is_fraud).alias("frauds"),
        F.count_if(~is_fraud).alias("genuine"),
        total(F.when(is_fraud & (F.col("tx_amount") > 0), F.col("tx_amount"))).alias(
            "loss"
        ),
    )

    is_alerted = F.col("band") > F.col("threshold_no")
    n_false_alerts = total(F.when(is_alerted, F.col("genuine")))
    # Sum in sorted order so that floating-point rounding is deterministic and equal losses tie exactly.
    losses = F.sort_array(F.collect_list(F.when(~is_alerted, F.col("loss"))))
    missed_loss = F.aggregate(losses, F.lit(0.0), lambda acc, loss: acc + loss)
    threshold_indices = F.sequence(F.lit(0), F.lit(len(thresholds) - 1))
    return (
        buckets_df.withColumn("threshold_no", F.explode(threshold_indices))
        .groupBy(*group_keys, "threshold_no")
        .agg(
            total(F.when(is_alerted, F.col("frauds"))).alias("n_caught"),
            n_false_alerts.alias("n_false"),
            total(F.when(~is_alerted, F.col("frauds"))).alias("n_missed"),
            (n_false_alerts * false_alert_cost + missed_loss).alias("total_cost"),
        )
    )
