"""Backtest fraud detectors and compare their costs on historical data."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txforge.domain import DEFAULT_RULES, DEFAULT_SEED, LABEL_DELAY_DAYS, FraudRules
from txforge.functions.common import total
from txforge.functions.draws import KeyedRandom
from txforge.models.classifiers import (
    aggregate_patterns,
    fit_patterns,
    forest,
    scorecard,
    with_predictions,
)
from txforge.models.detector import ALERT_THRESHOLD, DETECTOR_BALANCE, SCORING_COLUMNS
from txforge.models.features import (
    count_card_days,
    describe_with_label_delay,
    build_detector_features,
)
from txforge.operators.rows import union_all
from txforge.operators.scoring import FALSE_ALERT_COST, compute_ranking_metrics
from txforge.session import run_in_parallel
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize

# Maps each class imbalance treatment to its (pattern weight column, class balance).
_IMBALANCE_TREATMENTS = {
    "none": ("evidence", 0.0),
    "class_weights": ("evidence", DETECTOR_BALANCE),
    "undersampling": ("sampled_evidence", 0.0),
}

_CANDIDATE_KEYS = ("model", "treatment")
_TRIAL_KEYS = (*_CANDIDATE_KEYS, "last_training_day")


def backtest_fraud_detector(
    spark: SparkSession,
    data_dir: str,
    *,
    training_days: Sequence[int] = (84, 112, 140),
    false_alert_cost: float = FALSE_ALERT_COST,
    genuine_share: float = 0.05,
    seed: int = DEFAULT_SEED,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Run a walk-forward backtest and select the lowest-cost model and imbalance treatment.

    For each cutoff in `training_days`, every candidate is trained on data up to that day and tested
    from the end of the label delay until the next model replaces it. The result has one row per
    model, treatment and period. A false negative costs the payment amount, and `is_selected` marks
    the candidate with the lowest total cost across periods. Each trial alerts above the
    `alert_score` threshold that minimizes cost on its own training data.

    Args:
        genuine_share: Fraction of genuine payments sampled for training by the undersampling
            treatment. The other treatments, and all thresholds and costs, use every payment.
    """
    features = build_detector_features(rules)
    cutoffs = sorted(set(training_days))
    estimators = {"logistic": scorecard, "forest": lambda: forest(seed)}
    day = F.col("tx_time_days")
    is_fraud = F.col("tx_fraud") == 1

    # Aggregate the feature patterns for all trials in a single pass over the payments.
    split_columns = {
        "first_trained": F.coalesce(
            *(F.when(day <= cutoff, cutoff) for cutoff in cutoffs)
        ),
        "judged_by": F.coalesce(
            *(
                F.when(day > cutoff + LABEL_DELAY_DAYS, cutoff)
                for cutoff in reversed(cutoffs)
            )
        ),
    }
    is_sampled = (
        KeyedRandom(seed, *SCORING_COLUMNS).uniform("undersampling") < genuine_share
    )
    patterns = aggregate_patterns(
        describe_with_label_delay(TableReader(spark, data_dir), rules).withColumns(
            split_columns
        ),
        features,
        ["tx_fraud", *split_columns],
        F.count("*").alias("n_rows"),
        count_card_days().alias("evidence"),
        count_card_days(is_fraud | is_sampled).alias("sampled_evidence"),
        total(F.when(is_fraud & (F.col("tx_amount") > 0), F.col("tx_amount"))).alias(
            "loss"
        ),
    )

    def run_trial(trial: tuple[str, str, int]) -> DataFrame:
        model_name, treatment, cutoff = trial
        weight_col, balance = _IMBALANCE_TREATMENTS[treatment]
        train_df = patterns.filter(
            (F.col("first_trained") <= cutoff) & (F.col(weight_col) > 0)
        )
        train_df = train_df.withColumnRenamed(weight_col, "weight")
        model = fit_patterns(
            train_df, features, "tx_fraud", estimators[model_name](), balance
        )
        is_training = (
            (F.col("first_trained") <= cutoff).eqNullSafe(True).alias("is_training")
        )
        trial_df = patterns.select("*", is_training).filter(
            f"is_training OR judged_by = {cutoff}"
        )
        key_columns = (
            F.lit(value).alias(name) for name, value in zip(_TRIAL_KEYS, trial)
        )
        scored = with_predictions(trial_df, model)
        return scored.select(
            *key_columns, "is_training", "score", "tx_fraud", "n_rows", "loss"
        )

    trials = run_in_parallel(
        spark, run_trial, itertools.product(estimators, _IMBALANCE_TREATMENTS, cutoffs)
    )
    scored = materialize(union_all(trials))
    thresholds = _find_min_cost_thresholds(
        scored.filter("is_training"), false_alert_cost
    )
    test_df = scored.filter("NOT is_training").join(
        thresholds, list(_TRIAL_KEYS), "left"
    )
    test_df = materialize(test_df.fillna({"alert_score": ALERT_THRESHOLD}))
    return _select_min_cost_candidate(_evaluate_trials(test_df, false_alert_cost))


def _find_min_cost_thresholds(scored: DataFrame, false_alert_cost: float) -> DataFrame:
    """Find each trial's `alert_score` threshold that minimizes cost on the scored patterns."""
    score_totals = scored.groupBy(*_TRIAL_KEYS, "score").agg(
        total(F.when(F.col("tx_fraud") == 0, F.col("n_rows"))).alias("n_genuine"),
        F.sum("loss").alias("loss"),
    )
    # Relative to alerting on everything, raising the threshold to a score adds that score's fraud
    # loss and removes its false positive cost.
    cost_delta = F.col("loss") - F.col("n_genuine") * false_alert_cost
    cost = F.sum(cost_delta).over(Window.partitionBy(*_TRIAL_KEYS).orderBy("score"))
    best_threshold = F.min(F.struct("cost", "score"))["score"].alias("alert_score")
    return (
        score_totals.withColumn("cost", cost).groupBy(*_TRIAL_KEYS).agg(best_threshold)
    )


def _evaluate_trials(scored: DataFrame, false_alert_cost: float) -> DataFrame:
    is_fraud = F.col("tx_fraud") == 1
    is_alerted = F.col("score") > F.col("alert_score")
    n_false_positives = total(F.when(is_alerted & ~is_fraud, F.col("n_rows")))
    false_negative_loss = total(F.when(~is_alerted, F.col("loss")))
    costs = scored.groupBy(*_TRIAL_KEYS, "alert_score").agg(
        total(F.when(is_alerted & is_fraud, F.col("n_rows"))).alias("n_caught"),
        n_false_positives.alias("n_false"),
        total(F.when(~is_alerted & is_fraud, F.col("n_rows"))).alias("n_missed"),
        (n_false_positives * false_alert_cost + false_negative_loss).alias(
            "total_cost"
        ),
    )
    return compute_ranking_metrics(scored, _TRIAL_KEYS, "n_rows").join(
        costs, list(_TRIAL_KEYS)
    )


def _select_min_cost_candidate(trials: DataFrame) -> DataFrame:
    candidate_cost = F.sum("total_cost").over(Window.partitionBy(*_CANDIDATE_KEYS))
    trials = materialize(trials.withColumn("cost_of_all_periods", candidate_cost))
    candidate = F.struct(*_CANDIDATE_KEYS)
    best = (
        trials.orderBy("cost_of_all_periods", *_CANDIDATE_KEYS)
        .limit(1)
        .select(candidate)
        .scalar()
    )
    return trials.withColumn("is_selected", candidate == best)
