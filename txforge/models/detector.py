"""Train fraud detectors on labelled payments and score later payments, using a time-based split.

The training set covers days up to `last_training_day`. The test set starts after the label delay,
when the last training labels would have arrived.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import (
    DEFAULT_RULES,
    DEFAULT_SEED,
    LABEL_DELAY_DAYS,
    LAST_TRAINING_DAY,
    FraudRules,
)
from txforge.models.classifiers import Features, fit_forest, with_predictions
from txforge.models.explanations import with_contributions
from txforge.models.features import (
    count_card_days,
    describe_with_label_delay,
    build_detector_features,
)
from txforge.sources.models import load_model, save_model
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize, resolve_output_dir

SCORING_COLUMNS = (
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_time_days",
)
ALERT_THRESHOLD = 0.5

# Fraud is upweighted by the square root of the class imbalance. At a fraud rate of a few percent,
# `ALERT_THRESHOLD` then corresponds to odds of about one in six, the break-even point for an alert.
DETECTOR_BALANCE = 0.5

_NEGLIGIBLE_CONTRIBUTION = 1e-9


def fit_detector(payments: DataFrame, features: Features, seed: int) -> PipelineModel:
    """Fit a model that scores how likely a payment is to be fraud (`tx_fraud` = 1)."""
    weight = count_card_days()
    return fit_forest(
        payments,
        features,
        "tx_fraud",
        evidence=weight,
        balance=DETECTOR_BALANCE,
        seed=seed,
    )


def train_fraud_detector(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    last_training_day: int = LAST_TRAINING_DAY,
    seed: int = DEFAULT_SEED,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Train and save a fraud detector, then score the test set with the reloaded model."""
    train_df, test_df = _load_train_test_features(
        spark, data_dir, last_training_day, rules
    )
    model_dir = f"{resolve_output_dir(spark, output_dir, 'detector')}/model"
    model = save_model(
        spark, fit_detector(train_df, build_detector_features(rules), seed), model_dir
    )
    return with_predictions(test_df, model).select(
        *SCORING_COLUMNS, "tx_fraud", "score"
    )


def classify_fraud_scenario(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_day: int = LAST_TRAINING_DAY,
    seed: int = DEFAULT_SEED,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each test payment's fraud scenario, to attribute alerts to the card or terminal."""
    train_df, test_df = _load_train_test_features(
        spark, data_dir, last_training_day, rules
    )
    features = build_detector_features(rules)
    weight = count_card_days()
    model = fit_forest(
        train_df, features, "tx_fraud_scenario", evidence=weight, seed=seed
    )
    predicted = F.col("predicted").alias("predicted_scenario")
    return with_predictions(test_df, model).select(
        *SCORING_COLUMNS, "tx_fraud_scenario", predicted
    )


def explain_fraud_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    detector_dir: str | None = None,
    n_reasons: int = 3,
    alert_score: float = ALERT_THRESHOLD,
    last_training_day: int = LAST_TRAINING_DAY,
    seed: int = DEFAULT_SEED,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the features that contribute most to each alert's score.

    The result has one row per alert and reason, ranked by `contribution`: the feature's share of
    the score increase over a baseline of an average genuine payment with no risk signals. The
    top-ranked reason is included even if no feature increased the score.

    Args:
        detector_dir: The `output_dir` of `train_fraud_detector`. If omitted, the same detector
            is retrained.
    """
    model = load_model(spark, f"{detector_dir}/model") if detector_dir else None
    if detector_dir and model is None:
        raise FileNotFoundError(f"{detector_dir} holds no trained detector")
    train_df, test_df = _load_train_test_features(
        spark, data_dir, last_training_day, rules
    )
    features = build_detector_features(rules)
    model = model or fit_detector(train_df, features, seed)
    alerts = materialize(
        with_predictions(test_df, model).filter(F.col("score") > alert_score)
    )

    genuine_df = train_df.filter((F.col("tx_fraud") == 0) & (F.col("tx_amount") > 0))
    baseline = {
        "tx_amount": genuine_df.agg(F.avg("tx_amount")).first()[0],
        "amount_ratio": 1.0,
    }
    explained_df = with_contributions(
        alerts, model, features, dict.fromkeys(features) | baseline
    )
    reasons = (
        F.struct(
            F.col(f"{name}_contribution").alias("contribution"),
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("feature_value"),
        )
        for name in features
    )
    top_reasons = F.slice(F.sort_array(F.array(*reasons), asc=False), 1, n_reasons)
    return (
        explained_df.select("*", F.posexplode(top_reasons).alias("place", "reason"))
        .filter(
            (F.col("place") == 0)
            | (F.col("reason.contribution") > _NEGLIGIBLE_CONTRIBUTION)
        )
        .select(
            *SCORING_COLUMNS,
            "tx_fraud",
            "score",
            (F.col("place") + 1).alias("rank_no"),
            "reason.feature",
            "reason.feature_value",
            "reason.contribution",
        )
    )


def split_by_day(
    payments: DataFrame, last_training_day: int
) -> tuple[DataFrame, DataFrame]:
    """Split payments into training and test sets, separated by the label delay."""
    day = F.col("tx_time_days")
    return payments.filter(day <= last_training_day), payments.filter(
        day > last_training_day + LABEL_DELAY_DAYS
    )


def _load_train_test_features(
    spark: SparkSession, data_dir: str, last_training_day: int, rules: FraudRules
) -> tuple[DataFrame, DataFrame]:
    return split_by_day(
        describe_with_label_delay(TableReader(spark, data_dir), rules),
        last_training_day,
    )
