"""Retrospectively infer the days on which a card was compromised, using only spending data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txforge.domain import (
    CUSTOMER,
    DEFAULT_RULES,
    DEFAULT_SEED,
    LAST_TRAINING_DAY,
    FraudRules,
)
from txforge.functions.common import all_present
from txforge.models.classifiers import Features, fit_forest, with_predictions
from txforge.models.features import HIGH_RATIO, RATIO_EDGES
from txforge.operators.labelling import flag_compromised
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize

CARD_DAY_FEATURES: Features = {
    "level": RATIO_EDGES,
    "previous_level": (0, 1.75, HIGH_RATIO, 4),
    "next_level": (0, 1.75, HIGH_RATIO, 4),
    "high_days_before": (0, 1, 3),
    "high_days_after": (0, 1, 3),
}

_DAY_COLUMN = "tx_time_days"


def with_card_day_features(
    card_days: DataFrame, customers: DataFrame, compromise_days: int
) -> DataFrame:
    """Add `CARD_DAY_FEATURES` to a DataFrame of mean `amount` per card and day.

    `level` is the ratio of the day's amount to the card's profile mean, falling back to the card's
    median daily amount. The other features cover neighbouring days that could fall within the same
    compromise period of length `compromise_days`.
    """
    profiles = customers.filter(F.col("mean_amount") > 0).select(
        CUSTOMER.id, "mean_amount"
    )
    card_window = Window.partitionBy(CUSTOMER.id).orderBy(_DAY_COLUMN)
    unprofiled_amount = F.when(F.col("mean_amount").isNull(), F.col("amount"))
    card_median = F.median(unprofiled_amount).over(Window.partitionBy(CUSTOMER.id))
    level = F.try_divide("amount", F.coalesce("mean_amount", card_median))

    n_high = F.count_if(F.col("level") > HIGH_RATIO)
    window_features = {
        "high_days_before": n_high.over(
            card_window.rangeBetween(min(1 - compromise_days, -1), -1)
        ),
        "high_days_after": n_high.over(
            card_window.rangeBetween(1, max(compromise_days - 1, 1))
        ),
    }
    for name, offset_fn in (("previous_level", F.lag), ("next_level", F.lead)):
        is_in_range = (
            F.abs(offset_fn(_DAY_COLUMN).over(card_window) - F.col(_DAY_COLUMN))
            < compromise_days
        )
        window_features[name] = F.when(
            is_in_range, offset_fn("level").over(card_window)
        )
    # The sort-merge join partitions and sorts by card, which the window functions need anyway.
    return (
        card_days.join(profiles.hint("merge"), CUSTOMER.id, "left")
        .withColumn("level", level)
        .withColumns(window_features)
        .drop("mean_amount")
    )


def infer_compromised_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_day: int = LAST_TRAINING_DAY,
    seed: int = DEFAULT_SEED,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Train a compromised card-day classifier and apply it to days after `last_training_day`.

    A day that is `predicted` but not `is_compromised` may indicate a missing report.
    """
    tables = TableReader(spark, data_dir)
    amount = F.col("tx_amount")
    card_days = (
        tables.transactions.filter(all_present(CUSTOMER.id, _DAY_COLUMN))
        .groupBy(CUSTOMER.id, _DAY_COLUMN)
        .agg(F.avg(F.when(amount != 0, F.abs(amount))).alias("amount"))
    )
    factor = F.when(F.col("is_compromised"), rules.factor).otherwise(1.0)
    labelled_df = (
        flag_compromised(card_days, tables.reports, [CUSTOMER], rules)
        .withColumnRenamed("customer_hit", "is_compromised")
        .withColumn("amount", F.col("amount") * factor)
    )
    features_df = materialize(
        with_card_day_features(labelled_df, tables.customers, rules.customer_days)
    )
    is_training = F.col(_DAY_COLUMN) <= last_training_day
    model = fit_forest(
        features_df.filter(is_training), CARD_DAY_FEATURES, "is_compromised", seed=seed
    )
    return with_predictions(features_df.filter(~is_training), model).select(
        CUSTOMER.id, _DAY_COLUMN, "is_compromised", F.col("predicted").cast("boolean")
    )
