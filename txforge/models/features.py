"""Build detector features from the data available on the day of each payment.

Features use the card's profile, all payments up to that day, and the fraud labels available after
the label delay. Compromise lists and fraud scenarios are not exposed to the detector.

Histories are aggregated per card and day or per terminal and day, so even a hot key adds only one
row per calendar day. Payments unrelated to any risk signal are filtered out before aggregation,
and only the few days with a signal are joined back to the payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txforge.domain import (
    CUSTOMER,
    DEFAULT_RULES,
    LABEL_DELAY_DAYS,
    TERMINAL,
    FraudRules,
)
from txforge.functions.common import all_present
from txforge.models.classifiers import Features
from txforge.operators.bloom import lookup_with_bloom_filter
from txforge.operators.joins import lookup
from txforge.operators.labelling import label_payments
from txforge.operators.marks import filter_near_signals
from txforge.sources.tables import TableReader
from txforge.sources.workspace import (
    materialize,
    materialize_as_table,
    materialize_if_large,
)

# A payment counts as high above this multiple of the card's mean (three standard deviations out).
HIGH_RATIO = 2.5
RATIO_EDGES = (0, 1, 1.5, 2, 2.25, HIGH_RATIO, 3, 4)
RECENT_DAYS = 5

_DAY = "tx_time_days"


def build_payment_features(rules: FraudRules = DEFAULT_RULES) -> Features:
    """Return bin edges for the features that need only the payment and its card's profile."""
    return {
        "tx_amount": _scale_edges(rules.threshold, 0, 0.125, 0.25, 0.5, 0.75, 1, 1.5),
        "amount_ratio": RATIO_EDGES,
    }


def build_detector_features(rules: FraudRules = DEFAULT_RULES) -> Features:
    """Return bin edges for all features, including those added by `with_history_features`.

    Edges measured in days scale with the compromise durations in `rules`.
    """
    return {
        **build_payment_features(rules),
        "card_high_share_today": (0, 0.34, 0.67),
        "card_high_share_recently": (0, 0.34, 0.67),
        "card_days_since_first_high": _scale_edges(
            rules.customer_days - 1, 0, 0.5, 0.75, 1
        ),
        "terminal_fraud_streak": (0, 1, 2, 4),
        "terminal_days_since_first_fraud": _scale_edges(
            rules.terminal_days - 1, 0, 0.5, 0.75, 0.9, 1
        ),
        "terminal_days_since_genuine": _scale_edges(
            rules.terminal_days, 0, 1, 1.25, 1.5
        ),
    }


def count_card_days(condition: Column | bool = True) -> Column:
    """Return an aggregate that approximately counts distinct card-days (about 10% error).

    Weighting patterns by this count keeps duplicates or a single very active card from dominating.
    """
    return F.approx_count_distinct(
        F.when(F.lit(condition), F.xxhash64(CUSTOMER.id, _DAY)), 0.1
    )


def describe_with_label_delay(
    tables: TableReader, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Label payments and add features, assuming every label is available after the label delay.

    This ignores when payments and reports actually arrived; `point_in_time` accounts for that.
    """
    labelled_df = label_payments(tables.payments, tables.reports, rules).drop(
        "tx_time_seconds"
    )
    return with_history_features(
        with_amount_ratio(labelled_df, tables.customers), rules
    )


def with_amount_ratio(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `amount_ratio`: the amount divided by the card's mean, or null without a valid profile."""
    profiles = customers.filter(F.col("mean_amount") > 0).select(
        CUSTOMER.id, "mean_amount"
    )
    return (
        lookup(payments, profiles, [CUSTOMER.id])
        .withColumn("amount_ratio", F.try_divide("tx_amount", "mean_amount"))
        .drop("mean_amount")
    )


def with_history_features(
    payments: DataFrame,
    rules: FraudRules = DEFAULT_RULES,
    delay_days: int = LABEL_DELAY_DAYS,
) -> DataFrame:
    """Add the `card_` and `terminal_` features to payments with `tx_fraud` and `amount_ratio`.

    The features are null when the corresponding card or terminal has no risk signal.
    """
    payments = materialize_as_table(payments)
    histories = [
        (_build_card_history(payments, rules), [CUSTOMER.id, _DAY]),
        (_build_terminal_history(payments, rules, delay_days), [TERMINAL.id, _DAY]),
    ]
    return lookup_with_bloom_filter(
        payments, [(materialize(history), keys) for history, keys in histories]
    )


def _build_card_history(payments: DataFrame, rules: FraudRules) -> DataFrame:
    """Build features for card-days with a high payment in the last `rules.customer_days` days."""
    flagged_df = payments.select(CUSTOMER.id, _DAY, _is_high_ratio().alias("is_high"))
    daily_counts = (
        filter_near_signals(
            flagged_df,
            F.col("is_high"),
            CUSTOMER.id,
            range(-RECENT_DAYS, rules.customer_days),
        )
        .groupBy(CUSTOMER.id, _DAY)
        .agg(F.count("is_high").alias("n_rated"), F.count_if("is_high").alias("n_high"))
    )
    card_window = Window.partitionBy(CUSTOMER.id).orderBy(_DAY)
    recent_window = card_window.rangeBetween(-RECENT_DAYS, -1)
    lookback_window = card_window.rangeBetween(-2 * rules.customer_days, 0)
    high_day = F.when(F.col("n_high") > 0, F.col(_DAY))
    recent_share = F.try_divide(
        F.sum("n_high").over(recent_window), F.sum("n_rated").over(recent_window)
    )
    history = daily_counts.select(
        CUSTOMER.id,
        _DAY,
        F.try_divide("n_high", "n_rated").alias("card_high_share_today"),
        recent_share.alias("card_high_share_recently"),
        (F.col(_DAY) - F.min(high_day).over(lookback_window)).alias(
            "card_days_since_first_high"
        ),
        (F.col(_DAY) - F.max(high_day).over(lookback_window)).alias(
            "days_since_last_high"
        ),
    )
    has_signal = F.col("days_since_last_high") < rules.customer_days
    return history.filter(has_signal).drop("days_since_last_high")


def _build_terminal_history(
    payments: DataFrame, rules: FraudRules, delay_days: int
) -> DataFrame:
    """Build features for terminal-days on which the latest labelled payments were all fraud.

    The streak counts defrauded cards since the last day with a genuine payment, capped at two per
    day. Fraud explained by the amount alone is excluded, since it is not evidence of a compromised
    terminal.
    """
    is_fraud = F.col("tx_fraud") == 1
    has_genuine = F.col("is_cleared")
    day = F.col(_DAY)
    is_amount_outlier = (
        _is_high_ratio() | (F.col("tx_amount") > rules.threshold)
    ).eqNullSafe(True)
    victim_id = F.when(is_fraud & ~is_amount_outlier, F.col(CUSTOMER.id)).alias(
        "victim"
    )
    valid_df = payments.filter(all_present(TERMINAL.id, _DAY))
    terminal_payments = valid_df.select(TERMINAL.id, _DAY, "tx_fraud", victim_id)
    flagged_terminals = terminal_payments.filter("victim IS NOT NULL").select(
        TERMINAL.id, F.lit(True).alias("is_hit")
    )
    n_victims = F.zeroifnull(1 + (F.min("victim") < F.max("victim")).cast("int"))
    daily_stats = (
        lookup_with_bloom_filter(
            terminal_payments,
            [(materialize_if_large(flagged_terminals.distinct()), [TERMINAL.id])],
        )
        .filter("is_hit")
        .groupBy(TERMINAL.id, _DAY)
        .agg(F.bool_or(~is_fraud).alias("is_cleared"), n_victims.alias("n_victims"))
    )
    terminal_window = Window.partitionBy(TERMINAL.id).orderBy(_DAY)
    labelled_window = terminal_window.rangeBetween(
        Window.unboundedPreceding, -delay_days
    )
    lookback_window = terminal_window.rangeBetween(
        -2 * rules.terminal_days - delay_days, -delay_days
    )
    victims_at_reset = F.max(F.when(has_genuine, F.col("n_so_far")).otherwise(0)).over(
        labelled_window
    )
    fraud_day = F.when(~has_genuine & (F.col("n_victims") > 0), day)
    history = daily_stats.withColumn(
        "n_so_far", F.sum("n_victims").over(terminal_window)
    ).select(
        TERMINAL.id,
        _DAY,
        (F.max("n_so_far").over(labelled_window) - victims_at_reset).alias(
            "terminal_fraud_streak"
        ),
        (day - F.min(fraud_day).over(lookback_window)).alias(
            "terminal_days_since_first_fraud"
        ),
        (day - F.max(F.when(has_genuine, day)).over(labelled_window)).alias(
            "terminal_days_since_genuine"
        ),
    )
    return history.filter(F.col("terminal_fraud_streak") > 0)


def _scale_edges(scale: float, *multiples: float) -> list[float]:
    return [scale * multiple for multiple in multiples]


def _is_high_ratio() -> Column:
    return F.col("amount_ratio") > HIGH_RATIO
