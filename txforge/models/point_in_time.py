"""Build point-in-time features using only the data loaded by the day of each payment.

A payment enters the histories on its load day. It counts as fraud, and its amount as inflated,
only once a matching report has been loaded. Late-arriving data can therefore change a past day,
so history is recomputed for each as-of day. This is done only for the few days that follow a risk
signal, using one row per entity, day and combination of load days. Payments far from any signal
are filtered out before aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txforge.domain import (
    CUSTOMER,
    DEFAULT_RULES,
    ENTITY_TYPES,
    LABEL_DELAY_DAYS,
    TERMINAL,
    FraudRules,
    EntityType,
)
from txforge.functions.common import total
from txforge.models.features import HIGH_RATIO, RECENT_DAYS
from txforge.operators.bloom import lookup_with_bloom_filter
from txforge.operators.joins import lookup
from txforge.operators.labelling import label_compromised, with_earliest_marks
from txforge.operators.marks import join_periods, merge_periods, filter_near_signals
from txforge.sources.schemas import LABELLED_PAYMENT_SCHEMA
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize, materialize_as_table

_DAY_COLUMN = "tx_time_days"
_LOAD_DAY_COLUMNS = ("load_day", "customer_load_day", "terminal_load_day")
_FLAG_COLUMNS = ("is_high", "is_high_if_raised", "is_large")


def describe_payments(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Return labelled payments with point-in-time features for model training.

    Each payment carries its final amount and labels. Its `card_` and `terminal_` features are
    unaffected by payments or reports loaded after its day, and are null when the corresponding
    card or terminal had no risk signal.
    """
    tables = TableReader(spark, data_dir)
    marks = {
        entity: tables.reports.marks(entity, "load_day") for entity in ENTITY_TYPES
    }
    profiles = tables.customers.filter(F.col("mean_amount") > 0).select(
        CUSTOMER.id, "mean_amount"
    )
    marked_df = with_earliest_marks(tables.transactions, marks, "load_day", rules)
    payments = materialize_as_table(lookup(marked_df, profiles, [CUSTOMER.id]))
    histories = [
        (materialize(_build_card_history(payments, rules)), [CUSTOMER.id, _DAY_COLUMN]),
        (
            materialize(_build_terminal_history(payments, rules)),
            [TERMINAL.id, _DAY_COLUMN],
        ),
    ]

    hit_flags = {
        f"{entity.name}_hit": F.isnotnull(f"{entity.name}_load_day")
        for entity in ENTITY_TYPES
    }
    labelled_df = label_compromised(payments.withColumns(hit_flags), rules).select(
        *LABELLED_PAYMENT_SCHEMA.names,
        F.try_divide("tx_amount", "mean_amount").alias("amount_ratio"),
    )
    return lookup_with_bloom_filter(labelled_df.drop("tx_time_seconds"), histories)


def _build_card_history(payments: DataFrame, rules: FraudRules) -> DataFrame:
    """Build features for card-days with a known high payment within one compromise duration."""
    is_signal = F.expr("is_high OR is_high_if_raised AND customer_load_day IS NOT NULL")
    compromise_days = rules.customer_days
    snapshots = _build_lookback_snapshots(
        _select_history_inputs(payments, rules),
        is_signal,
        CUSTOMER,
        range(compromise_days),
        range(2 * compromise_days + 1),
    )
    age = F.col("age")
    high_age = F.when(F.col("is_high"), F.col("age"))

    def compute_high_share(condition: Column) -> Column:
        n_rated = F.when(condition, F.col("n_rated"))
        return F.try_divide(total(F.when(F.col("is_high"), n_rated)), F.sum(n_rated))

    history = snapshots.groupBy(CUSTOMER.id, _DAY_COLUMN).agg(
        compute_high_share(age == 0).alias("card_high_share_today"),
        compute_high_share(age.between(1, RECENT_DAYS)).alias(
            "card_high_share_recently"
        ),
        F.max(high_age).alias("card_days_since_first_high"),
        F.min(high_age).alias("days_since_last_high"),
    )
    return history.filter(F.col("days_since_last_high") < compromise_days).drop(
        "days_since_last_high"
    )


def _build_terminal_history(payments: DataFrame, rules: FraudRules) -> DataFrame:
    """Build features for terminal-days on which the latest payments were all known to be fraud.

    The lookback window spans two compromise durations, offset by the label delay. A streak requires
    a victim: a reported payment whose amount, inflated or not, does not explain the fraud.
    """
    is_card_signal = F.isnotnull("customer_load_day") & ~F.col("is_high_if_raised")
    is_terminal_signal = F.isnotnull("terminal_load_day") & ~F.col("is_high")
    is_signal = (is_card_signal | is_terminal_signal) & ~F.col("is_large")
    lookback_ages = range(
        LABEL_DELAY_DAYS, LABEL_DELAY_DAYS + 2 * rules.terminal_days + 1
    )
    is_fraud = F.col("is_reported") | F.col("is_large")
    is_victim = is_fraud & ~F.col("is_high") & ~F.col("is_large")
    min_victim_id, max_victim_id = (
        F.when(is_victim, F.col(name)) for name in ("first_card", "last_card")
    )
    age = F.col("age")
    # Days without a signal have no victims, so they are grouped into one row with a null age.
    daily_stats = (
        _build_lookback_snapshots(
            _select_history_inputs(payments, rules),
            is_signal,
            TERMINAL,
            lookback_ages,
            lookback_ages,
        )
        .groupBy(
            TERMINAL.id, _DAY_COLUMN, F.when(F.col("day_has_sign"), age).alias("age")
        )
        .agg(
            F.min(F.when(~is_fraud, age)).alias("genuine_age"),
            F.zeroifnull(
                1 + (F.min(min_victim_id) < F.max(max_victim_id)).cast("int")
            ).alias("n_victims"),
        )
    )

    has_genuine = F.isnotnull("genuine_age")
    n_victims = F.col("n_victims")
    last_genuine_age = F.min("genuine_age").over(
        Window.partitionBy(TERMINAL.id, _DAY_COLUMN)
    )
    in_streak = F.col("cleared_age").isNull() | (age < F.col("cleared_age"))
    fraud_age = F.when(~has_genuine & (n_victims > 0), age)
    history = (
        daily_stats.withColumn("cleared_age", last_genuine_age)
        .groupBy(TERMINAL.id, _DAY_COLUMN)
        .agg(
            F.sum(F.when(in_streak, n_victims)).alias("terminal_fraud_streak"),
            F.max(fraud_age).alias("terminal_days_since_first_fraud"),
            F.min("cleared_age").alias("terminal_days_since_genuine"),
        )
    )
    return history.filter(F.col("terminal_fraud_streak") > 0)


def _select_history_inputs(payments: DataFrame, rules: FraudRules) -> DataFrame:
    """Select the columns needed for history features, replacing the amount with boolean flags."""
    amount = F.col("tx_amount")
    mean_amount = F.col("mean_amount")
    conditions = {
        "is_high": F.try_divide(amount, mean_amount) > HIGH_RATIO,
        "is_high_if_raised": F.try_divide(amount * rules.factor, mean_amount)
        > HIGH_RATIO,
        "is_large": amount > rules.threshold,
    }
    flags = (
        condition.eqNullSafe(True).alias(name) for name, condition in conditions.items()
    )
    has_ratio = F.try_divide(amount, mean_amount).isNotNull().alias("is_rated")
    return payments.select(
        CUSTOMER.id, TERMINAL.id, _DAY_COLUMN, *_LOAD_DAY_COLUMNS, *flags, has_ratio
    )


def _records(payments: DataFrame, entity: EntityType) -> DataFrame:
    """Aggregate payments by entity, day, load days and flags.

    Payments in the same group are equivalent on every as-of day.
    """
    grouped = payments.groupBy(
        entity.id, _DAY_COLUMN, *_LOAD_DAY_COLUMNS, *_FLAG_COLUMNS
    )
    card_id_bounds = F.min(CUSTOMER.id).alias("first_card"), F.max(CUSTOMER.id).alias(
        "last_card"
    )
    return materialize(
        grouped.agg(F.count_if("is_rated").alias("n_rated"), *card_id_bounds)
    )


def _build_lookback_snapshots(
    payments: DataFrame,
    is_signal: Column,
    entity: EntityType,
    signal_ages: range,
    lookback_ages: range,
) -> DataFrame:
    """Snapshot the records as of each day when an `is_signal` record's age is in `signal_ages`.

    `tx_time_days` becomes the as-of day, and `age` is the record's age in days, within
    `lookback_ages`. `day_has_sign` is true if any record with the same entity and age is a signal.
    """
    day_offsets = range(signal_ages[0] - lookback_ages[-1], signal_ages[-1] + 1)
    records = _records(
        filter_near_signals(payments, is_signal, entity.id, day_offsets), entity
    )
    period_starts = records.filter(is_signal).select(
        entity.id, (F.col(_DAY_COLUMN) + signal_ages[0]).alias("start_day")
    )
    signal_period_records = join_periods(
        records, merge_periods(period_starts, entity.id, len(signal_ages)), entity.id
    )
    as_of_day = F.col("today")
    lookback_periods = materialize(
        signal_period_records.select(
            entity.id, F.col(_DAY_COLUMN).alias("today")
        ).distinct()
    )
    lookback_periods = lookback_periods.withColumns(
        {
            "start_day": as_of_day - lookback_ages[-1],
            "end_day": as_of_day - lookback_ages[0],
        }
    )

    is_inflated = F.col("customer_load_day") <= as_of_day
    as_of_cols = {
        "age": as_of_day - F.col(_DAY_COLUMN),
        _DAY_COLUMN: as_of_day,
        "is_high": F.when(is_inflated, F.col("is_high_if_raised")).otherwise(
            F.col("is_high")
        ),
        "is_reported": (F.least(*_LOAD_DAY_COLUMNS[1:]) <= as_of_day).eqNullSafe(True),
    }
    entity_day_window = Window.partitionBy(entity.id, _DAY_COLUMN)
    records = records.withColumn(
        "day_has_sign", F.bool_or(is_signal).over(entity_day_window)
    )
    loaded_records = join_periods(records, lookback_periods, entity.id).filter(
        F.col("load_day") <= as_of_day
    )
    return loaded_records.withColumns(as_of_cols)
