"""Label payments with their fraud scenario."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txforge.domain import DEFAULT_RULES, ENTITY_TYPES, FraudRules, EntityType
from txforge.functions.scenarios import fraud_flag, fraud_scenario, labelled_amount
from txforge.operators.bloom import lookup_with_bloom_filter
from txforge.operators.marks import Coverage, expand_days, flag_covered
from txforge.operators.rows import COPIES_PER_CHUNK, repeat_in_place, replicate_rows
from txforge.sources.reports import CompromiseReports
from txforge.sources.workspace import materialize, materialize_if_large

HIT_COLUMNS = ("customer_hit", "terminal_hit", "amount_hit")


def flag_compromised(
    payments: DataFrame,
    reports: CompromiseReports,
    entity_types: Sequence[EntityType] = ENTITY_TYPES,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Add `<entity>_hit` per entity type, true if that entity was compromised on the payment day."""
    coverages = (
        Coverage(
            reports.marks(entity),
            entity.id,
            {f"{entity.name}_hit": range(rules.days(entity))},
        )
        for entity in entity_types
    )
    return flag_covered(payments, *coverages)


def flag_rule_hits(
    payments: DataFrame, reports: CompromiseReports, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Add the three non-null `HIT_COLUMNS`, which indicate the rules that a payment triggers."""
    return _flag_large_amount(
        flag_compromised(payments, reports, ENTITY_TYPES, rules), rules
    )


def label_payments(
    payments: DataFrame, reports: CompromiseReports, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Add `tx_fraud_scenario` and `tx_fraud`, and scale up the amounts on compromised cards.

    Each input row produces exactly one output row.
    """
    return _label_hits(flag_rule_hits(payments, reports, rules), rules)


def label_payments_per_match(
    payments: DataFrame, reports: CompromiseReports, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Label like `label_payments`, but repeat a payment for each combination of matching marks.

    This reproduces the fan-out of plain left joins to daily compromise lists, for reconciliation
    with data that was labelled that way.
    """
    marked_days = _expand_marked_days(reports, rules)
    max_copies = math.prod(
        df.agg(F.max("n_marks")).first()[0] or 1 for df in marked_days.values()
    )
    repeat_fn = repeat_in_place if max_copies <= COPIES_PER_CHUNK else replicate_rows
    labelled = _label_and_count_matches(payments, marked_days, rules)
    return repeat_fn(labelled, F.col("n_matches"), "_copy").drop("_copy", "n_matches")


def label_and_count_matches(
    payments: DataFrame, reports: CompromiseReports, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Label each payment once and add `n_matches`, its row count in `label_payments_per_match`."""
    return _label_and_count_matches(
        payments, _expand_marked_days(reports, rules), rules
    )


def with_earliest_marks(
    payments: DataFrame,
    marks: Mapping[EntityType, DataFrame],
    column: str,
    rules: FraudRules,
) -> DataFrame:
    """Add `<entity>_<column>`, the minimum `column` over the marks covering a payment, or null."""
    tables = []
    for entity, entity_marks in marks.items():
        days = expand_days(
            entity_marks.select(entity.id, "start_day", column),
            entity.id,
            rules.days(entity),
        )
        days = days.drop("n_marks").toDF(
            entity.id, "tx_time_days", f"{entity.name}_{column}"
        )
        tables.append((materialize_if_large(days), [entity.id, "tx_time_days"]))
    return lookup_with_bloom_filter(payments, tables)


def label_compromised(
    flagged: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Label payments that already have the `customer_hit` and `terminal_hit` columns."""
    return _label_hits(_flag_large_amount(flagged, rules), rules)


def _expand_marked_days(
    reports: CompromiseReports, rules: FraudRules
) -> dict[EntityType, DataFrame]:
    return {
        entity: materialize(
            expand_days(reports.marks(entity), entity.id, rules.days(entity))
        )
        for entity in ENTITY_TYPES
    }


def _label_and_count_matches(
    payments: DataFrame, marked_days: Mapping[EntityType, DataFrame], rules: FraudRules
) -> DataFrame:
    count_cols = {entity: f"_{entity.name}_marks" for entity in ENTITY_TYPES}
    tables = [
        (
            marked_days[entity].toDF(entity.id, "tx_time_days", count_col),
            [entity.id, "tx_time_days"],
        )
        for entity, count_col in count_cols.items()
    ]
    hits = {
        f"{entity.name}_hit": F.col(count_col).isNotNull()
        for entity, count_col in count_cols.items()
    }
    n_matches = math.prod(
        F.coalesce(count_col, F.lit(1)) for count_col in count_cols.values()
    )
    labelled = label_compromised(
        lookup_with_bloom_filter(payments, tables).withColumns(hits), rules
    )
    return labelled.withColumn("n_matches", n_matches).drop(*count_cols.values())


def _flag_large_amount(payments: DataFrame, rules: FraudRules) -> DataFrame:
    is_large = F.coalesce(F.col("tx_amount") > rules.threshold, F.lit(False))
    return payments.withColumn("amount_hit", is_large)


def _label_hits(flagged: DataFrame, rules: FraudRules) -> DataFrame:
    scenario = fraud_scenario(*map(F.col, HIT_COLUMNS))
    labels = {
        "tx_amount": labelled_amount(scenario, F.col("tx_amount"), rules.factor),
        "tx_fraud_scenario": scenario,
        "tx_fraud": fraud_flag(scenario),
    }
    return flagged.withColumns(labels).drop(*HIT_COLUMNS)
