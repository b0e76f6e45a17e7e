"""Control a dataset's class imbalance through the number of ids compromised per day."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txforge.domain import (
    CUSTOMER,
    DEFAULT_RULES,
    DEFAULT_SEED,
    ENTITY_TYPES,
    TERMINAL,
    FraudRules,
    EntityType,
)
from txforge.functions.draws import KeyedRandom
from txforge.operators.joins import lookup
from txforge.operators.labelling import label_payments, with_earliest_marks
from txforge.operators.ordering import number_rows, with_running_totals
from txforge.operators.rows import replicate_rows, union_entity_kinds
from txforge.plans.generation.compromises import LIST_FOLDERS
from txforge.sources import csv, layout
from txforge.sources.reports import CompromiseReports
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize, resolve_output_dir

_GROWTH_FACTOR = 4


def compromise_to_target_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    target_rate: float = 0.1,
    terminals_per_day: int = 0,
    customers_per_day: int = 0,
    seed: int = DEFAULT_SEED,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Compromise the fewest terminals and cards per day needed for a fraud rate of `target_rate`.

    Ids are sampled in a deterministic order per entity type and day with payments, so the sample
    for a higher target includes that of a lower one. The sample size is capped by the smaller
    profile table. Setting either per-day count overrides the target. Overwrites both compromise
    lists and the resulting labelled payments in `output_dir`.

    Returns:
        (kind, start_day, pick_no, entity_id, fraud_rate), where `fraud_rate` is the cumulative rate
        from all sampled ids up to and including `pick_no`.
    """
    tables = TableReader(spark, data_dir)
    days = materialize(
        tables.payments.select("tx_time_days").toDF("start_day").dropna().distinct()
    )
    samplers = {
        kind: _DailyIdSampler(tables.profiles(kind), kind, days, seed)
        for kind in ENTITY_TYPES
    }

    def sample_and_evaluate(
        daily_counts: Mapping[EntityType, int],
    ) -> tuple[dict[EntityType, DataFrame], DataFrame]:
        samples = {
            kind: sampler.draw(daily_counts[kind]) for kind, sampler in samplers.items()
        }
        return samples, _compute_fraud_rates(
            tables.payments, samples, max(daily_counts.values()), rules
        )

    if required_size := max(terminals_per_day, customers_per_day):
        samples, rates = sample_and_evaluate(
            {TERMINAL: terminals_per_day, CUSTOMER: customers_per_day}
        )
    else:
        max_size = min(sampler.size for sampler in samplers.values())
        sample_size = math.ceil(max_size * target_rate / rules.terminal_days)
        while True:
            sample_size = min(max(sample_size, 1) * _GROWTH_FACTOR, max_size)
            samples, rates = sample_and_evaluate(
                dict.fromkeys(ENTITY_TYPES, sample_size)
            )
            qualifying_rates = rates.filter(
                (F.col("pick_no") > 0) & (F.col("fraud_rate") >= target_rate)
            )
            if (
                required_size := qualifying_rates.agg(F.min("pick_no")).first()[0]
                or max_size
            ) <= sample_size:
                break

    selected = {
        kind: samples[kind].filter(F.col("pick_no") <= required_size)
        for kind in ENTITY_TYPES
    }
    _write_dataset(
        tables.payments,
        selected,
        resolve_output_dir(spark, output_dir, "compromises"),
        rules,
    )
    compromises = union_entity_kinds(
        lambda kind: selected[kind].select("start_day", "pick_no", kind.id)
    )
    return lookup(compromises, rates, ["pick_no"])


class _DailyIdSampler:
    """Samples ids of one entity type for each day, without replacement within a day."""

    def __init__(
        self, profiles: DataFrame, kind: EntityType, days: DataFrame, seed: int
    ) -> None:
        self._numbered = number_rows(profiles.select(kind.id), [kind.id], "position")
        self.size = self._numbered.count()
        self._days = days
        self._position = (
            KeyedRandom(seed, "start_day", "draw_no").index(kind.name, self.size) + 1
        )

    def draw(self, sample_size: int) -> DataFrame:
        """Return (start_day, pick_no, id) for each day's first `sample_size` distinct ids."""
        sample_size = min(sample_size, self.size)
        n_draws = 2 * sample_size + 16
        while True:
            draws = replicate_rows(self._days, F.lit(n_draws), "draw_no")
            unique_draws = draws.groupBy("start_day", self._position.alias("position"))
            unique_draws = materialize(
                unique_draws.agg(F.min("draw_no").alias("draw_no"))
            )
            if (
                unique_draws.groupBy("start_day")
                .count()
                .filter(F.col("count") < sample_size)
                .isEmpty()
            ):
                break
            n_draws *= _GROWTH_FACTOR
        pick_no = F.row_number().over(
            Window.partitionBy("start_day").orderBy("draw_no")
        )
        samples = unique_draws.withColumn("pick_no", pick_no).filter(
            F.col("pick_no") <= sample_size
        )
        return materialize(
            samples.join(self._numbered, "position").drop("position", "draw_no")
        )


def _compute_fraud_rates(
    payments: DataFrame,
    samples: Mapping[EntityType, DataFrame],
    sample_size: int,
    rules: FraudRules,
) -> DataFrame:
    """Compute (pick_no, fraud_rate) from 0 to `sample_size` in a single pass over the payments."""
    min_pick_no = F.least(*(f"{kind.name}_pick_no" for kind in ENTITY_TYPES))
    first_fraud_pick_no = F.when(F.col("tx_amount") > rules.threshold, 0).otherwise(
        min_pick_no
    )
    marked = with_earliest_marks(payments, samples, "pick_no", rules)
    incremental_counts = materialize(
        marked.groupBy(first_fraud_pick_no.alias("pick_no")).count()
    )
    n_payments = incremental_counts.agg(F.sum("count")).first()[0]

    pick_numbers = (
        payments.sparkSession.range(sample_size + 1)
        .select(F.col("id").cast("int"))
        .toDF("pick_no")
    )
    dense_counts = pick_numbers.join(incremental_counts, "pick_no", "left").fillna(0)
    totals = with_running_totals(dense_counts, ["pick_no"], {"n_fraud": "count"})
    return totals.select(
        "pick_no", F.try_divide("n_fraud", F.lit(n_payments)).alias("fraud_rate")
    )


def _write_dataset(
    payments: DataFrame,
    samples: Mapping[EntityType, DataFrame],
    root: str,
    rules: FraudRules,
) -> None:
    """Write compromise reports with two sampled ids each, and the payments labelled from them."""

    def write_reports(kind: EntityType) -> DataFrame:
        sample_index = F.col("pick_no") - 1
        id_columns = (
            F.max(F.when(sample_index % 2 == column_index, F.col(kind.id))).alias(name)
            for column_index, name in enumerate(kind.report_ids)
        )
        reports = (
            samples[kind]
            .groupBy("start_day", F.floor(sample_index / 2))
            .agg(*id_columns)
        )
        return csv.write_report_list(reports, f"{root}/{LIST_FOLDERS[kind]}", kind)

    reports = CompromiseReports(
        terminals=write_reports(TERMINAL), customers=write_reports(CUSTOMER)
    )
    labelled = label_payments(payments, reports, rules)
    csv.write_labelled(labelled, f"{root}/{layout.LABELLED_TRANSACTIONS}", "overwrite")
