"""Class balance and fraud counts by rule, time period and terminal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import CUSTOMER, DEFAULT_RULES, SCENARIOS, TERMINAL, FraudRules
from txforge.functions.calendar import week_number
from txforge.functions.common import all_present, total
from txforge.functions.scenarios import fraud_scenario
from txforge.operators.labelling import HIT_COLUMNS, flag_rule_hits, label_payments
from txforge.operators.marks import Coverage, flag_covered
from txforge.operators.ordering import top_k_per_group
from txforge.sources.tables import TableReader


def daily_class_balance(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Report the class imbalance per day: transactions, frauds by scenario and fraud amount."""
    tables = TableReader(spark, data_dir)
    scenario = F.col("tx_fraud_scenario")
    return (
        label_payments(tables.payments, tables.reports, rules)
        .groupBy("tx_time_days")
        .agg(
            F.count("*").alias("n_tx"),
            *(
                F.count_if(scenario == n).alias(f"n_scenario_{n}")
                for n in SCENARIOS[1:]
            ),
            F.avg("tx_fraud").alias("fraud_rate"),
            total(F.when(F.col("tx_fraud") == 1, F.col("tx_amount"))).alias(
                "fraud_amount"
            ),
        )
    )


def rule_overlap(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Count payments per combination of rule hits, which the scenario label alone does not show."""
    tables = TableReader(spark, data_dir)
    return (
        flag_rule_hits(tables.payments, tables.reports, rules)
        .groupBy(*HIT_COLUMNS)
        .agg(
            fraud_scenario(*map(F.col, HIT_COLUMNS)).alias("scenario"),
            F.count("*").alias("n_tx"),
            total("tx_amount").alias("total_amount"),
        )
    )


def rule_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[int] = (150, 220, 300),
    terminal_days: Sequence[int] = (14, 28, 56),
    customer_days: Sequence[int] = (7, 14, 28),
) -> DataFrame:
    """Count payments per scenario for every combination of amount threshold and window lengths.

    A single pass counts payments by the candidate rules they trigger. The full parameter grid is
    then evaluated on that small aggregate.
    """
    tables = TableReader(spark, data_dir)
    param_grid = {
        "threshold": thresholds,
        "terminal_days": terminal_days,
        "customer_days": customer_days,
    }
    coverages = []
    for entity_type, lengths in ((CUSTOMER, customer_days), (TERMINAL, terminal_days)):
        windows = {
            f"{entity_type.name}_days_{length}": range(length) for length in lengths
        }
        coverages.append(
            Coverage(tables.reports.marks(entity_type), entity_type.id, windows)
        )
    flagged = flag_covered(tables.payments, *coverages).withColumns(
        {f"threshold_{value}": F.col("tx_amount") > value for value in thresholds}
    )
    flag_cols = [
        f"{name}_{value}" for name, values in param_grid.items() for value in values
    ]

    # Collect the counts into one row so that every combination appears even with no payments.
    flag_counts = (
        flagged.groupBy(*flag_cols)
        .count()
        .agg(F.collect_list(F.struct("*")).alias("patterns"))
    )
    combinations = flag_counts.select(F.inline_outer("patterns"))
    for name, values in param_grid.items():
        combinations = combinations.withColumn(name, F.explode(F.lit(list(values))))

    def is_rule_hit(name: str) -> Column:
        branches = (
            F.when(F.col(name) == n, F.col(f"{name}_{n}")) for n in param_grid[name]
        )
        return F.coalesce(*branches)

    scenario = fraud_scenario(
        is_rule_hit("customer_days"),
        is_rule_hit("terminal_days"),
        is_rule_hit("threshold"),
    )
    return combinations.groupBy(*param_grid).agg(
        *(
            total(F.when(scenario == n, F.col("count"))).alias(f"n_scenario_{n}")
            for n in SCENARIOS
        )
    )


def top_fraud_terminals_weekly(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top `k` terminals per week, ranked by number of fraudulent payments."""
    tables = TableReader(spark, data_dir)
    payments = tables.payments.filter(all_present("terminal_id", "tx_time_days"))
    weekly_counts = (
        label_payments(payments, tables.reports, rules)
        .groupBy(week_number(F.col("tx_time_days")).alias("week_no"), "terminal_id")
        .agg(F.sum("tx_fraud").alias("n_fraud"), F.count("*").alias("n_tx"))
        .filter(F.col("n_fraud") > 0)
    )
    ranked = top_k_per_group(
        weekly_counts, ["week_no"], [F.desc("n_fraud"), "terminal_id"], k
    )
    return ranked.select("week_no", "rank_no", "terminal_id", "n_fraud", "n_tx")
