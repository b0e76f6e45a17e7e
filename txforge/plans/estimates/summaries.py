"""Approximate quantiles, distinct counts, heavy hitters, set membership and neighbour counts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import CUSTOMER, DEFAULT_RULES, TERMINAL, FraudRules
from txforge.functions.calendar import period_number
from txforge.functions.common import all_present
from txforge.operators.bloom import build_bloom_filter, probe_bloom_filter
from txforge.operators.frequent import find_frequent_values
from txforge.operators.labelling import label_payments
from txforge.operators.marks import expand_days
from txforge.operators.pair_counts import estimate_pair_counts
from txforge.operators.spatial import select_positions
from txforge.sources.files import write_parquet
from txforge.sources.tables import TableReader
from txforge.sources.workspace import resolve_output_dir

# A HyperLogLog sketch with 2**14 registers takes at most 16 kB and has about 0.8% relative error.
_HLL_PRECISION = 14


def approx_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate amount quantiles per scenario, with relative rank error at most `1 / accuracy`."""
    tables = TableReader(spark, data_dir)
    quantiles = F.percentile_approx(
        "tx_amount", [percent / 100 for percent in percents], accuracy
    )
    return (
        label_payments(
            tables.payments.filter(all_present("tx_amount")), tables.reports, rules
        )
        .groupBy(F.col("tx_fraud_scenario").alias("scenario"))
        .agg(F.count("*").alias("n_tx"), quantiles.alias("amount"))
        .withColumn("percent_no", F.lit(list(percents)))
        .select("scenario", "n_tx", F.inline(F.arrays_zip("percent_no", "amount")))
        .select("scenario", "percent_no", "n_tx", "amount")
    )


def approx_terminal_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    period_days: int = 28,
) -> DataFrame:
    """Estimate the distinct cards per terminal and period from stored HyperLogLog sketches.

    Rows with a null `period_no` cover all periods. They are computed by merging the sketches,
    without rescanning the transactions.
    """
    period = period_number(F.col("tx_time_days"), period_days).alias("period_no")
    sketches = (
        TableReader(spark, data_dir)
        .transactions.filter(all_present("customer_id", "terminal_id", "tx_time_days"))
        .groupBy("terminal_id", period)
        .agg(
            F.count("*").alias("n_tx"),
            F.hll_sketch_agg("customer_id", _HLL_PRECISION).alias("customers"),
        )
    )
    path = f"{resolve_output_dir(spark, output_dir, 'sketches')}/terminal_customers"
    period_sketches = write_parquet(sketches, path)
    merged_sketches = period_sketches.groupBy("terminal_id").agg(
        F.sum("n_tx").alias("n_tx"), F.hll_union_agg("customers").alias("customers")
    )
    return (
        period_sketches.unionByName(merged_sketches, allowMissingColumns=True)
        .withColumn("approx_customers", F.hll_sketch_estimate("customers"))
        .drop("customers")
    )


def approx_busiest_terminals(
    spark: SparkSession, data_dir: str, *, share: float = 0.001, error: float = 0.00025
) -> DataFrame:
    """Find the terminals with at least `share` of all payments, within a tolerance of `error`."""
    heavy_hitters = find_frequent_values(
        TableReader(spark, data_dir).transactions, "terminal_id", share, error
    )
    return heavy_hitters.withColumnRenamed("approx_count", "approx_tx")


def approx_blocklist_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Screen each terminal-day against a stored Bloom filter of compromised terminal-days.

    `suspect` has no false negatives and a false positive rate of about 0.4%.
    """
    tables = TableReader(spark, data_dir)
    blocklist = expand_days(
        tables.reports.marks(TERMINAL), TERMINAL.id, rules.terminal_days
    )
    path = f"{resolve_output_dir(spark, output_dir, 'sketches')}/blocked_terminal_days"
    bloom_filter = write_parquet(build_bloom_filter(blocklist.drop("n_marks")), path)

    keys = ["terminal_id", "tx_time_days"]
    terminal_days = tables.transactions.filter(all_present(*keys)).groupBy(*keys)
    return probe_bloom_filter(
        terminal_days.agg(F.count("*").alias("n_tx")), bloom_filter, keys, "suspect"
    )


def approx_radius_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    radii: Sequence[int] = (1, 2, 5, 10, 20),
    error: float = 0.045,
) -> DataFrame:
    """Estimate the mean number of terminals within each radius of a customer."""
    tables = TableReader(spark, data_dir)
    customer_positions = select_positions(tables.customers, CUSTOMER)
    terminal_positions = select_positions(tables.terminals, TERMINAL)
    radii = sorted(set(radii))
    estimates = estimate_pair_counts(
        customer_positions, terminal_positions, radii, error
    )
    # True counts never decrease with the radius, so a running maximum stays within the error bound.
    n_pairs = list(accumulate((estimates[radius] for radius in radii), max))
    sweep = F.inline(F.arrays_zip(F.lit(radii), F.lit(n_pairs))).alias(
        "radius", "n_pairs"
    )
    mean_terminals = F.try_divide("n_pairs", "n_customers").alias("mean_terminals")
    return (
        customer_positions.agg(F.count("*").alias("n_customers"))
        .select("n_customers", sweep)
        .select("radius", "n_customers", mean_terminals)
    )
