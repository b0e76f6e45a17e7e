"""Monitor transaction volume, timeliness and distribution drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import CUSTOMER, TERMINAL, EntityType
from txforge.functions.calendar import week_number
from txforge.functions.common import all_present, clamp, total
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize

_DRIFT_BINS = 12
_DRIFT_BIN_WIDTH = 20
# Additive smoothing for every bin, to avoid log(0) on empty bins.
_DRIFT_PSEUDO_COUNT = 0.5


def count_days(transactions: DataFrame) -> Column:
    """Return the number of distinct days with a transaction, as a scalar subquery."""
    return transactions.agg(F.count_distinct("tx_time_days")).scalar()


def summarize_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of row counts, the day range and profiles with no transactions."""
    tables = TableReader(spark, data_dir)

    def count_rows(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    def count_inactive(entity: EntityType) -> Column:
        active_ids = tables.transactions.select(entity.id).distinct()
        return count_rows(
            tables.profiles(entity).join(active_ids, entity.id, "left_anti")
        )

    daily_counts = tables.transactions.groupBy("tx_time_days").count()
    return daily_counts.agg(
        total("count").alias("n_transactions"),
        count_rows(tables.customers).alias("n_customers"),
        count_rows(tables.terminals).alias("n_terminals"),
        count_inactive(CUSTOMER).alias("n_idle_customers"),
        count_inactive(TERMINAL).alias("n_idle_terminals"),
        F.min("tx_time_days").alias("min_day"),
        F.max("tx_time_days").alias("max_day"),
        F.count("tx_time_days").alias("n_days"),
    )


def compute_delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure transaction lateness and the number of past days affected for each `load_day`."""
    delay = F.col("load_day") - F.col("tx_time_days")

    def count_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    daily_counts = (
        TableReader(spark, data_dir)
        .transactions.groupBy("load_day", "tx_time_days")
        .count()
    )
    return daily_counts.groupBy("load_day").agg(
        F.sum("count").alias("n_rows"),
        count_where(delay.isNull()).alias("n_undated"),
        count_where(delay > 0).alias("n_late"),
        count_where(delay > 7).alias("n_over_week"),
        count_where(delay < 0).alias("n_future"),
        F.max(delay).alias("max_delay"),
        F.count_if(delay > 0).alias("n_days_reopened"),
    )


def compute_weekly_amount_drift(
    spark: SparkSession, data_dir: str, *, baseline_weeks: int = 4
) -> DataFrame:
    """Compute the weekly population stability index (PSI) of amounts against the baseline weeks."""
    amount_bin = clamp(
        F.floor(F.col("tx_amount") / _DRIFT_BIN_WIDTH), 0, _DRIFT_BINS - 1
    )
    histogram = materialize(
        TableReader(spark, data_dir)
        .transactions.filter(all_present("tx_amount", "tx_time_days"))
        .groupBy(
            week_number(F.col("tx_time_days")).alias("week_no"), amount_bin.alias("bin")
        )
        .count()
    )
    smoothed_total = total("count") + _DRIFT_BINS * _DRIFT_PSEUDO_COUNT
    counts = (
        total(F.when(F.col("bin") == i, F.col("count"))) for i in range(_DRIFT_BINS)
    )
    shares = F.array(
        *((count + _DRIFT_PSEUDO_COUNT) / smoothed_total for count in counts)
    )

    baseline = (
        histogram.filter(F.col("week_no").between(1, baseline_weeks))
        .agg(shares)
        .scalar()
    )
    psi_terms = F.zip_with("shares", "baseline", lambda p, q: (p - q) * F.log(p / q))
    return (
        histogram.groupBy("week_no")
        .agg(F.sum("count").alias("n_tx"), shares.alias("shares"))
        .withColumn("baseline", baseline)
        .select(
            "week_no",
            "n_tx",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x).alias("psi"),
        )
    )
