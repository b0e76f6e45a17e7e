"""Goodness-of-fit checks of the transactions against the payment model's distributions."""

from __future__ import annotations

from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import SECONDS_PER_DAY, TIME_OF_DAY_MEAN, TIME_OF_DAY_STD
from txforge.functions.calendar import is_within_day
from txforge.functions.common import all_present, total
from txforge.functions.draws import poisson_probability
from txforge.plans.quality.monitoring import count_days
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize

_SECONDS_PER_HOUR = 3_600


def customer_profile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's payment rate and amount statistics to compare with their profile.

    `mean_z` is the difference between the observed and profile mean amounts, in standard errors.
    """
    tables = TableReader(spark, data_dir)
    observed_stats = (
        tables.transactions.filter(F.col("tx_amount") > 0)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("count"),
            F.avg("tx_amount").alias("observed_mean"),
            F.stddev_samp("tx_amount").alias("observed_std"),
        )
    )
    n_tx = F.coalesce("count", F.lit(0))
    std = F.col("std_amount")
    mean_diff = F.col("observed_mean") - F.col("mean_amount")
    return tables.customers.join(observed_stats, "customer_id", "left").select(
        "customer_id",
        n_tx.alias("n_tx"),
        F.try_divide(n_tx, count_days(tables.transactions)).alias("observed_rate"),
        "observed_mean",
        "observed_std",
        F.when(std > 0, mean_diff * F.sqrt(n_tx) / std).alias("mean_z"),
    )


def daily_count_fit(
    spark: SparkSession, data_dir: str, *, top_count: int = 10
) -> DataFrame:
    """Compare payment counts per customer-day with the profiles' Poisson distributions.

    The last bin covers `top_count` or more. Days without a payment have no input rows, so their
    count is derived as total customer-days minus active customer-days.
    """
    tables = TableReader(spark, data_dir)
    rate = F.col("mean_nb_tx_per_day")
    n_payments = F.col("n_payments")
    customers = tables.customers.filter(rate >= 0)
    n_days = count_days(tables.transactions)

    histogram = materialize(
        tables.transactions.filter(all_present("customer_id", "tx_time_days"))
        .groupBy("customer_id", "tx_time_days")
        .agg(F.least(F.count("*"), F.lit(top_count)).cast("int").alias("n_payments"))
        .join(customers.select("customer_id"), "customer_id")
        .groupBy("n_payments")
        .count()
    )
    inactive_days = (
        customers.agg(F.count("*")).scalar() * n_days
        - histogram.agg(total("count")).scalar()
    )
    observed = F.when(n_payments == 0, inactive_days).otherwise(
        F.coalesce("count", F.lit(0))
    )

    probabilities = [poisson_probability(count, rate) for count in range(top_count)]
    probabilities.append(F.greatest(1 - sum(probabilities), F.lit(0.0)))
    expected = (
        F.get(customers.agg(F.array(*map(total, probabilities))).scalar(), n_payments)
        * n_days
    )

    return (
        _build_histogram_bins(spark, top_count + 1, "n_payments")
        .join(histogram, "n_payments", "left")
        .select(
            "n_payments",
            observed.alias("observed_days"),
            expected.alias("expected_days"),
        )
    )


def time_of_day_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payments per hour of day with the model's normal distribution centred on noon."""
    distribution = NormalDist(TIME_OF_DAY_MEAN, TIME_OF_DAY_STD)
    cdf = [
        distribution.cdf(second)
        for second in range(0, SECONDS_PER_DAY + 1, _SECONDS_PER_HOUR)
    ]
    expected_shares = [
        (upper - lower) / (cdf[-1] - cdf[0]) for lower, upper in pairwise(cdf)
    ]

    second = F.col("tx_time_seconds")
    hourly_counts = materialize(
        TableReader(spark, data_dir)
        .transactions.filter(is_within_day(second))
        .groupBy(F.floor(second / _SECONDS_PER_HOUR).cast("int").alias("hour_no"))
        .count()
    )
    n_tx = F.coalesce("count", F.lit(0))
    return (
        _build_histogram_bins(spark, len(expected_shares), "hour_no")
        .join(hourly_counts, "hour_no", "left")
        .select(
            "hour_no",
            n_tx.alias("n_tx"),
            F.try_divide(n_tx, hourly_counts.agg(F.sum("count")).scalar()).alias(
                "observed_share"
            ),
            F.get(F.lit(expected_shares), "hour_no").alias("expected_share"),
        )
    )


def _build_histogram_bins(spark: SparkSession, n_bins: int, col_name: str) -> DataFrame:
    """Return histogram bins 0..n_bins-1, so that empty bins also get a row."""
    return spark.range(n_bins, numPartitions=1).select(
        F.col("id").cast("int").alias(col_name)
    )
