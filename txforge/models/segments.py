"""Segment customers by payment behaviour using k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import CUSTOMER, DEFAULT_SEED, TERMINAL
from txforge.functions.common import all_present
from txforge.session import run_in_parallel
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize

# A standard deviation this small is rounding error, so the column is treated as constant.
_NEGLIGIBLE_SPREAD = 1e-12
# K-means stops once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005


def with_segments(
    df: DataFrame, columns: Sequence[str], k: int, starts: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `segment_no` from the lowest-cost of `starts` k-means runs on standardised `columns`."""
    df = materialize(df)
    stats = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in columns)
    ).first()
    if stats[0][0] is None:
        return df.withColumn("segment_no", F.lit(0))
    scaled_cols = (
        (F.col(name) - mean) / stddev if stddev > _NEGLIGIBLE_SPREAD else F.lit(0.0)
        for name, (mean, stddev) in zip(columns, stats)
    )
    features_df = df.withColumn("features", array_to_vector(F.array(*scaled_cols)))

    def fit_kmeans(run_index: int) -> KMeansModel:
        # Each initialisation step finds at least one new centroid, even if a few outliers dominate.
        kmeans = KMeans(
            k=k,
            initSteps=k - 1,
            maxIter=100,
            tol=_CONVERGENCE_TOLERANCE,
            seed=seed + run_index,
        )
        return kmeans.setPredictionCol("segment_no").fit(features_df)

    best_model = min(
        run_in_parallel(df.sparkSession, fit_kmeans, range(starts)),
        key=_get_training_cost,
    )
    return best_model.transform(features_df).drop("features")


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    starts: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster customers into `k` segments by activity, spending level and terminal variety.

    `activity` is the log of the payment count, `spend` is the mean log amount, and `variety` is
    the number of distinct terminals per payment.
    """
    customer_terminal_stats = (
        TableReader(spark, data_dir)
        .transactions.filter(all_present(CUSTOMER.id) & (F.col("tx_amount") > 0))
        .groupBy(CUSTOMER.id, TERMINAL.id)
        .agg(F.count("*").alias("n_tx"), F.sum(F.log("tx_amount")).alias("log_amounts"))
    )
    n_tx = F.sum("n_tx")
    customers = customer_terminal_stats.groupBy(CUSTOMER.id).agg(
        F.log(n_tx).alias("activity"),
        (F.sum("log_amounts") / n_tx).alias("spend"),
        (F.count(TERMINAL.id) / n_tx).alias("variety"),
    )
    return with_segments(customers, ["activity", "spend", "variety"], k, starts, seed)


def _get_training_cost(model: KMeansModel) -> float:
    return model.summary.trainingCost
