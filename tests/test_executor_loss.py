"""Test that results can be recomputed after executor loss."""

from __future__ import annotations

import pytest

from tests.support import assert_rows_equal, collect_sorted_rows
from txforge.plans.fraud.networks import fraud_rings, risk_propagation
from txforge.plans.generation.transactions import seeded_random_columns
from txforge.plans.loading.reshaping import number_transactions


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job",
    [seeded_random_columns, number_transactions, fraud_rings, risk_propagation],
)
def test_recomputes_same_rows_after_executor_loss(
    spark, awkward_dir, without_broadcast, job
):
    result_df = job(spark, awkward_dir)
    expected = collect_sorted_rows(result_df)
    simulate_executor_loss(spark)
    assert_rows_equal(result_df, expected)
