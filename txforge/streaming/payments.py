"""Streaming jobs that label or deduplicate payments."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import DEFAULT_RULES, FraudRules
from txforge.operators.labelling import label_payments
from txforge.sources.schemas import LABELLED_PAYMENT_SCHEMA
from txforge.sources.tables import StreamingTableReader, TableReader
from txforge.sources.workspace import resolve_output_dir
from txforge.streaming.sinks import append_each_batch, append_to_parquet


def stream_mark_frauds(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Label each micro-batch using the compromise reports available at processing time."""

    def label_batch(batch_df: DataFrame) -> DataFrame:
        return label_payments(
            batch_df, TableReader(batch_df.sparkSession, data_dir).reports, rules
        )

    output_root = resolve_output_dir(spark, output_dir, "labelled-stream")
    payments = StreamingTableReader(spark, data_dir).payments
    return append_each_batch(
        payments, label_batch, LABELLED_PAYMENT_SCHEMA, output_root
    )


def stream_deduplicated_payments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Emit each payment exactly once, regardless of how often or how late duplicates arrive."""

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    # State keys are compared as bytes, so add zero to normalize -0.0 to 0.0.
    payments = StreamingTableReader(spark, data_dir).payments
    payments = payments.withColumn("tx_amount", F.col("tx_amount") + 0.0)
    # Streaming `dropDuplicates` shuffles every row, so deduplicate each Arrow batch first.
    locally_deduplicated = payments.mapInArrow(
        deduplicate_within_batches, payments.schema
    )
    key = F.struct("tx_time_days", *payments.drop("tx_time_days").columns).alias("key")
    deduplicated = (
        locally_deduplicated.select(key)
        .dropDuplicates()
        .select("key.*")
        .select(*payments.columns)
    )
    return append_to_parquet(
        deduplicated, resolve_output_dir(spark, output_dir, "first-copies")
    )
