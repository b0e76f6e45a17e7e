"""Exactly-once streaming sinks that run until available data is processed or the query stops."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from txforge.session import overriding
from txforge.sources.commits import AppendTable, KeyedTable

TRIGGER_SETTING = "spark.txforge.triggerInterval"

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_to_parquet(df: DataFrame, output_root: str) -> DataFrame:
    """Append a stream to `<output_root>/rows` as Parquet and return the full table."""
    path = f"{output_root}/rows"
    _run_streaming_query(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", path),
        output_root,
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_each_batch(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: StructType,
    output_root: str,
) -> DataFrame:
    """Transform each micro-batch, append it to `<output_root>/rows` and return the full table.

    Unlike a stream, a batch can be checked for hot keys before it is joined to a large table.
    """
    table = AppendTable(df.sparkSession, f"{output_root}/rows", schema)
    for_each_batch(
        df,
        lambda batch_df, batch_id: table.append(transform(batch_df), batch_id),
        output_root,
    )
    return table.read()


def upsert_into_table(
    aggregates: DataFrame, key_columns: Sequence[str], output_root: str
) -> DataFrame:
    """Upsert a streaming aggregate by `key_columns`, writing only each batch's changed rows."""
    table = KeyedTable(
        aggregates.sparkSession, f"{output_root}/table", aggregates.schema, key_columns
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_commit() == batch_id:
            # A replayed batch is already committed, but must run again to rebuild streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    for_each_batch(aggregates, upsert_batch, output_root)
    return table.read()


def for_each_batch(
    df: DataFrame, commit_batch: Callable[[DataFrame, int], None], output_root: str
) -> None:
    """Call `commit_batch` on each micro-batch. The callback must be idempotent per batch ID."""
    _run_streaming_query(
        df.sparkSession,
        df.writeStream.outputMode("update").foreachBatch(commit_batch),
        output_root,
    )


def _run_streaming_query(
    spark: SparkSession, writer: DataStreamWriter, output_root: str
) -> None:
    interval = spark.conf.get(TRIGGER_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{output_root}/checkpoint").trigger(
        **trigger
    )
    missing_settings = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    with overriding(spark, missing_settings):
        query = writer.start()
    query.awaitTermination()
