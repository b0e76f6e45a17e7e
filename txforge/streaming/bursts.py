"""Incrementally sessionize each customer's payments to detect card-testing bursts.

Without a watermark, Spark's session windows rewrite every session in every batch. This module
uses the session table as its state instead: each batch is merged with the sessions it affects,
and only the changes are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txforge.functions.calendar import time_slot
from txforge.functions.common import all_present, total
from txforge.operators.joins import lookup
from txforge.operators.timelines import sessionize
from txforge.sources.commits import KeyedTable
from txforge.sources.schemas import BIGINT, DOUBLE, TIMESTAMP, build_schema
from txforge.sources.tables import StreamingTableReader
from txforge.sources.workspace import cached, resolve_output_dir
from txforge.streaming.sinks import for_each_batch

_PAYMENT_SESSION_SCHEMA = build_schema(
    customer_id=BIGINT,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    n_tx=BIGINT,
    total_amount=DOUBLE,
)


class PaymentSessionizer:
    """Maintains per-customer payment sessions, split on gaps longer than `gap_seconds`."""

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int) -> None:
        self._table = KeyedTable(
            spark, path, _PAYMENT_SESSION_SCHEMA, ["customer_id", "first_at"]
        )
        self._gap_seconds = gap_seconds

    def merge(self, payments: DataFrame, batch_id: int) -> None:
        """Apply a batch of payments, creating, extending or merging sessions as needed."""
        last_batch_id = self._table.last_commit()
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        # Payments in the same gap-sized time bucket always belong to the same session.
        time_bucket = time_slot(F.col("tx_datetime"), self._gap_seconds).alias("slot")
        partial_sessions = payments.groupBy("customer_id", time_bucket).agg(
            F.min("tx_datetime").alias("first_at"),
            F.max("tx_datetime").alias("last_at"),
            F.count("*").alias("n_tx"),
            total("tx_amount").alias("total_amount"),
            F.lit(True).alias("is_new"),
        )
        if last_batch_id is None:
            self._table.upsert(self._changes(partial_sessions), batch_id)
            return
        with cached(partial_sessions.drop("slot")) as incoming:
            existing = self._stored_near(incoming).withColumn("is_new", F.lit(False))
            self._table.upsert(self._changes(incoming.unionByName(existing)), batch_id)

    def read(self) -> DataFrame:
        """Return all current sessions, regardless of payment count."""
        return self._table.read()

    def _stored_near(self, partial_sessions: DataFrame) -> DataFrame:
        """Return stored sessions within the session gap of each customer's incoming time range."""
        gap = F.make_dt_interval(secs=F.lit(self._gap_seconds))
        bounds = partial_sessions.groupBy("customer_id").agg(
            (F.min("first_at") - gap).alias("earliest"),
            (F.max("last_at") + gap).alias("latest"),
        )
        overlaps = (F.col("last_at") >= F.col("earliest")) & (
            F.col("first_at") <= F.col("latest")
        )
        # This predicate is pushed down to the scan, allowing it to skip older files.
        is_recent = F.col("last_at") >= bounds.agg(F.min("earliest")).scalar()

        def filter_overlapping(versions: DataFrame) -> DataFrame:
            return lookup(
                versions.filter(is_recent),
                bounds,
                ["customer_id"],
                "left_semi",
                overlaps,
            )

        # A session's end time never decreases, so if any version overlaps, the latest does too.
        return self._table.read(filter_overlapping)

    def _changes(self, partial_sessions: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus tombstones for stored sessions merged into them."""
        session_window = Window.partitionBy("customer_id", "run_no")
        is_first_row = (
            F.row_number().over(session_window.orderBy("first_at", "is_new")) == 1
        )
        merged_columns = {
            "last_at": F.max("last_at").over(session_window),
            "n_tx": F.sum("n_tx").over(session_window),
            "total_amount": F.sum("total_amount").over(session_window),
            "has_changed": F.bool_or("is_new").over(session_window),
            KeyedTable.DELETED: ~is_first_row,
        }
        is_redundant_tombstone = F.col(KeyedTable.DELETED) & F.col("is_new")
        return (
            sessionize(partial_sessions, "customer_id", self._gap_seconds)
            .withColumns(merged_columns)
            .filter(F.col("has_changed") & ~is_redundant_tombstone)
        )


def stream_payment_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    gap_seconds: int = 600,
    min_payments: int = 3,
) -> DataFrame:
    """Detect bursts: sessions of at least `min_payments` payments at most `gap_seconds` apart."""
    output_root = resolve_output_dir(spark, output_dir, "bursts")
    sessionizer = PaymentSessionizer(spark, f"{output_root}/table", gap_seconds)
    payments = StreamingTableReader(spark, data_dir).payments
    for_each_batch(
        payments.filter(all_present("customer_id", "tx_datetime")),
        sessionizer.merge,
        output_root,
    )
    return sessionizer.read().filter(F.col("n_tx") >= min_payments)
