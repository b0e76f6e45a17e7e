"""Readers for the input tables, stored as `<name>.parquet` files or directories under one root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txforge.domain import CUSTOMER, TERMINAL, EntityType
from txforge.sources import schemas
from txforge.sources.reports import CompromiseReports

# Limit each micro-batch to roughly one input split per cluster core.
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


@dataclass(frozen=True)
class TableReader:
    """Reads the tables in `data_dir` with their declared schemas."""

    spark: SparkSession
    data_dir: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")

    @property
    def transactions(self) -> DataFrame:
        """Unlabelled payments with their delivery day."""
        return self._read("card_transactions", schemas.DELIVERED_PAYMENT_SCHEMA)

    @property
    def payments(self) -> DataFrame:
        """Transactions projected to the six payment columns."""
        return self.transactions.select(*schemas.PAYMENT_SCHEMA.names)

    @property
    def customers(self) -> DataFrame:
        """One profile per customer."""
        return self._read("customer_profiles", schemas.CUSTOMER_PROFILE_SCHEMA)

    @property
    def terminals(self) -> DataFrame:
        """One profile per terminal, before any updates are applied."""
        return self._read("terminal_profiles", schemas.TERMINAL_PROFILE_SCHEMA)

    @property
    def terminal_updates(self) -> DataFrame:
        """Terminal change events: openings, relocations and closures."""
        return self._read("terminal_updates", schemas.TERMINAL_UPDATE_SCHEMA)

    @property
    def reports(self) -> CompromiseReports:
        """Compromise reports for terminals and customers."""
        return CompromiseReports(
            terminals=self._read(
                "compromised_terminals", schemas.build_report_table_schema(TERMINAL)
            ),
            customers=self._read(
                "compromised_customers", schemas.build_report_table_schema(CUSTOMER)
            ),
        )

    @property
    def transaction_lines(self) -> DataFrame:
        """Raw lines from transaction files awaiting ingestion."""
        return self._read("transaction_lines", schemas.RAW_LINE_SCHEMA)

    @property
    def compromise_lines(self) -> DataFrame:
        """Raw lines from report files awaiting ingestion."""
        return self._read("compromise_lines", schemas.RAW_LINE_SCHEMA)

    def profiles(self, entity_type: EntityType) -> DataFrame:
        """Return the profile table for `entity_type`."""
        return self.customers if entity_type == CUSTOMER else self.terminals


class StreamingTableReader(TableReader):
    """Reads the input tables as streams that process each new file once."""

    def _read(self, name: str, schema: StructType) -> DataFrame:
        batch_bytes = _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # Use a glob so the path can be either a single file or a directory.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")
