"""Explicit schema definitions. Schemas are never inferred, and all ids are 64-bit."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from txforge.domain import EntityType

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*bases: Iterable[StructField], **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


PAYMENT_SCHEMA = build_schema(
    tx_datetime=TIMESTAMP,
    customer_id=BIGINT,
    terminal_id=BIGINT,
    tx_amount=DOUBLE,
    tx_time_seconds=INT,
    tx_time_days=INT,
)
DELIVERED_PAYMENT_SCHEMA = build_schema(PAYMENT_SCHEMA, load_day=INT)
LABELLED_PAYMENT_SCHEMA = build_schema(
    PAYMENT_SCHEMA, tx_fraud_scenario=INT, tx_fraud=INT
)

CUSTOMER_PROFILE_SCHEMA = build_schema(
    customer_id=BIGINT,
    x_customer_id=DOUBLE,
    y_customer_id=DOUBLE,
    mean_amount=DOUBLE,
    std_amount=DOUBLE,
    mean_nb_tx_per_day=DOUBLE,
)
CUSTOMER_LIST = build_schema(
    CUSTOMER_PROFILE_SCHEMA, available_terminals=ArrayType(BIGINT)
)

TERMINAL_PROFILE_SCHEMA = build_schema(
    terminal_id=BIGINT, x_terminal_id=DOUBLE, y_terminal_id=DOUBLE
)
TERMINAL_UPDATE_SCHEMA = build_schema(
    build_schema(update_id=BIGINT),
    TERMINAL_PROFILE_SCHEMA,
    is_closed=BOOLEAN,
    changed_at=TIMESTAMP,
)

RAW_LINE_SCHEMA = build_schema(line_id=BIGINT, file_name=STRING, line_text=STRING)
QUARANTINED_LINE_SCHEMA = build_schema(RAW_LINE_SCHEMA, status=STRING)


def build_report_file_schema(entity: EntityType) -> StructType:
    """Build the CSV schema for compromise reports: two ids and the compromise start day."""
    return build_schema(**dict.fromkeys(entity.report_ids, BIGINT), day=INT)


def build_report_table_schema(entity: EntityType) -> StructType:
    """Build the table schema for compromise reports, including each report's `load_day`."""
    return build_schema(
        **dict.fromkeys(entity.report_ids, BIGINT), start_day=INT, load_day=INT
    )
