"""Load backlogs of raw CSV lines into typed tables and quarantine invalid lines.

Every table is keyed by `line_id` and only new lines are appended. Jobs are therefore idempotent
and can be rerun after an interruption or when the backlog has grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import EntityType
from txforge.operators.joins import lookup
from txforge.operators.lines import (
    OK,
    good_payments,
    parse_payment_lines,
    parse_report_lines,
    rejected_lines,
)
from txforge.operators.rows import union_entity_kinds
from txforge.sources.commits import AppendTable
from txforge.sources.schemas import (
    BIGINT,
    DELIVERED_PAYMENT_SCHEMA,
    INT,
    PAYMENT_SCHEMA,
    QUARANTINED_LINE_SCHEMA,
    build_schema,
)
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize, resolve_output_dir

_PAYMENT_LINE_SCHEMA = build_schema(build_schema(line_id=BIGINT), PAYMENT_SCHEMA)
_REPORT_LINE_SCHEMA = build_schema(
    line_id=BIGINT, id_1=BIGINT, id_2=BIGINT, start_day=INT
)


def ingest_transaction_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse raw transaction lines into a typed table and quarantine invalid lines with a reason.

    Returns the union of both tables: each line's `status`, plus its parsed values if it is 'ok'.
    """
    root = resolve_output_dir(spark, output_dir, "ingest")
    payments_table = AppendTable(spark, f"{root}/payments", _PAYMENT_LINE_SCHEMA)
    parsed = materialize(
        parse_payment_lines(TableReader(spark, data_dir).transaction_lines)
    )
    _append_new_lines(payments_table, good_payments(parsed))
    quarantined = _quarantine(parsed, f"{root}/quarantined_payments")
    valid = payments_table.read().select(
        "line_id", F.lit(OK).alias("status"), *PAYMENT_SCHEMA.names
    )
    return valid.unionByName(
        quarantined.select("line_id", "status"), allowMissingColumns=True
    )


def ingest_compromise_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse raw compromise lists by their headers into one typed table per entity type.

    Invalid lines, and all lines of files without a valid header, are quarantined. Returns the
    valid entries for both entity types.
    """
    root = resolve_output_dir(spark, output_dir, "ingest")
    parsed = materialize(
        parse_report_lines(TableReader(spark, data_dir).compromise_lines)
    )

    def load_reports(kind: EntityType) -> DataFrame:
        table = AppendTable(spark, f"{root}/{kind.name}_reports", _REPORT_LINE_SCHEMA)
        is_valid_entry = (F.col("status") == OK) & (F.col("kind") == kind.name)
        _append_new_lines(table, parsed.filter(is_valid_entry))
        return table.read()

    _quarantine(parsed, f"{root}/quarantined_reports")
    return union_entity_kinds(load_reports).select(
        "line_id", "kind", "id_1", "id_2", "start_day"
    )


def merge_payments(table: AppendTable, lines: DataFrame) -> DataFrame:
    """Deduplicate the parsed `lines` and insert new payments into `table` with the next `load_day`.

    Returns each line's `outcome`: 'present' if already in the table, 'repeat' if it duplicates an
    earlier line, or 'inserted'.
    """
    merge_keys = PAYMENT_SCHEMA.names
    target = table.read()
    source = materialize(
        lines.groupBy(*merge_keys).agg(F.min("line_id").alias("first_line"))
    )
    matched = (
        lookup(target, source, merge_keys, "inner").select("first_line").distinct()
    )
    matched = matched.withColumn("is_present", F.lit(True))
    flagged_source = materialize(source.join(matched, "first_line", "left"))

    new_payments = flagged_source.filter(F.col("is_present").isNull())
    if not new_payments.isEmpty():
        next_load_day = target.agg(F.coalesce(F.max("load_day"), F.lit(0)) + 1).scalar()
        table.append(new_payments.withColumn("load_day", next_load_day))

    outcome = (
        F.when(F.col("is_present"), "present")
        .when(F.col("line_id") == F.col("first_line"), "inserted")
        .otherwise("repeat")
    )
    return lookup(lines, flagged_source, merge_keys, "inner").select(
        "line_id", outcome.alias("outcome")
    )


def merge_backlog_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the backlog into the transaction table, inserting only new payments.

    The merged table starts as a copy of the input table, which is never modified.
    """
    tables = TableReader(spark, data_dir)
    root = resolve_output_dir(spark, output_dir, "backlog")
    merged_table = AppendTable(spark, f"{root}/transactions", DELIVERED_PAYMENT_SCHEMA)
    merged_table.append(tables.transactions, commit=0)
    parsed = materialize(parse_payment_lines(tables.transaction_lines))
    _quarantine(parsed, f"{root}/quarantined_payments")
    return merge_payments(merged_table, good_payments(parsed))


def _quarantine(parsed: DataFrame, path: str) -> DataFrame:
    table = AppendTable(parsed.sparkSession, path, QUARANTINED_LINE_SCHEMA)
    _append_new_lines(table, rejected_lines(parsed))
    return table.read()


def _append_new_lines(table: AppendTable, lines: DataFrame) -> None:
    if table.last_commit() is not None:
        lines = lines.join(table.read().select("line_id"), "line_id", "left_anti")
    table.append(lines)
