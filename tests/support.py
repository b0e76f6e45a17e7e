"""Helpers for writing small test datasets and comparing results."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from txforge.domain import CUSTOMER, TERMINAL
from txforge.sources import schemas
from txforge.sources.files import SUCCESS_MARKER
from txforge.statements import load_statement

TABLE_SCHEMAS = {
    "card_transactions": schemas.DELIVERED_PAYMENT_SCHEMA,
    "customer_profiles": schemas.CUSTOMER_PROFILE_SCHEMA,
    "terminal_profiles": schemas.TERMINAL_PROFILE_SCHEMA,
    "compromised_terminals": schemas.build_report_table_schema(TERMINAL),
    "compromised_customers": schemas.build_report_table_schema(CUSTOMER),
    "terminal_updates": schemas.TERMINAL_UPDATE_SCHEMA,
    "transaction_lines": schemas.RAW_LINE_SCHEMA,
    "compromise_lines": schemas.RAW_LINE_SCHEMA,
}


def make_timestamp(day: int, second: int = 43_200) -> datetime:
    """Return the UTC timestamp for a payment calendar day and a second of that day."""
    return datetime(2021, 12, 7, tzinfo=UTC) + timedelta(days=day, seconds=second)


def transaction(
    customer=1, terminal=1, amount=10.0, day=1, second=43_200, load_day=None
) -> tuple:
    """Build a `card_transactions` row with consistent time columns."""
    return (
        make_timestamp(day, second),
        customer,
        terminal,
        amount,
        second,
        day,
        load_day or day,
    )


def append_to_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Append one Parquet file to each named table; create other missing tables as empty."""
    assert tables.keys() <= TABLE_SCHEMAS.keys()
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            records = [
                dict(zip(schema.names, row, strict=True))
                for row in tables.get(name, ())
            ]
            table = pa.Table.from_pylist(records, to_arrow_schema(schema))
            # Write, then rename atomically, so a running stream never reads a partial file.
            pq.write_table(table, table_dir / ".arriving")
            (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def create_df(spark, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    schema = to_arrow_schema(schemas.StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a canonical order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return _sort_rows(zip(*(column.to_pylist() for column in columns)))


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match, ignoring order and allowing a floating-point tolerance."""
    is_table = isinstance(expected, (DataFrame, pa.Table))
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected) if is_table else _sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_is_close, got, want)
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    expected = run_sql(data_dir, sql)
    actual_schema = actual.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    assert_rows_equal(actual, expected)


def assert_job_matches_sql(job, spark, data_dir: str | Path, **options) -> None:
    """Run a job, compare it with its reference SQL and check its final plan for slow operators."""
    result_df = job(spark, str(data_dir), **options)
    assert_matches_sql(result_df, data_dir, load_statement(job))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as formatted by `explain`."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.select(F.spark_partition_id()).toArrow().column(0).to_numpy()
    return np.bincount(partition_ids).max() / len(partition_ids)


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    """Count the shuffle records written by the Spark jobs that `action` triggers."""
    context = spark.sparkContext._jsc.sc()
    tracker = context.statusTracker()
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def collect_numpy_columns(df: DataFrame) -> dict[str, np.ndarray]:
    """Collect each column as a NumPy array. Nulls in numeric columns become NaN."""
    table = df.toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}


def assert_mean(values: np.ndarray, expected: float) -> None:
    """Assert that the mean of independent samples is within five standard errors of `expected`."""
    assert abs(values.mean() - expected) < 5 * values.std() / math.sqrt(len(values))


def simulate_interrupted_write(output_dir: Path) -> None:
    """Delete the success marker to simulate a write interrupted just before completion."""
    (output_dir / SUCCESS_MARKER).unlink()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float columns first, so floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [str(value) for value in row if not isinstance(value, float)]
        float_mask = [isinstance(value, float) for value in row]
        return (
            exact_values,
            float_mask,
            [value for value in row if isinstance(value, float)],
        )

    return sorted(rows, key=sort_key)


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
