"""Shared storage for intermediate data that survives executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from txforge.session import get_broadcast_limit
from txforge.sources.files import write_parquet, build_writer

_log = logging.getLogger(__name__)

SHARED_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session that runs on one machine may leave it unset, and gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="txforge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(
    spark: SparkSession, requested_dir: str | None, job_name: str
) -> str:
    """Return `requested_dir`, defaulting to a unique path for the job in the shared directory."""
    output_dir = requested_dir or _generate_unique_path(spark, job_name)
    _log.info("the output folder is %s", output_dir)
    return output_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize `rows` as Parquet. Use instead of `materialize` for iterative self-joins.

    A checkpoint retains Spark's size estimate, which each self-join squares, until planning spends
    minutes on numbers with millions of digits. Writing a table resets it to the actual size.
    """
    return write_parquet(
        rows, _generate_unique_path(rows.sparkSession, "step"), **options
    )


def materialize_and_release(rows: DataFrame, **options: str) -> DataFrame:
    """Run `materialize_as_table` and clean up its shuffle files to free disk for the next step."""
    with releasing_shuffles(rows.sparkSession):
        return materialize_as_table(rows, **options)


class ScratchSpace:
    """Context manager that writes temporary tables to unique paths and deletes them on exit.

    Outside a `with` block, tables are not deleted. Shuffle files are cleaned up after each write.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        while self._made:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._made.pop())
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )

    def store(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize `rows` as a temporary table, passing `options` to the Parquet writer."""
        path = _generate_unique_path(self._spark, "step")
        with releasing_shuffles(self._spark):
            materialized = write_parquet(rows, path, **options)
        self._made.append(path)
        return materialized

    def store_in_buckets(self, rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
        """Like `store`, but bucket by `key` so repeated aggregations on it avoid a shuffle.

        Spark reads bucketing metadata only from the catalog, so the table is briefly registered.
        """
        path = _generate_unique_path(self._spark, "step")
        table_name = f"txforge_{uuid.uuid4().hex}"
        with releasing_shuffles(self._spark):
            build_writer(rows, path).format("parquet").bucketBy(
                n_buckets, key
            ).saveAsTable(table_name)
        self._made.append(path)
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless it is small enough to recompute cheaply."""
    return materialize(rows) if is_estimated_large(rows) else rows


def is_estimated_large(rows: DataFrame, growth_factor: float = 1.0) -> bool:
    """Check if estimated size times `growth_factor` exceeds the broadcast limit. Runs no job."""
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes > get_broadcast_limit(rows.sparkSession) / growth_factor


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within a `with` block, have Spark delete each query's shuffle files as soon as it finishes.

    By default they remain until garbage collection. An explicit session setting takes precedence.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _generate_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
