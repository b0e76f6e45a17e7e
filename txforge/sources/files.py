"""Hadoop file system helpers for writing directories and detecting incomplete writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def build_writer(
    rows: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrameWriter:
    """Build a writer for `path` with success markers and static partition overwrite enabled.

    Both are Spark defaults, but clusters often override them and restarts depend on them. A
    directory containing other tables is never overwritten, so a mistyped path cannot delete a
    dataset.
    """
    if mode == "overwrite" and _has_non_partition_dirs(rows.sparkSession, path):
        raise FileExistsError(
            f"{path} holds other folders, so it is not a table to be replaced"
        )
    return (
        rows.write.mode(mode)
        .option("path", path)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .option("partitionOverwriteMode", "static")
    )


def write_parquet(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Write `rows` as Parquet with the given save mode and return the data read back from `path`."""
    build_writer(rows, path, mode).partitionBy(*partition_by).format("parquet").save(
        **options
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, for libraries that do not use Spark's defaults."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Check whether `folder` has a success marker, indicating a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create the success marker for a directory populated by multiple writes."""
    fs, marker_path = _locate(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.createNewFile(marker_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return full paths under `folder` matching a glob pattern; empty if `folder` is missing."""
    fs, glob = _locate(spark, f"{folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob) or []]


def glob_added_paths(
    spark: SparkSession, folder: str, pattern: str, write: Callable[[], None]
) -> list[str]:
    """Run `write` and return the matching paths it added. Existing paths stay in the JVM."""
    fs, glob = _locate(spark, f"{folder}/{pattern}")
    empty_array = spark.sparkContext._gateway.new_array(spark._jvm.Object, 0)

    def list_statuses() -> JavaObject:
        return spark._jvm.scala.Predef.genericWrapArray(
            fs.globStatus(glob) or empty_array
        )

    existing = list_statuses()
    write()
    added = list_statuses().diff(existing)
    return [added.apply(i).getPath().toString() for i in range(added.size())]


def _has_non_partition_dirs(spark: SparkSession, path: str) -> bool:
    """Check whether `path` has subdirectories other than partitions and hidden staging ones."""
    fs, non_hidden_glob = _locate(spark, f"{path}/[!_.]*")
    statuses = fs.globStatus(non_hidden_glob) or []
    return any(
        status.isDirectory() and "=" not in status.getPath().getName()
        for status in statuses
    )


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`; PySpark has no file system API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
