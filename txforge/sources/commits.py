"""Parquet tables with atomic, idempotent commits.

Each commit is a regular Spark write to a new `commit=<number>` directory. Readers ignore
directories without a success marker, and completed directories are immutable. An interrupted job
therefore loses no data, and rewriting a completed commit number is a no-op.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txforge.sources import files
from txforge.sources.schemas import BIGINT, BOOLEAN, build_schema


class AppendTable:
    """An append-only table in which each commit adds rows."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def commits(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        markers = files.glob_paths(
            self.spark, self.path, f"commit=*/{files.SUCCESS_MARKER}"
        )
        return sorted(
            int(posixpath.dirname(marker).rpartition("=")[2]) for marker in markers
        )

    def last_commit(self) -> int | None:
        """Return the latest completed commit number, or None if the table does not exist yet."""
        return max(self.commits(), default=None)

    def has_commit(self, commit: int) -> bool:
        """Check whether a commit is complete, without listing the commit history."""
        return files.has_success_marker(self.spark, self.folder(commit))

    def folder(self, commit: int) -> str:
        """Return the directory path of a commit."""
        return f"{self.path}/commit={commit}"

    def append(
        self, df: DataFrame, commit: int | None = None, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `df` as `commit` (default: the next one), unless that commit is already complete."""
        if commit is None:
            commit = max(self.commits(), default=-1) + 1
        if not self.has_commit(commit):
            writer = files.build_writer(
                df.select(*self.schema.names), self.folder(commit), "overwrite"
            )
            writer.partitionBy(*partition_by).format("parquet").save()

    def read(self, only: Iterable[int] | None = None) -> DataFrame:
        """Read all completed commits, or those in `only`. Later commits do not affect the result."""
        commits = self.commits() if only is None else filter(self.has_commit, only)
        return self.read_folders(map(self.folder, commits)).drop("commit")

    def read_folders(self, paths: Iterable[str]) -> DataFrame:
        """Read the given directories of this table, including the `commit` partition column."""
        schema = build_schema(self.schema, commit=BIGINT)
        reader = self.spark.read.schema(schema)
        if paths := list(paths):
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)


class KeyedTable:
    """A merge-on-read table with one current row per key. Each commit stores only changed rows.

    Reads return the latest row for each key. Every `snapshot_every` commits the current rows are
    compacted into a snapshot, which bounds the number of versions read per key.
    """

    DELETED = "is_deleted"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        snapshot_every: int = 16,
    ) -> None:
        self.key = list(key)
        self.schema = schema
        self._snapshot_every = snapshot_every
        storage_schema = build_schema(schema, **{self.DELETED: BOOLEAN})
        self._changes = AppendTable(spark, f"{path}/changes", storage_schema)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", storage_schema)

    def last_commit(self) -> int | None:
        """Return the latest completed commit number, or None if the table does not exist yet."""
        return self._changes.last_commit()

    def upsert(self, df: DataFrame, commit: int | None = None) -> None:
        """Upsert `df`, which must have at most one row per key; `is_deleted` marks deletions."""
        self._changes.append(self._flagged(df), commit)
        _, delta_commits = self._current_commits()
        if len(delta_commits) >= self._snapshot_every:
            self._snapshots.append(self._flagged(self.read()), delta_commits[-1])

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current row for each key.

        Args:
            prefilter: Filters the stored versions before the shuffle. If it keeps any
                version of a key, it must keep the latest.
        """
        snapshot, delta_commits = self._current_commits()
        df = self._changes.read_folders(map(self._changes.folder, delta_commits))
        if snapshot:
            df = df.union(
                self._snapshots.read_folders(map(self._snapshots.folder, snapshot))
            )
        if prefilter is not None:
            df = prefilter(df)
        if len(snapshot + delta_commits) > 1:
            dedup_window = Window.partitionBy(*self.key).orderBy(F.desc("commit"))
            df = df.withColumn("_age", F.row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return df.filter(~F.col(self.DELETED)).select(*self.schema.names)

    def superseded_folders(self) -> list[str]:
        """Return directories that new readers no longer use, for cleanup by a retention policy."""
        snapshot, _ = self._current_commits()
        return [
            table.folder(commit)
            for table in (self._changes, self._snapshots)
            for commit in table.commits()
            if snapshot and commit < snapshot[0]
        ]

    def _current_commits(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot commit, if any, and the change commits after it."""
        snapshot = self._snapshots.commits()[-1:]
        changes = self._changes.commits()
        return snapshot, [
            commit for commit in changes if not snapshot or commit > snapshot[0]
        ]

    def _flagged(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.DELETED in df.columns
            else df.withColumn(self.DELETED, F.lit(False))
        )
