"""Tests for tables with idempotent commits and for the shared working directory."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from tests.support import assert_rows_equal, create_df, simulate_interrupted_write
from txforge.sources.commits import AppendTable, KeyedTable
from txforge.sources.files import write_parquet
from txforge.sources.schemas import INT, STRING, build_schema
from txforge.sources.workspace import materialize, resolve_output_dir, shared_folder

SCHEMA = build_schema(key=INT, value=STRING)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA.toDDL())


def test_commits_are_idempotent_and_atomic(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.last_commit() is None and table.read().count() == 0
    table.append(rows((1, "first")), commit=9)
    table.append(rows((1, "again")), commit=9)
    table.append(rows((2, "stopped")))
    simulate_interrupted_write(Path(table.folder(10)))
    assert_rows_equal(table.read(), [(1, "first")])

    table.append(rows((2, "redone")))
    assert table.commits() == [9, 10]
    assert_rows_equal(table.read(), [(1, "first"), (2, "redone")])
    assert_rows_equal(table.read(only=[10, 11]), [(2, "redone")])


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    expected_state = {}
    for batch in [
        {1: "a", 2: "b", None: "c"},
        {2: None},
        {1: "d"},
        {2: "e", 1: None},
        {2: None},
    ]:
        changes = [(key, value, value is None) for key, value in batch.items()]
        table.upsert(
            create_df(spark, changes, "key int, value string, is_deleted boolean")
        )
        expected_state |= batch
        assert_rows_equal(
            table.read(), [row for row in expected_state.items() if row[1] is not None]
        )
    active_dirs = {Path(path).parent.parts[-2:] for path in table.read().inputFiles()}
    superseded_dirs = {Path(path).parts[-2:] for path in table.superseded_folders()}
    assert superseded_dirs and not superseded_dirs & active_dirs


def test_overwrite_replaces_table_but_rejects_parent_directory(spark, tmp_path, rows):
    table_dir = str(tmp_path / "table")
    write_parquet(rows((1, "old")), table_dir, partition_by=["value"])
    overwritten_df = write_parquet(rows((2, "new")), table_dir, "overwrite", ["value"])
    with pytest.raises(FileExistsError, match="holds other folders"):
        write_parquet(rows(), str(tmp_path), "overwrite")
    assert_rows_equal(overwritten_df, [(2, "new")])


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert Path(resolve_output_dir(spark, None, "job")).parent == checkpoint_dir


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
