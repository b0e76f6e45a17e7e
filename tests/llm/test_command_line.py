"""Tests for running corpus queries from the command line."""

from __future__ import annotations

import runpy
import sys

import pytest

from tests.llm.corpora import documents
from tests.support import assert_rows_equal


@pytest.fixture
def run(monkeypatch):
    def run_cli(*args: str) -> None:
        monkeypatch.setattr(sys, "argv", ["txforge.llm", *args])
        runpy.run_module("txforge.llm")

    return run_cli


def test_query_writes_full_result(spark, run, tmp_path):
    rows = [
        (1, "home | about\nfirst page"),
        (2, "home | about\nsecond text"),
        (3, None),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    run("deduplicate_lines", str(tmp_path), "--result-dir", f"{tmp_path}/result")
    result_df = spark.read.parquet(f"{tmp_path}/result").select("doc_id", "text")
    assert_rows_equal(result_df, [rows[0], (2, "second text"), (3, None)])
