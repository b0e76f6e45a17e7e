"""Every pipeline stage transforms its input and handles edge cases."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import collect_sorted_rows
from txforge.llm.queries import read_table
from txforge.session import run_in_parallel


def run_stages_independently(spark, docs) -> dict[str, list[tuple]]:
    """Run each stage in isolation on the same documents and return its rows by stage name."""

    def run_stage(named_stage):
        name, stage = named_stage
        result = stage(spark, with_conflicting_columns(docs), "unused")
        assert name == "packing" or result.dtypes == docs.dtypes
        return name, collect_sorted_rows(result)

    return dict(run_in_parallel(spark, run_stage, corpus_pipeline.STAGES))


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    sample = read_table(spark, sample_dir)
    high_quality_docs = sample.join(
        read_table(spark, sample_dir, "labels").filter("quality = 1"), "doc_id"
    )
    originals = collect_sorted_rows(
        high_quality_docs.filter("n_chars BETWEEN 3000 AND 4000").select("text", "lang")
    )
    # Copies with different line breaks pass line deduplication and reach near-duplicate removal.
    near_duplicates = []
    for i, (text, lang) in enumerate(originals):
        words = tokenize_words(text)
        lines = (
            " ".join(words[start : start + 17]) for start in range(0, len(words), 17)
        )
        near_duplicates.append((10**9 + i, "\n".join(lines), lang))
    sample.union(documents(spark, near_duplicates)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    packed = corpus_pipeline.run(
        spark, str(tmp_path), output_dir=str(tmp_path / "stages")
    )
    table_dirs = [
        "documents.parquet",
        *(f"stages/{name}" for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    tables = [spark.read.parquet(str(tmp_path / table_dir)) for table_dir in table_dirs]
    assert all(table.dtypes == sample.dtypes for table in tables)
    raw, filtered, line_deduped, near_deduped, mixed = (
        dict(collect_sorted_rows(t.select("doc_id", "text"))) for t in tables
    )

    assert filtered.items() < raw.items() and len(filtered) > 0.8 * len(raw)
    assert line_deduped.keys() < filtered.keys()
    lines = [
        line
        for text in line_deduped.values()
        for line in text.split("\n")
        if tokenize_words(line)
    ]
    assert len(lines) == len(set(lines))
    assert tables[2].filter("n_chars != length(text)").isEmpty()
    assert near_deduped.items() < line_deduped.items()
    assert sum(
        doc_id >= 10**9 for doc_id in line_deduped.keys() - near_deduped.keys()
    ) > 0.6 * len(near_duplicates)
    assert mixed.items() < near_deduped.items()
    sampled_tokens, available_tokens = (
        sum(len(tokenize_words(t)) + 1 for t in docs.values())
        for docs in (mixed, near_deduped)
    )
    assert sampled_tokens / available_tokens == pytest.approx(
        corpus_pipeline.MIX_CORPUS_FRACTION, abs=0.08
    )
    assert {
        doc_id for doc_id, in collect_sorted_rows(packed.select("doc_id"))
    } == mixed.keys()


def test_each_stage_handles_nulls_duplicates_and_long_texts(spark):
    long_text = " ".join(generate_words(random.Random(16), 100_000))
    edge_case_rows = [
        (id_, text, None, None) for id_, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = [
        *edge_case_rows,
        (50, long_text),
        (50, long_text),
        (None, "no id"),
        (None, None, None, None),
    ]
    results = run_stages_independently(spark, documents(spark, rows))

    ids = {name: [row[0] for row in result] for name, result in results.items()}
    assert ids["quality"] == [50, 50]
    deduplicated_ids = sorted([*range(len(edge_case_rows)), 50, None, None], key=str)
    assert ids["line_dedup"] == ids["near_dedup"] == deduplicated_ids
    assert ids["mixing"].count(50) == 2
    assert sum(chunk_index == 0 for _, chunk_index, *_ in results["packing"]) == len(
        rows
    )


def test_each_stage_handles_empty_input(spark):
    assert not any(run_stages_independently(spark, documents(spark, [])).values())
