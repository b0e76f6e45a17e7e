"""Substring deduplication exactly matches a single-pass, set-based reference implementation."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_by_doc_id,
    generate_words,
    run_reference_sql,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.test_executor_loss import simulate_executor_loss
from txforge.llm import substring_dedup
from txforge.llm.queries import deduplicate_passages
from txforge.llm.substring_dedup import remove_repeated_passages


def brute_force(rows, window_size):
    seen = set()
    for doc_id, text in sort_by_doc_id(rows):
        words, removed_positions = tokenize_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (passage := tuple(words[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(passage)
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), (
            None if text is None else deduplicated_text
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    passages = [generate_words(rng, size) for size in (19, 20, 21, 55, 90)]
    texts = [
        " ".join(
            generate_words(rng, rng.randrange(40))
            + rng.choice(passages)
            + generate_words(rng, 3)
        )
        for _ in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *[texts[0]] * 60,
        " ".join(generate_words(rng, 60_000) + passages[3] * 2),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    duplicate_row = (2**62, " ".join(generate_words(rng, 30)))
    null_id_row = (None, " ".join(passages[4] + ["end"]))
    return [*rows, duplicate_row, duplicate_row, null_id_row]


@pytest.mark.parametrize(
    "window, sketch",
    [(20, {}), (3, {"depth": 3, "cells_per_byte": 0.001, "block_bytes": 20_000})],
)
def test_result_is_exact_regardless_of_sketch_collisions(spark, corpus, window, sketch):
    docs = with_conflicting_columns(documents(spark, corpus))
    deduplicated = remove_repeated_passages(docs, window, single_spaces=True, **sketch)
    assert deduplicated.columns == [*docs.columns, "n_removed", "removed_spans"]
    result = deduplicated.select("doc_id", "n_words", "n_removed", "text")
    assert_rows_equal(result, brute_force(corpus, window))
    assert "ReusedExchange" in get_physical_plan(result)
    simulate_executor_loss(spark)
    assert_rows_equal(result, brute_force(corpus, window))


def test_preserves_whitespace_and_reports_removed_spans(spark):
    rows = [
        (1, "a b c d"),
        (2, " x\ta b  c d\ny a b c"),
        (3, "c d x"),
        (4, "a b c a b c\n"),
    ]
    deduplicated = remove_repeated_passages(documents(spark, rows), window=3)
    assert collect_sorted_rows(
        deduplicated.select(
            "doc_id", "text", "removed_spans.start", "removed_spans.length"
        )
    ) == [
        (1, "a b c d", [], []),
        (2, " x\ty ", [1, 6], [4, 3]),
        (3, "c d x", [], []),
        (4, "", [0], [6]),
    ]


def test_sketch_filters_out_most_windows_before_exact_grouping():
    text = " ".join(generate_words(random.Random(2), 20_000))
    block = pa.table({"doc_id": [1], "text": [text]})
    finder = substring_dedup._DuplicateFinder(
        20, False, depth=2, n_shards=1, shard_cells=len(text)
    )
    sketch = finder.sketch(0, block)
    merged_sketches = [
        finder.merge_sketches(shard, sketch.slice(shard, 1)) for shard in range(2)
    ]
    candidates = finder.name_suspects(0, block, pa.concat_tables(merged_sketches))
    assert 0 < len(substring_dedup._CANDIDATES.unpack(candidates).start) < 0.06 * 20_000


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    result = deduplicate_passages(spark, sample_dir)
    assert_rows_equal(result, run_reference_sql(deduplicate_passages, sample_dir))
