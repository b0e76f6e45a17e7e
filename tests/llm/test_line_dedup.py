"""Tests that the filtered similarity join removes the same lines as an all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_by_doc_id,
    generate_words,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from tests.test_executor_loss import simulate_executor_loss
from txforge.llm import line_dedup
from txforge.llm.arrays import RaggedArray
from txforge.llm.blocks import Blocks, Records
from txforge.llm.line_dedup import remove_similar_lines
from txforge.llm.queries import deduplicate_lines, read_table
from txforge.llm.set_filters import JaccardThreshold, find_candidates, stream_candidates
from txforge.llm.tasks import share


def brute_force(rows, threshold):
    numer, denom = Fraction(str(threshold)).as_integer_ratio()
    seen = set()
    for doc_id, text in sort_by_doc_id(rows):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            if tokens := frozenset(tokenize_words(line)):
                overlaps = ((len(tokens & other), len(other)) for other in seen)
                if any(
                    n * denom >= numer * (len(tokens) + size - n)
                    for n, size in overlaps
                ):
                    removed.append(line_no)
                seen.add(tokens)
        deduped = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, len(lines), removed, None if text is None else deduped


@pytest.fixture(scope="module")
def corpus():
    """Build clusters of lines of varied length, with similarity above and below the thresholds."""
    rng = random.Random(3)
    lines = [generate_words(rng, rng.randrange(1, 8), 9) for _ in range(150)]
    for size in (4, 5, 9, 10, 20, 45, 70, 130, 200, 700):
        original = generate_words(rng, size, 10**7)
        lines += [
            apply_random_edits(rng, original, rng.randrange(2 + size // 3))
            for _ in range(45)
        ]
    lines += [["all", "rights", "reserved"]] * 200 + [[]] * 20
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[i : i + 5])) for i in range(0, len(lines), 5)
    ]
    long_line = generate_words(rng, 30_000, 10**6)
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(long_line),
        " ".join(apply_random_edits(rng, long_line, 50)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    duplicate_row = (2**62, "a row that\n\nwas delivered twice")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, "was delivered twice\nlast of all"),
    ]


@pytest.mark.parametrize(
    "threshold, block_bytes", [(0.8, 1 << 22), (0.8, 8000), (0.5, 50_000)]
)
def test_removes_exactly_the_lines_with_an_earlier_match(
    spark, corpus, threshold, block_bytes
):
    docs = with_conflicting_columns(documents(spark, corpus))
    deduped_df = remove_similar_lines(docs, threshold, block_bytes)
    assert deduped_df.columns == [*docs.columns, "n_lines", "removed_lines"]
    result_df = deduped_df.select("doc_id", "n_lines", "removed_lines", "text")
    assert_rows_equal(result_df, brute_force(corpus, threshold))


def test_removed_lines_still_match_later_lines_and_result_survives_executor_loss(spark):
    rows = [(1, "a b c d"), (2, "e d c b a\n\nA b c d"), (3, "a b c d e f\n\na b c")]
    deduped_df = remove_similar_lines(documents(spark, rows)).select("doc_id", "text")
    expected = [(1, "a b c d"), (2, "\nA b c d"), (3, "\na b c")]
    assert collect_sorted_rows(deduped_df) == expected
    simulate_executor_loss(spark)
    assert collect_sorted_rows(deduped_df) == expected


def test_large_cluster_yields_one_candidate_per_line():
    n = 50_000
    zeros = np.zeros(n, np.int64)
    zero_fields = dict.fromkeys(
        ("token", "place", "high", "low", "sender", "line"), zeros
    )
    cluster = Records(size=zeros + 10, position=np.arange(n), **zero_fields)
    probes, candidates = find_candidates(
        cluster, cluster, JaccardThreshold.of(0.8), one_each=True
    )
    assert sorted(probes.position) == list(range(1, n))
    assert (candidates.position < probes.position).all()


def test_large_cluster_candidates_are_not_skewed():
    n = 5_000
    zeros = np.zeros(n, np.int64)
    zero_fields = dict.fromkeys(("token", "place", "high", "low", "line"), zeros)
    positions = np.random.default_rng(1).permutation(n)
    cluster = Records(
        size=zeros + 10, position=positions, sender=np.arange(n), **zero_fields
    )
    probes, candidates = find_candidates(
        cluster, cluster, JaccardThreshold.of(0.8), one_each=True
    )
    assert sorted(probes.position) == list(range(1, n))
    assert np.bincount(candidates.sender).max() < 50


def test_large_cluster_streams_all_pairs_in_bounded_batches():
    n = 2_500
    zeros = np.zeros(n, np.int64)
    zero_fields = dict.fromkeys(
        ("token", "place", "high", "low", "sender", "line"), zeros
    )
    cluster = Records(size=zeros + 10, position=np.arange(n), **zero_fields)
    sizes = [
        len(probes.line)
        for probes, _ in stream_candidates(cluster, cluster, JaccardThreshold.of(0.8))
    ]
    assert sum(sizes) == n * (n - 1) // 2 and max(sizes) < 600_000


def test_text_requested_by_many_blocks_is_emitted_once():
    n, text = 500, "word " * 10_000
    zeros = np.zeros(n, np.int64)
    request_fields = {
        "line": zeros,
        "block": np.arange(n),
        "asker": zeros,
        "votes": zeros + 1,
    }
    requests = line_dedup._REQUESTS.pack(0, zeros, **request_fields)
    assert line_dedup._respond_to_requests(
        0, pa.table({"text": [text]}), requests
    ).nbytes < 2 * len(text)


@pytest.mark.parametrize(
    "line, n_dealt", [("the a{0} b{0}", 0), ("the of and to a{0}", 1)]
)
def test_only_words_with_many_postings_are_sharded(spark, line, n_dealt):
    rows = [*((id_, line.format(id_)) for id_ in range(300)), (300, "to and of the")]
    docs = documents(spark, rows)
    levels = share(spark, line_dedup._compute_frequency_levels(docs))
    n_shards = line_dedup._compute_shards_per_word(
        docs, JaccardThreshold.of(0.8), levels, Blocks.of(docs)
    )
    assert (n_shards > 1).sum() == n_dealt
    result_df = remove_similar_lines(docs).select(
        "doc_id", "n_lines", "removed_lines", "text"
    )
    assert_rows_equal(result_df, brute_force(rows, 0.8))


def test_shard_sizing_sorts_only_lines_that_may_index_a_frequent_word(
    spark, monkeypatch
):
    def sum_on_driver(texts_df, partition_fn, _):
        return partition_fn(texts_df.toArrow().to_batches()).astype(float)

    def spy_as_sets(tokens):
        n_sorted.append(len(tokens))
        return as_sets(tokens)

    rare_lines = [" ".join(f"the w{id_}x{i}" for i in range(10)) for id_ in range(300)]
    common_lines = [f"the of and to a{id_}" for id_ in range(300)]
    docs = documents(spark, enumerate(rare_lines + common_lines))
    n_sorted = []
    as_sets = RaggedArray.as_sets
    levels = share(spark, line_dedup._compute_frequency_levels(docs))
    monkeypatch.setattr(line_dedup, "add_up", sum_on_driver)
    monkeypatch.setattr(RaggedArray, "as_sets", spy_as_sets)
    n_shards = line_dedup._compute_shards_per_word(
        docs, JaccardThreshold.of(0.8), levels, Blocks.of(docs)
    )
    assert (n_shards > 1).sum() == 1 and sum(n_sorted) == len(common_lines)


def test_lines_sharing_only_a_prefix_are_not_duplicates(spark):
    lines = [f"{'x' * 40} {suffix}" for suffix in ("a", "b", "a", "c", "b")]
    rows = [(id_, "\n" * id_ + "\n".join(lines[id_:])) for id_ in range(10)]
    result_df = remove_similar_lines(documents(spark, rows))
    assert_rows_equal(
        result_df.select("doc_id", "n_lines", "removed_lines", "text"),
        brute_force(rows, 0.8),
    )


def test_unpack_does_not_copy_arrow_table():
    ids = np.arange(100_000)
    pool = pa.default_memory_pool()
    packed = line_dedup._RESPONSES.pack(0, ids // 10_000, asker=ids, line=ids)
    allocated_before = pool.total_bytes_allocated()
    assert (line_dedup._RESPONSES.unpack(packed).line == ids).all()
    assert pool.total_bytes_allocated() - allocated_before < packed.nbytes / 10


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert remove_similar_lines(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(documents(spark, []), threshold=0)


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_sorted_rows(read_table(spark, data_dir).select("doc_id", "text"))
    expected = [
        (id_, n, len(removed), text) for id_, n, removed, text in brute_force(rows, 0.8)
    ]
    assert_rows_equal(deduplicate_lines(spark, data_dir), expected)
