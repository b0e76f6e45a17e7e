"""Near-duplicate groups equal the connected components of all similar pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    lowercase_ascii,
    generate_words,
    run_reference_sql,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from txforge.llm.minhash import TensoredBanding
from txforge.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from txforge.llm.queries import find_near_duplicates


def get_shingles(text):
    words = tokenize_words(lowercase_ascii(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows, threshold_percent):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in itertools.combinations(shingle_sets, 2):
        n_shared = len(a & b)
        is_similar = n_shared and 100 * n_shared >= threshold_percent * (
            len(a) + len(b) - n_shared
        )
        if is_similar and None not in (id_a, id_b):
            low, high = sorted((groups[id_a], groups[id_b]))
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return [
        (id_, len(shingles), groups[id_], groups[id_] == id_)
        for id_, shingles in shingle_sets
    ]


@pytest.fixture(scope="module")
def corpus():
    """Build near-threshold texts, a long similarity chain, exact duplicates and a shared passage."""
    rng = random.Random(4)
    original = generate_words(rng, 150)
    passage = generate_words(rng, 60)
    long_doc = generate_words(rng, 40_000)
    texts = [apply_random_edits(rng, original, rng.randrange(7)) for _ in range(90)]
    texts += itertools.accumulate(
        [long_doc[:160], *range(60)], lambda prev, _: apply_random_edits(rng, prev, 2)
    )
    texts += [passage + generate_words(rng, rng.randrange(40)) for _ in range(50)]
    texts += [
        ["Too", "short"],
        ["too", "SHORT"],
        long_doc,
        apply_random_edits(rng, long_doc, 40),
    ] + [passage] * 70
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [*rows, rows[0], (None, texts[1]), (None, None)]


@pytest.mark.parametrize("percent, tile_bytes", [(85, 1 << 22), (80, 40_000)])
def test_groups_match_brute_force_regardless_of_tile_size(
    spark, corpus, request, percent, tile_bytes
):
    if tile_bytes < 1 << 22:
        request.getfixturevalue("without_broadcast")
    docs = with_conflicting_columns(documents(spark, corpus))
    groups = group_near_duplicates(docs, TensoredBanding(percent / 100), tile_bytes)
    assert_rows_equal(groups, brute_force(corpus, percent))


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    ten_shingles, eight_shingles, six_shingles = (
        " ".join(words[:size]) for size in (14, 12, 10)
    )
    rows = [
        (5, ten_shingles),
        (3, eight_shingles),
        (3, eight_shingles),
        (1, six_shingles),
        (7, None),
        (8, None),
        (None, ten_shingles),
    ] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (1, six_shingles),
        (3, eight_shingles),
        (7, None),
        (8, None),
        (None, ten_shingles),
    ]
    assert collect_sorted_rows(deduplicated.select("doc_id", "text")) == expected


def test_half_key_collision_rate_matches_theoretical_probability():
    banding = TensoredBanding(0.8)
    rng = random.Random(5)
    originals = [generate_words(rng, 104, 10**9) for _ in range(1000)]
    texts = [" ".join(words[:size]) for size in (104, 84) for words in originals]
    original_keys, truncated_keys = np.split(
        banding.half_keys(banding.shingles(pa.array(texts))), 2
    )
    collision_counts = (original_keys == truncated_keys).sum(axis=1)
    collision_prob = 0.8**banding.half_hashes
    m = banding.n_halves
    assert collision_counts.mean() == pytest.approx(m * collision_prob, rel=0.03)
    assert collision_counts.var() == pytest.approx(
        m * collision_prob * (1 - collision_prob), rel=0.2
    )
    assert collision_counts.min() >= 2


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    result = find_near_duplicates(spark, sample_dir)
    assert_rows_equal(result, run_reference_sql(find_near_duplicates, sample_dir))
