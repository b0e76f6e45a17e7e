"""Tests that unigram scores are exact and the full model is normalized and beats that baseline."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    generate_words,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from txforge.llm.arrays import RaggedArray
from txforge.llm.lm_scoring import fit_language_model, score_texts, tokens_of
from txforge.llm.maxent import MaxEnt
from txforge.llm.queries import read_table, score_documents
from txforge.llm.tasks import SLICE_BYTES, add_up
from txforge.llm.word_tree import HierarchicalSoftmax
from txforge.session import overriding


def compute_unigram_scores(train_rows, rows):
    def tokenize(text):
        return [*tokenize_words(lowercase_ascii(text)), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(count > 0 for count in token_counts), score


def test_counts_are_exact_when_rare_words_are_joined(spark, without_broadcast):
    rng = random.Random(8)
    texts = [
        " ".join(generate_words(rng, size)).title() for size in (*range(60), 150_000)
    ]
    train_rows = [
        *enumerate([*texts[20:], *EDGE_CASE_TEXTS[::2]]),
        (None, "la"),
        (None, "la"),
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, "W1 w1"), (3, texts[3])]
    docs = with_conflicting_columns(documents(spark, train_rows))
    model = fit_language_model(docs, hash_bits=12, n_steps=1, max_frequent=200)
    assert model.lexicon.words.n_held < 200 < model.lexicon.n_types

    scored_df = score_texts(with_conflicting_columns(documents(spark, rows)), model)
    assert_rows_equal(scored_df.drop("score"), compute_unigram_scores(train_rows, rows))
    assert all(
        -math.inf < score < 0
        for score, in collect_sorted_rows(scored_df.select("score"))
    )


def test_probabilities_sum_to_one_over_vocabulary(spark):
    texts = [
        " ".join(generate_words(random.Random(seed), 300, 600)) for seed in range(40)
    ]
    model = fit_language_model(
        documents(spark, enumerate(texts)), n_classes=6, hash_bits=12
    )
    lexicon = model.lexicon
    vocabulary = set(" ".join(texts).split())
    for context in ("w1 w2 w1", "w3 never seen"):
        tokens = tokens_of(
            pa.array([f"{context} {word}" for word in ("", *vocabulary)])
        )
        target_indices = tokens.bounds[:-1] + 3
        gains = model.gains(tokens, lexicon.words.get("place", tokens.values))[
            target_indices
        ]
        counts = lexicon.words.get("count", tokens.values[target_indices])
        probs = (counts + 0.1) / lexicon.mass * 10**gains
        assert abs(gains).max() > 0.001
        assert probs.sum() == pytest.approx(1, abs=1e-4)


def test_learns_bigrams_of_rare_words_with_common_prefix(spark):
    rng = random.Random(9)

    def build_bigrams(ids, shift=0):
        return " ".join(f"aa{id_} bb{(id_ + shift) % 300}" for id_ in ids)

    frequent_words = " ".join(f"c{id_}" for id_ in range(150))
    texts = [
        f"{frequent_words} {build_bigrams(rng.sample(range(300), 100))}"
        for _ in range(300)
    ]
    model = fit_language_model(documents(spark, enumerate(texts)), max_frequent=600)
    assert model.lexicon.words.n_held < 200

    rows = [(0, build_bigrams(range(100))), (1, build_bigrams(range(100), shift=7))]
    scored_df = score_texts(documents(spark, rows), model)
    gains = dict(
        collect_sorted_rows(scored_df.selectExpr("doc_id", "score - base_score"))
    )
    assert (gains[0] - gains[1]) / 100 > math.log10(2)


@pytest.mark.parametrize(
    "rule",
    [lambda s: s[-1] + 1, lambda s: s[-1] + s[-2], lambda s: s[-3]],
    ids=["1", "1+2", "3"],
)
def test_maxent_learns_ngram_and_skip_gram_patterns(rule):
    def generate_sequence(seed):
        rng, token_ids = random.Random(seed), [0, 1, 2]
        while len(token_ids) < 60_000:
            token_ids.append(
                rule(token_ids) % 16 if rng.random() < 0.8 else rng.randrange(16)
            )
        return RaggedArray(np.array(token_ids), np.array([0, len(token_ids)]))

    model = MaxEnt.untrained(np.full((4, 4), 1 / 16), hash_bits=14)
    assert model.gains(generate_sequence(1)) == pytest.approx(0, abs=1e-6)
    model.train(generate_sequence(2))
    optimal_gain = 0.8125 * math.log10(0.8125 * 16) + 0.1875 * math.log10(0.0125 * 16)
    assert model.gains(generate_sequence(1)).mean() > 0.8 * optimal_gain


def test_small_corpus_trains_without_replicating_weights_per_core(
    spark, fixed_tasks, monkeypatch
):
    def spy_add_up(texts_df, *args):
        n_partitions.append(texts_df.rdd.getNumPartitions())
        return add_up(texts_df, *args)

    n_partitions = []
    texts = [" ".join(generate_words(random.Random(seed), 100)) for seed in range(80)]
    monkeypatch.setattr("txforge.llm.lm_scoring.add_up", spy_add_up)
    model = fit_language_model(
        documents(spark, enumerate(texts)), hash_bits=10, n_steps=2
    )
    assert n_partitions == [1, 1]
    # Each token updates eight features at each of two levels.
    assert model.maxent.uses.sum() == 16 * 80 * 101


def test_hierarchical_softmax_reuses_splits_across_words(monkeypatch):
    def spy_mass_before(word_ids):
        lookup_sizes.append(len(word_ids))
        return HierarchicalSoftmax._mass_before(tree, word_ids)

    lookup_sizes, word_ids = [], np.arange(1000)
    tree = HierarchicalSoftmax.untrained(
        np.zeros(2, int), np.array([9.0, 1.0]), np.array([100, 900]), 16
    )
    first_tokens = RaggedArray(word_ids.astype(np.uint64), np.arange(1001))
    tree.train(word_ids // 3, first_tokens)
    monkeypatch.setattr(tree, "_mass_before", spy_mass_before)
    probs = (
        np.where(word_ids < 100, 9, 1) / 1800 * 10 ** tree.gains(word_ids, first_tokens)
    )
    assert probs.sum() == pytest.approx(1, abs=1e-5) and probs[:334].sum() > 0.7
    assert sum(lookup_sizes) < 2 * len(word_ids)


def test_hierarchical_softmax_training_is_independent_of_chunk_size(monkeypatch):
    def train_tree(chunk_size):
        monkeypatch.setattr("txforge.llm.word_tree._CELLS_AT_A_TIME", chunk_size)
        tree = HierarchicalSoftmax.untrained(
            np.zeros(1, int), np.ones(1), np.array([64]), 8
        )
        tree.train(word_ids, words)
        return tree

    word_ids = np.random.default_rng(3).integers(0, 64, 1000)
    words = RaggedArray(word_ids.astype(np.uint64), np.array([0, 1000]))
    baseline = train_tree(1000)
    chunked = train_tree(7)
    assert (baseline.weights == chunked.weights).all() and baseline.weights.any()
    # Each token updates four features at each of six levels.
    assert chunked.uses.sum() == 24 * 1000
    assert (
        baseline.for_scoring().gains(word_ids, words) == baseline.gains(word_ids, words)
    ).all()


def test_large_block_looks_up_rare_words_one_slice_at_a_time(spark, monkeypatch):
    def tokenize_with_size_limit(texts):
        if texts.nbytes > 1.1 * SLICE_BYTES:
            raise MemoryError(f"{texts.nbytes} bytes were split at once")
        return tokens_of(texts)

    rows = [
        (seed, " ".join(generate_words(random.Random(seed), 500, 2000)))
        for seed in range(600)
    ]
    assert sum(len(text) for _, text in rows) > 2 * SLICE_BYTES
    model = fit_language_model(
        documents(spark, rows[:20]), hash_bits=8, max_frequent=50
    )
    monkeypatch.setattr("txforge.llm.lm_scoring.tokens_of", tokenize_with_size_limit)
    with overriding(spark, {"spark.sql.shuffle.partitions": "1"}):
        scored_df = score_texts(documents(spark, rows), model)
    assert_rows_equal(scored_df.drop("score"), compute_unigram_scores(rows[:20], rows))


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark):
    model = fit_language_model(documents(spark, []), hash_bits=8, n_steps=1)
    [row] = collect_sorted_rows(score_texts(documents(spark, [(1, "a b")]), model))
    assert row == pytest.approx((1, 3, 0, 0, 0), abs=1e-5)
    assert score_texts(documents(spark, []), model).count() == 0


def test_model_beats_unigram_baseline_on_held_out_text(spark, sample_dir):
    scored_df = score_documents(spark, sample_dir).join(
        read_table(spark, sample_dir), "doc_id"
    )
    rows = collect_sorted_rows(scored_df.select("doc_id", "text", "held_out"))
    train_rows = [row[:2] for row in rows if not row[2]]
    expected = compute_unigram_scores(train_rows, [row[:2] for row in rows])
    assert_rows_equal(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )

    gain = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    mean_gain, train_tokens = (
        scored_df.filter("held_out").agg(gain, F.max("train_tokens")).first()
    )
    assert 10**mean_gain > 1.5
    assert train_tokens == sum(len(tokenize_words(text)) + 1 for _, text in train_rows)
