"""Counts are exact, the model matches reference Kneser-Ney, and perplexity bounds reject bad text."""

from __future__ import annotations

import cProfile
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from txforge.llm.arrays import RaggedArray
from txforge.llm.crowding import DuplicateWeights, _windows
from txforge.llm.kneser_ney import (
    END,
    START,
    _key,
    _pack_ngrams,
    _attach_context_totals,
    _make_ngram_record_type,
    fit_kneser_ney,
)
from txforge.llm.quality import assess_quality, filter_by_quality
from txforge.llm.queries import assess_document_quality, read_table
from txforge.llm.sharded import get_shard_ids
from txforge.llm.words import Words

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_counts(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + i
        for start, window in enumerate(windows)
        if counts[window] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    has_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_chars = sum(map(len, words))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        n_chars,
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        has_failed,
    )


def fit_reference_model(sentences, vocab_size):
    """Fit an interpolated modified Kneser-Ney trigram model and return its probability function."""
    padded = [[START, START, *sentence] for sentence in sentences]
    counts = {3: Counter(ngram for s in padded for ngram in zip(s, s[1:], s[2:]))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def estimate_discounts(order):
        n = Counter(counts[order].values())
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimate = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            if min(estimate) > 0:
                return [0, *estimate]
        return [0, 0.5, 1, 1.5]

    discounts = {order: estimate_discounts(order) for order in counts}
    assert discounts[3] != [0, 0.5, 1, 1.5]

    def compute_probability(ngram):
        if not ngram:
            return 1 / vocab_size
        order_counts = counts[len(ngram)]
        order_discounts = discounts[len(ngram)]
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return compute_probability(ngram[1:])
        backoff_mass = sum(
            order_discounts[min(count, 3)] for count in context_counts
        ) * compute_probability(ngram[1:])
        return (
            order_counts[ngram]
            - order_discounts[min(order_counts[ngram], 3)]
            + backoff_mass
        ) / sum(context_counts)

    return compute_probability


def tokens_of(model, texts, language):
    words = Words(pa.array(texts))
    languages = np.full(len(texts), language)
    return model.vocabulary.tokens(words, words.hashes(), languages), languages


def generate_sentences(rng, n_words):
    """Generate synthetic prose that repeats a determiner-noun-verb pattern."""
    vocab_sizes = (4, 30, 20)
    return " ".join(
        f"{'dnv'[i % 3]}{rng.randrange(vocab_sizes[i % 3])}" for i in range(n_words)
    )


def test_unpruned_model_matches_reference_per_language(spark):
    rng = random.Random(6)
    texts = [" ".join(generate_words(rng, rng.randrange(60), 80)) for _ in range(120)]
    rows = [(id_, text, "en" if id_ < 80 else "de") for id_, text in enumerate(texts)]
    model = fit_kneser_ney(documents(spark, rows), min_count=1)

    tokens, languages = tokens_of(model, texts, language=2)
    training_sentences = [tokens[row].tolist() for row in range(80)]
    reference_probability = fit_reference_model(
        training_sentences, model.vocabulary.last_tokens[2] - START
    )
    actual = tokens.holding(model.probabilities(tokens, languages))
    for row in range(75, 85):
        padded = [START, START, *tokens[row].tolist()]
        expected = list(map(reference_probability, zip(padded, padded[1:], padded[2:])))
        assert actual[row] == pytest.approx(expected)


def test_pruned_model_is_smaller_and_probabilities_sum_to_one(spark):
    texts = [
        " ".join(generate_words(random.Random(seed), 200, 80)) for seed in range(60)
    ]
    model = fit_kneser_ney(documents(spark, enumerate(texts)))
    tokens, _ = tokens_of(model, texts, language=1)
    padded = [[START, START, *tokens[row].tolist()] for row in range(len(texts))]
    trigrams = Counter(ngram for s in padded for ngram in zip(s, s[1:], s[2:]))
    counts = trigrams + Counter(ngram[1:] for ngram in trigrams)
    retained = {ngram for ngram in counts if counts[ngram] > 1} | {
        ngram[-1:] for ngram in counts
    }
    # With such a small vocabulary, the outline model has the same entries as the word model.
    assert (
        model.ngrams.n_entries / 2
        == len(retained | {ngram[:-1] for ngram in retained})
        < len(counts)
    )

    all_tokens = np.arange(END, model.vocabulary.last_tokens[1] + 1, dtype=np.uint64)
    for context in ("w1 w1", "w2 w1", "w39 UNSEEN"):
        context_tokens = tokens_of(model, [context], language=1)[0].values[:2]
        ngrams = np.column_stack(
            [np.tile(context_tokens, (len(all_tokens), 1)), all_tokens]
        )
        tokens = RaggedArray(ngrams.ravel(), np.arange(len(ngrams) + 1) * 3)
        probabilities = model.probabilities(tokens, np.ones(len(ngrams), np.int64))[
            2::3
        ]
        assert probabilities.sum() == pytest.approx(1) and probabilities.min() > 0


def test_sharded_model_matches_unsharded_results(spark):
    texts = [" ".join(generate_words(random.Random(seed), 200)) for seed in range(60)]
    docs = documents(spark, enumerate([*texts, *texts[:9], *EDGE_CASE_TEXTS]))
    duplicate_weights = DuplicateWeights.of(docs, max_held=150)
    assert duplicate_weights.landmarks.n_held < duplicate_weights.landmarks.n_entries
    sharded = fit_kneser_ney(docs, max_held=150, crowding=duplicate_weights)
    assert 0 < sharded.ngrams.n_held <= 150 < sharded.ngrams.n_entries
    assert (
        0 < sharded.vocabulary.words.n_held <= 150 < sharded.vocabulary.words.n_entries
    )
    assert_rows_equal(assess_quality(docs, model=sharded), assess_quality(docs))


def test_per_shard_work_does_not_grow_with_shard_count():
    def count_calls(n_shards):
        tokens = np.arange(500 * n_shards, dtype=np.uint32)
        languages = np.zeros(len(tokens), np.uint16)
        rows = np.flatnonzero(get_shard_ids(_key(languages, [tokens]), n_shards) == 0)
        common_args = 0, np.zeros_like(rows), languages
        retained = _pack_ngrams(
            "kept", *common_args, [tokens, tokens], rows, count=rows + 2
        )
        subtotals = _pack_ngrams(
            "subtotals", *common_args, [tokens], rows, total=rows + 2
        )
        with cProfile.Profile() as profile:
            with_totals = _attach_context_totals(
                0, pa.concat_tables([retained, subtotals, subtotals]), 2
            )
        assert (
            _make_ngram_record_type("settled", 2).unpack(with_totals).total.tolist()
            == (2 * rows + 4).tolist()
        )
        return sum(entry.callcount for entry in profile.getstats())

    assert count_calls(1000) < 2 * count_calls(1)


def test_low_resource_language_scores_are_unaffected_by_high_resource_language(spark):
    rng = random.Random(10)
    texts = [generate_sentences(rng, 200) for _ in range(60)]
    # Simulate low-quality text by shuffling the words of a prose document.
    texts.append(" ".join(rng.sample(generate_sentences(rng, 200).split(), 200)))
    small_corpus = documents(
        spark, [(id_, text, "small") for id_, text in enumerate(texts)]
    )
    # Over a million distinct trigrams, each of which occurs five times.
    words_expr = (
        "transform(sequence(1, 1000), at -> 'w' || pmod(xxhash64(id % 1200, at), 390))"
    )
    large_corpus = spark.range(100, 6100).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text", "'large' AS lang"
    )
    standalone_report, combined_report = (
        assess_quality(docs, model=fit_kneser_ney(docs)).filter("doc_id < 100")
        for docs in (
            small_corpus,
            small_corpus.unionByName(large_corpus, allowMissingColumns=True),
        )
    )
    assert_rows_equal(combined_report, standalone_report)
    assert collect_sorted_rows(combined_report.filter("NOT kept").select("doc_id")) == [
        (60,)
    ]


def test_prose_with_garbled_content_words_is_rejected(spark):
    rng = random.Random(11)

    def make_random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=6))

    common_words, content_words = (
        [make_random_word() for _ in range(size)] for size in (400, 3000)
    )
    texts = [
        [rng.choice((common_words, content_words)[i % 2]) for i in range(200)]
        for _ in range(300)
    ]
    # Corrupt a copy of the first text: replace each content word with a random word of the same shape.
    texts.append(
        [make_random_word() if i % 2 else word for i, word in enumerate(texts[0])]
    )
    report = assess_quality(documents(spark, enumerate(map(" ".join, texts))))
    is_garbled = F.expr("word_perplexity > max_word_perplexity")
    assert collect_sorted_rows(
        report.filter("NOT kept").select("doc_id", is_garbled)
    ) == [(300, True)]


def test_counts_are_exact_and_both_perplexity_bounds_are_enforced(spark):
    rng = random.Random(7)
    clean_rows = [
        (id_, generate_sentences(rng, 200), ("en", None)[id_ % 2]) for id_ in range(300)
    ]
    scrambled_row = (
        1000,
        " ".join(rng.sample(generate_sentences(rng, 200).split(), 200)),
        "en",
    )
    numeric_row = (
        1001,
        " ".join(str(number) for number in range(10_000, 13_000)),
        "en",
    )
    eight_words = "a b c d e f g h "
    borderline_texts = [
        eight_words * 2 + generate_sentences(rng, 37),
        eight_words * 2 + generate_sentences(rng, 38),
        "x\n\nx\n x\nx",
    ]
    edge_case_rows = [
        (None, text, "odd")
        for text in (
            *EDGE_CASE_TEXTS,
            *borderline_texts,
            generate_sentences(rng, 150_000),
        )
    ]
    rows = [*clean_rows, clean_rows[0], scrambled_row, numeric_row, *edge_case_rows]
    docs = with_conflicting_columns(documents(spark, rows))

    model = fit_kneser_ney(docs)
    report = assess_quality(docs, model=model)
    assert_rows_equal(
        report.select("doc_id", *BASE_COLUMNS),
        [(row[0], *compute_base_counts(row[1])) for row in rows],
    )
    assert report.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    rejected = report.filter("NOT kept AND doc_id IS NOT NULL")
    bound_violations = F.expr("perplexity > max_perplexity"), F.expr(
        "perplexity < min_perplexity"
    )
    assert collect_sorted_rows(rejected.select("doc_id", *bound_violations)) == [
        (1000, True, False),
        (1001, False, True),
    ]

    filtered = filter_by_quality(docs, model=model)
    assert filtered.columns == docs.columns
    assert_rows_equal(filtered.select("doc_id"), report.filter("kept").select("doc_id"))


def test_filter_preserves_document_text(spark):
    rng = random.Random(13)
    docs = documents(
        spark,
        [*((id_, generate_sentences(rng, 200)) for id_ in range(30)), (30, "short")],
    )
    assert_rows_equal(filter_by_quality(docs), docs.filter("doc_id < 30"))


def test_duplicates_are_downweighted_and_unique_texts_keep_full_weight(spark):
    rng = random.Random(8)
    duplicate_text, *unique_texts = (
        " ".join(generate_words(rng, 100, 10**6)) for _ in range(21)
    )
    texts_with_footer = [f"letter {i}\nAll rights reserved." for i in range(32)]
    texts = [
        *[duplicate_text] * 64,
        *unique_texts,
        *texts_with_footer,
        *EDGE_CASE_TEXTS,
    ]
    words = Words(pa.array(texts))
    weights = DuplicateWeights.of(documents(spark, enumerate(texts))).weights(
        words, words.hashes()
    )
    assert weights.sizes.tolist() == [len(tokenize_words(text)) + 1 for text in texts]
    assert set(weights.take(np.arange(64)).values) == {1 / 64}
    assert set(weights.take(np.arange(64, 84)).values) == {1}
    assert weights[84].tolist() == [1, 1, 1 / 32, 1 / 32, 1 / 32, 1]
    assert 0 < weights.values.min() and weights.values.max() == 1


def test_model_fitting_computes_weights_once_per_text(spark, monkeypatch):
    def windows_spy(hashes):
        n_weighted.add(len(hashes))
        return _windows(hashes)

    texts = [
        " ".join(generate_words(random.Random(seed % 20), 50)) for seed in range(30)
    ]
    docs = documents(spark, enumerate(texts))
    n_weighted = spark.sparkContext.accumulator(0)
    duplicate_weights = DuplicateWeights.of(docs)
    monkeypatch.setattr("txforge.llm.crowding._windows", windows_spy)
    fit_kneser_ney(docs, crowding=duplicate_weights)
    assert n_weighted.value == len(texts)


def test_scoring_reuses_tokens_from_model_fitting(spark, monkeypatch):
    def words_spy(texts):
        n_split.add(len(texts))
        return Words(texts)

    texts = [
        " ".join(generate_words(random.Random(seed % 20), 50)) for seed in range(30)
    ]
    docs = documents(spark, enumerate(texts))
    n_split = spark.sparkContext.accumulator(0)
    monkeypatch.setattr("txforge.llm.kneser_ney.Words", words_spy)
    assert assess_quality(docs).count() == len(texts)
    # Each text is split twice: once to count words and once to encode them as tokens.
    assert n_split.value == 2 * len(texts)


def test_filter_preserves_nested_and_non_nullable_columns(spark):
    rng = random.Random(14)
    docs = documents(
        spark, [(id_, generate_sentences(rng, 200)) for id_ in range(30)]
    ).selectExpr(
        "*",
        "1 AS notes",
        "array(struct(doc_id, 'a')) AS document",
        "map('k', doc_id) AS `a.b`",
    )
    filtered = filter_by_quality(docs)
    assert filtered.dtypes == docs.dtypes
    assert filtered.orderBy("doc_id").collect() == docs.orderBy("doc_id").collect()


def test_duplicates_are_downweighted_among_millions_of_unique_lines(spark):
    duplicate_text = " ".join(generate_words(random.Random(12), 100, 10**6))
    lines_expr = "transform(sequence(1, 5000), at -> id || '-' || at)"
    unique_docs = spark.range(1000).selectExpr(
        f"array_join({lines_expr}, '\\n') AS text"
    )
    docs = unique_docs.union(
        documents(spark, enumerate([duplicate_text] * 16)).select("text")
    )
    words = Words(pa.array([duplicate_text, "a line of its own"]))
    weights = DuplicateWeights.of(docs).weights(words, words.hashes())
    assert set(weights[0]) == {1 / 16} and set(weights[1]) == {1}


def test_prose_is_accepted_when_a_third_of_the_corpus_is_near_duplicates(spark):
    rng = random.Random(9)
    article = generate_words(rng, 300)
    passage = generate_words(rng, 150)
    texts = [generate_words(rng, 200) for _ in range(1400)]
    texts += [apply_random_edits(rng, article, rng.randrange(4)) for _ in range(400)]
    texts += [
        generate_words(rng, 30) + passage + generate_words(rng, 20) for _ in range(300)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    unweighted_report = assess_quality(docs, model=fit_kneser_ney(docs))
    assert unweighted_report.filter("NOT kept").count() >= 400
    assert assess_quality(docs).filter("NOT kept").count() == 0


def test_empty_input_returns_empty_report(spark):
    assert assess_quality(documents(spark, [])).count() == 0


def test_quality_assessment_agrees_with_labels(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    labelled_report = (
        assess_document_quality(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        collect_sorted_rows(
            labelled_report.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.2
