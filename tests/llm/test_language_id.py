"""Test language identification against a brute-force reference and on held-out documents."""

from __future__ import annotations

from collections import Counter

import regex

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows
from txforge.llm.language_id import fit_language_profiles, predict_languages
from txforge.llm.queries import identify_languages, read_table

# Synthetic sentences. Two labels share the same text to force a tie between their profiles.
TRAINING_ROWS = [
    (
        1,
        "The quick brown fox jumps over the lazy dog, and then the other one. " * 900,
        "en",
    ),
    (2, "Zwölf Boxkämpfer jagen Viktor quer über den großen Sylter Deich.", "de"),
    (2, "Zwölf Boxkämpfer jagen Viktor quer über den großen Sylter Deich.", "de"),
    (3, "Съешь же ещё этих мягких французских булок", "ru"),
    (None, "यह एक छोटा वाक्य है", "hi"),
    (5, "यह एक छोटा वाक्य है", "mr"),
    (6, "a text without a label", None),
    (7, None, "xx"),
    (8, "1234", "yy"),
]


def build_ngram_profile(texts, profile_size):
    counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update([*word, *(padded[i : i + 2] for i in range(len(word) + 1))])
        counts.update(padded[i : i + 3] for i in range(len(word)))
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:profile_size])}


def brute_force(text, profiles, profile_size, doc_profile_size):
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0.0
    doc_ranks = build_ngram_profile([text], doc_profile_size)
    distance, lang = min(
        (
            sum(
                abs(ranks[g] - doc_ranks[g]) if g in ranks else profile_size
                for g in doc_ranks
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return lang, 1 - distance / (profile_size * len(doc_ranks))


def test_predictions_match_brute_force_out_of_place_distance(spark):
    profiles = {
        lang: build_ngram_profile(
            [text for _, text, label in TRAINING_ROWS if label == lang], 80
        )
        for lang in ("de", "en", "hi", "mr", "ru")
    }
    mostly_german = "the dog " * 2000 + "über den großen Deich " * 9000
    texts = [
        *EDGE_CASE_TEXTS,
        "ÜBER DEN DEICH",
        "ещё булок",
        "छोटा",
        "\u0301",
        mostly_german,
    ]
    model = fit_language_profiles(
        with_conflicting_columns(documents(spark, TRAINING_ROWS)), size=80
    )
    assert model.languages == list(profiles)

    docs = with_conflicting_columns(
        documents(spark, [(None, text, None) for text in texts])
    )
    predictions_df = predict_languages(docs, model, document_size=50)
    expected = [(text, *brute_force(text, profiles, 80, 50)) for text in texts]
    assert_rows_equal(predictions_df.select("text", "lang_pred", "score"), expected)
    assert [row[1] for row in expected[-5:]] == ["de", "ru", "hi", "und", "de"]


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_profiles(documents(spark, []))
    predictions_df = predict_languages(
        documents(spark, [(1, "some text")]), empty_model
    )
    assert collect_sorted_rows(predictions_df.select("lang_pred", "score")) == [
        ("und", 0.0)
    ]
    assert predict_languages(documents(spark, []), empty_model).count() == 0


def test_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    result_df = identify_languages(spark, sample_dir).join(
        read_table(spark, sample_dir), "doc_id"
    )
    rows = collect_sorted_rows(
        result_df.select("held_out", "lang", "lang_pred", "score")
    )
    is_correct = [
        lang == predicted for held_out, lang, predicted, _ in rows if held_out
    ]
    assert 0.15 < len(is_correct) / len(rows) < 0.25
    assert sum(is_correct) / len(is_correct) > 0.97
    assert all(0 <= score <= 1 for *_, score in rows)
