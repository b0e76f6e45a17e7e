"""Budgets follow the weight hierarchy, and each leaf samples a prefix of its seeded epochs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from txforge.llm import recipes
from txforge.llm.mixing import MixLevel, MixRecipe, mix_to_weights, plan_budgets
from txforge.llm.queries import mix_sources, read_table
from txforge.llm.words import count_words

AVAILABLE_TOKENS = {
    ("w", "en", "w1"): 1000,
    ("w", "en", "w2"): 50,
    ("w", "de", "w1"): 1000,
    ("b", "en", "b1"): 30,
    ("b", None, "b1"): 400,
    ("s", "en", "spam"): 1000,
}


def levels() -> list[MixLevel]:
    """Return the domain, language and source levels. The domain is the source's first letter."""
    domain = MixLevel(F.substring("source", 1, 1), {"w": 3, "b": 1, "s": 0})
    return [domain, MixLevel("lang", {"en": 2}), MixLevel("source")]


@pytest.mark.parametrize(
    "total, epochs, expected",
    [
        (800, 1, [350, 50, 200, 30, 170, 0]),
        (2200, 1, [1000, 50, 720, 30, 400, 0]),
        (99_000, 1.5, [1500, 75, 1500, 45, 600, 0]),
    ],
    ids=["siblings make up shortages", "then ancestors do", "until nothing is left"],
)
def test_budgets_match_hand_computed_values(spark, total, epochs, expected):
    rows = [
        (1, "x" * size, lang, source)
        for (_, lang, source), size in AVAILABLE_TOKENS.items()
    ]
    recipe = MixRecipe(levels(), total, max_epochs=epochs)
    plan = plan_budgets(documents(spark, rows), recipe, F.col("n_chars"))
    assert_rows_equal(
        plan.select("path", "budget"), zip(map(list, AVAILABLE_TOKENS), expected)
    )


def test_each_leaf_samples_in_epoch_order_until_budget_is_met(spark, either_join):
    rng = random.Random(15)
    sources = rng.choices(["w1", "w2", "b1", "spam", None], [12, 1, 2, 1, 1], k=900)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * rng.randrange(40) for _ in sources[len(EDGE_CASE_TEXTS) :]),
    ]
    rows = [
        (id_, texts[id_], rng.choice(["en", "de", None]), s)
        for id_, s in enumerate(sources)
    ]
    rows += [
        *rows[20:60],
        (None, "no id", "en", "w1"),
        (None, "a " * 200_000, "de", "spam"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    recipe = MixRecipe(levels(), total_tokens=16_000, max_epochs=3, seed=5)
    plan = plan_budgets(docs, recipe, count_words("text"))
    budgets = {
        tuple(path[1:]): n
        for path, n in collect_sorted_rows(plan.select("path", "budget"))
    }

    epoch = F.explode(F.sequence(F.lit(0), F.lit(2)).cast("array<bigint>"))
    sample_hash = F.xxhash64(F.lit(5), "epoch", F.xxhash64("doc_id", "text"))
    candidates = docs.withColumn("epoch", epoch).select(
        "epoch", sample_hash, *docs.columns[:4]
    )
    expected, last_sampled_key = [], None
    for *sort_key, doc_id, text, lang, source in sorted(
        collect_sorted_rows(candidates), key=lambda row: row[:2]
    ):
        if tokenize_words(text) and (
            budgets[lang, source] > 0 or sort_key == last_sampled_key
        ):
            budgets[lang, source] -= len(tokenize_words(text))
            expected.append((doc_id, sort_key[0]))
            last_sampled_key = sort_key

    mixed = mix_to_weights(docs, recipe, count_words("text"))
    assert mixed.columns == docs.columns
    assert_rows_equal(
        mixed.filter(count_words("text") > 0).select("doc_id", "epoch"), expected
    )
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        mix_to_weights(
            documents(spark, []), MixRecipe(levels()), F.col("n_chars")
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="negative"):
        MixLevel("lang", {"en": -1})


def test_standard_mix_matches_domain_weights(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    available_tokens = (
        read_table(spark, data_dir).agg(F.sum(recipes.word_token_count())).first()[0]
    )
    domain_shares = (
        mix_sources(spark, data_dir)
        .groupBy("domain")
        .agg(F.sum("n_tokens") / available_tokens)
    )
    assert dict(collect_sorted_rows(domain_shares)) == pytest.approx(
        recipes.DOMAIN_WEIGHTS, abs=0.015
    )
