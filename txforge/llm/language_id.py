"""Language identification using rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a text or a language. Each document is assigned the
language whose profile has the smallest out-of-place distance to its own (Cavnar and Trenkle,
"N-gram-based text categorization", 1994). N-grams are one to three characters long and are
extracted from lowercased runs of letters and marks, padded with a space on each side.
"""

from __future__ import annotations

import functools
import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txforge.llm.arrays import concat_ranges, count_by_key
from txforge.llm.languages import language_index, get_distinct_languages
from txforge.llm.tasks import share, slice_batches, make_text_udf
from txforge.operators.ordering import top_k_per_group

UNDETERMINED = "und"

# An n-gram's code points are bit-packed into one integer, so shorter n-grams sort first.
_CODE_BITS = 21
_BLANK = ord(" ")
_CHARS_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class LanguageProfiles:
    """The top `size` n-grams per language, as (n-gram, language, rank) entries sorted by n-gram."""

    languages: list[str]
    size: int
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance to each language; a missing n-gram costs `size`."""
        starts = np.searchsorted(self.grams, profile)
        match_counts = np.searchsorted(self.grams, profile, "right") - starts
        matches = concat_ranges(starts, match_counts)
        rank_diffs = np.abs(
            self.ranks[matches] - np.repeat(np.arange(len(profile)), match_counts)
        )
        similarities = np.bincount(
            self.owners[matches], self.size - rank_diffs, len(self.languages)
        )
        return self.size * len(profile) - similarities


def fit_language_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Count and rank n-grams per language over the full text of all documents with a `lang`.

    Frequency ties are broken by length, then by code points. Rows are not deduplicated.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages = get_distinct_languages(docs)
    letter_table = share(docs.sparkSession, _build_letter_table())

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                language_batches = slice_batches(
                    [batch.filter(pc.equal(batch["language"], language))]
                )
                texts = (" ".join(_decode(part["text"])) for part in language_batches)
                chunks = (
                    ngrams
                    for text in texts
                    for ngrams in _iter_ngrams(text, letter_table.value)
                )
                for ngrams, counts in count_by_key(chunks):
                    columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                    yield pa.record_batch(columns, names=["language", "gram", "count"])

    counts_df = (
        labelled_df.select("text", language_index(languages).alias("language"))
        .mapInArrow(count_ngrams, "language bigint, gram bigint, count bigint")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    top_ngrams = top_k_per_group(
        counts_df, ["language"], [F.desc("count"), "gram"], size
    ).toArrow()
    top_ngrams = top_ngrams.sort_by("gram")
    language_ids, language_indices = np.unique(
        top_ngrams["language"].to_numpy(), return_inverse=True
    )
    labels = [languages[language_id - 1] for language_id in language_ids]
    ranks = top_ngrams["rank_no"].to_numpy() - 1
    return LanguageProfiles(
        labels, size, top_ngrams["gram"].to_numpy(), language_indices, ranks
    )


def predict_languages(
    docs: DataFrame, profiles: LanguageProfiles, document_size: int = 300
) -> DataFrame:
    """Add or overwrite the `lang_pred` and `score` columns, using only each row's text.

    The score is 1 - distance / maximum possible distance. Ties between languages are broken
    alphabetically. Null texts and texts without letters get `und` with a score of 0, as do all
    texts if `profiles` contains no languages.

    Args:
        document_size: Number of most frequent n-grams to compare, counted over the full text.
    """
    broadcast = share(docs.sparkSession, (profiles, _build_letter_table()))
    document_size = min(document_size, profiles.size)

    def classify_text(text: str) -> tuple[str, float]:
        model, letter_table = broadcast.value
        if not model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        [(ngrams, counts)] = count_by_key(_iter_ngrams(text, letter_table), math.inf)
        profile = ngrams[np.argsort(-counts, stable=True)[:document_size]]
        distances = model.distances(profile)
        best = distances.argmin()
        return model.languages[best], 1 - distances[best] / (model.size * len(profile))

    def predict(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array([classify_text(text) for text in _decode(texts)], result_type)

    prediction = make_text_udf(predict, "lang_pred string, score double")("text")
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


@functools.cache
def _build_letter_table() -> np.ndarray:
    """Build a code point table that lowercases letters and marks and maps the rest to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.fromiter(map(ord, normalized), np.int32)


def _decode(texts: pa.Array) -> Iterator[str]:
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return (text.decode(errors="replace") for text in raw)


def _iter_ngrams(text: str, letter_table: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all n-grams of a text, one chunk at a time."""
    padded = f" {text}  "
    for start in range(0, len(text) + 1, _CHARS_PER_CHUNK):
        chunk = padded[start : start + _CHARS_PER_CHUNK + 2]
        codes = letter_table.take(
            np.frombuffer(chunk.encode("utf-32-le"), "<i4")
        ).astype(np.int64)
        prev_codes = codes[:-2]
        curr_codes = codes[1:-1]
        next_codes = codes[2:]
        is_letter = curr_codes != _BLANK
        bigrams = prev_codes << _CODE_BITS | curr_codes
        trigrams = bigrams << _CODE_BITS | next_codes
        in_word = is_letter | (prev_codes != _BLANK)
        yield np.concatenate(
            [curr_codes[is_letter], bigrams[in_word], trigrams[is_letter]]
        )
