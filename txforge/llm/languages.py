"""Encode the language labels of a corpus as small integer IDs for per-language models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANGUAGE_BITS = 10
MAX_LANGUAGES = (1 << LANGUAGE_BITS) - 1


def get_distinct_languages(docs: DataFrame) -> list[str]:
    """Return the distinct non-null values of `lang` in ascending order.

    Raises `ValueError` above `MAX_LANGUAGES` values, which bounds the size of downstream models.
    """
    labels_df = docs.select("lang").filter(F.col("lang").isNotNull()).distinct()
    languages = [
        row[0] for row in labels_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"`lang` has over {MAX_LANGUAGES} values, so it is no language label"
        )
    return languages


def language_index(languages: Sequence[str]) -> Column:
    """Return the 1-based index of each row's `lang` in `languages`, or 0 if null or unknown."""
    labels = F.array(*map(F.lit, languages)).cast("array<string>")
    return F.zeroifnull(F.array_position(labels, F.col("lang")))
