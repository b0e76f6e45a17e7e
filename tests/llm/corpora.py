"""Small synthetic test corpora and simple reference helpers for processing them."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df
from txforge.statements import get_statement_path

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' internal columns or that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row block tie key count score kept label language leaf length content payload".split(),
    *"n_words n_tokens offset epoch weight added shard with.dot".split(),
    "with space",
]

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One  two\tthree\r\nfour",
    "no\u00a0break\u2003wide \u0085 \x00 \x1f spaces",
    "Ünïcödé ÉCOLE école 日本語 😀 <|endoftext|>",
    "12345 ### $$$",
    "x" * 49 + " " + "x" * 48 + " " + "x" * 5000,
    "la " * 300,
)


def tokenize_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 2000
) -> list[str]:
    """Generate words with a Zipf-like frequency distribution, as in natural language."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), 10**6
        )
    return words


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    with_defaults = ((*row, *("en", "web")[len(row) - 2 :]) for row in rows)
    with_n_chars = (
        (*row, None if row[1] is None else len(row[1])) for row in with_defaults
    )
    return create_df(spark, with_n_chars, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the `CONFLICTING_COLUMN_NAMES` columns, each with its own name as a literal value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sort_by_doc_id(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by document id, with nulls last."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def run_reference_sql(query, data_dir: str | Path) -> pa.Table:
    """Run the query's reference SQL in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(get_statement_path(query).read_text()))
