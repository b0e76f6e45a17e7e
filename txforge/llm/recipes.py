"""Default corpus preparation settings, shared by the queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txforge.llm.mixing import MixLevel
from txforge.llm.packing import VectorBestFit, pack_pieces
from txforge.llm.tokenizing import tokenize_into_chunks
from txforge.llm.words import count_words

TOKENIZER_FILE = "byte_bpe_50k.json"

# The sources of each curated domain. All other sources count as web text.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4", "src5"),
    "science": ("src6", "src7", "src8"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.25, "science": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02


def domain() -> Column:
    """Map a document's source to its domain, defaulting to "web"."""
    cases = (
        F.when(F.col("source").isin(*srcs), name)
        for name, srcs in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*cases, F.lit("web"))


def default_mix_levels() -> list[MixLevel]:
    """Return fixed-weight domain and language levels, then sources weighted by sqrt(tokens)."""
    return [
        MixLevel(domain(), DOMAIN_WEIGHTS),
        MixLevel("lang", LANGUAGE_WEIGHTS, other=OTHER_LANGUAGE_WEIGHT),
        MixLevel("source", size_power=0.5),
    ]


def word_token_count() -> Column:
    """Return the token count used for mixing: the word count plus one end-of-document token."""
    return count_words("text") + 1


def plan_sequences(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    packer: VectorBestFit = VectorBestFit(),
) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token ids with their CRC-32 checksum.

    Args:
        tokenizer_dir: Directory containing `TOKENIZER_FILE`. Defaults to the `TOKENIZER_DIR`
            environment variable.

    Returns:
        (doc_id, piece, start, length, ids_crc32, sequence_id, offset) for each chunk.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_into_chunks(docs, tokenizer_file, packer.longest_piece)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), packer
    )
