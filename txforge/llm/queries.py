"""Queries that run each operator on a full table in a data directory with default settings.

The tables are `documents` (doc_id, text, lang, source, n_chars), `embeddings` (vec_id, embedding)
and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.llm import recipes
from txforge.llm.language_id import fit_language_profiles, predict_languages
from txforge.llm.line_dedup import remove_similar_lines
from txforge.llm.lm_scoring import fit_language_model, score_texts
from txforge.llm.minhash import TensoredBanding
from txforge.llm.mixing import MixRecipe, mix_to_weights
from txforge.llm.near_dedup import group_near_duplicates
from txforge.llm.quality import assess_quality
from txforge.llm.substring_dedup import remove_repeated_passages
from txforge.llm.vector_search import nearest_neighbours
from txforge.llm.warc import read_archives, write_archives
from txforge.sources.workspace import resolve_output_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens, splitting only longer documents."""
    return recipes.plan_sequences(read_table(spark, data_dir), tokenizer_dir)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir)
    predictions = predict_languages(
        docs, fit_language_profiles(docs.filter(~_is_held_out(5)))
    )
    return predictions.select(
        "doc_id", _is_held_out(5).alias("held_out"), "lang_pred", "score"
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the first occurrence of each 20-word passage and hash the remaining text."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    deduped = remove_repeated_passages(docs, window=20, single_spaces=True)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a word similarity of at least 0.8 to an earlier line."""
    deduped = remove_similar_lines(
        read_table(spark, data_dir).select("doc_id", "text"), threshold=0.8
    )
    n_removed = F.size("removed_lines").cast("bigint").alias("n_removed")
    return deduped.select("doc_id", "n_lines", n_removed, "text")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding self, of vectors whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using five-word shingles and a similarity threshold of 0.85."""
    return group_near_duplicates(
        read_table(spark, data_dir), TensoredBanding(threshold=0.85)
    )


def archive_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read them back."""
    archive_dir = resolve_output_dir(spark, output_dir, "archives")
    records = read_archives(
        write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    )
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus by the default weights, targeting its token count within two epochs."""
    docs = read_table(spark, data_dir).withColumn(
        "n_tokens", recipes.word_token_count()
    )
    mixed = mix_to_weights(
        docs, MixRecipe(recipes.default_mix_levels(), max_epochs=2), F.col("n_tokens")
    )
    domain = recipes.domain().alias("domain")
    return mixed.select("doc_id", "epoch", domain, "lang", "source", "n_tokens")


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and its language's perplexity band."""
    return assess_quality(read_table(spark, data_dir))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, holding out 10% of them from training."""
    docs = read_table(spark, data_dir)
    model = fit_language_model(docs.filter(~_is_held_out(10)))
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.lexicon.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the first of `n_folds` folds, or null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 0
