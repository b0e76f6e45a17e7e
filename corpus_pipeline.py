"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return the `documents` schema; extra input columns are dropped, so their names cannot
conflict. Nulls, duplicate rows and empty tables are handled as documented by each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.llm import recipes
from txforge.llm.line_dedup import remove_similar_lines
from txforge.llm.minhash import TensoredBanding
from txforge.llm.mixing import MixRecipe, mix_to_weights
from txforge.llm.near_dedup import drop_near_duplicates
from txforge.llm.quality import filter_by_quality
from txforge.llm.queries import DOCUMENT_COLUMNS, read_table
from txforge.llm.tasks import configure_arrow_batch_size
from txforge.sources.files import write_parquet
from txforge.sources.workspace import resolve_output_dir

SIMILARITY_THRESHOLD = 0.8
MIX_CORPUS_FRACTION = 0.8


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short or repetitive, or outside their perplexity band."""
    return filter_by_quality(_prepare_stage_input(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left blank as a result.

    `n_chars` is recomputed where lines were removed. Null and empty texts pass through unchanged.
    """
    deduped_df = remove_similar_lines(_prepare_stage_input(docs), SIMILARITY_THRESHOLD)
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the smallest id."""
    return drop_near_duplicates(
        _prepare_stage_input(docs), TensoredBanding(SIMILARITY_THRESHOLD)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens using the default mixture weights, without repeating documents.

    A null language or source is treated as a regular group in the mixture hierarchy.
    """
    recipe = MixRecipe(
        recipes.default_mix_levels(), corpus_share=MIX_CORPUS_FRACTION, max_epochs=1
    )
    mixed_df = mix_to_weights(
        _prepare_stage_input(docs), recipe, recipes.word_token_count()
    )
    return mixed_df.select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into 2048-token sequences, returning one row per document segment."""
    return recipes.plan_sequences(_prepare_stage_input(docs))


def _prepare_stage_input(docs: DataFrame) -> DataFrame:
    """Configure the Arrow batch size and select the document columns.

    Executors are reused across stages, so each stage keeps its buffers small.
    """
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(*DOCUMENT_COLUMNS)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each output as Parquet.

    Args:
        output_dir: Root directory for the per-stage subdirectories, which must not already exist.
            Defaults to a new directory under `spark.checkpoint.dir`.
    """
    output_root = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
