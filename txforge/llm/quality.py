"""Filter documents by count-based quality heuristics and per-language perplexity bands.

Unusually low perplexity indicates templates, menus, lists or repetition, while unusually high
perplexity indicates garbled text. Bands are fitted on the corpus using the median and median
absolute deviation (MAD) of log perplexity, which are robust as long as low-quality documents are a
minority. Duplicate texts and passages share their weight in the model, so duplication does not bias
their scores and removing them is left to deduplication.

A text's outline perplexity has both a lower and an upper bound. Its word perplexity has only an
upper bound, because the model partly memorizes the words of good texts that have near-duplicates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txforge.llm.arrays import RaggedArray, mix64, find_representative_indices
from txforge.llm.blocks import PackedBlocks
from txforge.llm.crowding import DuplicateWeights
from txforge.llm.kneser_ney import Corpus, KneserNeyModel, TextAnnotator, fit_kneser_ney
from txforge.llm.languages import get_distinct_languages
from txforge.llm.words import Words
from txforge.operators.rows import union_all
from txforge.sources.workspace import ScratchSpace, materialize_and_release

SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PERPLEXITY_SCHEMA = "language bigint, perplexity double, word_perplexity double"
# Score in rounds, since the n-gram lookup shuffles about four times the stored size of the text.
_METRIC_ROUNDS = 8
# Number of blocks to coalesce into one task when the output excludes the text column.
_BLOCKS_PER_REPORT = 32
_BINS_PER_UNIT = 100
# Scale factor from median absolute deviation to standard deviation for a normal distribution.
_MAD_TO_SIGMA = 1.4826


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    Attributes:
        min_words: Base rule: minimum word count.
        repeat_window, max_repeat_percent: Base rule: maximum percentage of words covered by n-grams
            of length `repeat_window` that occur more than once in the text.
        sigmas: Band half-width around the median log perplexity, in robust standard deviations.
        min_factor: Minimum perplexity factor allowed on either side of the median, even when a
            language has few documents or mostly duplicates of one.
        min_lower_factor: Minimum perplexity factor allowed below the median. The model is trained
            on the documents it scores, so those with a few duplicates get lower perplexity.
        steady_words: Word count below which perplexity is noisier. Bands for shorter texts widen
            by the square root of the ratio of this threshold to their length.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    sigmas: float = 4.0
    min_factor: float = 1.5
    min_lower_factor: float = 2.5
    steady_words: int = 150


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the filter.

    A null text has no words and fails. Rows whose `lang` is null or unknown to a supplied `model`
    are evaluated together as one additional language. Identical texts in the same language get the
    same result, and ids may be null or duplicated. Other input columns are ignored.

    Args:
        model: Language model used for scoring. By default, one is fitted on `docs`.

    Returns:
        For each input row: `doc_id`; `n_words`; `word_chars`, the number of code points in words;
        `n_symbols`, the number of characters from `SYMBOLS`; `n_dup_lines`, the number of non-blank
        lines that duplicate an earlier line; `n_repeat_words`; `base_failed`; `kept`; the outline's
        `perplexity` and its bounds, `min_perplexity` and `max_perplexity`; `word_perplexity` and
        its upper bound, `max_word_perplexity`. Bounds are null if no document in the language
        passes the base rules.
    """
    metrics_df = _compute_metrics(docs, rules, model, F.struct("doc_id"))
    quality_filter = _QualityFilter.of(metrics_df, rules)
    metrics = F.col("measures")
    lower_bound, upper_bound = quality_filter.outlines.band(metrics)
    return metrics_df.select(
        "document.doc_id",
        *(metrics[name].alias(name) for name in _COUNT_COLUMNS),
        _fails_base_rules(metrics, rules).alias("base_failed"),
        quality_filter.keeps(metrics).alias("kept"),
        metrics["perplexity"].alias("perplexity"),
        lower_bound.alias("min_perplexity"),
        upper_bound.alias("max_perplexity"),
        metrics["word_perplexity"].alias("word_perplexity"),
        quality_filter.words.band(metrics)[1].alias("max_word_perplexity"),
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all input columns.

    Rows are materialized once alongside their metrics, so ids may be null or duplicated.
    """
    passthrough = F.struct("*").withField("text", F.lit(""))
    metrics_df = _compute_metrics(docs, rules, model, passthrough, with_text=True)
    filtered = metrics_df.filter(
        _QualityFilter.of(metrics_df, rules).keeps(F.col("measures"))
    )
    document = F.col("document").withField("text", F.col("text"))
    return filtered.select(document.alias("document")).select("document.*")


@dataclass(frozen=True)
class _PerplexityBands:
    """Centres and half-widths of the log-perplexity bands, indexed by language id."""

    rules: QualityRules
    centres: list[float | None]
    reaches: list[float | None]

    def band(self, metrics: Column) -> tuple[Column, Column]:
        median, margin = (
            F.get(F.lit(values).cast("array<double>"), metrics["language"].cast("int"))
            for values in (self.centres, self.reaches)
        )
        length_ratio = self.rules.steady_words / (metrics["n_words"] + 1)
        margin *= F.sqrt(F.greatest(length_ratio, F.lit(1.0)))
        lower_margin = F.greatest(margin, F.lit(math.log(self.rules.min_lower_factor)))
        return F.exp(median - lower_margin), F.exp(median + margin)


@dataclass(frozen=True)
class _QualityFilter:
    rules: QualityRules
    outlines: _PerplexityBands
    words: _PerplexityBands

    @staticmethod
    def of(metrics_df: DataFrame, rules: QualityRules) -> _QualityFilter:
        names = ("perplexity", "word_perplexity")
        return _QualityFilter(
            rules, *(_fit_bands(metrics_df, rules, name) for name in names)
        )

    def keeps(self, metrics: Column) -> Column:
        outline_in_band = metrics["perplexity"].between(*self.outlines.band(metrics))
        words_within_limit = metrics["word_perplexity"] <= self.words.band(metrics)[1]
        return (
            ~_fails_base_rules(metrics, self.rules)
            & outline_in_band
            & words_within_limit
        )


def _fails_base_rules(metrics: Column, rules: QualityRules) -> Column:
    n_words = metrics["n_words"]
    n_repeated = metrics["n_repeat_words"]
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )


def _fit_bands(
    metrics_df: DataFrame, rules: QualityRules, metric_name: str
) -> _PerplexityBands:
    """Fit bands for one perplexity metric from a histogram of documents passing the base rules."""
    log_bin = (
        F.round(F.log(f"measures.{metric_name}") * _BINS_PER_UNIT) / _BINS_PER_UNIT
    )
    n_passing = F.count_if(~_fails_base_rules(F.col("measures"), rules))
    distinct_metrics = metrics_df.select("measures").distinct()
    histogram = (
        distinct_metrics.groupBy("measures.language", log_bin).agg(n_passing).toArrow()
    )
    languages, bins, counts = (column.to_numpy() for column in histogram.columns)

    medians, margins = ([None] * (languages.max(initial=0) + 1) for _ in range(2))
    for language in np.unique(languages[counts > 0]):
        mask = languages == language
        medians[language] = _weighted_median(bins[mask], counts[mask])
        sigma = _MAD_TO_SIGMA * _weighted_median(
            abs(bins[mask] - medians[language]), counts[mask]
        )
        margins[language] = max(rules.sigmas * sigma, math.log(rules.min_factor))
    return _PerplexityBands(rules, medians, margins)


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=counts, method="inverted_cdf"))


def _compute_metrics(
    docs: DataFrame,
    rules: QualityRules,
    model: KneserNeyModel | None,
    passthrough: Column,
    with_text: bool = False,
) -> DataFrame:
    """Materialize each row's `measures`, `passthrough` struct (as `document`) and optional `text`.

    The result stays on disk while downstream jobs run, so it is compressed with zstd, and any model
    fitted only for this call is deleted.
    """
    passthrough = passthrough.alias("document")
    annotator = _build_count_annotator(
        docs.select(passthrough).schema["document"].dataType, with_text, rules
    )
    languages = (
        get_distinct_languages(docs) if model is None else model.vocabulary.languages
    )
    spark = docs.sparkSession
    with ScratchSpace(spark) as tables, Corpus(
        docs, languages, passthrough, notes=annotator
    ) as corpus:
        if model is None:
            with ScratchSpace(spark) as scratch:
                weights = DuplicateWeights.of(
                    docs, tables=scratch, n_shards=corpus.blocks.count
                )
                model = fit_kneser_ney(
                    docs, crowding=weights, tables=tables, corpus=corpus
                )
        else:
            corpus.tokenize(model.vocabulary)
        result = union_all(
            materialize_and_release(
                _compute_round_metrics(blocks, model), compression="zstd"
            )
            for blocks in corpus.drain(_METRIC_ROUNDS)
        )
    return (
        result
        if with_text
        else result.coalesce(corpus.blocks.n_tasks(_BLOCKS_PER_REPORT))
    )


def _build_count_annotator(
    doc_schema: StructType, with_text: bool, rules: QualityRules
) -> TextAnnotator:
    """Build an annotator for passthrough columns and counts that cannot be derived from tokens."""
    schema = StructType().add("document", doc_schema)
    if with_text:
        schema.add("text", "string")
    for name in _COUNT_COLUMNS:
        schema.add(name, "long")

    def annotate(
        documents: pa.RecordBatch, words: Words, hashes: RaggedArray
    ) -> pa.StructArray:
        text_bytes = words.texts.values
        is_word_char_start = words.in_word & (text_bytes & 0xC0 != 0x80)
        is_symbol = np.logical_or.reduce([text_bytes == symbol for symbol in SYMBOLS])
        fields = {
            "document": documents["row"].field("document"),
            "text": documents["text"],
            "n_words": words.counts,
            "word_chars": words.texts.holding(is_word_char_start).reduce(np.add),
            "n_symbols": np.diff(
                np.searchsorted(np.flatnonzero(is_symbol), words.texts.bounds)
            ),
            "n_dup_lines": _count_repeated_lines(words.texts),
            "n_repeat_words": _count_repeated_words(hashes, rules.repeat_window),
        }
        return pa.record_batch(fields).select(schema.names).to_struct_array()

    return TextAnnotator(schema, annotate)


def _compute_round_metrics(blocks: PackedBlocks, model: KneserNeyModel) -> DataFrame:
    """Return each text's passthrough columns and `measures` (counts, language and perplexities)."""

    def score_block(_: int, block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        scorer = model.completed(lookup_results)
        parts = []
        for tokens, model_ids in model.vocabulary.views(block):
            word_ppl, outline_ppl = np.split(scorer.perplexities(tokens, model_ids), 2)
            parts.append(
                pa.table(
                    [model_ids[: len(word_ppl)], outline_ppl, word_ppl],
                    ppl_schema.names,
                )
            )
        metadata = block["notes"].combine_chunks().flatten()
        return pa.concat_tables(parts).combine_chunks().append_column("notes", metadata)

    ppl_schema = StructType.fromDDL(_PERPLEXITY_SCHEMA)
    metadata_schema = blocks.rows.schema["notes"].dataType.elementType
    schema = StructType([*ppl_schema]).add("notes", metadata_schema)
    passthrough = [
        f"notes.{name}" for name in metadata_schema.names if name not in _COUNT_COLUMNS
    ]
    metrics = F.struct(
        *(f"notes.{name}" for name in _COUNT_COLUMNS), *ppl_schema.names
    ).alias("measures")
    return blocks.answer(model.fetch(blocks), score_block, schema).select(
        *passthrough, metrics
    )


def _count_repeated_lines(texts: RaggedArray) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    for row in range(len(texts)):
        lines = list(filter(bytes.strip, texts[row].tobytes().split(b"\n")))
        counts[row] = len(lines) - len(set(lines))
    return counts


def _count_repeated_words(hashes: RaggedArray, ngram_size: int) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    ngrams = hashes.windows(ngram_size)
    doc_indices = ngrams.owners
    salts = mix64(np.arange(len(ngrams), dtype=np.uint64))
    representatives = find_representative_indices(
        ngrams.values + salts.take(doc_indices)
    )
    duplicates = np.flatnonzero(np.bincount(representatives).take(representatives) > 1)
    starts = hashes.window_starts(ngram_size).values[duplicates]
    n_covered = np.minimum(np.diff(starts, append=len(hashes.values)), ngram_size)
    return np.bincount(doc_indices[duplicates], n_covered, len(hashes)).astype(np.int64)
