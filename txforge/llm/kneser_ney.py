"""Word n-gram models per language, with interpolated modified Kneser-Ney smoothing.

Implements Chen and Goodman, "An empirical study of smoothing techniques for language modeling",
1998. Spark counts the n-grams of all documents and derives the continuation counts and discounts.
N-grams below a fixed count are pruned, and their probability mass goes to the lower orders. There
is no cap on the remaining n-grams: frequent ones are broadcast and the rest are fetched from
shards. A language's model is therefore independent of how much text other languages have.

Every word that reaches a small fixed count in its language gets its own token. Out-of-vocabulary
(OOV) words map to a word shape: their length and the classes of their first and last characters.
Shapes are frequent, so this alone would give garbled text a low perplexity. OOV words therefore
incur an extra penalty based on the number of distinct words in their language. Numbers are exempt,
since an unseen number does not indicate corrupt text.

Word choice varies so much between good texts that it masks menus and lists. Each language therefore
has a second, delexicalized model, in which all but the most frequent words are replaced by shapes.
It scores the structure of a text and memorizes very little of any single training document.

The n-grams of a corpus take several times the disk space of its text, so texts are stored once as
tokens and the n-grams are counted in rounds, partitioned by their second-to-last token. An n-gram
shares that token with its suffixes and with all n-grams of the same context, so rounds are
independent and persist only what survives pruning. Only unigram counts are summed across rounds.
The stored tokens are then reused for n-gram lookups, without rereading or retokenizing the texts.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from txforge.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    SortedHashMap,
    sizes_to_offsets,
    distinct,
    distinct_hashes,
    mix64,
    argsort_by_columns,
    find_representative_indices,
    sort_hashes,
    is_run_start,
)
from txforge.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    Blocks,
    CompressedRecordType,
    PackedBlocks,
    Records,
    RecordType,
    map_message_groups,
)
from txforge.llm.crowding import DuplicateWeights
from txforge.llm.languages import (
    LANGUAGE_BITS,
    MAX_LANGUAGES,
    language_index,
    get_distinct_languages,
)
from txforge.llm.sharded import (
    MAX_BROADCAST_ENTRIES,
    PACKED_SHARDS_SCHEMA,
    PackedMap,
    ShardedMap,
    create_empty_messages,
    pack_entries,
    pack_shard,
    get_shard_ids,
)
from txforge.llm.tasks import (
    apply_in_slices,
    returning_memory,
    slice_batches,
    compute_slice_bounds,
)
from txforge.llm.words import Words
from txforge.operators.ordering import number_rows
from txforge.operators.rows import union_all
from txforge.session import get_shuffle_partitions
from txforge.sources.workspace import ScratchSpace

# Character classes for word shapes. Lowercase letters and non-ASCII characters are class 0.
_CHAR_CLASSES = (string.ascii_uppercase, string.digits, string.punctuation, ".,")
_LENGTH_THRESHOLDS = (8, 20)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_N_SHAPES = _N_CHAR_CLASSES**2 * (len(_LENGTH_THRESHOLDS) + 1)

START, END, _FIRST_SHAPE = 1, 2, 3
_FIRST_WORD = _FIRST_SHAPE + _N_SHAPES
# Shapes that start with a digit and end in a digit, period or comma.
_NUMERIC_SHAPES = np.arange(_FIRST_SHAPE, _FIRST_WORD).reshape(
    -1, _N_CHAR_CLASSES, _N_CHAR_CLASSES
)[:, 2, [2, 4]]

# Multiplier for the polynomial n-gram hash; it distributes similar tuples evenly (Steele and
# Vigna, "Computationally easy, spectrally good multipliers for congruential generators", 2022).
_KEY_MULTIPLIER = 0xD1342543DE82EF95

# Fallback discounts for counts of 1, 2 and 3+ when there are too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# These round counts keep each round's shuffles at just over half the size of the stored corpus.
_TEXT_ROUNDS = 2
_NGRAM_ROUNDS = 7
# Number of blocks whose retained n-grams are enough work for one task.
_BLOCKS_PER_TASK = 12
# Shards exchange messages all-to-all, so cap the shard count for small corpora.
_SMALL_SHARD_COUNT = 64
_REPORT_SLICE_BYTES = 4 << 20
_SLICE_TOKENS = 1 << 16

_WEIGHTED_WORDS = RecordType("weighed words", key=np.uint64, weight=np.float64)
_WEIGHTS = CompressedRecordType("weights", weight=np.float32)
# `shape` replaces the token in delexicalized text; 0 means the token is left unchanged.
_TOKENS = CompressedRecordType("tokens", token=np.uint32, shape=np.uint8)
# Every round scans all tokens, so their language and weight are run-length encoded.
_RUNS = CompressedRecordType(
    "runs", size=np.uint32, language=np.uint16, weight=np.float32
)
_COUNT_OF_COUNTS = RecordType(
    "spectrum", length=np.uint8, language=np.uint16, count=np.uint8, n_grams=np.int64
)
# Value fields of each kind of n-gram or context record, in addition to its language and tokens.
_NGRAM_FIELDS = {
    "grams": dict(weight=np.float64),
    "kept": dict(count=np.int64),
    "subtotals": dict(total=np.int64),
    "settled": dict(count=np.int64, total=np.int64),
    "shares": dict(count=np.int64, share=np.float32),
    "takings": dict(count=np.int64, taken=np.float64),
}


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to token IDs.

    Attributes:
        last_tokens: Highest token ID, indexed by model ID (see `views`). Tokens start at `END`.
        n_types: Distinct word count by model ID, including OOV words; 0 for delexicalized models.
        words: The `token` of each in-vocabulary word.
    """

    languages: list[str]
    last_tokens: np.ndarray
    n_types: np.ndarray
    words: ShardedMap

    def fetch(self, blocks: Blocks) -> DataFrame:
        """Return messages with the vocabulary entries needed by each block of a `Corpus`."""

        def get_lookup_keys(batch: pa.RecordBatch) -> np.ndarray:
            return _word_keys(*read_block(batch)[1:])

        return self.words.fetch(
            blocks, lambda documents, _: apply_in_slices(documents, get_lookup_keys)
        )

    def completed(self, messages: pa.Table) -> Vocabulary:
        """Return a copy of the vocabulary that includes the entries fetched for one block."""
        return replace(self, words=self.words.completed(messages))

    def tokens(
        self, words: Words, hashes: RaggedArray, languages: np.ndarray
    ) -> RaggedArray:
        """Return the tokens of each text, terminated by `END`."""
        return self.shaped_tokens(words, hashes, languages)[0]

    def shaped_tokens(
        self, words: Words, hashes: RaggedArray, languages: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return the `tokens` and each one's shape in delexicalized text (0 if unchanged)."""
        word_ids = self.words.get("token", _word_keys(hashes, languages))
        shapes = _get_shape_tokens(words)
        max_common_ids = self.last_tokens[languages + len(self.languages) + 1].astype(
            word_ids.dtype
        )
        delex_shapes = shapes * (word_ids > np.repeat(max_common_ids, hashes.sizes))
        tokens = hashes.holding(np.maximum(word_ids, shapes)).appended(END)
        return tokens, hashes.holding(delex_shapes).appended(0).values

    def views(self, block: pa.Table) -> Iterator[tuple[RaggedArray, np.ndarray]]:
        """Yield (tokens, model IDs) per block slice: original texts, then delexicalized ones.

        A word model's ID is its language ID. Delexicalized models are numbered after word models.
        """
        records, runs = _read_tokens(block)
        offsets = np.append(0, np.flatnonzero(records.token == END) + 1)
        run_indices = (
            np.searchsorted(sizes_to_offsets(runs.size), offsets[:-1], "right") - 1
        )
        languages = runs.language.take(run_indices).astype(np.int64)
        model_ids = np.stack([languages, languages + len(self.languages) + 1])
        slice_starts = np.flatnonzero(is_run_start(offsets[:-1] // _SLICE_TOKENS))
        for start, end in itertools.pairwise([*slice_starts, len(languages)]):
            chunk = records[offsets[start] : offsets[end]]
            sizes = np.diff(offsets[start : end + 1])
            combined = np.append(chunk.token, _delexicalize(chunk.token, chunk.shape))
            yield RaggedArray(combined, sizes_to_offsets(np.tile(sizes, 2))), model_ids[
                :, start:end
            ].ravel()


@dataclass(frozen=True)
class TextAnnotator:
    """Computes per-text annotations to store alongside the tokens.

    Attributes:
        take: Builds one `schema` struct per text from a batch, its words and their hashes.
    """

    schema: StructType
    take: Callable[[pa.RecordBatch, Words, RaggedArray], pa.StructArray]


class Corpus:
    """Context manager that tokenizes texts into temporary tables and deletes them on exit.

    Attributes:
        blocks: The texts, with their language IDs (based on `languages`) and any `extra_columns`.
    """

    def __init__(
        self,
        docs: DataFrame,
        languages: list[str],
        *extra_columns: Column,
        notes: TextAnnotator | None = None,
    ):
        hashed_id = F.xxhash64("doc_id")
        language = language_index(languages).alias("language")
        self.blocks = Blocks.of(
            docs.select(hashed_id.alias("doc_id"), "text", language, *extra_columns)
        )
        self.languages = languages
        self._notes = notes
        self._cleanup = ExitStack()
        self._tables: list[tuple[ScratchSpace, DataFrame]] = []

    def __enter__(self) -> Corpus:
        return self

    def __exit__(self, *_) -> None:
        self._cleanup.close()

    def tokenize(
        self, vocabulary: Vocabulary, weights: Iterable[DataFrame] = ()
    ) -> PackedBlocks:
        """Store the tokens and annotations, with each round's `_WEIGHTS` if given for counting."""
        for round_blocks, weights_df in itertools.zip_longest(
            self.blocks.in_rounds(_TEXT_ROUNDS), weights
        ):
            scratch = self._cleanup.enter_context(
                ScratchSpace(round_blocks.rows.sparkSession)
            )
            tokens_df = _tokenize(round_blocks, weights_df, vocabulary, self._notes)
            self._tables.append((scratch, scratch.store(tokens_df)))
        return self._packed(union_all(df for _, df in self._tables))

    def drain(self, max_rounds: int) -> Iterator[PackedBlocks]:
        """Yield tokenized blocks in up to about `max_rounds` rounds, each valid until the next."""
        n_tables = len(self._tables)
        rounds_per_table = -(-self.blocks.n_rounds(max_rounds) // n_tables)
        for n_deleted, (scratch, df) in enumerate(self._tables):
            # Each deleted table frees disk space for larger rounds.
            n_rounds = rounds_per_table + rounds_per_table // 4 * (
                n_tables - 1 - 2 * n_deleted
            )
            round_id = F.floor(F.col("block") / n_tables) % n_rounds
            with scratch:
                df = df.coalesce(self.blocks.n_tasks(_BLOCKS_PER_TASK * n_tables))
                yield from (
                    self._packed(df.filter(round_id == i)) for i in range(n_rounds)
                )

    def _packed(self, rows: DataFrame) -> PackedBlocks:
        return PackedBlocks(rows, self.blocks.count, self.blocks.mean_bytes)


@dataclass(frozen=True)
class KneserNeyModel:
    """P(token | context) = share(context, token) + backoff(context) P(token | shorter context)."""

    vocabulary: Vocabulary
    order: int
    ngrams: ShardedMap

    def fetch(self, blocks: PackedBlocks) -> DataFrame:
        """Return messages with the n-gram entries needed by each tokenized block of a `Corpus`."""

        def get_lookup_keys(block: pa.Table, _: pa.Table) -> np.ndarray:
            required_keys = (
                _iter_required_keys(*view, self.order)
                for view in self.vocabulary.views(block)
            )
            return np.concatenate(
                [*map(distinct_hashes, itertools.chain.from_iterable(required_keys))]
            )

        return self.ngrams.fetch(blocks, get_lookup_keys)

    def completed(self, messages: pa.Table) -> KneserNeyModel:
        """Return a copy of the model that includes the n-grams fetched for one block."""
        return replace(self, ngrams=self.ngrams.completed(messages))

    def probabilities(self, tokens: RaggedArray, languages: np.ndarray) -> np.ndarray:
        """Return the probability of each token given the preceding tokens in its text."""
        probs = np.repeat(
            1 / (self.vocabulary.last_tokens[languages] - START), tokens.sizes
        )
        text_starts = tokens.bounds[:-1]
        next_backoffs = None
        for length, (contexts, keys) in enumerate(
            _iter_lookup_keys(tokens, languages, self.order), 1
        ):
            start_backoffs = self.ngrams.get("backoff", contexts)
            backoffs = (
                np.repeat(start_backoffs, tokens.sizes)
                if next_backoffs is None
                else np.roll(next_backoffs, 1)
            )
            backoffs[text_starts] = start_backoffs
            probs *= backoffs
            if length < self.order:
                discounted_probs, next_backoffs = self.ngrams.get_all(
                    ["share", "backoff"], keys
                )
                probs += discounted_probs
            else:
                # Many long contexts back off entirely and have no n-grams, so skip their lookups.
                indices = np.flatnonzero(backoffs != 1)
                probs[indices] += self.ngrams.get("share", keys.take(indices))
        return probs

    def perplexities(self, tokens: RaggedArray, languages: np.ndarray) -> np.ndarray:
        """Return the word-level perplexity of each text, including the OOV penalty."""
        log_probs = tokens.holding(
            np.log(self.probabilities(tokens, languages))
        ).reduce(np.add)
        is_penalized = np.zeros(_FIRST_WORD + 1, bool)
        is_penalized[_FIRST_SHAPE:_FIRST_WORD], is_penalized[_NUMERIC_SHAPES] = (
            True,
            False,
        )
        n_penalized = tokens.holding(
            is_penalized.take(tokens.values, mode="clip")
        ).reduce(np.add)
        log_probs -= n_penalized * np.log1p(self.vocabulary.n_types[languages])
        return np.exp(-log_probs / tokens.sizes)


def fit_kneser_ney(
    docs: DataFrame,
    order: int = 3,
    min_word_count: int = 3,
    delex_vocab_size: int = 400,
    min_count: int = 2,
    max_held: int = MAX_BROADCAST_ENTRIES,
    crowding: DuplicateWeights | None = None,
    tables: ScratchSpace | None = None,
    corpus: Corpus | None = None,
) -> KneserNeyModel:
    """Fit a model for each `lang` value, including null, on the full text of all documents.

    Args:
        min_word_count: Minimum count within a language for a word to get its own token.
        delex_vocab_size: Number of most frequent vocabulary words preserved in delexicalized text.
        min_count: N-grams of two or more tokens are pruned below this count, at any corpus size.
        max_held: Maximum entries per table to broadcast to every task. Does not affect results.
        crowding: Downweights duplicated passages. If omitted, every copy counts in full.
        tables: Storage for the model, which is valid only while these tables exist. By default
            they are not deleted.
        corpus: A `Corpus` built from `docs`. It is left tokenized so the model can score its texts.
    """
    spark = docs.sparkSession
    tables = tables or ScratchSpace(spark)
    with ScratchSpace(spark) as stats_scratch:
        with ExitStack() as stack:
            corpus = corpus or stack.enter_context(
                Corpus(docs, get_distinct_languages(docs))
            )
            blocks = corpus.blocks
            with ScratchSpace(spark) as weights_scratch:
                with ScratchSpace(spark) as scratch:
                    counts_df, weights = _count_words(blocks, crowding, scratch)
                    weights = [weights_scratch.store(df) for df in weights]
                    vocabulary = _build_vocabulary(
                        blocks,
                        counts_df,
                        corpus.languages,
                        min_word_count,
                        max_held,
                        tables,
                    )
                vocabulary = _with_delexicalized_models(vocabulary, delex_vocab_size)
                tokens = corpus.tokenize(vocabulary, weights)
            stats_df = _count_ngrams(
                tokens, vocabulary, order, min_count, stats_scratch
            )
        entries_df = _estimate_parameters(
            stats_df, order, len(vocabulary.last_tokens), _n_shards(blocks)
        )
        entries_df = tables.store_in_buckets(
            entries_df, "block", blocks.n_tasks(_BLOCKS_PER_TASK)
        )
    defaults = dict(share=np.float32(0), backoff=np.float32(1))
    ngrams = PackedMap("ngrams", entries_df, _n_shards(blocks), max_held, **defaults)
    return KneserNeyModel(vocabulary, order, ngrams)


def read_block(documents: pa.RecordBatch) -> tuple[Words, RaggedArray, np.ndarray]:
    """Return the words, word hashes and language IDs for a slice of a `Corpus` block."""
    words = Words(documents["text"])
    return (
        words,
        words.hashes(),
        pc.struct_field(documents["row"], "language").to_numpy(),
    )


def _n_shards(blocks: Blocks, n_parts: int = 1) -> int:
    """Return the number of shards needed for the n-grams of 1 / `n_parts` of the corpus."""
    min_shards = blocks.count * blocks.mean_bytes // (BLOCK_BYTES * n_parts) + 1
    return max(
        min_shards,
        min(get_shuffle_partitions(blocks.rows.sparkSession), _SMALL_SHARD_COUNT),
    )


def _build_vocabulary(
    blocks: Blocks,
    counts_df: DataFrame,
    languages: list[str],
    min_count: int,
    max_held: int,
    tables: ScratchSpace,
) -> Vocabulary:
    with ScratchSpace(blocks.rows.sparkSession) as scratch:
        counts_df = counts_df.withColumn(
            "language", F.col("key").bitwiseAND(MAX_LANGUAGES).cast("int")
        )
        in_vocab = F.col("count") >= min_count
        n_types, vocab_sizes = np.zeros((2, len(languages) + 1), np.int64)
        for row in (
            counts_df.groupBy("language")
            .agg(F.count("*"), F.count_if(in_vocab))
            .collect()
        ):
            n_types[row[0]], vocab_sizes[row[0]] = row[1:]

        sort_keys = ["language", F.desc("count"), "key"]
        ranked_df = number_rows(
            counts_df.filter(in_vocab), sort_keys, "rank", scratch.store
        )
        rank = F.col("rank") - F.get(
            F.lit(sizes_to_offsets(vocab_sizes).tolist()), "language"
        )
        token = (rank + _FIRST_WORD - 1).alias("token")
        entries_df = ranked_df.select("key", "count", token)
        shards_df, n_shards = pack_entries(
            entries_df, int(vocab_sizes.sum()), blocks, token=np.uint32
        )
        shards_df = tables.store(shards_df)
    words = PackedMap("words", shards_df, n_shards, max_held, token=np.uint32(0))
    return Vocabulary(languages, _FIRST_WORD + vocab_sizes - 1, n_types, words)


def _count_words(
    blocks: Blocks, crowding: DuplicateWeights | None, scratch: ScratchSpace
) -> tuple[DataFrame, list[DataFrame]]:
    """Return (key, count) for each word in each language, and each round's token `_WEIGHTS`."""
    n_shards = blocks.count

    def map_block(block: int, documents: pa.Table, messages: pa.Table) -> pa.Table:
        duplicate_weights = crowding and crowding.completed(messages)
        parts = []
        token_weights = []
        for batch in slice_batches(documents.to_batches()):
            words, hashes, languages = read_block(batch)
            weights = _compute_token_weights(words, hashes, duplicate_weights)
            word_weights = np.delete(weights.values, weights.bounds[1:] - 1)
            parts.append(
                Records(key=_word_keys(hashes, languages), weight=word_weights)
            )
            token_weights.append(weights.values)
        weighted_words = Records.concatenated(parts)
        token_weights = np.concatenate(token_weights)
        rows, sums = _aggregate_by_key(weighted_words.key, weighted_words.weight)
        keys = weighted_words.key[rows]
        word_messages = _WEIGHTED_WORDS.pack(
            block, get_shard_ids(keys, n_shards), key=keys, weight=sums
        )
        weight_messages = _WEIGHTS.pack(
            block, np.full(len(token_weights), block), weight=token_weights
        )
        return pa.concat_tables([word_messages, weight_messages])

    def sum_word_weights(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = _WEIGHTED_WORDS.unpack(messages)
        rows, sums = _aggregate_by_key(words.key, words.weight)
        return words.key[rows], sums

    def aggregate_partial(shard: int, messages: pa.Table) -> pa.Table:
        keys, sums = sum_word_weights(messages)
        word_messages = _WEIGHTED_WORDS.pack(
            shard, np.full(len(keys), shard), key=keys, weight=sums
        )
        weight_messages = messages.filter(pc.equal(messages["topic"], "weights"))
        return pa.concat_tables(
            [word_messages, weight_messages.cast(word_messages.schema)]
        )

    def aggregate_final(_: int, messages: pa.Table) -> pa.Table:
        keys, sums = sum_word_weights(messages)
        return pa.table({"key": keys.view(np.int64), "count": _round_to_counts(sums)})

    round_dfs = [
        scratch.store(
            map_message_groups(
                part.answer(_fetch_weights(part, crowding), map_block),
                aggregate_partial,
            )
        )
        for part in blocks.in_rounds(_TEXT_ROUNDS)
    ]
    is_weights = F.col("topic") == "weights"
    counts_df = map_message_groups(
        union_all(round_dfs).filter(~is_weights),
        aggregate_final,
        "key bigint, count bigint",
    )
    return scratch.store(counts_df), [df.filter(is_weights) for df in round_dfs]


def _with_delexicalized_models(vocabulary: Vocabulary, n_words: int) -> Vocabulary:
    last_tokens = vocabulary.last_tokens
    n_types = vocabulary.n_types
    return replace(
        vocabulary,
        last_tokens=np.append(
            last_tokens, np.minimum(last_tokens, _FIRST_WORD + n_words - 1)
        ),
        n_types=np.append(n_types, np.zeros_like(n_types)),
    )


def _tokenize(
    blocks: Blocks,
    weights_df: DataFrame | None,
    vocabulary: Vocabulary,
    notes: TextAnnotator | None,
) -> DataFrame:
    """Return one message per block with its `_TOKENS`, their `runs` and any `notes`."""
    has_weights = weights_df is not None

    def encode_block(block: int, documents: pa.Table, messages: pa.Table) -> pa.Table:
        block_vocab = vocabulary.completed(messages)
        parts = []
        annotation_parts = []
        for batch in slice_batches(documents.to_batches()):
            words, hashes, languages = read_block(batch)
            batch_tokens, shapes = block_vocab.shaped_tokens(words, hashes, languages)
            languages = np.repeat(languages.astype(np.uint16), batch_tokens.sizes)
            parts.append(
                Records(token=batch_tokens.values, shape=shapes, language=languages)
            )
            if notes:
                annotation_parts.append(notes.take(batch, words, hashes))
        tokens = Records.concatenated(parts)
        weights = (
            _WEIGHTS.unpack(messages).weight
            if has_weights
            else np.ones(len(tokens.token))
        )
        targets = np.full(len(weights), block)
        run_start_mask = is_run_start(tokens.language, weights)
        run_lengths = np.diff(np.flatnonzero(run_start_mask), append=len(weights))
        run_fields = dict(
            size=run_lengths,
            language=tokens.language[run_start_mask],
            weight=weights[run_start_mask],
        )
        runs = _RUNS.pack(block, targets[run_start_mask], **run_fields)
        row = _TOKENS.pack(block, targets, **vars(tokens)).append_column(
            "runs", runs["payload"]
        )
        if notes:
            block_annotations = pa.ListArray.from_arrays(
                [0, len(documents)], pa.concat_arrays(annotation_parts)
            )
            row = row.append_column("notes", block_annotations)
        return row

    messages_df = vocabulary.fetch(blocks)
    schema = StructType.fromDDL(f"{MESSAGE_SCHEMA}, runs binary")
    if notes:
        schema.add("notes", ArrayType(notes.schema))
    return blocks.answer(
        weights_df.union(messages_df) if has_weights else messages_df,
        encode_block,
        schema,
    )


def _read_tokens(block: pa.Table) -> tuple[Records, Records]:
    """Unpack the `_TOKENS` and `_RUNS` from a row produced by `_tokenize`."""
    runs = pa.table(dict(sender=block["sender"], topic=["runs"], payload=block["runs"]))
    return _TOKENS.unpack(block), _RUNS.unpack(runs)


def _count_ngrams(
    blocks: PackedBlocks,
    vocabulary: Vocabulary,
    order: int,
    min_count: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute occurrence counts for the highest order and continuation counts for lower orders."""
    n_rounds = blocks.n_rounds(_NGRAM_ROUNDS)
    n_tasks = blocks.n_tasks(_BLOCKS_PER_TASK)
    # In one round, `n_rounds` blocks yield about as many n-grams as one block does in total.
    tokens_df = blocks.rows.drop("notes").coalesce(blocks.n_tasks(n_rounds))
    counter = _NgramCounter(order, _n_shards(blocks, n_rounds), min_count)
    delex_model_offset = len(vocabulary.languages) + 1

    def count_round(round_id: int) -> DataFrame:
        def extract_ngrams(block: pa.RecordBatch) -> Records:
            tokens_and_runs = _read_tokens(pa.table(block))
            return _extract_round_ngrams(
                *tokens_and_runs, order, delex_model_offset, round_id, n_rounds
            )

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_ngrams = (
                extract_ngrams(batch.slice(i, 1))
                for batch in batches
                for i in range(len(batch))
            )
            while parts := list(itertools.islice(block_ngrams, n_rounds)):
                ngrams = Records.concatenated(parts)
                del parts
                fields = (
                    ngrams.language,
                    _get_token_columns(ngrams, order),
                    ngrams.weight,
                )
                yield from counter.send(0, *fields).to_batches()

        messages_df = tokens_df.mapInArrow(
            returning_memory(map_partition), MESSAGE_SCHEMA
        )
        for length in range(order, 0, -1):
            messages_df = map_message_groups(
                messages_df, replace(counter, length=length).advance
            )
        return scratch.store(messages_df)

    stats_df = union_all(count_round(round_id) for round_id in range(n_rounds))
    unigrams_df = stats_df.filter(F.col("topic") == "grams 1").coalesce(n_tasks)
    unigrams_df = scratch.store(
        map_message_groups(unigrams_df, replace(counter, length=1).count)
    )
    return stats_df.union(unigrams_df).coalesce(n_tasks)


def _extract_round_ngrams(
    block: Records,
    runs: Records,
    order: int,
    delex_model_offset: int,
    round_id: int,
    n_rounds: int,
) -> Records:
    """Extract one round's word n-grams and delexicalized n-grams from a block's `_TOKENS`."""

    def get_delex_tokens(rows: np.ndarray) -> np.ndarray:
        return _delexicalize(get_word_tokens(rows), block.shape.take(rows, mode="wrap"))

    def get_word_tokens(rows: np.ndarray) -> np.ndarray:
        return block.token.take(rows, mode="wrap")

    parts = []
    run_offsets = sizes_to_offsets(runs.size)
    low_bytes = block.token.astype(np.uint8)
    for partition_keys, get_tokens, model_offset in (
        (low_bytes, get_word_tokens, 0),
        (_delexicalize(low_bytes, block.shape), get_delex_tokens, delex_model_offset),
    ):
        # The first token of each text is preceded by an `END`, which is treated as `START` here.
        prev_keys = np.roll(partition_keys, 1)
        rows = np.flatnonzero(prev_keys - prev_keys // n_rounds * n_rounds == round_id)
        token_columns = [get_tokens(rows)]
        is_padding = np.zeros(len(rows), bool)
        for lag in range(1, order):
            prev_tokens = get_tokens(rows - lag)
            is_padding |= prev_tokens == END
            prev_tokens[is_padding] = START
            token_columns.insert(0, prev_tokens)
        sizes = np.diff(np.searchsorted(rows, run_offsets))
        model_ids = runs.language + model_offset
        fields = dict(
            language=model_ids.repeat(sizes), weight=runs.weight.repeat(sizes)
        )
        parts.append(Records(**fields, **dict(zip(_places(order), token_columns))))
    return Records.concatenated(parts)


@dataclass(frozen=True)
class _NgramCounter:
    """Counts n-grams of one length, sharded by n-gram key to avoid skew from frequent contexts."""

    length: int
    n_shards: int
    min_count: int

    def send(
        self,
        sender: int,
        languages: np.ndarray,
        tokens: list[np.ndarray],
        weights: np.ndarray,
    ) -> pa.Table:
        """Sum the weights of each distinct n-gram and pack the results into per-shard messages."""
        keys = _key(languages, tokens)
        rows, sums = _aggregate_by_key(keys, weights)
        shards = get_shard_ids(keys.take(rows), self.n_shards)
        return _pack_ngrams(
            "grams", sender, shards, languages, tokens, rows, weight=sums
        )

    def advance(self, shard: int, messages: pa.Table) -> pa.Table:
        """Run one step of a round: count this order, finalize the one above, forward prior results.

        Unigrams occur in every round, so they are only partially aggregated here.
        """
        topics = messages["topic"]
        is_finalized = pc.or_(
            pc.starts_with(topics, "settled"), pc.equal(topics, "spectrum")
        )
        if self.length > 1:
            counts = self.count(shard, messages)
        else:
            unigrams = _make_ngram_record_type("grams", 1).unpack(messages)
            counts = self.send(
                shard,
                unigrams.language,
                _get_token_columns(unigrams, 1),
                unigrams.weight,
            )
        finalized = messages.filter(is_finalized).cast(counts.schema)
        return pa.concat_tables(
            [
                finalized,
                _attach_context_totals(shard, messages, self.length + 1),
                counts,
            ]
        )

    def count(self, shard: int, messages: pa.Table) -> pa.Table:
        """Return a shard's count statistics and its n-gram suffixes for the next lower order."""
        ngrams = _make_ngram_record_type("grams", self.length).unpack(messages)
        tokens = _get_token_columns(ngrams, self.length)
        contexts, keys = _hash_ngrams(ngrams.language, tokens)
        rows, weights = _aggregate_by_key(keys, ngrams.weight)
        counts = _round_to_counts(weights)
        languages = ngrams.language[rows]
        contexts = contexts[rows]
        tokens, shards = [column[rows] for column in tokens], get_shard_ids(
            contexts, self.n_shards
        )

        retained = np.flatnonzero(counts >= (self.min_count if self.length > 1 else 1))
        histogram = np.bincount((languages * 5 + counts).compress(counts < 5))
        bins = np.flatnonzero(histogram)
        lengths = np.full(len(bins), self.length)
        count_of_counts = dict(
            length=lengths, language=bins // 5, count=bins % 5, n_grams=histogram[bins]
        )
        context_rows, totals = _aggregate_by_key(contexts, counts)
        outputs = [
            _pack_ngrams(
                "kept",
                shard,
                shards[retained],
                languages,
                tokens,
                retained,
                count=counts[retained],
            ),
            _COUNT_OF_COUNTS.pack(shard, np.full(len(bins), shard), **count_of_counts),
            _pack_ngrams(
                "subtotals",
                shard,
                shards[context_rows],
                languages,
                tokens[:-1],
                context_rows,
                total=totals,
            ),
        ]
        if self.length > 1:
            suffix_counter = replace(self, length=self.length - 1)
            outputs.append(
                suffix_counter.send(shard, languages, tokens[1:], np.ones(len(rows)))
            )
        return pa.concat_tables(outputs)


def _attach_context_totals(shard: int, messages: pa.Table, length: int) -> pa.Table:
    """Join each retained n-gram to its context's total count, for the contexts in one shard."""
    retained = _make_ngram_record_type("kept", length).unpack(messages)
    subtotals = _make_ngram_record_type("subtotals", length - 1).unpack(messages)
    languages = retained.language
    tokens = _get_token_columns(retained, length)
    # Keys in a shard have similar high bits, so rehash them to avoid skew in the lookup table.
    subtotal_keys = mix64(
        _key(subtotals.language, _get_token_columns(subtotals, length - 1))
    )
    context_keys = mix64(_key(languages, tokens[:-1]))
    context_index = SortedHashMap(distinct(context_keys))
    totals = np.bincount(context_index.ranks(subtotal_keys), subtotals.total)[
        context_index.ranks(context_keys)
    ]
    rows = argsort_by_columns(languages, *tokens[:-1])
    values = dict(count=retained.count[rows], total=totals[rows])
    return _pack_ngrams(
        "settled", shard, np.full(len(rows), shard), languages, tokens, rows, **values
    )


def _places(length: int) -> list[str]:
    return [f"token{position}" for position in range(length)]


def _get_token_columns(ngrams: Records, length: int) -> list[np.ndarray]:
    return [vars(ngrams)[name] for name in _places(length)]


def _make_ngram_record_type(kind: str, length: int) -> RecordType:
    """Build an `_NGRAM_FIELDS` record type with `length` tokens, which are smaller than hashes."""
    token_fields = dict.fromkeys(_places(length), np.uint32)
    return CompressedRecordType(
        f"{kind} {length}", language=np.uint16, **_NGRAM_FIELDS[kind], **token_fields
    )


def _pack_ngrams(
    kind: str,
    sender: int,
    targets: np.ndarray,
    languages: np.ndarray,
    tokens: list[np.ndarray],
    rows: np.ndarray,
    **values: np.ndarray,
) -> pa.Table:
    """Pack the n-grams at `rows` into messages. `targets` and `values` are aligned with `rows`.

    Records shuffled for all rounds at once are sorted by first token to improve compression.
    """
    sort_columns = (languages, *tokens[:1]) if kind in ("shares", "takings") else ()
    sort_order = argsort_by_columns(
        targets, *(column.take(rows) for column in sort_columns)
    )
    rows, columns = rows.take(sort_order), dict(
        zip(_places(len(tokens)), tokens), language=languages
    )
    fields = {name: column.take(rows) for name, column in columns.items()}
    fields |= {name: column.take(sort_order) for name, column in values.items()}
    return _make_ngram_record_type(kind, len(tokens)).pack(
        sender, targets.take(sort_order), **fields
    )


def _estimate_parameters(
    stats_df: DataFrame, order: int, n_models: int, n_shards: int
) -> DataFrame:
    """Build shards of discounted probabilities and backoffs for retained n-grams and contexts."""
    discounts = _discounts(_collect_count_of_counts(stats_df), order, n_models)
    # A model's unigrams share one context, so send its total to the tasks instead of shuffling them.
    subtotals = _make_ngram_record_type("subtotals", 0).unpack(
        stats_df.filter(F.col("topic") == "subtotals 0").toArrow()
    )
    unigram_totals = np.zeros(n_models, np.int64)
    np.add.at(unigram_totals, subtotals.language, subtotals.total)

    def compute_discounted_probs(
        messages: pa.Table, length: int
    ) -> list[pa.RecordBatch]:
        ngrams = _make_ngram_record_type(
            "settled" if length > 1 else "kept", length
        ).unpack(messages)
        languages = ngrams.language
        tokens = _get_token_columns(ngrams, length)
        counts = ngrams.count
        totals = ngrams.total if length > 1 else unigram_totals[languages]
        probs = (
            counts - discounts[length, languages, np.minimum(counts, 3) - 1]
        ) / totals
        contexts, keys = _hash_ngrams(languages, tokens)
        shards = get_shard_ids(keys, n_shards)
        values = dict(count=counts, share=probs)
        ngram_messages = _pack_ngrams(
            "shares", 0, shards, languages, tokens, np.arange(len(keys)), **values
        )
        rows, retained_mass = _aggregate_by_key(contexts, probs)
        shards = get_shard_ids(contexts[rows], n_shards)
        values = dict(count=totals[rows], taken=retained_mass)
        context_messages = _pack_ngrams(
            "takings", 0, shards, languages, tokens[:-1], rows, **values
        )
        return ngram_messages.to_batches() + context_messages.to_batches()

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in compute_slice_bounds(batch["payload"], _REPORT_SLICE_BYTES):
                for length in range(1, order + 1):
                    yield from compute_discounted_probs(pa.table(batch[rows]), length)

    def merge_shard(shard: int, messages: pa.Table) -> pa.Table:
        def read_entries(kind: str, length: int) -> Records:
            records = _make_ngram_record_type(kind, length).unpack(messages)
            keys = _key(records.language, _get_token_columns(records, length))
            zeros = np.zeros(len(records.count))
            values = {
                name: vars(records).get(name, zeros)
                for name in ("count", "share", "taken")
            }
            return Records(key=keys, **values)

        entries = [read_entries("shares", length + 1) for length in range(order)]
        entries = Records.concatenated(
            entries + [read_entries("takings", length) for length in range(order)]
        )
        entries = entries[sort_hashes(entries.key)[1]]
        group_starts = np.flatnonzero(is_run_start(entries.key))
        return pack_shard(
            shard,
            entries.key[group_starts],
            np.maximum.reduceat(entries.count, group_starts),
            share=np.add.reduceat(entries.share, group_starts).astype(np.float32),
            backoff=(1 - np.add.reduceat(entries.taken, group_starts)).astype(
                np.float32
            ),
        )

    retained_df = stats_df.filter(
        F.col("topic").startswith("settled") | (F.col("topic") == "kept 1")
    )
    return map_message_groups(
        retained_df.mapInArrow(returning_memory(map_partition), MESSAGE_SCHEMA),
        merge_shard,
        PACKED_SHARDS_SCHEMA,
    )


def _collect_count_of_counts(stats_df: DataFrame) -> dict[tuple[int, int, int], int]:
    """Collect the number of n-grams per (length, model, count), for counts of 1 to 4."""
    columns = ("length", "language", "count", "n_grams")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = vars(_COUNT_OF_COUNTS.unpack(pa.table(batch)))
            yield pa.record_batch(
                {name: records[name].astype(np.int64) for name in columns}
            )

    schema = ", ".join(f"{name} bigint" for name in columns)
    counts_df = stats_df.filter(F.col("topic") == "spectrum").mapInArrow(unpack, schema)
    return {
        tuple(row[:3]): row[3]
        for row in counts_df.groupBy(*columns[:3]).sum("n_grams").collect()
    }


def _aggregate_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative row index and the float64 sum of `values` for each distinct key."""
    representatives = find_representative_indices(keys)
    rows = np.flatnonzero(representatives == np.arange(len(keys)))
    return rows, np.bincount(representatives, values).take(rows)


def _key(languages: np.ndarray, tokens: list[np.ndarray]) -> np.ndarray:
    """Hash n-grams from their language and token columns, ordered first to last."""
    keys = mix64(
        np.arange(2 * (MAX_LANGUAGES + 1), dtype=np.uint64) + GOLDEN_RATIO_64
    ).take(languages)
    for token in tokens:
        keys = _extend_hashes(keys, token)
    return keys


def _extend_hashes(keys: np.ndarray, tokens: np.ndarray | int) -> np.ndarray:
    """Extend each n-gram hash by one token."""
    keys = keys + tokens
    keys *= _KEY_MULTIPLIER
    return keys


def _hash_ngrams(
    languages: np.ndarray, tokens: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context hashes (all but the last token) and the full n-gram hashes."""
    contexts = _key(languages, tokens[:-1])
    return contexts, _extend_hashes(contexts, tokens[-1])


def _iter_lookup_keys(
    tokens: RaggedArray, languages: np.ndarray, order: int
) -> Iterator[tuple]:
    """For each order, yield the keys of each text's initial context and of every token's n-gram.

    Every subsequent context is the lower-order n-gram ending at the previous token.
    """
    start_contexts = _key(languages, [])
    contexts = np.repeat(start_contexts, tokens.sizes)
    for _ in range(order):
        contexts[tokens.bounds[:-1]] = start_contexts
        keys = _extend_hashes(contexts, tokens.values)
        yield start_contexts, keys
        start_contexts = _extend_hashes(start_contexts, START)
        contexts = np.roll(keys, 1)


def _iter_required_keys(
    tokens: RaggedArray, languages: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield every key array from `_iter_lookup_keys`."""
    for keys in _iter_lookup_keys(tokens, languages, order):
        yield from keys


def _discounts(
    count_of_counts: dict[tuple[int, int, int], int], order: int, n_models: int
) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+, indexed by order and model."""
    discounts = np.tile(_DEFAULT_DISCOUNTS, (order + 1, n_models, 1))
    counts = np.arange(1, 4)
    for group in np.ndindex(discounts.shape[:2]):
        n = np.array([count_of_counts.get((*group, count), 0) for count in range(1, 5)])
        if n.all():
            estimate = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
            discounts[group] = estimate if (estimate > 0).all() else _DEFAULT_DISCOUNTS
    return discounts


def _fetch_weights(blocks: Blocks, crowding: DuplicateWeights | None) -> DataFrame:
    return (
        create_empty_messages(blocks.rows.sparkSession)
        if crowding is None
        else crowding.fetch(blocks)
    )


def _compute_token_weights(
    words: Words, hashes: RaggedArray, crowding: DuplicateWeights | None
) -> RaggedArray:
    """Return the count weight of each word and of each text's trailing `END` token."""
    if crowding is None:
        return hashes.holding(np.ones(len(hashes.values), np.float32)).appended(1)
    return crowding.weights(words, hashes)


def _round_to_counts(weights: np.ndarray) -> np.ndarray:
    """Round summed weights to integer counts, with a minimum of 1."""
    return np.maximum(np.floor(weights + 0.5), 1).astype(np.int64)


def _get_shape_tokens(words: Words) -> np.ndarray:
    """Return the shape token of each word."""
    class_table = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHAR_CLASSES, 1):
        class_table[list(characters.encode())] = class_id
    lengths = words.ends - words.starts
    shapes = sum(
        (lengths >= threshold).view(np.uint8) for threshold in _LENGTH_THRESHOLDS
    )
    for positions in (words.starts, words.ends - 1):
        shapes = shapes * _N_CHAR_CLASSES + class_table.take(
            words.texts.values.take(positions)
        )
    return _FIRST_SHAPE + shapes


def _delexicalize(tokens: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Replace each token with its shape, unless the shape is 0."""
    return tokens * (shapes == 0) + shapes


def _word_keys(hashes: RaggedArray, languages: np.ndarray) -> np.ndarray:
    word_languages = np.repeat(languages.astype(np.uint64), hashes.sizes)
    return hashes.values << LANGUAGE_BITS | word_languages
