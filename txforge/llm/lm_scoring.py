"""Train a maximum-entropy language model on a corpus and use it to score documents.

Tokens are ASCII-lowercased words, plus one end token per text. The most frequent tokens each have a
dedicated `maxent` slot. The rest are grouped into shared slots by their first two bytes, and
`word_tree` predicts the word within the slot. Every level conditions on the full preceding words.
The model covers the entire vocabulary plus one unknown token, as does the unigram model it is
initialized from, so their scores are comparable.

Words are identified by a hash of at least 52 bits. Tasks keep only a bounded set of frequent words
in memory; rare words are fetched from shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txforge.llm.arrays import GOLDEN_RATIO_64, RaggedArray, SortedHashMap, mix64
from txforge.llm.blocks import Blocks
from txforge.llm.maxent import MaxEnt
from txforge.llm.sharded import ShardedMap
from txforge.llm.tasks import (
    add_up,
    apply_in_slices,
    count_keys,
    share,
    slice_batches,
    to_uint64,
)
from txforge.llm.word_tree import HierarchicalSoftmax
from txforge.llm.words import Words
from txforge.operators.ordering import number_rows
from txforge.sources.workspace import ScratchSpace, materialize_and_release

SMOOTHING = 0.1

# The low bits of a token's key are a hash of its first two bytes.
_SPELLING_BITS = 12
_SPELLING_MASK = (1 << _SPELLING_BITS) - 1
_END_TOKEN_KEY = GOLDEN_RATIO_64
_EMPTY_SLOT_PRIOR = 1e-20
# Each task trains its own copy of the weights, so task memory determines the upper bound.
_HASH_BITS_RANGE = (16, 18)
_TOKENS_PER_ROW = 4
_TREE_EXTRA_BITS = 4
_TOKENS_PER_TRAINER = 1 << 24
# Each task returns about 35 MB of weights, so it is not worth launching one for fewer tokens.
_MIN_TOKENS_PER_TRAINER = 1 << 21


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary statistics and lookup tables available to tasks.

    Attributes:
        n_tokens, n_types: Total and distinct training token counts.
        words: Each token's `count` and its position in the tree (`place`).
        own_slots, shared_slots: Dedicated slots for the most frequent tokens, and shared slots
            indexed by prefix hash.
    """

    n_tokens: int
    n_types: int
    words: ShardedMap
    own_slots: SortedHashMap
    shared_slots: np.ndarray

    @property
    def mass(self) -> float:
        """The sum of all smoothed token counts, including the unknown token."""
        return self.n_tokens + SMOOTHING * (self.n_types + 1)

    def slots(self, tokens: RaggedArray) -> RaggedArray:
        """Map each token to its slot."""
        slots_by_prefix = np.resize(self.shared_slots, _SPELLING_MASK + 1)
        shared = slots_by_prefix[tokens.values.view(np.int64) & _SPELLING_MASK]
        dedicated = self.own_slots[tokens.values]
        return tokens.holding(np.where(dedicated < 0, shared, dedicated))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: `maxent` predicts the slot, and `tree` predicts the token within it."""

    lexicon: Lexicon
    maxent: MaxEnt
    tree: HierarchicalSoftmax

    def gains(self, tokens: RaggedArray, positions: np.ndarray) -> np.ndarray:
        """Return each token's log10 likelihood ratio relative to the unigram model."""
        slot_gains = self.maxent.gains(self.lexicon.slots(tokens), tokens)
        return slot_gains + self.tree.gains(positions, tokens)


def fit_language_model(
    docs: DataFrame,
    n_classes: int = 16,
    hash_bits: int | None = None,
    n_steps: int = 3,
    max_frequent: int = 1 << 22,
) -> LanguageModel:
    """Count the tokens in the full text of every document, then train for one epoch.

    A null text is a single end token, and duplicate rows are counted each time. The weights depend
    slightly on how the texts are partitioned; the counts do not.

    Args:
        n_classes: The number of classes, which is also the number of slots per class.
        hash_bits: The slot model has `2**hash_bits` weight rows, and the tree has 16 times as many
            scalar weights. By default it scales from 16 to 18 with the training token count.
        n_steps: The number of splits of the training data. For each split, every task trains a
            copy of the model on its partition, and the copies are averaged, weighted by how often
            they used each weight.
        max_frequent: An exclusive upper bound on the number of frequent tokens. A token is
            frequent if it accounts for more than `1 / max_frequent` of the training tokens.
    """
    counts = count_keys(docs.select("text"), _get_token_keys)
    with ScratchSpace(docs.sparkSession) as scratch:
        model = _init_model(
            scratch.store(counts), n_classes, hash_bits, max_frequent, scratch
        )

    def add_rare_positions(batch: pa.RecordBatch, words: ShardedMap) -> dict:
        tokens = tokens_of(batch["text"])
        _, rare_indices = words.get_held("place", tokens.values)
        offsets = np.searchsorted(rare_indices, tokens.bounds)
        positions = pa.ListArray.from_arrays(
            offsets, words.get("place", tokens.values[rare_indices])
        )
        return {
            "doc_id": batch["doc_id"],
            "text": batch["text"],
            "rare_places": positions,
        }

    texts = docs.select(F.xxhash64("doc_id").alias("doc_id"), "text")
    schema = "doc_id bigint, text string, rare_places array<bigint>"
    training_docs = _map_with_words(texts, model.lexicon, add_rare_positions, schema)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = _choose_trainer_count(model.lexicon.n_tokens // max(n_steps, 1), n_cores)
    with ScratchSpace(docs.sparkSession) as scratch:
        training_docs = scratch.store(training_docs, compression="zstd")
        for step in range(n_steps):
            step_docs = training_docs.filter(F.pmod("doc_id", F.lit(n_steps)) == step)
            _train(step_docs.select("text", "rare_places").coalesce(n_tasks), model)
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of every document.

    Null and empty texts are a single end token, and ids may be null or duplicated. A model trained
    on an empty corpus contains only the unknown token and scores every text as 0. Other input
    columns are ignored.

    Returns:
        One row per input row, with `doc_id`, `n_tokens`, `n_known` (tokens seen in training), and
        the log10 probability under the unigram model (`base_score`) and the full model (`score`).
    """
    scoring_models = [submodel.for_scoring() for submodel in (model.maxent, model.tree)]
    lexicon = model.lexicon
    broadcast_models = share(docs.sparkSession, scoring_models)

    def score_batch(batch: pa.RecordBatch, words: ShardedMap) -> dict:
        tokens = tokens_of(batch["text"])
        total_mass = lexicon.mass
        counts, positions = words.get_all(["count", "place"], tokens.values)
        base_scores = tokens.holding(
            np.log10((counts + SMOOTHING) / total_mass)
        ).reduce(np.add)
        gains = LanguageModel(lexicon, *broadcast_models.value).gains(tokens, positions)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": tokens.sizes,
            "n_known": tokens.holding(counts > 0).reduce(np.add),
            "base_score": base_scores,
            "score": base_scores + tokens.holding(gains).reduce(np.add),
        }

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    scored = _map_with_words(
        docs.select("doc_id", "text"), model.lexicon, score_batch, schema
    )
    return materialize_and_release(scored)


def tokens_of(texts: pa.Array) -> RaggedArray:
    """Tokenize each text and return its token keys."""
    words = Words(texts, fold_case=True)
    data = words.texts.values
    second_bytes = data[words.starts + 1] * words.in_word[words.starts + 1]
    prefix_hashes = (
        mix64(data[words.starts].astype(np.uint64) << 8 | second_bytes) & _SPELLING_MASK
    )
    hashes = words.hashes()
    return hashes.holding(hashes.values << _SPELLING_BITS | prefix_hashes).appended(
        _END_TOKEN_KEY
    )


def _get_token_keys(batch: pa.RecordBatch) -> np.ndarray:
    return tokens_of(batch["text"]).values


def _map_with_words(
    docs: DataFrame,
    lexicon: Lexicon,
    batch_fn: Callable[[pa.RecordBatch, ShardedMap], dict],
    schema: str,
) -> DataFrame:
    """Call `batch_fn` on each document batch with a map covering its in-vocabulary words."""
    blocks = Blocks.of(docs)
    fetched = lexicon.words.fetch(
        blocks, lambda documents, _: apply_in_slices(documents, _get_token_keys)
    )

    def process_block(_: int, documents: pa.Table, messages: pa.Table) -> pa.Table:
        words = lexicon.words.completed(messages)
        batches = slice_batches(documents.to_batches())
        return pa.concat_tables(pa.table(batch_fn(batch, words)) for batch in batches)

    return blocks.answer(fetched, process_block, schema)


def _init_model(
    counts: DataFrame,
    n_classes: int,
    hash_bits: int | None,
    max_frequent: int,
    scratch: ScratchSpace,
) -> LanguageModel:
    """Build a unigram-equivalent model, assigning slots to classes by descending probability."""
    n_slots = n_classes**2
    n_shared = n_slots // 2
    top_tokens = counts.orderBy(F.desc("count"), "key").limit(n_slots - n_shared)
    top_table = top_tokens.toArrow()
    top_counts = top_table["count"].to_numpy()

    tail_tokens = counts.filter(~F.col("key").isin(top_table["key"].to_pylist()))
    tail_tokens = tail_tokens.withColumn(
        "spelling", F.col("key").bitwiseAND(_SPELLING_MASK) % n_shared
    )
    runs = (
        tail_tokens.groupBy("spelling", "count")
        .agg(F.count("*").alias("size"))
        .toArrow()
    )
    runs = runs.sort_by([("spelling", "ascending"), ("count", "descending")])
    prefix_buckets, count, sizes = (column.to_numpy() for column in runs.columns)
    n_tokens = int(top_counts.sum() + count @ sizes)
    n_types = len(top_table) + int(sizes.sum())

    ranked = number_rows(
        tail_tokens, ["spelling", F.desc("count"), "key"], "rank", scratch.store
    )
    tree_entries = ranked.select("key", "count", (F.col("rank") - 1).alias("place"))
    entries = materialize_and_release(
        tree_entries.unionByName(top_tokens.withColumn("place", F.lit(-1)))
    )
    max_rare_count = n_tokens // max_frequent
    n_frequent = int(
        sizes[count > max_rare_count].sum() + (top_counts > max_rare_count).sum()
    )
    words = ShardedMap(
        "words", entries, n_frequent, count=np.int64(0), place=np.int64(-1)
    )

    masses = np.zeros(n_slots)
    masses[:n_shared] = SMOOTHING / n_shared
    np.add.at(masses, prefix_buckets, (count + SMOOTHING) * sizes)
    masses[n_shared:][: len(top_table)] = top_counts + SMOOTHING
    order = np.argsort(-masses, stable=True)
    slots = np.argsort(order)
    dedicated_slots = SortedHashMap(
        to_uint64(top_table["key"]), slots[n_shared:][: len(top_table)], default=-1
    )
    priors = np.maximum(masses[order] / masses.sum(), _EMPTY_SLOT_PRIOR)
    if hash_bits is None:
        hash_bits = int(
            np.clip((n_tokens // _TOKENS_PER_ROW).bit_length(), *_HASH_BITS_RANGE)
        )
    return LanguageModel(
        Lexicon(n_tokens, n_types, words, dedicated_slots, slots[:n_shared]),
        MaxEnt.untrained(priors.reshape(n_classes, n_classes), hash_bits),
        HierarchicalSoftmax.untrained(
            prefix_buckets, count + SMOOTHING, sizes, hash_bits + _TREE_EXTRA_BITS
        ),
    )


def _choose_trainer_count(n_tokens: int, n_cores: int) -> int:
    """Choose a step's task count so that result size scales with tokens, not with idle cores."""
    useful_parallelism = min(n_tokens // _MIN_TOKENS_PER_TRAINER, n_cores)
    return max(n_tokens // _TOKENS_PER_TRAINER, useful_parallelism, 1)


def _train(texts: DataFrame, model: LanguageModel) -> None:
    """Train a model copy per partition and apply the weighted average of the updates in place."""
    lexicon = model.lexicon
    broadcast_models = share(texts.sparkSession, (model.maxent, model.tree))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        initial = LanguageModel(lexicon, *broadcast_models.value)
        maxent = initial.maxent.copy()
        tree = initial.tree.copy()
        for batch in batches:
            tokens = tokens_of(batch["text"])
            maxent.train(initial.lexicon.slots(tokens), tokens)
            positions, rare_indices = lexicon.words.get_held("place", tokens.values)
            positions[rare_indices] = batch["rare_places"].flatten().to_numpy()
            tree.train(positions, tokens)
        return np.concatenate(
            [*_changes(initial.maxent, maxent), *_changes(initial.tree, tree)]
        )

    submodels = model.maxent, model.tree
    sizes = [2 * submodel.uses.size + submodel.weights.size for submodel in submodels]
    sums = add_up(texts, train_partition, sum(sizes), np.float32)
    broadcast_models.destroy()
    for submodel, updates in zip(submodels, np.split(sums, sizes[:1])):
        _apply_averaged_updates(submodel, updates)


def _changes(
    initial: MaxEnt | HierarchicalSoftmax, trained: MaxEnt | HierarchicalSoftmax
) -> list[np.ndarray]:
    """Return a task's per-row usage counts, used-row mask and usage-weighted weight deltas."""
    usage = trained.uses - initial.uses
    return [usage, usage > 0, ((trained.weights - initial.weights).T * usage).ravel()]


def _apply_averaged_updates(
    submodel: MaxEnt | HierarchicalSoftmax, updates: np.ndarray
) -> None:
    """Average and apply the summed `_changes` of all tasks.

    Both arguments are large, so they are modified in place.
    """
    sums = updates.reshape(-1, len(submodel.uses))
    usage = sums[0]
    task_counts = sums[1]
    deltas = sums[2:]
    submodel.uses[:] += np.divide(
        usage, np.maximum(task_counts, 1, out=task_counts), out=task_counts
    )
    deltas /= np.maximum(usage, 1, out=usage)
    submodel.weights[:] += deltas.T.reshape(submodel.weights.shape)
