"""Downweight duplicated text to keep a model from memorising it.

A passage shared by thousands of documents, such as a licence or a lightly edited article, would
look highly predictable to a model that gave every copy full weight. To prevent this, every line is
fingerprinted, along with a content-defined sample of about one in eight word windows. Fingerprints
are counted exactly across the corpus, and each occurrence is weighted by the inverse of its count.
A passage therefore has a total weight of 1, regardless of its duplicate count or the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txforge.llm.arrays import (
    RaggedArray,
    mix64,
    concat_ranges,
    rolling_hash,
    sum_by_key,
    count_by_key,
)
from txforge.llm.blocks import MESSAGE_SCHEMA, Blocks, RecordType, map_message_groups
from txforge.llm.sharded import (
    MAX_BROADCAST_ENTRIES,
    PACKED_SHARDS_SCHEMA,
    PackedMap,
    ShardedMap,
    pack_shard,
    get_shard_ids,
)
from txforge.llm.tasks import apply_in_slices, returning_memory, slice_batches
from txforge.llm.words import Words, find_line_feeds
from txforge.sources.workspace import ScratchSpace

_WINDOW_WORDS = 8
_WINDOWS_PER_FINGERPRINT = 8
# Multiples of this step sum without rounding error for totals of up to two million.
_WEIGHT_STEP = 2.0**-32

_FINGERPRINT_COUNTS = RecordType("tallies", key=np.uint64, count=np.int64)


@dataclass(frozen=True)
class DuplicateWeights:
    """A lookup from each duplicated fingerprint to its `weight`, strictly between 0 and 1."""

    landmarks: ShardedMap

    @staticmethod
    def of(
        docs: DataFrame,
        max_held: int = MAX_BROADCAST_ENTRIES,
        tables: ScratchSpace | None = None,
        n_shards: int | None = None,
    ) -> DuplicateWeights:
        """Count fingerprints over the full text of all documents and store the weights in `tables`.

        Null text is treated as empty. If `n_shards` is omitted, the corpus size is measured first
        to allocate one shard per block.
        """
        tables = tables or ScratchSpace(docs.sparkSession)
        n_shards = (
            n_shards or Blocks.of(docs.select(F.lit(0).alias("doc_id"), "text")).count
        )

        def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, counts in count_by_key(
                map(_extract_fingerprints, slice_batches(batches))
            ):
                messages = _FINGERPRINT_COUNTS.pack(
                    0, get_shard_ids(keys, n_shards), key=keys, count=counts
                )
                yield from messages.to_batches()

        partial_counts = docs.select("text").mapInArrow(
            returning_memory(emit_counts), MESSAGE_SCHEMA
        )
        shards = tables.store(
            map_message_groups(
                partial_counts, _compute_duplicate_weights, PACKED_SHARDS_SCHEMA
            )
        )
        return DuplicateWeights(
            PackedMap("landmarks", shards, n_shards, max_held, weight=np.float32(1))
        )

    def fetch(self, blocks: Blocks) -> DataFrame:
        """Return messages containing the additional weights that each block needs."""
        return self.landmarks.fetch(
            blocks,
            lambda documents, _: apply_in_slices(documents, _extract_fingerprints),
        )

    def completed(self, parcels: pa.Table) -> DuplicateWeights:
        """Return the full weight lookup for one block, given its messages from `fetch`."""
        return DuplicateWeights(self.landmarks.completed(parcels))

    def weights(self, words: Words, hashes: RaggedArray) -> RaggedArray:
        """Return a weight for each word and each end-of-text position.

        A word gets the minimum weight of its line, its window and the two adjacent windows, so
        that an edit in a duplicate does not restore the surrounding words to full weight.
        """
        sizes, keys = _lines(words, hashes)
        by_line = hashes.holding(
            np.repeat(self.landmarks.get("weight", keys), sizes)
        ).appended(1)

        starts, keys = _windows(hashes)
        window_weights = RaggedArray(
            self.landmarks.get("weight", keys), np.searchsorted(starts, by_line.bounds)
        )
        next_weights = np.roll(window_weights.values, -1)
        next_weights[window_weights.bounds[1:] - 1] = 1
        min_weights = np.minimum.reduce(
            [window_weights.lagged(1, 1), window_weights.values, next_weights]
        )
        by_window = np.repeat(min_weights, np.diff(starts, append=len(by_line.values)))
        return by_line.holding(np.minimum(by_line.values, by_window))


def _compute_duplicate_weights(shard: int, parcels: pa.Table) -> pa.Table:
    """Sum one shard's partial counts and pack the weights of its duplicated fingerprints."""
    partial_counts = _FINGERPRINT_COUNTS.unpack(parcels)
    keys, counts = sum_by_key(partial_counts.key, partial_counts.count)
    keys = keys[counts > 1]
    counts = counts[counts > 1]
    weights = np.ceil(1 / _WEIGHT_STEP / counts) * _WEIGHT_STEP
    return pack_shard(shard, keys, counts, weight=weights.astype(np.float32))


def _extract_fingerprints(documents: pa.RecordBatch) -> np.ndarray:
    """Return the fingerprints of all lines and sampled windows."""
    words = Words(documents["text"])
    hashes = words.hashes()
    return np.concatenate([_lines(words, hashes)[1], _windows(hashes)[1]])


def _lines(words: Words, hashes: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count and fingerprint of each non-blank line."""
    line_ends = np.searchsorted(words.starts, find_line_feeds(words.texts.values))
    lines = RaggedArray(hashes.values, np.union1d(line_ends, 0))
    return lines.sizes, mix64(lines.reduce(np.add))


def _windows(hashes: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and fingerprint of each sampled window.

    Offsets count all words and end-of-text positions. The first window of each text is always
    sampled, and is padded if the text is shorter than a window.
    """
    padded = hashes.appended(0, _WINDOW_WORDS)
    windows = rolling_hash(padded.values, _WINDOW_WORDS)
    is_sampled = np.zeros(len(padded.values), bool)
    is_sampled[: len(windows)] = (
        windows.astype(np.uint8) & _WINDOWS_PER_FINGERPRINT - 1 == 0
    )
    n_partial = np.minimum(padded.sizes, 2 * _WINDOW_WORDS - 1)
    is_sampled[concat_ranges(padded.bounds[1:] - n_partial, n_partial)] = False
    is_sampled[padded.bounds[:-1]] = True
    starts = np.flatnonzero(is_sampled)
    doc_indices = RaggedArray(starts, np.searchsorted(starts, padded.bounds)).owners
    return starts - doc_indices * (_WINDOW_WORDS - 1), mix64(windows.take(starts))
