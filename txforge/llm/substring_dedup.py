"""Corpus-wide substring deduplication with a count-min sketch prefilter.

1. Each document block counts its word windows in a sparse count-min sketch. The sketches are merged
   per shard, so the merged sketch scales with the corpus but is never materialized in one place.
2. Each block receives its cells with a merged count of at least two. A sketch never underestimates,
   so every repeated window has all its cells among them, while most other windows do not. Only
   these candidates are grouped by a 128-bit fingerprint to find the occurrences after the first.
3. The words covered by those duplicate occurrences are removed.

Each block emits each cell and each window once, which limits skew: even a passage that makes up a
third of the corpus sends only one record per block to its shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txforge.llm.arrays import RaggedArray, SortedHashMap, mix64, is_run_start
from txforge.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    RecordType,
    map_message_groups,
    get_sort_keys,
)
from txforge.llm.words import Words

# Cell offsets are sorted and delta-encoded, which keeps the shuffled values small.
_COUNTS = RecordType("counts", gap=np.uint32, count=np.uint8)
_FREQUENT_CELLS = RecordType("crowded", gap=np.uint32)
_CANDIDATES = RecordType(
    "suspects", high=np.uint64, low=np.uint64, position=np.int64, start=np.uint32
)
_DUPLICATES = RecordType("repeats", start=np.uint32)

_RESULT_SCHEMA = (
    "text string, n_words bigint, n_removed bigint,"
    " removed_spans array<struct<start: bigint, length: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    single_spaces: bool = False,
    depth: int = 2,
    cells_per_byte: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Windows
    are computed on the original input and never span documents. Null ids sort last. Rows with the
    same id get an arbitrary but deterministic order, so of two identical rows, the second is treated
    as the duplicate.

    Args:
        single_spaces: Join the remaining words with single spaces. Otherwise each word keeps its
            trailing whitespace.
        depth, cells_per_byte: The number of sketch rows, and their width per byte of text. These
            affect the number of candidates, never the result.

    Returns:
        Every input row with `text` deduplicated (nulls are preserved), plus `n_words`, `n_removed`
        and `removed_spans`, measured in words with zero-based offsets. These overwrite input columns
        of the same names.
    """
    blocks = Blocks.of(docs, block_bytes)
    cells_per_shard = math.ceil(blocks.mean_bytes * cells_per_byte)
    finder = _DuplicateFinder(
        window, single_spaces, depth, blocks.count, cells_per_shard
    )
    frequent_cells_df = map_message_groups(
        blocks.send(finder.sketch), finder.merge_sketches
    )
    duplicates_df = map_message_groups(
        blocks.answer(frequent_cells_df, finder.name_suspects), _find_duplicates
    )
    return blocks.rewrite(duplicates_df, finder.cut, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _DuplicateFinder:
    """Executor-side deduplication steps. Each sketch row has `n_shards * shard_cells` cells."""

    window: int
    single_spaces: bool
    depth: int
    n_shards: int
    shard_cells: int

    def sketch(self, block: int, documents: pa.Table) -> pa.Table:
        window_hashes = Words(documents["text"]).hashes().windows(self.window).values
        messages = []
        for row in range(self.depth):
            cells, counts = np.unique(
                self._cells(window_hashes, row), return_counts=True
            )
            shard_ids, offsets = np.divmod(cells.view(np.int64), self.shard_cells)
            deltas = _delta_encode(offsets, shard_ids)
            messages.append(
                _COUNTS.pack(block, shard_ids, gap=deltas, count=np.minimum(counts, 2))
            )
        return pa.concat_tables(messages)

    def merge_sketches(self, shard: int, parcels: pa.Table) -> pa.Table:
        partial_counts = _COUNTS.unpack(parcels)
        offsets = _delta_decode(partial_counts.gap, partial_counts.sender)
        merged_counts = np.zeros(self.shard_cells, np.uint32)
        np.add.at(merged_counts, offsets, partial_counts.count.astype(np.uint32))
        frequent_idx = np.flatnonzero(merged_counts[offsets] > 1)
        block_ids = partial_counts.sender[frequent_idx]
        return _FREQUENT_CELLS.pack(
            shard, block_ids, gap=_delta_encode(offsets[frequent_idx], block_ids)
        )

    def name_suspects(
        self, block: int, documents: pa.Table, parcels: pa.Table
    ) -> pa.Table:
        response = _FREQUENT_CELLS.unpack(parcels)
        cells = response.sender * np.int64(self.shard_cells) + _delta_decode(
            response.gap, response.sender
        )
        is_frequent = SortedHashMap(mix64(cells.view(np.uint64)))

        words = Words(documents["text"])
        hashes = words.hashes()
        windows = hashes.windows(self.window)
        candidate_idx = np.arange(len(windows.values))
        for row in range(self.depth):
            candidate_idx = candidate_idx[
                is_frequent[mix64(self._cells(windows.values[candidate_idx], row))]
            ]
        high = windows.values[candidate_idx]
        low = words.hashes(seed=1).windows(self.window).values[candidate_idx]
        starts = hashes.window_starts(self.window).values[candidate_idx]

        is_first = _is_first_occurrence(high, low)
        candidates = _CANDIDATES.pack(
            block,
            low[is_first] % self.n_shards,
            high=high[is_first],
            low=low[is_first],
            position=get_sort_keys(documents)[windows.owners[candidate_idx[is_first]]],
            start=starts[is_first],
        )
        local_duplicates = _DUPLICATES.pack(
            block, np.full((~is_first).sum(), block), start=starts[~is_first]
        )
        return pa.concat_tables([candidates, local_duplicates])

    def cut(self, documents: pa.Table, parcels: pa.Table) -> dict:
        words = Words(documents["text"])
        starts = np.sort(_DUPLICATES.unpack(parcels).start).astype(np.int64)
        doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
        is_span_start = is_run_start(doc_idx) | (
            np.diff(starts, prepend=0) > self.window
        )
        first_words = starts[is_span_start]
        last_words = starts[np.roll(is_span_start, -1)] + self.window - 1
        doc_idx = doc_idx[is_span_start]
        lengths = RaggedArray(
            last_words - first_words + 1,
            np.searchsorted(doc_idx, np.arange(len(documents) + 1)),
        )

        data = words.texts.values.tobytes()
        end_offsets = np.append(words.starts, len(data))[last_words + 1]
        removed_ranges = lengths.holding(
            np.column_stack([words.starts[first_words], end_offsets])
        )
        texts = []
        for row, is_null in enumerate(documents["text"].is_null().to_numpy()):
            bounds = [
                words.texts.bounds[row],
                *removed_ranges[row].ravel(),
                words.texts.bounds[row + 1] - 1,
            ]
            text = b"".join(
                data[start:end] for start, end in zip(bounds[0::2], bounds[1::2])
            )
            text = b" ".join(text.split()) if self.single_spaces else text
            texts.append(None if is_null else text)

        spans = [first_words - words.bounds[doc_idx], lengths.values]
        return {
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": lengths.reduce(np.add),
            "removed_spans": pa.ListArray.from_arrays(
                lengths.bounds, pa.StructArray.from_arrays(spans, ["start", "length"])
            ),
        }

    def _cells(self, window_hashes: np.ndarray, row: int) -> np.ndarray:
        width = self.n_shards * self.shard_cells
        return mix64(window_hashes + row) % width + row * width


def _find_duplicates(shard: int, parcels: pa.Table) -> pa.Table:
    """Send each block its cross-block duplicates, and forward the duplicates it found locally."""
    candidates = _CANDIDATES.unpack(parcels)
    local_duplicates = _DUPLICATES.unpack(parcels)
    candidates = candidates[np.argsort(candidates.position, stable=True)]
    cross_block_duplicates = candidates[
        ~_is_first_occurrence(candidates.high, candidates.low)
    ]
    return pa.concat_tables(
        _DUPLICATES.pack(shard, dups.sender, start=dups.start)
        for dups in (cross_block_duplicates, local_duplicates)
    )


def _is_first_occurrence(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first occurrence of each fingerprint."""
    order = np.lexsort((low, high))
    is_first = np.empty(len(order), bool)
    is_first[order] = is_run_start(high[order], low[order])
    return is_first


def _delta_encode(offsets: np.ndarray, parcels: np.ndarray) -> np.ndarray:
    return np.where(is_run_start(parcels), offsets, np.diff(offsets, prepend=0))


def _delta_decode(deltas: np.ndarray, parcels: np.ndarray) -> np.ndarray:
    prefix_sums = np.cumsum(deltas, dtype=np.int64)
    starts = np.flatnonzero(is_run_start(parcels))
    return prefix_sums - np.repeat(
        prefix_sums[starts] - deltas[starts], np.diff(starts, append=len(deltas))
    )
