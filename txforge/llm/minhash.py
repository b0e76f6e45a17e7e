"""Shingling and MinHash LSH key generation using tensored banding.

Standard banding computes separate minhashes for each of its L hash tables. Tensored banding hashes
m small groups of minhashes into one half key each, and every pair of half keys forms the key of one
table. As a result, L = m(m-1)/2 tables need only O(sqrt(L)) minhashes (Andoni and Indyk, "Efficient
algorithms for substring near neighbor problem", 2006).
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from txforge.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64
from txforge.llm.set_filters import JaccardThreshold
from txforge.llm.words import Words

_HASHES_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class TensoredBanding:
    """MinHash LSH scheme with a configurable similarity threshold and false negative rate.

    Attributes:
        threshold: The minimum Jaccard similarity of shingle sets required to link two documents.
        shingle_words: Words per shingle. A shorter text yields one shingle, unless it has no words.
        half_hashes: Minhashes per half key. Higher values produce fewer false positive candidates.
        miss_rate: The probability that a pair exactly at the threshold collides in no table; more
            similar pairs are missed far less often. Determines the number of half keys.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    half_hashes: int = 4
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        JaccardThreshold.of(self.threshold)

    @property
    def n_halves(self) -> int:
        """The fewest half keys for a similar pair to share two with probability 1 - `miss_rate`."""
        p_match = self.threshold**self.half_hashes
        return next(
            m
            for m in itertools.count(2)
            if (1 - p_match) ** m + m * p_match * (1 - p_match) ** (m - 1)
            <= self.miss_rate
        )

    def shingles(self, texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Return the 64-bit hashes of each text's distinct shingles after ASCII lowercasing."""
        words = Words(texts, fold_case=True).hashes()
        padding = np.where(
            words.sizes > 0, np.maximum(self.shingle_words - words.sizes, 0), 0
        )
        return words.appended(0, padding).windows(self.shingle_words).as_sets()

    def half_keys(self, sets: RaggedArray) -> np.ndarray:
        """Return one row of `n_halves` keys per set. Keys in different columns never match."""
        shape = self.half_hashes, self.n_halves
        multipliers = (
            np.random.default_rng(self.seed).integers(0, 2**32, shape, np.uint32) | 1
        )
        shingles = sets.values.astype(np.uint32)
        is_nonempty = sets.sizes > 0
        n_chunks = min(
            1 + multipliers.size * len(shingles) // _HASHES_PER_CHUNK, multipliers.size
        )
        minima = [
            np.minimum.reduceat(chunk * shingles, sets.bounds[:-1][is_nonempty], axis=1)
            for chunk in np.array_split(multipliers.reshape(-1, 1), n_chunks)
        ]
        half_keys = np.arange(1, shape[1] + 1, dtype=np.uint64)[:, None]
        for minhashes in np.split(np.vstack(minima), self.half_hashes):
            half_keys = mix64(half_keys * GOLDEN_RATIO_64 + minhashes)
        keys = np.zeros((len(sets), shape[1]), np.uint64)
        keys[is_nonempty] = half_keys.T
        return keys.view(np.int64)

    def merge_similar(
        self, texts: pa.ChunkedArray, labels: np.ndarray, is_resolved: np.ndarray
    ) -> np.ndarray:
        """Assign each connected component of similar texts its minimum label.

        A pair is verified on its full shingle sets if it collides in a table and its labels differ.
        Resolved texts must come last and are not compared with each other.
        """
        jaccard = JaccardThreshold.of(self.threshold)
        sets = self.shingles(texts)
        keys = self.half_keys(sets)
        sizes = sets.sizes
        labels = labels.copy()
        unique_shingles, shingle_ids = np.unique(sets.values, return_inverse=True)
        sets = sets.holding(shingle_ids)
        in_current_set = np.zeros(len(unique_shingles), bool)
        for row in np.flatnonzero(~is_resolved):
            other_rows = row + np.flatnonzero(labels[row:] != labels[row])
            min_overlap = jaccard.least_overlap(sizes[row], sizes[other_rows])
            is_candidate = (keys[other_rows] == keys[row]).sum(axis=1) >= 2
            is_candidate &= min_overlap <= np.minimum(sizes[row], sizes[other_rows])
            if not is_candidate.any():
                continue
            candidates = sets.take(other_rows[is_candidate])
            in_current_set[sets[row]] = True
            overlap = candidates.holding(in_current_set[candidates.values]).reduce(
                np.add
            )
            in_current_set[sets[row]] = False
            linked_labels = labels[
                np.append(
                    other_rows[is_candidate][overlap >= min_overlap[is_candidate]], row
                )
            ]
            labels[np.isin(labels, linked_labels)] = linked_labels.min()
        return labels
