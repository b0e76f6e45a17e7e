"""Hierarchical softmax over the words in a slot, forming the last levels of the factored softmax.

The words in a slot are contiguous and sorted by descending frequency. Their range is recursively
split into halves of roughly equal probability mass until one word remains. Each split is a binary
logistic classifier with hashed weights for the `maxent` features. With all weights zero, every word
has its prior probability.

Words with equal counts have equal mass, so the splits can be derived from the number of words with
each count, and tasks do not need a vocabulary-sized table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from txforge.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    argsort_by_columns,
    is_run_start,
)
from txforge.llm.maxent import (
    MAX_LOGIT,
    hashed_indices,
    offsets_and_strides,
    step_sizes,
    word_features,
    working_copy,
)

# Number of weights per update chunk, small enough to stay in the CPU cache between accesses.
_CELLS_AT_A_TIME = 1 << 12


@dataclass
class HierarchicalSoftmax:
    """Model parameters. Words are identified by position, or -1 if not in a shared slot.

    Attributes:
        roots: Start position of each slot, followed by the total number of words.
        edges, masses: Boundaries of the runs of equally likely words, in the same format as
            `roots`, and the cumulative mass before each boundary.
        table: One row per hashed (feature, split) pair, holding its weight and update count. The
            two are adjacent so that a single memory access fetches both.
    """

    roots: np.ndarray
    edges: np.ndarray
    masses: np.ndarray
    table: np.ndarray

    @staticmethod
    def untrained(
        slots: np.ndarray, masses: np.ndarray, sizes: np.ndarray, hash_bits: int
    ) -> HierarchicalSoftmax:
        """Build a zero-weight tree from the slot, per-word mass and size of each run of words."""
        edges = sizes_to_offsets(sizes)
        roots = np.append(edges[np.unique(slots, return_index=True)[1]], edges[-1])
        table = np.zeros((1 << hash_bits, 2), np.float32)
        cumulative_masses = np.append(0.0, np.cumsum(masses * sizes))
        return HierarchicalSoftmax(
            roots, edges.astype(np.float64), cumulative_masses, table
        )

    @property
    def weights(self) -> np.ndarray:
        """A view of the weights."""
        return self.table[:, 0]

    @property
    def uses(self) -> np.ndarray:
        """A view of the per-weight update counts."""
        return self.table[:, 1]

    def copy(self) -> HierarchicalSoftmax:
        """Return a trainable copy backed by a `working_copy` of the table."""
        return replace(self, table=working_copy(self.table))

    def for_scoring(self) -> HierarchicalSoftmax:
        """Return a copy without the update counts, which are only needed for training."""
        return replace(self, table=self.table[:, :1].copy())

    def gains(self, positions: np.ndarray, words: RaggedArray) -> np.ndarray:
        """Return each token's log10 ratio of in-context to prior probability within its slot."""
        gains = np.zeros(len(positions))
        weights = np.ascontiguousarray(self.weights)
        for tokens, indices, signs, priors in self._choices(positions, words):
            probs = _compute_branch_probabilities(
                weights.take(indices, mode="wrap"), signs, priors
            )
            np.add.at(gains, tokens, np.log10(probs / priors).astype(np.float64))
        return gains

    def train(self, positions: np.ndarray, words: RaggedArray) -> None:
        """Run one gradient ascent step for each level of the tree."""
        flat_table = self.table.ravel()
        pairs = flat_table.view(np.complex64)
        counts = flat_table[1:]
        for _, indices, signs, priors in self._choices(positions, words):
            old_pairs = pairs.take(indices, mode="wrap")
            errors = signs * (
                1 - _compute_branch_probabilities(old_pairs.real, signs, priors)
            )
            # Convert (weight, count) pair indices to indices into the flattened table.
            indices += indices
            np.add.at(counts, indices.ravel(), np.float32(1))
            for feature_indices, old_counts in zip(indices, old_pairs.imag.copy()):
                for start in range(0, len(feature_indices), _CELLS_AT_A_TIME):
                    chunk = slice(start, start + _CELLS_AT_A_TIME)
                    chunk_indices = feature_indices[chunk]
                    steps = step_sizes(
                        old_counts[chunk],
                        counts.take(chunk_indices, mode="wrap"),
                        len(indices),
                    )
                    np.add.at(flat_table, chunk_indices, steps * errors[chunk])

    def _choices(self, positions: np.ndarray, words: RaggedArray) -> Iterator[tuple]:
        """Yield (tokens, weight indices, signs, branch priors) per level; 1 is right, -1 left."""
        tokens = np.flatnonzero(positions >= 0)
        tokens = tokens.take(argsort_by_columns(positions.take(tokens)))
        targets = positions.take(tokens)
        offsets, strides = offsets_and_strides(
            word_features(words).take(tokens, axis=1)
        )
        edges, nodes = self.roots, np.searchsorted(self.roots, targets, "right") - 1
        masses = self._mass_before(edges)
        while len(active := np.flatnonzero((np.diff(edges) > 1).take(nodes))):
            if len(active) < len(tokens):
                tokens, targets, nodes, offsets, strides = (
                    array.take(active, axis=-1, mode="wrap")
                    for array in (tokens, targets, nodes, offsets, strides)
                )
            # Many tokens share a node, so split each distinct node only once.
            is_first = is_run_start(nodes)
            edges, masses = self._split(edges, masses, nodes.compress(is_first))
            nodes = np.cumsum(is_first) * 3 - 3
            split_points = edges[1:].take(nodes)
            is_right = targets >= split_points
            nodes += is_right
            priors = np.zeros(len(masses), np.float32)
            start, split, end = masses.reshape(-1, 3).T
            priors[0::3], priors[1::3] = np.stack([split - start, end - split]) / (
                end - start
            )
            # Split points are unique, so they serve as node ids for hashing.
            indices = hashed_indices(offsets, strides, split_points, len(self.weights))
            yield tokens, indices, 2 * is_right.astype(np.float32) - 1, priors.take(
                nodes
            )

    def _split(
        self, edges: np.ndarray, masses: np.ndarray, nodes: np.ndarray
    ) -> list[np.ndarray]:
        """Return each node's start, split point and end, and the cumulative mass before each."""
        low, high, start, end = (
            array.take(nodes) for array in (edges, edges[1:], masses, masses[1:])
        )
        split_points = np.rint(np.interp((start + end) / 2, self.masses, self.edges))
        split_points = split_points.astype(np.int64).clip(low + 1, high - 1)
        triples = (low, split_points, high), (
            start,
            self._mass_before(split_points),
            end,
        )
        return [np.stack(triple, axis=1).ravel() for triple in triples]

    def _mass_before(self, positions: np.ndarray) -> np.ndarray:
        return np.interp(positions, self.edges, self.masses)


def _compute_branch_probabilities(
    weights: np.ndarray, signs: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Compute the probability of each token's branch from its per-feature weights."""
    logits = signs * weights.sum(axis=0)
    logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits)
    return priors / (priors + (1 - priors) * np.exp(-logits))
