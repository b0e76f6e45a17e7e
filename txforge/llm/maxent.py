"""Numerical routines for a hashed maximum-entropy language model with a class-factored softmax.

The model predicts one of K x K slots from the preceding words: first the class, then the slot
within that class. Each prediction is a softmax over K logits, computed by summing weights looked up
by feature hashing (Mikolov et al., "Strategies for training large scale neural network language
models", 2011). When all weights are zero, the model predicts each slot's prior probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from txforge.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64

# Context word lags for each feature: the bigram, the trigram and two skip-grams.
# The context words' slots are also features, which helps after rare or unseen words.
FEATURES = ((1,), (1, 2), (2,), (3,))

_BATCH_TOKENS = 2048
# Each weight row is updated by gradient / (damping + batch usage + decay * cumulative usage).
_DAMPING = 20.0
_DECAY = 0.03
MAX_LOGIT = 60.0
_CACHE_LINE_BYTES = 64


@dataclass
class MaxEnt:
    """Model parameters. Methods take token `slots` and, optionally, token keys as `words`.

    Attributes:
        log_priors: Row c < K covers the slots within class c, and row K covers the classes.
        weights: One row of K weights for each hashed (feature, softmax) pair.
        uses: The number of times each weight row has been used in training.
    """

    log_priors: np.ndarray
    weights: np.ndarray
    uses: np.ndarray

    @staticmethod
    def untrained(priors: np.ndarray, hash_bits: int) -> MaxEnt:
        """Create a model that predicts `priors`, a K x K table of positive slot probabilities."""
        class_priors = priors.sum(axis=1)
        log_priors = np.log(
            np.vstack([priors / class_priors[:, None], class_priors])
        ).astype(np.float32)
        weights = np.zeros((1 << hash_bits, len(priors)), np.float32)
        return MaxEnt(log_priors, weights, np.zeros(len(weights), np.float32))

    def copy(self) -> MaxEnt:
        """Return a trainable copy backed by `working_copy` arrays."""
        return MaxEnt(*map(working_copy, vars(self).values()))

    def for_scoring(self) -> MaxEnt:
        """Return the model without its usage counts, which are only needed for training."""
        return MaxEnt(self.log_priors, self.weights, self.uses[:0])

    def gains(self, slots: RaggedArray, words: RaggedArray | None = None) -> np.ndarray:
        """Return, per token, the log10 ratio of its slot's in-context probability to its prior."""
        gains = np.zeros(len(slots.values))
        features = self._features(slots, words)
        for batch, rows, log_priors, targets in self._choices(features, slots.values):
            exp_logits = self._odds(rows, log_priors)
            probabilities = exp_logits.take(targets) / np.einsum("ij->i", exp_logits)
            gains[batch] += np.log(probabilities) - log_priors.take(targets)
        return gains / np.log(10)

    def train(self, slots: RaggedArray, words: RaggedArray | None = None) -> None:
        """Run one epoch of mini-batch gradient ascent over the shuffled tokens."""
        order = np.random.default_rng(len(slots.values)).permutation(len(slots.values))
        features = self._features(slots, words).take(order, axis=1)
        # Viewing two adjacent weights as a complex number updates both for the cost of one.
        dtype, width = (
            (np.float32, 1) if self.weights.shape[1] % 2 else (np.complex64, 2)
        )
        columns = list(self.weights.view(dtype).T)
        for _, rows, log_priors, targets in self._choices(
            features, slots.values[order]
        ):
            gradients = self._odds(rows, log_priors)
            gradients /= -np.einsum("ij->i", gradients)[:, None]
            gradients.ravel()[targets] += 1

            # Update one feature at a time so its rows stay in the CPU cache across columns.
            column_gradients = gradients.view(dtype).T.copy().view(np.float32)
            for feature_rows, steps in zip(
                rows,
                np.dstack([_update_usage_and_get_step_sizes(self.uses, rows)] * width),
            ):
                for column, deltas in zip(
                    columns, (column_gradients * steps.ravel()).view(dtype)
                ):
                    np.add.at(column, feature_rows, deltas)

    def _features(self, slots: RaggedArray, words: RaggedArray | None) -> np.ndarray:
        """Return feature hashes with one row per feature and one column per token."""
        padding_slot = self.weights.shape[1] ** 2
        hashes = []
        for feature_id, lags in enumerate(FEATURES):
            key = 0
            for lag in lags:
                key = key * (padding_slot + 1) + slots.lagged(lag, padding_slot)
            hashes.append(mix64((key * len(FEATURES) + feature_id).view(np.uint64)))
        slot_features = np.stack(hashes).view(np.int64)
        return (
            slot_features
            if words is None
            else np.vstack([slot_features, word_features(words)])
        )

    def _choices(self, features: np.ndarray, slots: np.ndarray) -> Iterator[tuple]:
        """Yield (token slice, weight rows, log priors, flat target indices) per batch and level."""
        n_rows, n_classes = self.weights.shape
        classes = slots // n_classes
        levels = (np.full_like(classes, n_classes), classes), (
            classes,
            slots - classes * n_classes,
        )
        row_starts = np.arange(_BATCH_TOKENS) * n_classes
        for start in range(0, len(slots), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            offsets, strides = offsets_and_strides(features[:, batch])
            for nodes, targets in levels:
                rows = hashed_indices(offsets, strides, nodes[batch], n_rows)
                log_priors = self.log_priors.take(nodes[batch], axis=0)
                yield batch, rows, log_priors, row_starts[: len(log_priors)] + targets[
                    batch
                ]

    def _odds(self, rows: np.ndarray, log_priors: np.ndarray) -> np.ndarray:
        logits = log_priors + self.weights.take(rows[0], axis=0)
        for feature_rows in rows[1:]:
            logits += self.weights.take(feature_rows, axis=0)
        return np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)


def working_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-aligned float32 copy, so that a 16-value row never spans two cache lines.

    A new array is allocated because `np.add.at` is slow on unpickled arrays.
    """
    buffer = np.empty(4 * values.size + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        values.shape, np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[...] = values
    return aligned


def word_features(words: RaggedArray) -> np.ndarray:
    """Hash whole-word keys into features, with one row per feature and one column per token."""
    hashes = []
    for feature_id, lags in enumerate(FEATURES, 1):
        key = np.full(len(words.values), feature_id, np.uint64)
        for lag in lags:
            key = mix64(key * GOLDEN_RATIO_64 + words.lagged(lag, 0))
        hashes.append(key)
    return np.stack(hashes).view(np.int64)


def offsets_and_strides(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each feature hash into a 32-bit offset and an odd stride for `hashed_indices`."""
    return features.astype(np.uint32), (features >> 32).astype(np.uint32) | 1


def hashed_indices(
    offsets: np.ndarray, strides: np.ndarray, nodes: np.ndarray, size: int
) -> np.ndarray:
    """Return the weight table index of each (feature, node) pair. `size` must be a power of two."""
    indices = nodes.astype(np.uint32) * strides
    indices += offsets
    indices &= size - 1
    return indices.astype(np.int64)


def step_sizes(
    previous_usage: np.ndarray, usage: np.ndarray, n_features: int
) -> np.ndarray:
    """Compute adaptive step sizes from the usage counts before and after a batch."""
    denominators = usage - previous_usage
    # Scale down the step as more features contribute updates in the same direction.
    denominators *= n_features / len(FEATURES)
    denominators += _DAMPING
    denominators += previous_usage * _DECAY
    return np.divide(1, denominators, out=denominators)


def _update_usage_and_get_step_sizes(usage: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Increment `usage` for a batch's weight `rows` (feature x token) and return step sizes."""
    previous_usage = usage.take(rows, mode="wrap")
    np.add.at(usage, rows.ravel(), np.float32(1))
    return step_sizes(previous_usage, usage.take(rows, mode="wrap"), len(rows))
