"""Lossless candidate filters for Jaccard set similarity joins.

When the tokens of all sets follow one global order, two similar sets share a token in their
prefixes. This gives the prefix, positional and length filters (Xiao et al., "Efficient similarity
joins for near duplicate detection", 2008). Two more filters avoid most verifications: large sets
use an extended prefix and must share several tokens in it (Wang, Li and Feng, "Can we beat the
prefix filtering?", 2012), and small sets must have similar bitmaps (Sandes, Teodoro and Melo,
"Bitmap filter", 2020).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from txforge.llm.arrays import (
    RaggedArray,
    argsort_by_columns,
    concat_ranges,
    is_run_start,
)
from txforge.llm.blocks import Records

_TOKENS_PER_VOTE = 64
_PAIRS_PER_CHUNK = 1 << 18

Sizes = int | np.ndarray


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum similarity, stored as an integer ratio so borderline pairs compare exactly."""

    part: int
    whole: int

    @staticmethod
    def of(threshold: float) -> JaccardThreshold:
        """Convert a threshold in (0, 1] to an integer ratio."""
        if not 0 < threshold <= 1:
            raise ValueError(
                f"a similarity threshold lies above 0 and up to 1, not at {threshold}"
            )
        return JaccardThreshold(
            *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )

    def least_overlap(self, left_size: Sizes, right_size: Sizes) -> Sizes:
        """Return the minimum number of tokens that two sets of these sizes must share."""
        return -(-(left_size + right_size) * self.part // (self.part + self.whole))

    def least_size(self, size: Sizes) -> Sizes:
        """Return the minimum size of a set that can be similar to a set of `size` tokens."""
        return -(-size * self.part // self.whole)

    def votes(self, size: Sizes) -> Sizes:
        """Return the minimum prefix overlap of a similar pair, given the smaller set's size."""
        return np.minimum(1 + size // _TOKENS_PER_VOTE, self.least_size(size))

    def prefix(self, size: Sizes) -> Sizes:
        """Return the prefix length: the number of leading tokens that must be probed."""
        return size - self.least_size(size) + self.votes(size)


def build_bitmaps(sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Build a 128-bit bitmap per set, in which each token toggles one bit.

    The Hamming distance of two bitmaps is a lower bound on the number of differing tokens.
    """
    token_bits = np.uint64(1) << (sets.values & 63)
    high_bits = token_bits * (sets.values >> 6 & 1)
    return tuple(
        sets.holding(half).reduce(np.bitwise_xor)
        for half in (high_bits, token_bits ^ high_bits)
    )


def sort_postings(postings: Records) -> Records:
    """Sort postings by token and set size, so the length filter selects a contiguous range."""
    return postings[argsort_by_columns(postings.token, postings.size)]


def find_candidates(
    probes: Records, postings: Records, threshold: JaccardThreshold, one_each: bool
) -> tuple[Records, Records]:
    """Return the pairs of a probe and an earlier posting of the same token that pass all filters.

    Both inputs hold prefix tokens, with fields `token`, its index in the set (`place`), the set's
    `size`, its bitmap (`high`, `low`), and its sort key (`position`, `sender`, `line`). In a
    self-join, each probe scans outward from its own index, so the sets in a large cluster do not
    all pick the same candidate.

    Args:
        postings: Postings sorted by `sort_postings`.
        one_each: Stop after one promising candidate per probe. This keeps the cost linear for a
            cluster of similar sets, but is inconclusive if the candidate fails verification.
    """
    batches = [
        np.empty((2, 0), np.int64),
        *_iter_candidate_indices(probes, postings, threshold, one_each),
    ]
    probe_idx, posting_idx = np.hstack(batches)
    return probes[probe_idx], postings[posting_idx]


def stream_candidates(
    probes: Records, postings: Records, threshold: JaccardThreshold
) -> Iterator[tuple[Records, Records]]:
    """Yield all `find_candidates` pairs in bounded batches, regardless of cluster size."""
    pending = []
    for pairs in itertools.chain(
        _iter_candidate_indices(probes, postings, threshold, False), [None]
    ):
        if pending and (
            pairs is None
            or sum(batch.shape[1] for batch in pending) >= _PAIRS_PER_CHUNK
        ):
            probe_idx, posting_idx = np.hstack(pending)
            pending = []
            yield probes[probe_idx], postings[posting_idx]
        pending.append(pairs)


def _iter_candidate_indices(
    probes: Records, postings: Records, threshold: JaccardThreshold, one_each: bool
) -> Iterator[np.ndarray]:
    """Yield candidate batches, each as a row of probe indices and a row of posting indices."""
    keys = _encode_sort_keys(postings.token, postings.size)
    max_overlap = probes.size - np.maximum(
        probes.place + 1 - threshold.votes(probes.size), 0
    )
    max_size = (
        max_overlap * (threshold.part + threshold.whole) // threshold.part - probes.size
    )
    starts = np.searchsorted(
        keys, _encode_sort_keys(probes.token, threshold.least_size(probes.size))
    )
    ends = np.searchsorted(
        keys, _encode_sort_keys(probes.token, max_size.clip(0, 2**32 - 1)), "right"
    )
    origins = np.arange(len(keys)) if probes is postings else starts

    is_active = starts < ends
    for probe_idx, posting_idx in _scan_outward(
        origins.clip(starts, ends), starts, ends, is_active
    ):
        distance = np.bitwise_count(probes.high[probe_idx] ^ postings.high[posting_idx])
        distance += np.bitwise_count(probes.low[probe_idx] ^ postings.low[posting_idx])
        scaled_limit = (probes.size[probe_idx] + postings.size[posting_idx]) * (
            threshold.whole - threshold.part
        )
        pairs = np.flatnonzero(
            distance * np.int64(threshold.whole + threshold.part) <= scaled_limit
        )
        if probes is postings:
            pairs = pairs[probe_idx[pairs] != posting_idx[pairs]]
        pairs = pairs[
            _passes_positional_filter(
                probes[probe_idx[pairs]], postings[posting_idx[pairs]], threshold
            )
        ]
        if one_each:
            pairs = pairs[np.lexsort((distance[pairs], probe_idx[pairs]))]
            pairs = pairs[is_run_start(probe_idx[pairs])]
            is_active[probe_idx[pairs]] = False
        yield np.stack([probe_idx[pairs], posting_idx[pairs]])


def _scan_outward(
    origins: np.ndarray, starts: np.ndarray, ends: np.ndarray, is_active: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe, posting) index batches, scanning backward and then forward from each origin.

    A probe's scan stops once the caller clears its `is_active` flag.
    """
    for sign, cursors, stops in (
        (-1, 1 - origins, 1 - starts),
        (1, origins.copy(), ends),
    ):
        active = np.arange(len(origins))
        while len(
            active := active[is_active[active] & (cursors[active] < stops[active])]
        ):
            steps = np.minimum(
                stops[active] - cursors[active], 1 + _PAIRS_PER_CHUNK // len(active)
            )
            yield np.repeat(active, steps), sign * concat_ranges(cursors[active], steps)
            cursors[active] += steps


def _passes_positional_filter(
    probes: Records, postings: Records, threshold: JaccardThreshold
) -> np.ndarray:
    """Check that each posting precedes its probe and both sets have enough tokens remaining."""
    is_earlier = postings.line < probes.line
    for posting_key, probe_key in (
        (postings.sender, probes.sender),
        (postings.position, probes.position),
    ):
        is_earlier = np.where(
            posting_key == probe_key, is_earlier, posting_key < probe_key
        )
    prior_overlap = threshold.votes(np.minimum(probes.size, postings.size)) - 1
    remaining = np.minimum(probes.size - probes.place, postings.size - postings.place)
    return is_earlier & (
        prior_overlap + remaining >= threshold.least_overlap(probes.size, postings.size)
    )


def _encode_sort_keys(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return tokens.astype(np.uint64) << 32 | sizes.astype(np.uint64)
