"""Vectorised building blocks for the work inside a task: hashes, ragged rows and lookups."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

_MAX_BUFFERED_KEYS = 1 << 21
# The working arrays for so many keys stay in the processor's cache.
_KEYS_PER_SEARCH = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one, so that all their bits look random."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these sizes start, followed by where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """All of `range(start, start + size)` for each start and size, one after another."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it in any column."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values.compress(is_run_start(values))


def find_representative_indices(hashes: np.ndarray) -> np.ndarray:
    """For each unsigned 64-bit hash, the position of the one that stands for all its equals.

    Each hash writes its position into a table, and those that a different one ousts try again,
    scrambled. That is several times faster than sorting them.
    """
    bits = len(hashes).bit_length()
    slots = hashes * GOLDEN_RATIO_64
    slots >>= 64 - bits
    table = np.empty(1 << bits, np.min_scalar_type(len(hashes)))
    table[slots.view(np.int64)] = np.arange(len(hashes), dtype=table.dtype)
    chosen = table.take(slots.view(np.int64), mode="wrap").astype(np.int64)
    ousted = np.flatnonzero(hashes.take(chosen, mode="wrap", out=slots) != hashes)
    if len(ousted):
        chosen[ousted] = ousted.take(
            find_representative_indices(mix64(hashes.take(ousted)))
        )
    return chosen


def distinct_hashes(hashes: np.ndarray) -> np.ndarray:
    """The distinct unsigned 64-bit hashes, in no particular order."""
    return hashes.compress(
        find_representative_indices(hashes) == np.arange(len(hashes))
    )


def find_matching_pairs(
    wanted: np.ndarray, values: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """All positions in `wanted`, ascending, and in `values` at which the two are equal.

    Both are evenly spread numbers of so many `bits`. Values that start alike are linked in a chain,
    which is faster than sorting them.
    """
    shift = max(bits - len(values).bit_length() - 1, 0)
    heads = np.full(1 << bits - shift, -1, np.int32)
    links = np.empty(len(values), np.int32)
    waiting = np.arange(len(values))
    slots = (values >> shift).astype(np.int64)
    while len(waiting):
        links[waiting] = heads.take(slots)
        heads[slots] = waiting.astype(np.int32)
        ousted = np.flatnonzero(heads.take(slots) != waiting)
        waiting = waiting.take(ousted)
        slots = slots.take(ousted)

    rows = np.arange(len(wanted))
    places = heads.take(wanted >> shift)
    found = [(waiting, waiting)]
    while len(going_on := np.flatnonzero(places >= 0)):
        rows = rows.take(going_on)
        places = places.take(going_on).astype(np.int64)
        equal = np.flatnonzero(values.take(places) == wanted.take(rows))
        found.append((rows.take(equal), places.take(equal)))
        places = links.take(places)
    rows, places = map(np.concatenate, zip(*found))
    order = np.argsort(rows, stable=True)
    return rows.take(order), places.take(order)


def rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of `width` hashes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        covered += step
    return hashes


def argsort_by_columns(*columns: np.ndarray) -> np.ndarray:
    """The stable order of rows by columns of integers from 0 on, of which the first decides most.

    Sorting numbers that end in their own position is several times faster than `np.argsort`.
    """
    if len(columns) == 1 and (largest := columns[0].max(initial=0)) < 1 << 16:
        # Such short numbers are ordered without comparing them.
        return np.argsort(columns[0].astype(np.min_scalar_type(largest)), stable=True)
    fields = [*columns, np.arange(len(columns[0]), dtype=np.uint64)]
    widths = [int(field.max(initial=0)).bit_length() for field in fields]
    if sum(widths) > 64:
        if len(columns) == 1:
            return np.argsort(columns[0], stable=True)
        order = argsort_by_columns(columns[-1])
        return order[argsort_by_columns(*(column[order] for column in columns[:-1]))]
    tagged = fields[0].astype(np.uint64)
    for field, width in zip(fields[1:], widths[1:]):
        tagged <<= width
        np.bitwise_or(tagged, field, out=tagged, dtype=np.uint64, casting="unsafe")
    tagged.sort()
    tagged &= (1 << widths[-1]) - 1
    return tagged.view(np.int64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned 64-bit hashes in ascending order, and the position that each one had.

    As in `order_by`, positions ride in the last bits, which seldom decide between two hashes.
    """
    if is_ascending(hashes):
        return hashes, np.arange(len(hashes))
    last_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~last_bits
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    tagged &= last_bits
    order = tagged.view(np.int64)
    hashes = hashes.take(order)
    if is_ascending(hashes):
        return hashes, order
    again = np.argsort(hashes, stable=True)
    return hashes[again], order[again]


def is_ascending(values: np.ndarray) -> bool:
    """Whether no value is smaller than the one before it."""
    return not (values[1:] < values[:-1]).any()


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(is_run_start(keys))
    return keys[firsts], np.add.reduceat(values[order], firsts)


def count_by_key(
    chunks: Iterable[np.ndarray], limit: float = _MAX_BUFFERED_KEYS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count a stream of keys as (distinct keys, counts), starting afresh near `limit` keys."""
    return merge_partial_sums(
        (np.unique(keys, return_counts=True) for keys in chunks), limit
    )


def merge_partial_sums(
    tallies: Iterable[tuple[np.ndarray, np.ndarray]], limit: float = _MAX_BUFFERED_KEYS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Add up a stream of (distinct keys, amounts), starting afresh near `limit` keys."""

    def merged() -> tuple[np.ndarray, np.ndarray]:
        return (
            held[0] if len(held) == 1 else sum_by_key(*map(np.concatenate, zip(*held)))
        )

    held = []
    for part in tallies:
        held.append(part)
        if sum(len(counts) for _, counts in held) > limit:
            held = [merged()]
            if len(held[0][0]) > limit * 0.75:
                yield held.pop()
    if held:
        yield merged()


@dataclass(frozen=True)
class RaggedArray:
    """Rows of unequal length, such as the words of texts, lying between `bounds` in `values`."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Rows of the same lengths with other values."""
        return RaggedArray(values, self.bounds)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The given rows."""
        starts = self.bounds[rows]
        sizes = self.bounds[rows + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def reduce(self, operation: np.ufunc) -> np.ndarray:
        """Fold each row with `operation`; an empty row gives 0."""
        is_filled = self.sizes > 0
        folded = operation.reduceat(self.values, self.bounds[:-1][is_filled])
        result = np.zeros(len(self), folded.dtype)
        result[is_filled] = folded
        return result

    def appended(self, value: int, times: np.ndarray | int = 1) -> RaggedArray:
        """Each row followed by `value`, as many `times` as given for it."""
        times = np.broadcast_to(times, len(self))
        values = np.insert(self.values, np.repeat(self.bounds[1:], times), value)
        return RaggedArray(values, self.bounds + sizes_to_offsets(times))

    def lagged(self, distance: int, filler: int) -> np.ndarray:
        """For each value, the one `distance` places earlier in its row, or else `filler`."""
        earlier = np.roll(self.values, distance)
        earlier[concat_ranges(self.bounds[:-1], np.minimum(self.sizes, distance))] = (
            filler
        )
        return earlier

    def as_sets(self) -> RaggedArray:
        """The distinct values of each row in ascending order."""
        values = self.values.copy()
        for start, end in itertools.pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_new = is_run_start(values)
        is_new[self.bounds[self.bounds < len(values)]] = True
        kept = np.flatnonzero(is_new)
        return RaggedArray(values.take(kept), np.searchsorted(kept, self.bounds))

    def window_starts(self, width: int) -> RaggedArray:
        """The positions in `values` from which `width` values follow within the same row."""
        sizes = np.maximum(self.sizes - (width - 1), 0)
        return RaggedArray(
            concat_ranges(self.bounds[:-1], sizes), sizes_to_offsets(sizes)
        )

    def windows(self, width: int) -> RaggedArray:
        """From rows of hashes, one hash for every run of `width` of them."""
        starts = self.window_starts(width)
        return starts.holding(rolling_hash(self.values, width)[starts.values])


class SortedHashMap:
    """A read-only map from evenly spread 64-bit hashes to numbers, held in sorted arrays.

    A directory on the leading bits leads to within a step or two of a hash's place.
    """

    def __init__(
        self, hashes: np.ndarray, values: np.ndarray | bool = True, default=False
    ):
        hashes, order = sort_hashes(hashes)
        values = np.broadcast_to(values, len(hashes))
        self._hashes = np.append(hashes, ~np.uint64(0))
        self._values = np.append(values.dtype.type(default), values[order])
        bits = len(hashes).bit_length() + 1
        self._shift = 64 - bits
        sizes = np.bincount(self._entries(hashes) + 1, minlength=1 << bits)
        self._directory = np.cumsum(sizes, out=sizes).astype(np.int32)

    def __len__(self) -> int:
        return len(self._hashes) - 1

    def __getitem__(self, wanted: np.ndarray) -> np.ndarray:
        """The value of each wanted hash, or the default."""
        return self._values.take(self.ranks(wanted))

    def ranks(self, wanted: np.ndarray) -> np.ndarray:
        """The number of each wanted hash in ascending order from 1, or 0 if it is missing."""
        ranks = np.empty(len(wanted), np.int64)
        for start in range(0, len(wanted), _KEYS_PER_SEARCH):
            own = slice(start, start + _KEYS_PER_SEARCH)
            self._search(wanted[own], ranks[own])
        return ranks

    def _search(self, wanted: np.ndarray, places: np.ndarray) -> None:
        places[:] = self._directory.take(self._entries(wanted), mode="wrap")
        found = self._hashes.take(places, mode="wrap")
        behind = np.flatnonzero(found < wanted)
        while len(behind):
            places[behind] = further = places.take(behind) + 1
            found[behind] = there = self._hashes.take(further)
            behind = behind.compress(there < wanted.take(behind))
        places += 1
        places *= (found == wanted) & (places <= len(self))

    def _entries(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)
