"""Sharded tables of any size, keyed by hash, for exact lookups from document blocks.

The most frequent entries are broadcast to every task. A block requests each remaining key once, by
its prefix, and the key's shard responds with all entries that match the prefix. Responses include
full keys, so results never depend on where an entry is stored. Shards are range-partitioned by key,
so sort order is preserved across requests and responses.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.llm.arrays import (
    SortedHashMap,
    distinct,
    find_matching_pairs,
    argsort_by_columns,
    sort_hashes,
    is_run_start,
)
from txforge.llm.blocks import (
    MESSAGE_SCHEMA,
    Blocks,
    CompressedRecordType,
    Records,
    RecordType,
    map_message_groups,
    cogroup_messages,
)
from txforge.llm.tasks import share, to_uint64

MAX_BROADCAST_ENTRIES = 1_000_000
PACKED_SHARDS_SCHEMA = f"{MESSAGE_SCHEMA}, level int, size bigint"

_ENTRIES_PER_SHARD = 1 << 19
# Most requested keys are misses. On a full shard, 1 in 32 misses gets a false-positive response.
_LOOKUP_PREFIX_BITS = 24
# Number of leading key bits that determine the shard and the offset within its key range.
_SHARD_OFFSET_BITS = 39
_LEVELS_PER_DOUBLING = 4


class ShardedMap:
    """A read-only map from uniformly distributed 64-bit hashes to named numeric fields.

    A copy sent to a task has only the `n_held` broadcast entries; `completed` adds the fetched ones.
    The broadcast is reused across jobs, so reference the map directly and do not `share` it.
    """

    def __init__(
        self, name: str, entries_df: DataFrame, max_held: int, **defaults: np.generic
    ):
        """Split a stored table with unique `key`s, broadcasting the rows with the highest `count`.

        Args:
            name: Distinguishes this map's responses from those of other maps.
            defaults: For each value column, the default for missing keys, which also sets its dtype.
        """
        self._defaults, self._fetched = defaults, None
        self._replies = RecordType(name, **_fields(defaults))
        levels_df = self._levelled(entries_df)
        self.n_entries = 0
        self.n_held = 0
        min_level = math.inf
        for level, size in sorted(
            levels_df.groupBy("level").sum("size").collect(), reverse=True
        ):
            self.n_entries += size
            if self.n_entries <= max_held:
                self.n_held, min_level = self.n_entries, level

        is_broadcast = F.col("level") >= min_level
        self._rest = levels_df.filter(~is_broadcast).drop("level", "size")
        broadcast_entries = self._records(
            levels_df.filter(is_broadcast).drop("level", "size").toArrow()
        )
        self._held = share(
            entries_df.sparkSession, _PackedEntries.of(broadcast_entries, defaults)
        )

    def _levelled(self, entries_df: DataFrame) -> DataFrame:
        """Return the stored rows with a log-scale count bucket (`level`) and entry count (`size`)."""
        level = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
        return entries_df.select(
            "key", *self._defaults, level.alias("level"), F.lit(1).alias("size")
        )

    def _records(self, rows: pa.Table) -> Records:
        """Convert stored rows to entry records."""
        values = {field: rows[field].to_numpy() for field in self._defaults}
        return Records(key=to_uint64(rows["key"]), **values)

    def _shards(self, blocks: Blocks) -> tuple[DataFrame, int]:
        """Return the non-broadcast rows, with their shard id in `block`, and the shard count."""
        n_shards = _n_shards(blocks, self.n_entries)
        return self._rest.withColumn("block", _shard_id_column(n_shards)), n_shards

    def __getstate__(self) -> dict:
        return {**vars(self), "_rest": None}

    def fetch(
        self,
        blocks: Blocks,
        key_func: Callable[[pa.Table, pa.Table], np.ndarray],
        parcels: DataFrame | None = None,
    ) -> DataFrame:
        """Return the responses each block needs to look up `key_func(documents, parcels)`."""
        spark = blocks.rows.sparkSession
        if self.n_held == self.n_entries:
            return create_empty_messages(spark)
        shards_df, n_shards = self._shards(blocks)
        request_type = RecordType("questions", start=np.uint32)
        response_type = self._replies

        def build_requests(
            block: int, documents: pa.Table, messages: pa.Table
        ) -> pa.Table:
            keys = distinct(key_func(documents, messages))
            keys = keys.compress(self._held.value.keys.ranks(keys) == 0)
            shard_ids = get_shard_ids(keys, n_shards)
            prefixes = _get_key_prefixes(keys, n_shards)
            is_first = is_run_start(shard_ids, prefixes)
            return request_type.pack(
                block, shard_ids.compress(is_first), start=prefixes.compress(is_first)
            )

        def build_responses(shard: int, rows: pa.Table, messages: pa.Table) -> pa.Table:
            entries = self._records(rows)
            requests = request_type.unpack(messages)
            prefixes = _get_key_prefixes(entries.key, n_shards)
            request_idx, entry_idx = find_matching_pairs(
                requests.start, prefixes, _LOOKUP_PREFIX_BITS
            )
            # Sort the few entries that share a prefix by full key, so blocks do not have to sort.
            extra_matches = np.flatnonzero(~is_run_start(request_idx))
            ties = np.union1d(extra_matches - 1, extra_matches)
            entry_idx[ties] = entry_idx[ties][
                np.lexsort((entries.key[entry_idx[ties]], request_idx[ties]))
            ]
            columns = {
                field: vars(entries)[field][entry_idx]
                for field in ("key", *self._defaults)
            }
            return response_type.pack(
                shard, requests.sender.take(request_idx), **columns
            )

        requests_df = blocks.answer(
            create_empty_messages(spark) if parcels is None else parcels, build_requests
        )
        return cogroup_messages(shards_df, requests_df, build_responses)

    def completed(self, parcels: pa.Table) -> ShardedMap:
        """Return a copy of the map that includes the entries fetched for one block."""
        fetched_entries = self._replies.unpack(parcels)
        block_map = copy.copy(self)
        block_map._fetched = _EntryTable(fetched_entries, self._defaults)
        return block_map

    def get(self, field: str, keys: np.ndarray) -> np.ndarray:
        """Return the value of `field` for each key, or the default if the key is missing."""
        return self.get_all([field], keys)[0]

    def get_held(self, field: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up broadcast entries only, returning the values and the indices of the misses."""
        broadcast_table = self._held.value
        ranks = broadcast_table.keys.ranks(keys)
        return broadcast_table.columns[field].take(ranks), np.flatnonzero(ranks == 0)

    def get_all(self, fields: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Return the values of several fields, as `get` does, with a single lookup per key."""
        broadcast_table = self._held.value
        ranks = broadcast_table.keys.ranks(keys)
        columns = [
            broadcast_table.columns[field].take(ranks, mode="wrap") for field in fields
        ]
        if self.n_held < self.n_entries:
            if self._fetched is None:
                raise ValueError("some entries lie in shards, so fetch them first")
            miss_idx = np.flatnonzero(ranks == 0)
            ranks = self._fetched.keys.ranks(keys.take(miss_idx))
            for field, values in zip(fields, columns):
                values[miss_idx] = self._fetched.columns[field].take(ranks, mode="wrap")
        return columns


class PackedMap(ShardedMap):
    """A map stored as `pack_shard` rows, which are never shuffled if bucketed by `block`."""

    def __init__(
        self,
        name: str,
        shards_df: DataFrame,
        n_shards: int,
        max_held: int,
        **defaults: np.generic,
    ):
        self._n_shards = n_shards
        super().__init__(name, shards_df, max_held, **defaults)

    def _levelled(self, entries_df: DataFrame) -> DataFrame:
        return entries_df

    def _records(self, rows: pa.Table) -> Records:
        return _packed(self._defaults).unpack(rows)

    def _shards(self, blocks: Blocks) -> tuple[DataFrame, int]:
        return self._rest, self._n_shards


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each key."""
    return _scale_keys(keys, n_shards) >> _SHARD_OFFSET_BITS


def pack_entries(
    entries_df: DataFrame, n_entries: int, blocks: Blocks, **dtypes: type
) -> tuple[DataFrame, int]:
    """Pack rows of `key`, `count` and value columns of the given `dtypes` into shards.

    Returns:
        A DataFrame with `PACKED_SHARDS_SCHEMA`, and the number of shards.
    """
    n_shards = _n_shards(blocks, n_entries)

    def pack_group(shard: int, rows: pa.Table) -> pa.Table:
        values = {
            field: rows[field].to_numpy().astype(dtype)
            for field, dtype in dtypes.items()
        }
        return pack_shard(
            shard, to_uint64(rows["key"]), rows["count"].to_numpy(), **values
        )

    sharded_df = entries_df.withColumn("block", _shard_id_column(n_shards))
    return map_message_groups(sharded_df, pack_group, PACKED_SHARDS_SCHEMA), n_shards


def pack_shard(
    shard: int, keys: np.ndarray, counts: np.ndarray, **values: np.ndarray
) -> pa.Table:
    """Pack a shard's entries into `PACKED_SHARDS_SCHEMA` rows, one per count bucket (`level`)."""
    levels = (np.log2(counts) * _LEVELS_PER_DOUBLING).astype(np.int64)
    # Sort by value: runs of equal values compress very well, while hashes barely do in any order.
    order = argsort_by_columns(
        levels, *(column.view(f"u{column.itemsize}") for column in values.values())
    )
    entries = Records(key=keys, **values)[order]
    messages = _packed(values).pack(shard, levels[order], **vars(entries))
    sizes = pa.array(np.unique(levels, return_counts=True)[1])
    rows = messages.append_column("level", messages["block"]).append_column(
        "size", sizes
    )
    return rows.set_column(0, "block", messages["sender"])


def create_empty_messages(spark: SparkSession) -> DataFrame:
    """Create an empty message DataFrame, for when blocks have nothing to fetch."""
    return spark.createDataFrame([], MESSAGE_SCHEMA).limit(0)


def _n_shards(blocks: Blocks, n_entries: int) -> int:
    return max(blocks.count, math.ceil(n_entries / _ENTRIES_PER_SHARD))


def _scale_keys(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each key to its shard id followed by `_SHARD_OFFSET_BITS` bits of offset in the shard."""
    return (keys >> 64 - _SHARD_OFFSET_BITS).view(np.int64) * n_shards


def _shard_id_column(n_shards: int) -> Column:
    """Return the Spark expression equivalent to `get_shard_ids` on the `key` column."""
    scaled = F.shiftrightunsigned("key", 64 - _SHARD_OFFSET_BITS) * n_shards
    return F.shiftright(scaled, _SHARD_OFFSET_BITS).cast("int")


def _get_key_prefixes(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the leading bits of each key's offset within its shard."""
    prefixes = (
        _scale_keys(keys, n_shards) >> _SHARD_OFFSET_BITS - _LOOKUP_PREFIX_BITS
    ).astype(np.uint32)
    return prefixes & (1 << _LOOKUP_PREFIX_BITS) - 1


def _fields(values: dict) -> dict:
    return {"key": np.uint64, **{field: value.dtype for field, value in values.items()}}


def _packed(values: dict) -> RecordType:
    return CompressedRecordType("entries", **_fields(values))


class _EntryTable:
    """Value columns indexed by rank in `keys`. Rank 0 holds the defaults."""

    def __init__(self, entries: Records, defaults: dict):
        keys, order = sort_hashes(entries.key)
        self.keys = SortedHashMap(keys)
        self.columns = {
            field: np.append(
                default, vars(entries)[field].take(order).astype(type(default))
            )
            for field, default in defaults.items()
        }


@dataclass(frozen=True)
class _PackedEntries:
    """Unpickles as `_EntryTable`. Compressed because every executor stores broadcasts on disk."""

    parcels: pa.Table
    defaults: dict

    @staticmethod
    def of(entries: Records, defaults: dict) -> _PackedEntries:
        _, order = sort_hashes(entries.key)
        columns = {field: vars(entries)[field][order] for field in _fields(defaults)}
        return _PackedEntries(
            _packed(defaults).pack(0, np.zeros_like(order), **columns), defaults
        )

    def __reduce__(self) -> tuple:
        return _unpack_entries, (self.parcels, self.defaults)


def _unpack_entries(parcels: pa.Table, defaults: dict) -> _EntryTable:
    return _EntryTable(_packed(defaults).unpack(parcels), defaults)
