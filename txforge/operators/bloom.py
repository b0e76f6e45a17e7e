"""Bloom filters over integer keys, and a join that uses them to reduce shuffle volume."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txforge.functions.common import all_of
from txforge.operators.joins import check_broadcastable, lookup, lookup_each
from txforge.session import get_broadcast_limit
from txforge.sources.workspace import materialize

_log = logging.getLogger(__name__)

# A Bloom filter block is eight 64-bit words, and a key sets one bit in each. At 12 bits per key,
# the false positive rate is about 0.4%.
BLOOM_BITS_PER_KEY = 12
_WORDS_PER_BLOCK = 8
_BITS_PER_WORD = 64
_BLOCKS_PER_FILE = 1_000_000
# In memory, a block is a row with five words of overhead.
_BLOCK_BYTES = (_WORDS_PER_BLOCK + 5) * 8


def build_bloom_filter(
    keys_df: DataFrame, bits_per_key: int = BLOOM_BITS_PER_KEY
) -> DataFrame:
    """Build a blocked Bloom filter, as a (block, words) table, from a DataFrame of distinct keys.

    All bits for a key are in one block, so the filter is probed with an equi-join and need not fit
    on one machine. Every block has a row, so the row count gives the modulus used to hash keys.
    """
    return _build_filter_blocks(keys_df, _count_blocks(keys_df, bits_per_key))


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add boolean `output_col`, true for every key in the filter and for a few false positives.

    `keys` must be in the same order as the columns used to build the filter.
    """
    df_with_block = df.withColumn("block", _bloom_block(keys, bloom_filter.count()))
    probed_df = lookup(df_with_block, bloom_filter, ["block"], "inner")
    return probed_df.select(*df.columns, _has_all_bits(keys).alias(output_col))


def lookup_with_bloom_filter(
    facts: DataFrame, tables: Sequence[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Run a left `lookup_each` on integer keys, optimised for tables that match few fact rows.

    A Bloom filter is about a thirteenth the size of its table, so it may be broadcastable even when
    the table is not. In that case, only fact rows that pass a filter are shuffled; the rest bypass
    the lookup joins.
    """
    broadcastable = check_broadcastable(*(table for table, _ in tables))
    if all(broadcastable) or get_broadcast_limit(facts.sparkSession) < 0:
        return lookup_each(facts, tables, fits=broadcastable)
    block_counts = [_count_blocks(table) for table, _ in tables]
    if max(block_counts) * _BLOCK_BYTES > get_broadcast_limit(facts.sparkSession):
        return lookup_each(facts, tables, fits=broadcastable)

    _log.info(
        "screening with Bloom filters, as the tables are over the broadcast limit"
    )
    flagged_df = facts
    flag_cols = [f"_passes_{index}" for index in range(len(tables))]
    for (table, keys), n_blocks, flag_col in zip(tables, block_counts, flag_cols):
        bloom_filter = materialize(_build_filter_blocks(table.select(*keys), n_blocks))
        df_with_block = flagged_df.withColumn("block", _bloom_block(keys, n_blocks))
        probed_df = df_with_block.join(F.broadcast(bloom_filter), "block")
        flagged_df = probed_df.select(
            *flagged_df.columns, _has_all_bits(keys).alias(flag_col)
        )
    is_unmatched = all_of(~F.col(flag_col) for flag_col in flag_cols)
    joined_df = lookup_each(
        materialize(flagged_df.filter(~is_unmatched)), tables, fits=broadcastable
    )
    return joined_df.unionByName(
        flagged_df.filter(is_unmatched), allowMissingColumns=True
    ).drop(*flag_cols)


def _count_blocks(keys_df: DataFrame, bits_per_key: int = BLOOM_BITS_PER_KEY) -> int:
    return max(
        1,
        math.ceil(keys_df.count() * bits_per_key / (_WORDS_PER_BLOCK * _BITS_PER_WORD)),
    )


def _build_filter_blocks(keys_df: DataFrame, n_blocks: int) -> DataFrame:
    word_cols = [f"word_{index}" for index in range(_WORDS_PER_BLOCK)]
    one = F.lit(1).cast("bigint")
    bitmasks = keys_df.select(
        _bloom_block(keys_df.columns, n_blocks),
        *(
            F.call_function("shiftleft", one, bit)
            for bit in _bloom_bits(keys_df.columns)
        ),
    )
    empty_blocks = keys_df.sparkSession.range(n_blocks).withColumns(
        dict.fromkeys(word_cols, F.lit(0))
    )
    return (
        empty_blocks.union(bitmasks)
        .groupBy(F.col("id").alias("block"))
        .agg(F.array(*map(F.bit_or, word_cols)).alias("words"))
        .repartition(math.ceil(n_blocks / _BLOCKS_PER_FILE), "block")
    )


def _has_all_bits(keys: Sequence[str]) -> Column:
    bits = (
        F.bit_get(F.col("words")[word_index], bit)
        for word_index, bit in enumerate(_bloom_bits(keys))
    )
    return F.least(*bits) == 1


def _bloom_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as bigint, so equal values get the same hash regardless of integer width."""
    return F.xxhash64(*(F.col(key).cast("bigint") for key in keys))


def _bloom_block(keys: Sequence[str], n_blocks: int) -> Column:
    return F.pmod(_bloom_hash(keys), F.lit(n_blocks))


def _bloom_bits(keys: Sequence[str]) -> list[Column]:
    """Return the key's bit position in each word, each taken from one byte of a secondary hash."""
    secondary_hash = F.xxhash64(_bloom_hash(keys))
    return [
        F.shiftrightunsigned(secondary_hash, 8 * word_index)
        .bitwiseAND(_BITS_PER_WORD - 1)
        .cast("int")
        for word_index in range(_WORDS_PER_BLOCK)
    ]
