"""Skew-aware equi-joins that broadcast based on measured size and otherwise salt hot keys."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from txforge.functions.common import all_of, clamp
from txforge.operators.rows import repartition_by_hash, union_all
from txforge.session import get_broadcast_limit, get_shuffle_partitions
from txforge.sources.workspace import materialize

_log = logging.getLogger(__name__)

_WORD_BYTES = 8
_HOT_KEY_SAMPLE_FRACTION = 0.01
_HOT_KEY_MIN_SAMPLED_ROWS = 5
# Salted slices of a hot key can hash to the same task, so each is kept well below one task's
# share of the work.
_SLICES_PER_TASK = 8


def check_broadcastable(*tables: DataFrame) -> list[bool]:
    """Return whether each table is within the broadcast limit, measuring them all in one job.

    Spark's own estimate is based on compressed file sizes and ignores `explode`, so it can be too
    low by orders of magnitude.
    """
    limit = get_broadcast_limit(tables[0].sparkSession)
    if limit < 0:
        return [False] * len(tables)
    row_sizes = union_all(
        table.select(
            F.lit(index).alias("table"),
            _estimate_row_bytes(table.schema).alias("bytes"),
        )
        for index, table in enumerate(tables)
    )
    table_sizes = dict(row_sizes.groupBy("table").sum("bytes").collect())
    return [table_sizes.get(index, 0) <= limit for index in range(len(tables))]


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join potentially skewed `facts` to a lookup `table` with few rows per key.

    A small table is broadcast to avoid shuffling the facts. Otherwise both sides are shuffled,
    and each hot key (including null) is salted in proportion to its share of the fact rows.

    Args:
        how: "left", "inner", "left_semi" or "left_anti".
        where: An additional join condition on the non-key columns of both sides.
    """
    return lookup_each(facts, [(table, keys)], how, where)


def lookup_each(
    facts: DataFrame,
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "left",
    where: Column | None = None,
    fits: Sequence[bool] = (),
) -> DataFrame:
    """Apply `lookup` to several (table, keys) pairs, sharing one size check and one hot-key sample.

    Args:
        fits: The result of `check_broadcastable` for these tables, if already computed.
    """
    fits = fits or check_broadcastable(*(table for table, _ in tables))
    joined = facts
    for table, keys in itertools.compress(tables, fits):
        joined = _join(joined, F.broadcast(table), keys, how, where)

    if large_tables := [
        entry for entry, can_broadcast in zip(tables, fits) if not can_broadcast
    ]:
        # The sample only affects partitioning, never the join result.
        all_keys = dict.fromkeys(key for _, keys in large_tables for key in keys)
        sample = materialize(
            facts.select(*all_keys).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        )
        for table, keys in large_tables:
            joined = _salted_shuffle_join(joined, table, sample, keys, how, where)

    column_order = [
        *facts.columns,
        *(name for table, _ in tables for name in table.columns),
    ]
    return joined.select(*sorted(joined.columns, key=column_order.index))


def match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames of distinct rows whose keys may be skewed on both sides.

    Unless `right` can be broadcast, each hot key is salted over a 2D grid. A left row is
    replicated across one grid row and a right row across one grid column, so every pair is joined
    in exactly one task. Salts are derived from row hashes, so materialize any input that contains
    floating-point sums first.
    """
    if all(check_broadcastable(right)):
        return left.join(F.broadcast(right), list(keys))

    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        (F.count_if("_is_left") + 1.0).alias("_left"),
        (F.count_if(~F.col("_is_left")) + 1.0).alias("_right"),
    )
    n_tiles = F.col("_ways")
    n_grid_rows = clamp(
        F.ceil(F.sqrt(n_tiles * F.col("_left") / F.col("_right"))), 1, n_tiles
    )
    hot_keys = _find_hot_keys(key_counts, F.col("_left") * F.col("_right")).select(
        *keys, n_grid_rows.alias("_row"), F.ceil(n_tiles / n_grid_rows).alias("_column")
    )
    salted_keys = [*keys, "_row", "_column"]

    def apply_salts(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        salted = (
            _with_salt_factors(df, hot_keys, keys)
            .withColumn(hashed_col, F.pmod(F.xxhash64(*df.columns), hashed_col))
            .withColumn(exploded_col, _explode_salts(exploded_col))
        )
        # A fixed partition count stops AQE from coalescing partitions that are only small before
        # the join.
        return repartition_by_hash(salted, *salted_keys)

    pairs = apply_salts(left, "_row", "_column").join(
        apply_salts(right, "_column", "_row").hint("merge"), salted_keys
    )
    return pairs.drop("_row", "_column")


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups with at most `limit` rows and larger groups (None if there are none)."""
    group_sizes = df.groupBy(*keys).count()
    large_keys = materialize(group_sizes.filter(F.col("count") > limit).select(*keys))
    if large_keys.isEmpty():
        return df, None
    flagged = lookup(df, large_keys.withColumn("_is_large", F.lit(True)), keys)
    return (
        flagged.filter(F.col("_is_large").isNull()).drop("_is_large"),
        materialize(flagged.filter("_is_large").drop("_is_large")),
    )


def _estimate_row_bytes(schema: StructType, prefix: str = "") -> Column:
    """Estimate a row's in-memory size in bytes, assuming one word per array element."""
    size = F.lit((len(schema) + 1) * _WORD_BYTES)
    for field in schema:
        name = prefix + field.name
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.zeroifnull(F.octet_length(name) + _WORD_BYTES)
        elif isinstance(field.dataType, ArrayType):
            size += F.zeroifnull((F.array_size(name).cast("bigint") + 2) * _WORD_BYTES)
        elif isinstance(field.dataType, StructType):
            size += _estimate_row_bytes(field.dataType, f"{name}.")
    return size


def _salted_shuffle_join(
    facts: DataFrame,
    table: DataFrame,
    sample: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys found in a `sample` of the facts."""
    _log.info(
        "shuffling on %s, as the table is over the broadcast limit", ", ".join(keys)
    )
    hot_keys = _find_hot_keys(sample.groupBy(*keys).count(), F.col("count"))
    hot_keys = hot_keys.filter(F.col("count") >= _HOT_KEY_MIN_SAMPLED_ROWS).drop(
        "count"
    )
    if hot_keys.isEmpty():
        return _join(facts, table.hint("merge"), keys, how, where)

    # The input partition id spreads even identical rows. Salts must be deterministic across task
    # retries, so exclude doubles, whose low bits can depend on summation order.
    stable_cols = [
        name for name, dtype in facts.dtypes if dtype in ("int", "bigint", "timestamp")
    ]
    row_hash = F.hash(F.lit(0), *stable_cols).cast("bigint") + F.spark_partition_id()
    salt = F.when(F.col("_ways") > 1, F.pmod(row_hash, "_ways")).otherwise(0)
    salted_facts = (
        _with_salt_factors(facts, hot_keys, keys)
        .withColumn("_salt", salt)
        .drop("_ways")
    )
    salted_table = (
        _with_salt_factors(table, hot_keys, keys)
        .withColumn("_salt", _explode_salts("_ways"))
        .drop("_ways")
    )

    # Slices of one key compress so well that AQE would coalesce them again without a fixed
    # partition count.
    salted_keys = [*keys, "_salt"]
    sides = repartition_by_hash(salted_facts, *salted_keys), repartition_by_hash(
        salted_table, *salted_keys
    ).hint("merge")
    return _join(*sides, salted_keys, how, where).drop("_salt")


def _join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    """Join on `keys` and `where`, keeping the `facts` columns first and in their original order."""
    aliases = {key: f"_table_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    joined = facts.join(table.withColumnsRenamed(aliases), all_of(conditions), how)
    return joined.drop(*aliases.values())


def _find_hot_keys(key_stats: DataFrame, cost: Column) -> DataFrame:
    """Return the keys that exceed one slice of the total `cost`, with their salt factor `_ways`.

    Cost shares sum to one, so there are fewer hot keys than slices and they are safe to collect
    to the driver. The resulting local table gives both join sides identical salt factors.
    """
    spark = key_stats.sparkSession
    share = cost / key_stats.agg(F.sum(cost)).scalar()
    salt_factor = F.ceil(share * (get_shuffle_partitions(spark) * _SLICES_PER_TASK))
    return spark.createDataFrame(
        key_stats.withColumn("_ways", salt_factor).filter("_ways > 1").toArrow()
    )


def _with_salt_factors(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the salt factor (non-key) columns of `hot_keys`, defaulting to 1 for all other keys."""
    factor_cols = [name for name in hot_keys.columns if name not in keys]
    aliases = {key: f"_hot_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    joined = df.join(
        F.broadcast(hot_keys.withColumnsRenamed(aliases)), condition, "left"
    )
    return joined.select(
        *df.columns, *(F.coalesce(name, F.lit(1)).alias(name) for name in factor_cols)
    )


def _explode_salts(factor_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(factor_col) - 1))
