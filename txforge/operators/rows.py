"""Helpers to replicate, repartition and union rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txforge.domain import ENTITY_TYPES, EntityType
from txforge.session import get_shuffle_partitions

COPIES_PER_CHUNK = 10_000


def repartition_by_hash(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition across all shuffle partitions, for work that is costly relative to input size."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repeat_in_place(rows: DataFrame, count: Column, ordinal: str) -> DataFrame:
    """Repeat each row `count` times without a shuffle, numbering the copies from 1 in `ordinal`.

    A null, zero or negative count drops the row. Use `replicate_rows` if counts are unbounded.
    """
    return rows.withColumn(
        ordinal, F.explode(F.when(count > 0, F.sequence(F.lit(1), count)))
    )


def replicate_rows(
    rows: DataFrame, count: Column, ordinal: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat rows like `repeat_in_place`, spreading the copies across tasks `chunk` at a time.

    Only one row per chunk is shuffled, not the copies themselves.
    """
    with_count_df = rows.withColumn("_copies", count.cast("bigint"))
    chunks_df = repeat_in_place(
        with_count_df, F.ceil(F.col("_copies") / chunk), "_chunk"
    )
    chunk_end = F.col("_chunk") * chunk
    ordinals = F.sequence(chunk_end - (chunk - 1), F.least(chunk_end, F.col("_copies")))
    return (
        chunks_df.repartition(get_shuffle_partitions(rows.sparkSession))
        .withColumn(ordinal, F.explode(ordinals))
        .drop("_copies", "_chunk")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_entity_kinds(build_fn: Callable[[EntityType], DataFrame]) -> DataFrame:
    """Union `build_fn` results for each entity type, adding `kind` and renaming ids to `entity_id`."""
    return union_all(
        build_fn(entity_type)
        .select(F.lit(entity_type.name).alias("kind"), "*")
        .withColumnRenamed(entity_type.id, "entity_id")
        for entity_type in ENTITY_TYPES
    )
