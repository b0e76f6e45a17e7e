"""Helpers for running vectorized text processing in Spark tasks and aggregating the results."""

from __future__ import annotations

import ctypes
import itertools
import pickle
import sys
import weakref
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.llm.arrays import sizes_to_offsets, is_run_start, count_by_key
from txforge.sources.workspace import releasing_shuffles

# Intermediate arrays are many times larger than the input text, so tasks process it in slices.
SLICE_BYTES = 1 << 19
_ELEMENTS_PER_CHUNK = 1 << 13
# glibc mallopt: M_MMAP_THRESHOLD (largest heap allocation) and M_TRIM_THRESHOLD (free heap retained).
_MALLOPT_SETTINGS = {-3: 32 << 20, -1: 64 << 20}
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, together with its class definitions.

    The payload is compressed because every executor stores a copy on disk.
    """
    return spark.sparkContext.broadcast(_PickleByValue(value))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB for the rest of the session, unless a limit is already set.

    Spark and Python each hold several copies of a batch, which by default is 10,000 documents.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "8m")


def returning_memory(function: Callable) -> Callable:
    """Make every task that runs `function` release its freed memory to the OS when it finishes.

    Executors keep idle Python workers alive, and each would otherwise stay at its peak memory usage.
    A running task reuses freed memory, since allocating new pages for every slice is slow.
    """
    function.task_end = _TaskCleanupHook()
    return function


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batches with about `slice_bytes` in the `text` column. Texts are never split."""
    for batch in batches:
        yield from (
            batch[rows] for rows in compute_slice_bounds(batch["text"], slice_bytes)
        )


def apply_in_slices(
    documents: pa.Table, func: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Apply `func` to each slice of a non-empty document table and concatenate the results."""
    return np.concatenate(
        [func(batch) for batch in slice_batches(documents.to_batches())]
    )


def compute_slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Return consecutive slices of whole texts, each covering about `slice_bytes`."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    starts = np.flatnonzero(is_run_start(offsets // slice_bytes)).tolist()
    return [slice(*bounds) for bounds in itertools.pairwise([*starts, len(texts)])]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column and any extra columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = compute_slice_bounds(columns[0]) or [slice(0)]
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    return F.arrow_udf(apply, return_type)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func`, which returns the columns of `schema`, to slices of the documents."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(batch))
            for batch in slice_batches(batches, slice_bytes)
        )

    return docs.mapInArrow(returning_memory(map_partition), schema)


def count_keys(
    docs: DataFrame, key_func: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return exact (key, count) rows for the 64-bit keys `key_func` extracts from document slices.

    Counts are pre-aggregated in each task, so hot keys do not skew the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in count_by_key(map(key_func, slice_batches(batches))):
            yield pa.record_batch({"key": keys.view(np.int64), "count": counts})

    partial_counts_df = docs.mapInArrow(
        returning_memory(count_partition), "key bigint, count bigint"
    )
    return partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))


def add_up(
    docs: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    n_elements: int,
    dtype: type = np.float64,
) -> np.ndarray:
    """Return the element-wise sum of the arrays `partition_func` computes from each task's slices.

    The arrays are split into compressed chunks and summed across executors in double precision.
    Only the total is collected to the driver, as `dtype`.
    """
    schema = "start int, type string, size int, cells binary"

    def serialize_chunks(chunks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if chunks:
            yield pa.record_batch(
                {
                    "start": pa.array(chunks.keys(), pa.int32()),
                    "type": [chunk.dtype.str for chunk in chunks.values()],
                    "size": pa.array(map(len, chunks.values()), pa.int32()),
                    "cells": [_compress_array(chunk) for chunk in chunks.values()],
                }
            )

    @returning_memory
    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_func(slice_batches(batches)).ravel()
        chunks = {
            i: values[i:][:_ELEMENTS_PER_CHUNK]
            for i in range(0, n_elements, _ELEMENTS_PER_CHUNK)
        }
        return serialize_chunks(
            {start: chunk for start, chunk in chunks.items() if chunk.any()}
        )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for row in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            chunk = _decompress_array(row["type"], row["size"], row["cells"]).astype(
                np.float64
            )
            sums[row["start"]] = sums.get(row["start"], 0) + chunk
        return serialize_chunks(
            {start: chunk.astype(dtype) for start, chunk in sums.items()}
        )

    total = np.zeros(n_elements, dtype)
    with releasing_shuffles(docs.sparkSession):
        sums_df = (
            docs.mapInArrow(compute_chunks, schema)
            .repartition("start")
            .mapInArrow(sum_chunks, schema)
        )
        collected = sums_df.collect()
    while collected:
        start, *compressed_chunk = collected.pop()
        total[start:][:_ELEMENTS_PER_CHUNK] = _decompress_array(*compressed_chunk)
    return total


def _compress_array(values: np.ndarray) -> bytes:
    """Compress a numeric array by byte plane, which greatly improves the compression ratio."""
    planes = values.view(np.uint8).reshape(len(values), -1).T
    return pa.compress(planes.ravel(), "zstd", asbytes=True)


def _decompress_array(dtype: str, size: int, compressed: bytes) -> np.ndarray:
    planes = pa.decompress(compressed, size * np.dtype(dtype).itemsize, "zstd")
    return np.frombuffer(planes, np.uint8).reshape(-1, size).T.ravel().view(dtype)


def to_uint64(column: pa.ChunkedArray) -> np.ndarray:
    """Reinterpret keys stored as Spark bigint as the original unsigned integers."""
    return column.to_numpy().view(np.uint64)


class _TaskCleanupHook:
    """Pickled with a function to release free memory when a task's copy is garbage collected."""

    def __reduce__(self) -> tuple:
        return _register_task_cleanup, ()


def _register_task_cleanup() -> _TaskCleanupHook:
    for setting in _MALLOPT_SETTINGS.items():
        _call_libc("mallopt", *setting)
    hook = _TaskCleanupHook()
    weakref.finalize(hook, _release_free_memory)
    return hook


def _release_free_memory() -> None:
    pa.default_memory_pool().release_unused()
    _call_libc("malloc_trim", 0)


def _call_libc(function: str, *args: int) -> None:
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), function):
        getattr(libc, function)(*args)


@dataclass(frozen=True)
class _PickleByValue:
    """Serializes `value` with cloudpickle and unpickles as that value.

    Broadcasts use standard pickle, which only stores a reference to an object's class.
    """

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (_CompressedPayload(cloudpickle.dumps(self.value)),)


@dataclass(frozen=True)
class _CompressedPayload:
    """Compresses `content` when pickled and unpickles as the original bytes."""

    content: bytes

    def __reduce__(self) -> tuple:
        compressed = pa.compress(self.content, "zstd", asbytes=True)
        return pa.decompress, (compressed, len(self.content), "zstd", True)
