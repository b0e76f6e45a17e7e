"""Build a Spark session tuned for the library and read the settings that operators use.

Results never depend on these settings, so every job can also run in a user-provided session.
It must be a classic session, because Spark Connect does not expose the file system.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SIZE_PATTERN = re.compile(r"(-?\d+)([kmgtp]?)b?")
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")
_TYPICAL_COMPRESSION_RATIO = 6
_MAX_BROADCAST_BYTES = 512 * 1024**2
_MAX_PARALLEL_ACTIONS = 6


def build_session(
    name: str = "txforge",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the recommended settings; `settings` extends or overrides them."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the in-memory broadcast size limit in bytes; negative if broadcasting is disabled.

    Spark applies its threshold to compressed files, so the in-memory size may be a multiple of it.
    """
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = _SIZE_PATTERN.fullmatch(setting.strip().lower()).groups()
    threshold = int(number) * 1024 ** _SIZE_UNITS.index(unit)
    return min(threshold * _TYPICAL_COMPRESSION_RATIO, _MAX_BROADCAST_BYTES)


def run_in_parallel(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `func` to each item in a thread pool, so short Spark jobs fully utilize the cluster."""
    with ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
