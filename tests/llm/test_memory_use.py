"""Python workers use little memory per block and release it when idle."""

from __future__ import annotations

import os
import random
import sys
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

from tests.llm.corpora import documents, generate_words
from tests.support import assert_rows_equal
from txforge.llm.blocks import RecordType, map_message_groups
from txforge.llm.quality import assess_quality
from txforge.llm.tasks import SLICE_BYTES
from txforge.llm.words import Words
from txforge.session import overriding


def test_idle_worker_releases_task_memory(spark):
    def get_rss_bytes(pid):
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def allocate_memory(*_):
        buffers = [np.ones(50_000, np.uint8) for _ in range(4000)]
        # A few buffers outlive the task, so trimming the top of the heap is not enough.
        sys.lasting_pieces = buffers[99::100]
        return pa.table({"pid": [os.getpid()], "peak": [get_rss_bytes(os.getpid())]})

    block = spark.range(1).selectExpr("0 AS block")
    [(pid, peak_rss)] = map_message_groups(
        block, allocate_memory, "pid bigint, peak bigint"
    ).collect()
    deadline = time.monotonic() + 10
    while get_rss_bytes(pid) > peak_rss - 150e6 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_rss_bytes(pid) <= peak_rss - 150e6


def test_packing_records_does_not_leak_memory():
    record_type = RecordType("numbers", value=np.int64)
    numbers = np.arange(100_000)
    record_type.pack(0, numbers % 7, value=numbers)
    tracemalloc.start()
    try:
        for _ in range(10):
            record_type.pack(0, numbers % 7, value=numbers)
        assert tracemalloc.get_traced_memory()[0] < numbers.nbytes
    finally:
        tracemalloc.stop()


def test_assess_quality_tokenizes_large_blocks_in_slices(spark, monkeypatch):
    def tokenize_with_size_limit(texts):
        if texts.nbytes > 1.1 * SLICE_BYTES:
            raise MemoryError(f"{texts.nbytes} bytes were split at once")
        return Words(texts)

    texts = [
        " ".join(generate_words(random.Random(seed % 500), 500, 2000))
        for seed in range(600)
    ]
    assert sum(map(len, texts)) > 2 * SLICE_BYTES
    docs = documents(spark, enumerate(texts))
    small_block_report = assess_quality(docs)
    for module in ("crowding", "kneser_ney"):
        monkeypatch.setattr(f"txforge.llm.{module}.Words", tokenize_with_size_limit)
    with overriding(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_rows_equal(assess_quality(docs), small_block_report)
