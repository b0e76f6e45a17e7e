"""Tests that shuffle files and intermediate data stay small and are cleaned up after each step."""

from __future__ import annotations

import random
import time
from collections import Counter
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_rows_equal, create_df
from txforge.llm.blocks import Blocks, CompressedRecordType
from txforge.llm.crowding import DuplicateWeights
from txforge.llm.kneser_ney import fit_kneser_ney
from txforge.llm.lm_scoring import fit_language_model
from txforge.llm.quality import assess_quality
from txforge.llm.sharded import ShardedMap
from txforge.llm.tasks import add_up, share
from txforge.session import overriding
from txforge.sources.workspace import ScratchSpace, shared_folder

NO_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"
}


@pytest.fixture
def own_folder(spark, tmp_path, monkeypatch):
    """Redirect intermediate tables to an empty per-test directory."""
    shared_folder(spark)
    monkeypatch.setattr(
        "txforge.sources.workspace.shared_folder", lambda _: str(tmp_path)
    )
    return tmp_path


def get_parquet_bytes(directory: Path) -> int:
    return sum(path.stat().st_size for path in directory.rglob("*.parquet"))


def generate_texts(vocab_size: int) -> list[str]:
    return [
        " ".join(generate_words(random.Random(seed), 500, vocab_size))
        for seed in range(400)
    ]


def get_shuffle_file_sizes(spark) -> dict[str, int]:
    """Return the size in bytes of each shuffle file on disk, keyed by file name."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path.name] = path.stat().st_size
    return sizes


def test_fit_kneser_ney_cleans_up_large_shuffle_files(spark):
    texts = [
        " ".join(generate_words(random.Random(seed), 2000, 300)) for seed in range(60)
    ]
    baseline = get_shuffle_file_sizes(spark)
    original_conf = spark.conf.getAll
    fit_kneser_ney(documents(spark, enumerate(texts)))
    # Spark deletes shuffle files asynchronously.
    time.sleep(1)
    remaining_bytes = sum(
        size
        for name, size in get_shuffle_file_sizes(spark).items()
        if name not in baseline
    )
    assert remaining_bytes < 0.1 * sum(map(len, texts))
    assert spark.conf.getAll == original_conf


def test_compressed_records_are_compact_and_round_trip():
    tokens = np.random.default_rng(1).zipf(1.5, 50_000).astype(np.uint32)
    record_type = CompressedRecordType("tokens", token=np.uint32)
    packed = record_type.pack(0, np.zeros(len(tokens), np.int64), token=tokens)
    assert packed.nbytes < tokens.nbytes / 4
    assert (record_type.unpack(packed).token == tokens).all()


def test_sharded_map_distinguishes_keys_with_common_prefix(spark):
    keys = (1 << 60) + np.arange(40, dtype=np.uint64)
    rows = [(key, 1, i) for i, key in enumerate(keys[:30].tolist())]
    entries_df = create_df(spark, rows, "key bigint, count bigint, value bigint")
    sharded_map = ShardedMap("values", entries_df, max_held=0, value=np.int64(-1))
    blocks = Blocks.of(documents(spark, [(1, "a text")]))
    responses = sharded_map.fetch(blocks, lambda *_: keys).toArrow()
    assert sharded_map.completed(responses).get("value", keys).tolist() == [
        *range(30),
        *[-1] * 10,
    ]


def test_kneser_ney_model_is_smaller_on_disk_than_corpus(spark, own_folder):
    texts = generate_texts(2000)
    fit_kneser_ney(documents(spark, enumerate(texts)))
    assert 0 < get_parquet_bytes(own_folder) < sum(map(len, texts))


def test_batching_bounds_shuffle_size_without_changing_results(spark, monkeypatch):
    texts = generate_texts(2000)
    n_bytes = sum(map(len, texts))
    docs = documents(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, texts[1])]
    )
    unbatched_df = assess_quality(docs)

    monkeypatch.setattr("txforge.llm.blocks.ROUND_BYTES", 0.4 * n_bytes, raising=False)
    baseline = get_shuffle_file_sizes(spark)
    bytes_per_shuffle = Counter()
    with overriding(spark, NO_SHUFFLE_CLEANUP_CONF):
        model = fit_kneser_ney(docs, max_held=1000, crowding=DuplicateWeights.of(docs))
        batched_df = assess_quality(docs, model=model)
    for name, size in get_shuffle_file_sizes(spark).items() - baseline.items():
        bytes_per_shuffle[name.split("_")[1]] += size
    assert max(bytes_per_shuffle.values()) < n_bytes
    assert_rows_equal(batched_df, unbatched_df)


def test_uneven_batches_score_each_document_once(spark, monkeypatch):
    docs = documents(spark, enumerate(generate_texts(200)[:60]))
    model = fit_kneser_ney(docs)
    unbatched_df = assess_quality(docs, model=model)
    monkeypatch.setattr("txforge.llm.blocks.ROUND_BYTES", 1)
    assert_rows_equal(assess_quality(docs, model=model), unbatched_df)


def test_scratch_space_cleans_up_only_its_own_tables(spark, own_folder):
    persistent_df = ScratchSpace(spark).store(spark.range(5))
    dirs_before = set(own_folder.iterdir())
    tables_before = spark.catalog.listTables()
    with ScratchSpace(spark) as scratch:
        counts_df = (
            scratch.store_in_buckets(scratch.store(persistent_df), "id", 3)
            .groupBy("id")
            .count()
        )
        assert_rows_equal(counts_df, [(id_, 1) for id_ in range(5)])
        assert (
            "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
        )
    assert (
        set(own_folder.iterdir()) == dirs_before
        and spark.catalog.listTables() == tables_before
    )
    assert persistent_df.count() == 5


def test_quality_stage_leaves_only_compressed_output_on_disk(spark, own_folder):
    texts = generate_texts(2000)
    docs = documents(spark, enumerate(texts))
    filtered_df = corpus_pipeline.filter_quality(spark, docs, "unused")
    assert len(list(own_folder.iterdir())) == 1
    assert get_parquet_bytes(own_folder) < 0.5 * sum(map(len, texts))
    assert_rows_equal(filtered_df, docs)


def test_training_leaves_no_corpus_copy_on_disk(spark, own_folder):
    texts = generate_texts(2000)
    fit_language_model(documents(spark, enumerate(texts)), hash_bits=8, n_steps=1)
    assert 0 < get_parquet_bytes(own_folder) < 0.1 * sum(map(len, texts))


def test_array_sum_is_exact_with_small_shuffle(spark):
    values = np.random.default_rng(2).integers(0, 16, 100_001).astype(np.float32)
    texts_df = spark.range(0, 3, 1, 3).selectExpr("'' AS text")
    baseline = get_shuffle_file_sizes(spark)
    with overriding(spark, NO_SHUFFLE_CLEANUP_CONF):
        assert (add_up(texts_df, lambda _: values, len(values)) == 3 * values).all()
    shuffle_bytes = sum(
        size for _, size in get_shuffle_file_sizes(spark).items() - baseline.items()
    )
    assert shuffle_bytes < 3 * values.nbytes / 4


def test_broadcast_of_untrained_weights_is_small_on_disk(spark):
    weights = np.zeros(1 << 20, np.float32)
    broadcast = share(spark, weights)
    assert Path(broadcast._path).stat().st_size < weights.nbytes / 100
    assert (broadcast.value == weights).all()
