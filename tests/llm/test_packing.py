"""Token IDs match the reference tokenizer, and sequences are packed tightly within capacity."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from txforge.llm.packing import VectorBestFit, assemble_sequences, pack_pieces
from txforge.llm.queries import pack_documents, read_table
from txforge.llm.recipes import TOKENIZER_FILE, plan_sequences
from txforge.llm.tokenizing import CachingTokenizer, tokenize_into_chunks

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000aé1.日😀<",
    " ",
    " ",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request, tokenizer_file) -> tuple[CachingTokenizer, Tokenizer]:
    tokenizer_json = tokenizer_file.with_name(request.param).read_text("utf-8")
    return CachingTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_chunks(rows, tokenizer_file, max_length):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -max_length))):
            start = max(end - max_length, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def count_sequences(placements, packer):
    """Count sequences, asserting (sequence, offset, length) rows are contiguous and within capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(amount <= limit for amount, limit in zip(usage, packer.capacity))
    return len(sequences)


def reference_best_fit(lengths, packer):
    free_capacities, assignments = [], {}
    for chunk_index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        demand = np.array([lengths[chunk_index], 1, lengths[chunk_index] ** 2])
        costs = {}
        for sequence_id, free_capacity in enumerate(free_capacities):
            if (residual := (free_capacity - demand) / packer.capacity).min() >= 0:
                factor = residual if packer.rule == "norm" else demand / packer.capacity
                costs[sequence_id] = (packer.weights * residual * factor).sum()
        if not costs:
            costs[len(free_capacities)] = 0
            free_capacities.append(np.array(packer.capacity))
        assignments[chunk_index] = min(costs, key=costs.get)
        free_capacities[assignments[chunk_index]] -= demand
    return [assignments[chunk_index] for chunk_index in range(len(lengths))]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
)
def test_caching_tokenizer_matches_reference_tokenizer(encoders, texts):
    caching_tokenizer, tokenizer = encoders
    ids = caching_tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[row].tolist() for row in range(len(ids))] == expected


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("limits", [(128, 2, None), (128, 64, 4096), (128, 4, 8192)])
def test_best_fit_matches_reference_and_respects_capacity(rule, limits):
    packer = VectorBestFit(*limits, weights=(1.0, 0.5, 2.0), rule=rule)
    lengths = np.random.default_rng(9).integers(1, packer.longest_piece + 1, 200)
    sequence_ids, offsets = packer.place(lengths)
    assert sequence_ids.tolist() == reference_best_fit(lengths, packer)
    assert (
        count_sequences(zip(sequence_ids, offsets, lengths), packer)
        == sequence_ids.max() + 1
    )


def test_chunks_round_trip_through_assembled_sequences(spark, tokenizer_file):
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, size)) for size in (*range(70), 9000)),
    ]
    rows = [
        *enumerate([*texts, " a" * 63, " a" * 64, " a" * 127]),
        (None, "x"),
        (4, "one"),
    ]
    packer = VectorBestFit(tokens=100, documents=4, attention=64**2)
    docs = with_conflicting_columns(documents(spark, rows))
    chunks = tokenize_into_chunks(docs, str(tokenizer_file), packer.longest_piece)
    packed = pack_pieces(chunks, packer, lot_size=100)

    expected = list(reference_chunks(rows, tokenizer_file, 64))
    assert_rows_equal(packed.select(chunks.columns), expected)
    count_sequences(
        collect_sorted_rows(packed.select("sequence_id", "offset", "length")), packer
    )
    unpacked = []
    for _, ids, doc_ids, lengths in collect_sorted_rows(assemble_sequences(packed)):
        parts = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths)[:-1])
        unpacked += [(doc_id, part.tobytes()) for doc_id, part in zip(doc_ids, parts)]
    assert sorted(map(repr, unpacked)) == sorted(
        repr((row[0], row[4])) for row in expected
    )


def test_packing_handles_invalid_lengths_and_conflicting_columns(spark):
    rows = [(None, "a", "b"), (-3, "a", "b"), (500, "a", "b"), (10, "a", "b")]
    chunks = create_df(spark, rows, "length int, offset string, number string")
    packed = pack_pieces(chunks, VectorBestFit(tokens=10))
    assert packed.columns == ["length", "offset", "number", "sequence_id"]
    expected = [(None, 10, "b", 1), (-3, 10, "b", 1), (500, 0, "b", 0), (10, 0, "b", 1)]
    assert_rows_equal(packed, expected)


def test_empty_input_returns_no_sequences(spark):
    assert plan_sequences(documents(spark, [])).count() == 0


def test_packing_sample_documents_is_near_optimal(spark, sample_dir, tokenizer_file):
    packed = pack_documents(spark, sample_dir)
    rows = collect_sorted_rows(read_table(spark, sample_dir).select("doc_id", "text"))
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in reference_chunks(rows, tokenizer_file, 2048)
    ]
    assert_rows_equal(packed.drop("sequence_id", "offset"), expected)
    placements = collect_sorted_rows(packed.select("sequence_id", "offset", "length"))
    min_sequences = math.ceil(sum(row[3] for row in expected) / 2048)
    assert count_sequences(placements, VectorBestFit()) <= 1.005 * min_sequences
