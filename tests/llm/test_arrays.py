"""Property-based tests comparing the array helpers with pure-Python equivalents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, tokenize_words
from txforge.llm.arrays import (
    SortedHashMap,
    find_matching_pairs,
    argsort_by_columns,
    find_representative_indices,
    sort_hashes,
    count_by_key,
)
from txforge.llm.blocks import RecordType
from txforge.llm.words import Words

TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS) | st.text("ab\x00é \n\t", max_size=80), max_size=8
)
HASHES = st.lists(st.integers(0, 2**64 - 1), max_size=40)
NO_DEADLINE = settings(deadline=None)


@NO_DEADLINE
@given(TEXTS, st.integers(1, 9))
def test_window_hashes_match_iff_words_match(texts, width):
    windows = Words(pa.array(texts, pa.string())).hashes().windows(width)
    tokenized = [tokenize_words(text) for text in texts]
    expected = [
        [tuple(ws[i : i + width]) for i in range(len(ws) - width + 1)]
        for ws in tokenized
    ]
    assert windows.sizes.tolist() == list(map(len, expected))
    ngrams = sum(expected, [])
    hashes = windows.values.tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@NO_DEADLINE
@given(HASHES, HASHES)
def test_sorted_hash_map_matches_dict(keys, extra_keys):
    expected = {key: i for i, key in enumerate(keys)}
    values = np.array(list(expected.values()), np.int64)
    hash_map = SortedHashMap(np.array(list(expected), np.uint64), values, default=-1)
    probes = [*keys, *extra_keys, 0, 2**64 - 1]
    assert hash_map[np.array(probes, np.uint64)].tolist() == [
        expected.get(k, -1) for k in probes
    ]


@NO_DEADLINE
@given(HASHES, st.lists(st.integers(0, 9), max_size=9))
def test_sorts_hashes_that_differ_only_in_low_bits(random_hashes, small_hashes):
    hashes = np.array([*random_hashes, *small_hashes], np.uint64)
    sorted_hashes, order = sort_hashes(hashes)
    assert order.tolist() == sorted(range(len(hashes)), key=hashes.tolist().__getitem__)
    assert sorted_hashes.tolist() == sorted(hashes.tolist())


@NO_DEADLINE
@given(HASHES, st.lists(st.integers(0, 9), max_size=300))
def test_each_distinct_hash_has_one_representative(random_hashes, duplicates):
    hashes = np.array([*random_hashes, *duplicates, *random_hashes[::2]], np.uint64)
    representatives = find_representative_indices(hashes)
    assert hashes[representatives].tolist() == hashes.tolist()
    assert len(set(representatives)) == len(set(hashes))


@NO_DEADLINE
@given(
    st.lists(
        st.tuples(*[st.integers(0, 3) | st.integers(0, 2**63 - 1)] * 3), max_size=20
    )
)
def test_argsort_by_columns_is_lexicographic_for_any_bit_width(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert argsort_by_columns(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@NO_DEADLINE
@given(st.lists(st.lists(st.integers(0, 30), max_size=20), max_size=12))
def test_count_by_key_preserves_counts_across_flushes(chunks):
    totals = Counter()
    for keys, counts in count_by_key(
        (np.array(chunk, np.int64) for chunk in chunks), limit=12
    ):
        totals.update(dict(zip(keys.tolist(), counts.tolist())))
    assert totals == Counter(sum(chunks, []))


@NO_DEADLINE
@given(*[st.lists(st.integers(0, 9) | st.integers(0, 2**24 - 1), max_size=40)] * 2)
def test_finds_each_matching_pair_once(probes, values):
    rows, indices = find_matching_pairs(
        np.array(probes, np.uint32), np.array(values, np.uint32), 24
    )
    expected = [
        (i, j)
        for i, j in np.ndindex(len(probes), len(values))
        if probes[i] == values[j]
    ]
    assert sorted(zip(rows.tolist(), indices.tolist())) == expected
    assert rows.tolist() == [row for row, _ in expected]


@NO_DEADLINE
@given(
    st.lists(
        st.tuples(st.integers(0, 70_000), st.integers(-(2**63), 2**63 - 1)), max_size=30
    )
)
def test_pack_unpack_preserves_record_order_within_blocks(records):
    record_type = RecordType("numbers", value=np.int64)
    other_type = RecordType("other", value=np.uint8)
    targets, values = np.array(records, np.int64).reshape(-1, 2).T
    packed = [
        type_.pack(7, targets, value=values) for type_ in (other_type, record_type)
    ]
    unpacked = record_type.unpack(pa.concat_tables(packed))
    assert unpacked.value.tolist() == [
        value for _, value in sorted(records, key=lambda r: r[0])
    ]
    assert set(unpacked.sender) <= {7}
    assert packed[1]["block"].to_pylist() == sorted(set(targets))
