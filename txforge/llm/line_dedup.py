"""Near-duplicate line removal using an exact set-similarity join.

Each line's words are sorted by ascending frequency, and only a short prefix is sent as postings to
the shards that generate candidates (see `set_filters`). A candidate's text is then sent to the
block containing the later line, which verifies the similarity on the actual words.

A single earlier match is enough to remove a line, so the join runs in two passes. The first checks
one candidate per prefix word, resolving large clusters without enumerating their pairs. The second
checks all candidates for the few lines that remain uncertain. Identical lines are indexed once per
block, and the postings of hot words are salted across several shards. Each text is emitted once
per task, regardless of how many blocks request it; Spark replicates it during the shuffle write.
Likewise, second-pass pairs are streamed into their shuffle without being fully materialized.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txforge.llm.arrays import (
    RaggedArray,
    SortedHashMap,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    is_run_start,
)
from txforge.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    Blocks,
    Records,
    RecordType,
    map_message_groups,
    cogroup_messages,
    get_sort_keys,
)
from txforge.llm.set_filters import (
    JaccardThreshold,
    build_bitmaps,
    find_candidates,
    sort_postings,
    stream_candidates,
)
from txforge.llm.tasks import add_up, returning_memory, share, compute_slice_bounds
from txforge.llm.words import Words, texts_to_bytes, find_line_feeds
from txforge.operators.rows import repartition_by_hash

_POSTING = dict(
    token=np.uint32,
    place=np.uint32,
    size=np.int64,
    high=np.uint64,
    low=np.uint64,
    position=np.int64,
    line=np.uint32,
    is_dealt=np.bool_,
)
_POSTINGS = RecordType("postings", **_POSTING)
_SEARCHES = RecordType("searches", **_POSTING, origin=np.int32, is_probe=np.bool_)
_REQUESTS = RecordType(
    "requests", line=np.uint32, block=np.int32, asker=np.uint32, votes=np.uint32
)
_RESPONSES = RecordType("offers", asker=np.uint32, line=np.uint32)
_UNCERTAIN_LINES = RecordType("doubts", line=np.uint32)
_MATCHES = RecordType("matches", line=np.uint32)
# Messages with this topic contain a line number followed by that line's text.
_RESPONSE_TEXT = "text"
_NUMBER_BYTES = 4
_MULTICAST_SCHEMA = "block array<int>, sender int, topic string, payload binary"

# Hash bits for the word count buckets. Any word order keeps the join exact; rare-first is fast.
_FREQUENCY_BITS = 21
_LEVELS_PER_DOUBLING = 4
# A word gets one shard for every (mean block size / this value) postings.
_BYTES_PER_POSTING = 128
_CACHED_WORD_SETS = 256
# Only lines that share a prefix of this many bytes are compared in full for equality.
_PREFIX_BYTES = 32

_RESULT_SCHEMA = "text string, n_lines bigint, removed_lines array<bigint>"


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line is at least `threshold`.

    Lines are split on line feeds, and words are compared without normalization. A line is earlier
    if its document has a smaller id or it appears first in the same document, even if it is itself
    removed. Lines without words are always kept. Null ids sort last. Rows with the same id have an
    arbitrary but deterministic order, so the second of two identical rows has its lines removed.

    Returns:
        Every input row with its remaining lines in `text` (null stays null and has no lines), plus
        `n_lines` and `removed_lines` (zero-based line numbers). These replace any input columns
        with the same names.
    """
    jaccard = JaccardThreshold.of(threshold)
    blocks = Blocks.of(docs, block_bytes)
    levels = share(docs.sparkSession, _compute_frequency_levels(docs))
    shard_counts = share(
        docs.sparkSession, _compute_shards_per_word(docs, jaccard, levels, blocks)
    )
    join = _SimilarityJoin(jaccard, levels, shard_counts, blocks.count)

    postings = blocks.send(join.post)
    responses = _build_responses(blocks, map_message_groups(postings, join.propose_one))
    # Two steps read this result; a dedicated shuffle lets Spark compute it only once.
    first_pass = repartition_by_hash(blocks.answer(responses, join.settle), "block")
    searches = cogroup_messages(postings, first_pass, _search)
    propose_all = returning_memory(lambda batches: join.propose_all(batches))
    final_responses = _build_responses(
        blocks, searches.mapInArrow(propose_all, MESSAGE_SCHEMA)
    )
    return blocks.rewrite(final_responses.union(first_pass), join.cut, _RESULT_SCHEMA)


def _build_responses(blocks: Blocks, requests: DataFrame) -> DataFrame:
    """Build each block's responses to line requests, exploded to one row per destination block."""
    return blocks.answer(requests, _respond_to_requests, _MULTICAST_SCHEMA).withColumn(
        "block", F.explode("block")
    )


def _compute_frequency_levels(docs: DataFrame) -> np.ndarray:
    """Return the log-scaled corpus frequency of each word hash bucket."""
    return _quantize_counts(
        _count_hash_buckets(docs, lambda batch: Words(batch["text"]).hashes().values)
    )


def _quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    return (np.log2(np.maximum(counts, 1)) * _LEVELS_PER_DOUBLING).astype(np.uint8)


def _compute_shards_per_word(
    docs: DataFrame, jaccard: JaccardThreshold, levels: Broadcast, blocks: Blocks
) -> np.ndarray:
    """Return the number of shards needed for the postings of each word hash bucket.

    A line must probe every shard of its words. Common words rarely appear in prefixes, so sizing
    by word frequency would fan out more and more lines to more shards as the corpus grows.
    """
    # Words below this cutoff need only one shard even if every occurrence produces a posting.
    common_cutoff = (
        np.uint64(_quantize_counts(2 * blocks.mean_bytes // _BYTES_PER_POSTING)) << 56
    )

    def get_common_prefix_hashes(batch: pa.RecordBatch) -> np.ndarray:
        texts = _Lines(pa.table(batch)).texts
        tokens = _build_frequency_tokens(texts, levels.value)
        # If a line's rare words set enough distinct bits, its prefix contains only rare words.
        bits = (tokens.values < common_cutoff).astype(np.uint64) << (tokens.values & 63)
        n_rare = np.bitwise_count(tokens.holding(bits).reduce(np.bitwise_or))
        remaining = np.flatnonzero(n_rare < jaccard.prefix(tokens.sizes))
        sets = tokens.take(
            remaining[_find_first_occurrences(texts.take(remaining))]
        ).as_sets()
        prefixes = sets.values[
            concat_ranges(sets.bounds[:-1], jaccard.prefix(sets.sizes))
        ]
        return prefixes[prefixes >= common_cutoff] << 8

    shard_counts = (
        _count_hash_buckets(docs, get_common_prefix_hashes)
        * _BYTES_PER_POSTING
        // blocks.mean_bytes
    )
    return shard_counts.clip(1, blocks.count).astype(np.min_scalar_type(blocks.count))


def _count_hash_buckets(
    docs: DataFrame, hash_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    n_buckets = 1 << _FREQUENCY_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            np.add.at(counts, _cells(hash_fn(batch)), 1)
        return counts.astype(np.min_scalar_type(counts.max()))

    return add_up(docs.select("text"), count_partition, n_buckets)


def _build_frequency_tokens(texts: pa.Array, levels: np.ndarray) -> RaggedArray:
    """Encode each word as its frequency level followed by its hash prefix, to sort rare-first."""
    hashes = Words(texts).hashes()
    word_levels = levels.take(_cells(hashes.values)).astype(np.uint64)
    return hashes.holding(word_levels << 56 | hashes.values >> 8)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _FREQUENCY_BITS).view(np.int64)


class _Lines:
    """A block's lines, indexed from 0 in corpus order, including any trailing line feeds."""

    def __init__(self, documents: pa.Table):
        data = texts_to_bytes(documents["text"])
        has_text = documents["text"].is_valid().to_numpy()
        line_feeds = find_line_feeds(data.values)
        offsets = np.sort(
            np.append(data.bounds[np.append(has_text, True)], line_feeds + 1)
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(data.values),
        ]
        self.texts = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        self.counts = np.diff(np.searchsorted(line_feeds, data.bounds)) + has_text
        self.owners = np.repeat(np.arange(len(documents)), self.counts)


def _find_first_occurrences(texts: pa.Array) -> np.ndarray:
    """Return the index of the first occurrence of each distinct text."""
    prefix_ids = _numbered(pc.binary_slice(texts, 0, _PREFIX_BYTES))
    is_first = np.bincount(prefix_ids).take(prefix_ids) == 1
    candidates = np.flatnonzero(~is_first)
    _, first_indices = np.unique(_numbered(texts.take(candidates)), return_index=True)
    is_first[candidates[first_indices]] = True
    return np.flatnonzero(is_first)


def _numbered(texts: pa.Array) -> np.ndarray:
    """Dictionary-encode texts as zero-based ids, so that equal texts share an id."""
    return texts.dictionary_encode().indices.to_numpy()


@dataclass(frozen=True)
class _SimilarityJoin:
    """Executor-side steps of the similarity join."""

    jaccard: JaccardThreshold
    levels: Broadcast
    ways: Broadcast
    n_shards: int

    def post(self, block: int, documents: pa.Table) -> pa.Table:
        lines = _Lines(documents)
        postings = self._prefixes(
            documents, lines, _find_first_occurrences(lines.texts)
        )
        shards = (postings.shard + block % postings.ways) % self.n_shards
        return _POSTINGS.pack(block, shards, **vars(postings))

    def propose_one(self, shard: int, parcels: pa.Table) -> pa.Table:
        postings = sort_postings(_POSTINGS.unpack(parcels))
        requests = self._request(
            shard, *find_candidates(postings, postings, self.jaccard, True)
        )
        # A salted word's candidates may all be in its other shards.
        salted = postings[postings.is_dealt]
        return pa.concat_tables(
            [requests, _UNCERTAIN_LINES.pack(shard, salted.sender, line=salted.line)]
        )

    def settle(self, block: int, documents: pa.Table, parcels: pa.Table) -> pa.Table:
        """Record matched lines and send probes for uncertain lines to all of their shards."""
        lines = _Lines(documents)
        matches = self._verify(lines, parcels)
        attempted = np.append(
            _UNCERTAIN_LINES.unpack(parcels).line, _RESPONSES.unpack(parcels).asker
        )
        probes = self._prefixes(documents, lines, np.setdiff1d(attempted, matches))
        replicas = probes[np.repeat(np.arange(len(probes.ways)), probes.ways)]
        shards = concat_ranges(probes.shard, probes.ways) % self.n_shards
        return pa.concat_tables(
            [
                _MATCHES.pack(block, np.full(len(matches), block), line=matches),
                _POSTINGS.pack(block, shards, **vars(replicas)),
            ]
        )

    def propose_all(
        self, searches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for message in (
            batch[row : row + 1] for batch in searches for row in range(len(batch))
        ):
            search = _SEARCHES.unpack(pa.table(message))
            shard, search.sender = int(search.sender[0]), search.origin
            probes = search[search.is_probe]
            postings = sort_postings(search[~search.is_probe])
            for pairs in stream_candidates(probes, postings, self.jaccard):
                yield from self._request(shard, *pairs).to_batches()

    def cut(self, documents: pa.Table, parcels: pa.Table) -> dict:
        lines = _Lines(documents)
        is_removed = np.ones(len(lines.texts), bool)
        is_removed[_find_first_occurrences(lines.texts)] = False
        is_removed[np.flatnonzero(is_removed)] = (
            Words(lines.texts.filter(is_removed)).counts > 0
        )
        is_removed[_MATCHES.unpack(parcels).line] = True
        is_removed[self._verify(lines, parcels)] = True

        line_offsets = sizes_to_offsets(lines.counts)
        removed_offsets = sizes_to_offsets(is_removed)[line_offsets]
        retained_lines = pa.ListArray.from_arrays(
            line_offsets - removed_offsets,
            pc.ascii_rtrim(lines.texts.filter(~is_removed).view(pa.string()), "\n"),
            mask=documents["text"].is_null().combine_chunks(),
        )
        removed_line_numbers = concat_ranges(0, lines.counts)[is_removed]
        return {
            "text": pc.binary_join(retained_lines, "\n"),
            "n_lines": lines.counts,
            "removed_lines": pa.ListArray.from_arrays(
                removed_offsets, removed_line_numbers
            ),
        }

    def _prefixes(
        self, documents: pa.Table, lines: _Lines, line_ids: np.ndarray
    ) -> Records:
        """Build postings for the given lines, each with its first `shard` and fan-out (`ways`)."""
        texts = lines.texts.take(line_ids)
        origins = Records(
            position=get_sort_keys(documents)[lines.owners[line_ids]], line=line_ids
        )
        slices = compute_slice_bounds(texts) or [slice(0)]
        return Records.concatenated(
            [self._postings(texts[rows], origins[rows]) for rows in slices]
        )

    def _postings(self, texts: pa.Array, origins: Records) -> Records:
        sets = _build_frequency_tokens(texts, self.levels.value).as_sets()
        lengths = self.jaccard.prefix(sets.sizes)
        line_indices = np.repeat(np.arange(len(sets)), lengths)
        ranks = concat_ranges(0, lengths)
        tokens = sets.values[sets.bounds[line_indices] + ranks]
        shard_counts = self.ways.value[_cells(tokens << 8)].astype(np.int64)
        high, low = build_bitmaps(sets)
        line_fields = Records(size=sets.sizes, high=high, low=low, **vars(origins))[
            line_indices
        ]
        shards = (mix64(tokens) % self.n_shards).view(np.int64)
        return Records(
            token=tokens,
            place=ranks,
            shard=shards,
            ways=shard_counts,
            is_dealt=shard_counts > 1,
            **vars(line_fields),
        )

    def _request(self, shard: int, probes: Records, candidates: Records) -> pa.Table:
        min_shared_tokens = self.jaccard.votes(np.minimum(probes.size, candidates.size))
        fields = {"line": candidates.line, "block": probes.sender, "asker": probes.line}
        return _REQUESTS.pack(
            shard, candidates.sender, votes=min_shared_tokens, **fields
        )

    def _verify(self, lines: _Lines, parcels: pa.Table) -> np.ndarray:
        """Return the ids of lines that meet the similarity threshold with a candidate text."""
        responses = _RESPONSES.unpack(parcels)
        candidate_texts = _unpack_texts(parcels)
        probe_lines = np.unique(responses.asker)
        texts = lines.texts.take(probe_lines).to_numpy(zero_copy_only=False)
        unmatched = dict(zip(probe_lines.tolist(), texts))
        get_word_set = functools.lru_cache(_CACHED_WORD_SETS)(
            lambda text: set(text.split())
        )

        def is_similar(text: bytes, other_text: bytes) -> bool:
            left = get_word_set(text)
            right = get_word_set(other_text)
            return len(left & right) >= self.jaccard.least_overlap(
                len(left), len(right)
            )

        candidate_keys = zip(responses.sender.tolist(), responses.line.tolist())
        for line, candidate_key in zip(responses.asker.tolist(), candidate_keys):
            text, candidate_text = unmatched.get(line), candidate_texts[candidate_key]
            if text and (text == candidate_text or is_similar(text, candidate_text)):
                del unmatched[line]
        return np.setdiff1d(probe_lines, list(unmatched))


def _search(shard: int, posted: pa.Table, doubtful: pa.Table) -> pa.Table:
    """Pack a shard's probes and the postings for their words into a single message.

    Candidate pairs are generated in a later step because a cogroup cannot stream its output.
    """
    postings = _POSTINGS.unpack(posted)
    probes = _POSTINGS.unpack(doubtful)
    is_probed = SortedHashMap(mix64(np.unique(probes.token).astype(np.uint64)))
    matching_postings = postings[
        np.flatnonzero(is_probed[mix64(postings.token.astype(np.uint64))])
    ]
    combined = Records.concatenated([probes, matching_postings])
    is_probe = np.arange(len(combined.line)) < len(probes.line)
    targets = np.full(len(is_probe), shard)
    origin = vars(combined).pop("sender")
    return _SEARCHES.pack(
        shard, targets, origin=origin, is_probe=is_probe, **vars(combined)
    )


def _respond_to_requests(
    block: int, documents: pa.Table, parcels: pa.Table
) -> pa.Table:
    """Send each candidate line with enough shared words once to every requesting block.

    Each message lists all of its destinations, so the emitted text never exceeds the block's own.
    """
    requests = _REQUESTS.unpack(parcels)
    uncertain = _UNCERTAIN_LINES.unpack(parcels)
    requests = requests[np.lexsort((requests.asker, requests.block, requests.line))]
    run_starts = np.flatnonzero(
        is_run_start(requests.block, requests.line, requests.asker)
    )
    pairs = requests[run_starts]
    has_min_overlap = np.diff(run_starts, append=len(requests.line)) >= pairs.votes
    accepted = pairs[has_min_overlap]
    deferred = pairs[~has_min_overlap]

    messages = pa.concat_tables(
        [
            _RESPONSES.pack(
                block, accepted.block, asker=accepted.asker, line=accepted.line
            ),
            _UNCERTAIN_LINES.pack(block, deferred.block, line=deferred.asker),
            _UNCERTAIN_LINES.pack(
                block, np.full(len(uncertain.line), block), line=uncertain.line
            ),
        ]
    )
    destinations = pa.ListArray.from_arrays(
        np.arange(len(messages) + 1), messages["block"].combine_chunks()
    )
    texts = _pack_texts(
        block, _Lines(documents), accepted[is_run_start(accepted.line, accepted.block)]
    )
    return pa.concat_tables([messages.set_column(0, "block", destinations), texts])


def _pack_texts(sender: int, lines: _Lines, requests: Records) -> pa.Table:
    """Build one multicast message per line from sorted, distinct (`line`, `block`) requests."""
    starts = np.flatnonzero(is_run_start(requests.line))
    line_ids = requests.line[starts]
    texts = zip(line_ids.tolist(), lines.texts.take(line_ids).to_pylist())
    payloads = [line_id.to_bytes(_NUMBER_BYTES) + text for line_id, text in texts]
    return pa.table(
        {
            "block": pa.ListArray.from_arrays(
                np.append(starts, len(requests.line)), requests.block
            ),
            "sender": pa.repeat(pa.scalar(sender, pa.int32()), len(starts)),
            "topic": pa.repeat(_RESPONSE_TEXT, len(starts)),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_texts(parcels: pa.Table) -> dict[tuple[int, int], bytes]:
    """Decode messages from `_pack_texts` into a mapping from (sender, line) to text."""
    messages = parcels.filter(pc.equal(parcels["topic"], _RESPONSE_TEXT))
    return {
        (sender, int.from_bytes(payload[:_NUMBER_BYTES])): payload[_NUMBER_BYTES:]
        for sender, payload in zip(
            messages["sender"].to_pylist(), messages["payload"].to_pylist()
        )
    }
