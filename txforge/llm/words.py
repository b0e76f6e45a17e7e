"""Tokenize batches of text and hash the words without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from txforge.llm.arrays import RaggedArray, mix64
from txforge.llm.tasks import make_text_udf

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)
# Words longer than this are rare and are hashed individually.
_LONG_WORD_BYTES = 48


def texts_to_bytes(
    texts: pa.Array | pa.ChunkedArray, suffix: bytes = b""
) -> RaggedArray:
    """Return the bytes of each text with `suffix` appended, treating nulls as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.chunk(0) if texts.num_chunks == 1 else texts.combine_chunks()
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if suffix:
        parts = (pa.scalar(part, pa.large_binary()) for part in (suffix, b""))
        binary = pc.binary_join_element_wise(binary, *parts)
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, binary.offset + len(texts) + 1)[
        binary.offset :
    ]
    return RaggedArray(
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def find_line_feeds(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all line feeds, skipping chunks that contain none."""
    chunks = np.empty(len(data) // _CHUNK_BYTES + 1, np.uint64)
    chunks[-1] = 0
    np.equal(data, ord("\n"), out=chunks.view(bool)[: len(data)])
    nonzero_chunks = np.flatnonzero(chunks != 0)
    matches = np.flatnonzero(chunks.take(nonzero_chunks).view(bool))
    return nonzero_chunks.take(matches // _CHUNK_BYTES) * _CHUNK_BYTES + (
        matches & _CHUNK_BYTES - 1
    )


class Words:
    """A batch of texts tokenized into words on ASCII whitespace.

    Attributes:
        texts: The bytes of each text, terminated by a line feed.
        starts, ends: Start and end offsets of each word in `texts.values`.
        bounds: The number of words before each text, followed by the total word count.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, fold_case: bool = False):
        """Tokenize `texts`. `fold_case` lowercases ASCII letters only."""
        self.texts = texts_to_bytes(
            pc.ascii_lower(texts) if fold_case else texts, b"\n"
        )
        data = self.texts.values
        self.in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.texts.bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> RaggedArray:
        """Return 64-bit word hashes grouped by text. Different seeds give independent hashes."""
        data = np.append(self.texts.values, np.zeros(_CHUNK_BYTES, np.uint8))
        chunk_view = np.ndarray(len(data) - _CHUNK_BYTES, "<u8", data, strides=(1,))
        sizes = self.ends - self.starts
        size_hashes = mix64(
            np.arange(_LONG_WORD_BYTES + 1, dtype=np.uint64) + (seed + 1 << 32)
        )

        def read_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return chunk_view[starts] & _CHUNK_MASKS.take(remaining, mode="clip")

        hashes = mix64(
            size_hashes.take(sizes, mode="clip") ^ read_chunks(self.starts, sizes)
        )
        pending = np.flatnonzero(sizes > _CHUNK_BYTES)
        for offset in range(_CHUNK_BYTES, _LONG_WORD_BYTES, _CHUNK_BYTES):
            remaining = sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ read_chunks(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > _CHUNK_BYTES]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                data[self.starts[i] : self.ends[i]], seed
            )
        return RaggedArray(hashes, self.bounds)


def count_words(text: Column | str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return make_text_udf(lambda texts: pa.array(Words(texts).counts), "bigint")(text)
