"""Tokenize documents into chunks of token ids with a pretrained tokenizer."""

from __future__ import annotations

import itertools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txforge.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from txforge.llm.tasks import map_texts, share
from txforge.llm.words import texts_to_bytes

ID_TYPE = np.dtype("<u4")

_CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLICE_BYTES = 4 << 20
_MAX_CACHED_WORDS = 1_200_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 128
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split into chunks of at most `max_length` ids.

    Every chunk of a document except the first has exactly `max_length` ids. A null text is treated
    as empty and yields only `eos_id`. Every row is tokenized, even if its id is null or duplicated.
    Other input columns are ignored.

    Args:
        tokenizer_file: Path to a `tokenizers` JSON file. It is read only on the driver.

    Returns:
        (doc_id, piece, start, length, ids): `piece` is the zero-based chunk index, `start` is the
        chunk's token offset in its document, and `ids` holds its token ids as little-endian uint32.
    """
    tokenizer_bc = share(
        docs.sparkSession, CachingTokenizer(Path(tokenizer_file).read_text("utf-8"))
    )

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        ids = tokenizer_bc.value.encode(batch["text"]).appended(eos_id)
        n_chunks = -(-ids.sizes // max_length)
        doc_idx = np.repeat(np.arange(len(ids)), n_chunks)
        chunk_idx = concat_ranges(0, n_chunks)
        ends = ids.sizes[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * max_length
        lengths = np.minimum(ends, max_length)
        chunks = RaggedArray(
            ids.values.view(np.uint8), sizes_to_offsets(lengths) * ID_TYPE.itemsize
        )
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": _to_binary_array(chunks).cast(pa.binary()),
        }

    texts_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.make_valid_utf8("text").alias("text"),
    )
    return map_texts(texts_df, tokenize_batch, _CHUNKS_SCHEMA, _SLICE_BYTES)


class CachingTokenizer:
    """A tokenizer that caches token ids per word.

    Byte-level BPE never merges across these boundaries: before a space that precedes a word, on
    either side of a newline that precedes a word, and between a letter and a comma or period. Texts
    are split there and only cache misses are tokenized, which is several times faster and produces
    the same ids. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_words = _splits_at_words(json.loads(tokenizer_json))
        self._remembered: dict[bytes, bytes] = {}

        self._leads_word = np.arange(256) > ord(" ")
        self._leads_word[list(_UNICODE_SPACE_LEAD_BYTES)] = False
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            content = added_token.content.encode()
            self._token_bytes[token_id], self._leads_word[content[0]] = (
                len(content),
                False,
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without adding special tokens."""
        text_bytes = texts_to_bytes(texts)
        split_offsets = (
            self._word_bounds(text_bytes)
            if self._splits_at_words
            else np.unique(text_bytes.bounds)
        )
        words = _to_binary_array(
            RaggedArray(text_bytes.values, split_offsets)
        ).dictionary_encode()
        encoded_words = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = texts_to_bytes(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )
        bounds = (
            ids.bounds[np.searchsorted(split_offsets, text_bytes.bounds)]
            // ID_TYPE.itemsize
        )
        return RaggedArray(ids.values.view(ID_TYPE), bounds)

    def _word_bounds(self, text_bytes: RaggedArray) -> np.ndarray:
        data = text_bytes.values
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_letter = (data[:-1] | 0x20) - ord("a") < 26
        is_boundary[1:-1] = is_letter & (
            (data[1:] == ord(",")) | (data[1:] == ord("."))
        )
        separator_idx = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        separator_idx = separator_idx[self._leads_word[data[separator_idx + 1]]]
        is_boundary[separator_idx] = is_boundary[
            separator_idx[data[separator_idx] == ord("\n")] + 1
        ] = True
        # Trailing whitespace in one text is not a prefix of the next text's first word.
        is_boundary[text_bytes.bounds - 1] = False
        is_boundary[text_bytes.bounds] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encoded_words = list(map(self._remembered.get, words))
        start_bytes = {
            bytes([byte])
            for byte in np.flatnonzero(self._leads_word & self._splits_at_words)
        }
        space_prefixed, unprefixed = [], []
        for idx in [idx for idx, ids in enumerate(encoded_words) if ids is None]:
            word = words[idx]
            if word[:1] == b" " and word[1:2] in start_bytes:
                space_prefixed.append(idx)
            elif word[:1] in start_bytes:
                unprefixed.append(idx)
            else:
                encoded_words[idx] = self._ids([word]).tobytes()

        if len(self._remembered) > _MAX_CACHED_WORDS:
            self._remembered.clear()
        for indices, separator in ((space_prefixed, b""), (unprefixed, b"\n")):
            for idx, ids in zip(
                indices, self._encode_joined([words[i] for i in indices], separator)
            ):
                encoded_words[idx] = ids
                if len(words[idx]) <= _MAX_CACHED_WORD_LENGTH:
                    self._remembered[words[idx]] = ids
        return encoded_words

    def _encode_joined(self, words: list[bytes], separator: bytes) -> list[bytes]:
        """Encode words in batches, prefixing each word with `separator`, and split the ids by word."""
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = self._ids([separator + separator.join(batch) for batch in batches])
        word_bounds = sizes_to_offsets(
            np.fromiter(map(len, words), np.int64) + len(separator)
        )
        bounds = (
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), word_bounds)
            * ID_TYPE.itemsize
        )
        data = ids.tobytes()
        skip_bytes = len(separator) * ID_TYPE.itemsize
        return [
            data[start + skip_bytes : end]
            for start, end in itertools.pairwise(bounds.tolist())
        ]

    def _ids(self, texts: list[bytes]) -> np.ndarray:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = self._tokenizer.encode_batch_fast
        ids = (
            encode([text.decode()], add_special_tokens=False)[0].ids for text in texts
        )
        return np.fromiter(itertools.chain.from_iterable(ids), ID_TYPE)


def _splits_at_words(config: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE with all 256 bytes in its vocabulary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    token_options = ("lstrip", "rstrip", "single_word")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(map(model.get, model_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            set(token["content"]) & set(" \n,.") for token in config["added_tokens"]
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def _to_binary_array(rows: RaggedArray) -> pa.Array:
    buffers = [None, pa.py_buffer(rows.bounds), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)
