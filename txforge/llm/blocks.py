"""Batched shuffles that pack many small per-document records into a few Spark rows.

Deduplication shuffles a record for nearly every word, and one Spark row per record would take
several times the size of the text. Instead, documents are hash-partitioned once into blocks of
bounded size, and all records from one block with the same shuffle key are packed into a single
row, called a message. Messages addressed to a block are cogrouped with its documents, and Spark
reuses the document shuffle for every such pass.

Blocks and messages depend only on row content, so lost tasks are recomputed deterministically.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txforge.functions.common import total
from txforge.llm.arrays import is_ascending, argsort_by_columns, is_run_start
from txforge.llm.tasks import returning_memory
from txforge.llm.words import texts_to_bytes
from txforge.session import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
# Below this text size, an extra round is not worth the overhead of its Spark jobs.
ROUND_BYTES = 64 << 20
MESSAGE_SCHEMA = "block int, sender int, topic string, payload binary"

# Per-row overhead added to the text size, so that many empty documents also spread across blocks.
_ROW_BYTES = 32
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_SIZE_BYTES = 4
_RECORDS_PER_CHUNK = 1 << 14


class Records(SimpleNamespace):
    """A columnar batch of named, equal-length arrays. Indexing selects the same rows from each."""

    def __getitem__(self, rows: np.ndarray) -> Records:
        return Records(**{name: column[rows] for name, column in vars(self).items()})

    @staticmethod
    def concatenated(batches: list[Records]) -> Records:
        """Concatenate one or more batches that have the same fields."""
        fields = [vars(batch) for batch in batches]
        return Records(
            **{key: np.concatenate([cols[key] for cols in fields]) for key in fields[0]}
        )


class RecordType:
    """A record schema and its serialiser, defined by a topic name and a NumPy dtype per field."""

    def __init__(self, name: str, **fields: type):
        self._name = name
        self._fields = {field: np.dtype(dtype) for field, dtype in fields.items()}
        self._width = sum(dtype.itemsize for dtype in self._fields.values())

    def pack(self, sender: int, targets: np.ndarray, **columns: np.ndarray) -> pa.Table:
        """Serialise records into one message per target, preserving input order within each."""
        order = slice(None) if is_ascending(targets) else argsort_by_columns(targets)
        targets = targets[order]
        dtypes = self._fields.items()
        fields = [
            np.ascontiguousarray(columns[name][order], dtype) for name, dtype in dtypes
        ]
        # Split records into byte planes (byte stream split) so unused high bytes compress well.
        planes = np.empty((self._width, len(targets)), np.uint8)
        _copy_planes(list(zip(planes, self._planes(fields))), len(targets))
        starts = np.flatnonzero(is_run_start(targets))
        ranges = itertools.pairwise([*starts.tolist(), len(targets)])
        payloads = [
            self._encoded(planes[:, start:end].ravel().tobytes())
            for start, end in ranges
        ]
        return pa.table(
            {
                "block": pa.array(targets[starts], pa.int32()),
                "sender": pa.repeat(pa.scalar(sender, pa.int32()), len(starts)),
                "topic": pa.repeat(self._name, len(starts)),
                "payload": pa.array(payloads, pa.binary()),
            }
        )

    def unpack(self, messages: pa.Table) -> Records:
        """Deserialise this topic's messages into records, ordered by an added `sender` field."""
        payloads = sorted(self._payloads(messages), key=lambda message: message[0])
        parts = [
            self._decoded(payload).reshape(self._width, -1) for _, payload in payloads
        ]
        sizes = np.array([part.shape[1] for part in parts], np.int64)
        columns = {
            name: np.zeros(sizes.sum(), dtype) for name, dtype in self._fields.items()
        }
        if parts:
            planes = np.hstack(parts) if len(parts) > 1 else parts[0]
            pairs = zip(self._planes(columns.values()), planes)
            _copy_planes(
                list(itertools.compress(pairs, planes.max(axis=1))), planes.shape[1]
            )
        senders = np.array([sender for sender, _ in payloads], np.int32)
        return Records(sender=senders.repeat(sizes), **columns)

    def _payloads(self, messages: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the sender and a view of the payload bytes for each message with this topic."""
        for batch in messages.to_batches():
            if rows := pc.indices_nonzero(
                pc.equal(batch["topic"], self._name)
            ).to_pylist():
                senders = batch["sender"].to_numpy()
                payloads = texts_to_bytes(batch["payload"])
                yield from zip(senders[rows].tolist(), map(payloads.__getitem__, rows))

    @staticmethod
    def _planes(fields: Iterable[np.ndarray]) -> list[np.ndarray]:
        return [
            field.view(np.uint8)[byte_offset :: field.itemsize]
            for field in fields
            for byte_offset in range(field.itemsize)
        ]

    def _encoded(self, content: bytes) -> bytes:
        return content

    def _decoded(self, payload: np.ndarray) -> np.ndarray:
        return payload


class CompressedRecordType(RecordType):
    """A record type using zstd for skewed values, such as tokens, that Spark compresses poorly."""

    def _encoded(self, content: bytes) -> bytes:
        return len(content).to_bytes(_SIZE_BYTES) + pa.compress(
            content, "zstd", asbytes=True
        )

    def _decoded(self, payload: np.ndarray) -> np.ndarray:
        size = int.from_bytes(payload[:_SIZE_BYTES])
        content = pa.decompress(payload[_SIZE_BYTES:], size, "zstd", asbytes=True)
        return np.frombuffer(content, np.uint8)


@dataclass(frozen=True)
class Blocks:
    """Documents hash-partitioned into `count` blocks of about `mean_bytes` each.

    Blocks stay balanced with skewed IDs or duplicate texts. Callbacks receive the block ID and its
    documents in corpus order: by `doc_id` with nulls last, then by a hash of the ID and text.
    Sorting by (`get_sort_keys`, block ID) gives the same order across blocks.
    """

    rows: DataFrame
    count: int
    mean_bytes: int

    @staticmethod
    def of(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
        """Measure the corpus size and assign blocks. The `row` struct holds all non-text values."""
        n_bytes = docs.agg(
            total(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES)
        ).first()[0]
        n_blocks = max(
            math.ceil(n_bytes / block_bytes), get_shuffle_partitions(docs.sparkSession)
        )
        tiebreaker = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 32)
        row = F.struct("*").withField("text", F.lit(""))
        rows = docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.col("text").alias("text"),
            tiebreaker.alias("tie"),
            row.alias("row"),
        )
        block_id = F.shiftright(F.col("tie") * n_blocks, 32).cast("int")
        return Blocks(
            rows.withColumn("block", block_id), n_blocks, n_bytes // n_blocks + 1
        )

    def n_rounds(self, max_rounds: int) -> int:
        """Return the number of processing rounds for this corpus size, capped at `max_rounds`."""
        return min(max_rounds, math.ceil(self.count * self.mean_bytes / ROUND_BYTES))

    def n_tasks(self, blocks_per_task: int) -> int:
        """Return the task count for a lightweight stage, at least the default parallelism."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(math.ceil(self.count / blocks_per_task), n_cores)

    def in_rounds(self, max_rounds: int) -> list[Blocks]:
        """Split the blocks into sequential rounds, so only one at a time has shuffle data on disk.

        Each round rereads the documents.
        """
        n_rounds = self.n_rounds(max_rounds)
        round_id = F.col("block") % n_rounds
        return [
            replace(self, rows=self.rows.filter(round_id == i)) for i in range(n_rounds)
        ]

    def send(self, func: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
        """Apply `func(block_id, documents)` to each block and return the resulting messages."""
        return map_message_groups(
            self.rows,
            lambda block_id, documents: func(block_id, _sort_documents(documents)),
        )

    def answer(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str | StructType = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup each block with its messages and apply `func(block_id, documents, messages)`."""
        return cogroup_messages(
            self.rows,
            messages,
            lambda block_id, documents, msgs: func(
                block_id, _sort_documents(documents), msgs
            ),
            schema,
        )

    def rewrite(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], dict],
        columns_ddl: str,
    ) -> DataFrame:
        """Add or replace the columns in `columns_ddl` using `func(documents, messages)`."""
        added_schema = StructType.fromDDL(columns_ddl)

        def compute_columns(_: int, documents: pa.Table, msgs: pa.Table) -> pa.Table:
            values = func(documents, msgs)
            fields = [values[name] for name in added_schema.names]
            return pa.table(
                {
                    "row": documents["row"],
                    "added": pa.StructArray.from_arrays(fields, added_schema.names),
                }
            )

        row = F.col("row")
        for name in added_schema.names:
            row = row.withField(name, F.col("added")[name])
        schema = (
            StructType()
            .add("row", self.rows.schema["row"].dataType)
            .add("added", added_schema)
        )
        return (
            self.answer(messages, compute_columns, schema)
            .select(row.alias("row"))
            .select("row.*")
        )


class PackedBlocks(Blocks):
    """Blocks packed into one row each. Callbacks receive that row instead of the documents."""

    def answer(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str | StructType = MESSAGE_SCHEMA,
    ) -> DataFrame:
        return cogroup_messages(self.rows, messages, func, schema)


def map_message_groups(
    messages: DataFrame,
    func: Callable[[int, pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Group messages by target block and apply `func(block_id, group)` to each group."""

    def apply(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return func(key[0].as_py(), group)

    return messages.groupBy("block").applyInArrow(returning_memory(apply), schema)


def cogroup_messages(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: str | StructType = MESSAGE_SCHEMA,
) -> DataFrame:
    """Cogroup two inputs by block and apply `func`. Each input keeps its own reusable shuffle."""

    def apply(
        key: tuple[pa.Scalar, ...], left_group: pa.Table, right_group: pa.Table
    ) -> pa.Table:
        return func(key[0].as_py(), left_group, right_group)

    cogrouped = left.groupBy("block").cogroup(right.groupBy("block"))
    return cogrouped.applyInArrow(returning_memory(apply), schema)


def get_sort_keys(documents: pa.Table) -> np.ndarray:
    """Return document IDs as keys for sorting across blocks, with nulls sorting last."""
    return documents["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()


def _copy_planes(pairs: list[tuple[np.ndarray, np.ndarray]], n_records: int) -> None:
    """Copy each (destination, source) pair of byte planes in chunks that fit in the CPU cache."""
    for start in range(0, n_records, _RECORDS_PER_CHUNK):
        chunk = slice(start, start + _RECORDS_PER_CHUNK)
        for dst, src in pairs:
            dst[chunk] = src[chunk]


def _sort_documents(documents: pa.Table) -> pa.Table:
    return documents.sort_by(
        [(name, "ascending") for name in ("doc_id", "tie", "text")]
    )
