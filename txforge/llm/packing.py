"""Pack document chunks into training sequences using best-fit vector bin packing.

A chunk of n tokens consumes n tokens, one document slot and n squared attention cost from a
sequence's capacity. Chunks are assigned longest first to the best-fitting sequence with capacity in
all three dimensions (Panigrahy et al., "Heuristics for vector bin packing", 2011).

Chunks are hash-partitioned into bounded-size batches with representative length distributions, and
the batches are packed in parallel. This adds about one partially filled sequence per batch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txforge.operators.rows import repartition_by_hash
from txforge.sources.workspace import materialize_as_table

PIECES_PER_BATCH = 8192


@dataclass(frozen=True)
class VectorBestFit:
    """Sequence capacity limits and the heuristic for choosing the best-fitting sequence.

    Attributes:
        tokens, documents: Maximum number of tokens and chunks per sequence.
        attention: Maximum sum of squared chunk lengths. Defaults to the cost of one full-length
            chunk; lower values balance the cost across training steps.
        weights: Weight of each of the three dimensions, relative to its capacity.
        rule: "norm" minimizes the weighted norm of the remaining capacity. "dot" minimizes the
            weighted dot product of the remaining capacity and the chunk's demand.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "norm"

    def __post_init__(self) -> None:
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"the rule is 'norm' or 'dot', not {self.rule!r}")
        if min(self.capacity) < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def capacity(self) -> tuple[int, int, int]:
        """The (tokens, documents, attention) capacity of an empty sequence."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length that fits in a sequence."""
        return min(self.tokens, math.isqrt(self.capacity[2]))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's sequence index and offset within that sequence, both zero-based."""
        capacity = np.array(self.capacity, float)
        scales = np.array(self.weights) / capacity**2
        demands = np.column_stack(
            [lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)]
        )
        free_capacity = np.repeat(capacity[:, None], len(lengths), axis=1)
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        n_open = 0
        for chunk in np.argsort(-lengths, stable=True):
            demand = demands[chunk]
            candidates = np.flatnonzero(free_capacity[0, :n_open] >= demand[0])
            residual = free_capacity.take(candidates, axis=1) - demand[:, None]
            fits = (residual[1] >= 0) & (residual[2] >= 0)
            if fits.any():
                cost = (
                    scales @ residual**2
                    if self.rule == "norm"
                    else (scales * demand) @ residual
                )
                best = candidates[np.where(fits, cost, np.inf).argmin()]
            else:
                best, n_open = n_open, n_open + 1
            sequence_ids[chunk], offsets[chunk] = (
                best,
                self.tokens - free_capacity[0, best],
            )
            free_capacity[:, best] -= demand
        return sequence_ids, offsets


def pack_pieces(
    chunks: DataFrame,
    packer: VectorBestFit = VectorBestFit(),
    lot_size: int = PIECES_PER_BATCH,
) -> DataFrame:
    """Pack chunks by `length`, adding or overwriting the `sequence_id` and `offset` columns.

    Every row is packed, including duplicates. Null and negative lengths are treated as 0, and a
    chunk that exceeds the capacity gets its own sequence. Sequence ids are not contiguous.
    """
    length = F.greatest(F.col("length").cast("bigint"), F.lit(0))
    indexed = materialize_as_table(
        chunks.select(
            F.struct("*").alias("row"),
            length.alias("length"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    n_batches = max(math.ceil(indexed.count() / lot_size), 1)

    def pack(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("number")
        sequence_ids, offsets = packer.place(batch["length"].to_numpy())
        sequence_ids = sequence_ids * n_batches + key[0].as_py()
        return pa.table(
            {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([indexed.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    batches = repartition_by_hash(
        indexed.withColumn("lot", F.pmod(F.xxhash64("number"), n_batches)), "lot"
    )
    row = F.col("row")
    for name in ("sequence_id", "offset"):
        row = row.withField(name, F.col(name))
    return (
        batches.groupBy("lot")
        .applyInArrow(pack, schema)
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token `ids` of packed chunks into training sequences.

    Returns:
        (sequence_id, ids, doc_ids, lengths): the token ids as one binary value, plus each chunk's
        document id and length in order, for masking attention between chunks.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
