"""Cluster near-duplicate documents using MinHash LSH and candidate verification.

Buckets are never expanded into all their pairs. Documents with identical shingle sets are reduced
to one representative. Remaining documents that share a bucket are compared in bounded-size tiles:

1. Each document is assigned to a tile of its anchor, the smallest id in any of its buckets, and the
   anchor is replicated to all of those tiles. Verification within these tiles assigns one label to
   most of a cluster, regardless of its size.
2. If a bucket still spans multiple tiles and labels, members with less frequent labels are compared
   against the tiles that hold more frequent ones. After that, every candidate pair has either been
   verified or is already connected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txforge.llm.arrays import mix64
from txforge.llm.minhash import TensoredBanding
from txforge.llm.tasks import map_texts
from txforge.operators.components import connected_components
from txforge.operators.joins import lookup, match
from txforge.sources.workspace import materialize_as_table

TILE_BYTES = 4 << 20
# Work per tile can be quadratic in its document count, so each document adds a fixed overhead.
_DOCUMENT_BYTES = 4096

_FINGERPRINT_COLUMNS = ["set_high", "set_low"]
_SKETCH_SCHEMA = (
    "doc_id bigint, weight bigint, n_shingles bigint, set_high bigint, set_low bigint,"
    " halves array<bigint>"
)


def group_near_duplicates(
    docs: DataFrame,
    banding: TensoredBanding = TensoredBanding(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Cluster documents with similar shingle sets and label each cluster with its smallest id.

    A text that is null or has no words has no shingles and no matches. Rows that share an id are
    treated as one document with their combined matches. A row with a null id has no matches, gets a
    null `component_id` and is marked as kept. Other input columns are ignored.

    Returns:
        (doc_id, n_shingles, component_id, kept) for each input row.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = materialize_as_table(_compute_sketches(texts, banding))
    unique_sketches = materialize_as_table(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*_FINGERPRINT_COLUMNS, "halves")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("weight", "doc_id").alias("weight"),
        )
    )
    members = materialize_as_table(_assign_lsh_buckets(unique_sketches))
    in_tile = materialize_as_table(
        _link_within_anchor_tiles(texts, members, banding, tile_bytes)
    )
    cross_tile = _link_across_tiles(in_tile, members, banding, tile_bytes)

    canonical = unique_sketches.select(
        *_FINGERPRINT_COLUMNS, F.col("doc_id").alias("label")
    )
    exact = lookup(
        sketches.select("doc_id", *_FINGERPRINT_COLUMNS),
        canonical,
        _FINGERPRINT_COLUMNS,
        "inner",
    )
    links = [
        df.select("doc_id", "label").toDF("a", "b")
        for df in (exact, in_tile, cross_tile)
    ]
    edges = materialize_as_table(
        links[0].union(links[1]).union(links[2]).filter("a != b")
    )
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    clusters = connected_components(nodes, edges).select(
        F.col("node").alias("doc_id"), "component"
    )

    shingle_counts = sketches.select("doc_id", "n_shingles")
    component = F.coalesce("component", "doc_id")
    return lookup(shingle_counts, materialize_as_table(clusters), ["doc_id"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, banding: TensoredBanding = TensoredBanding()
) -> DataFrame:
    """Keep one row, with all input columns, per cluster found by `group_near_duplicates`.

    Ties on a cluster's smallest id are broken by the text that sorts first. Rows with a null id are
    deduplicated by text.
    """
    dup_ids = (
        group_near_duplicates(docs, banding)
        .filter("NOT kept")
        .select("doc_id")
        .toDF("loser")
    )
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    is_duplicate = (F.col("key") == F.col("loser")) & F.col("row.doc_id").isNotNull()
    row_number = F.row_number().over(
        Window.partitionBy("key", "row.doc_id").orderBy("row.text")
    )
    ranked = rows.join(dup_ids, is_duplicate, "left_anti").withColumn(
        "turn", row_number
    )
    return ranked.filter("turn = 1").select("row.*")


def _compute_sketches(texts: DataFrame, banding: TensoredBanding) -> DataFrame:
    """Compute the size, 128-bit fingerprint and LSH half keys of each document's shingle set."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles = banding.shingles(batch["text"])
        half_keys = banding.half_keys(shingles)
        offsets = np.arange(len(half_keys) + 1) * half_keys.shape[1]
        return {
            "doc_id": batch["doc_id"],
            "weight": batch["weight"],
            "n_shingles": shingles.sizes,
            "set_high": shingles.reduce(np.add).view(np.int64),
            "set_low": shingles.holding(mix64(shingles.values))
            .reduce(np.add)
            .view(np.int64),
            "halves": pa.ListArray.from_arrays(offsets, half_keys.ravel()),
        }

    weight = F.octet_length("text").cast("bigint") + _DOCUMENT_BYTES
    return map_texts(texts.withColumn("weight", weight), sketch_batch, _SKETCH_SCHEMA)


def _assign_lsh_buckets(sketches: DataFrame) -> DataFrame:
    """Return (doc_id, weight, bucket) for each LSH table in which a document may have a collision.

    A half key unique to one document cannot be part of a shared bucket key. Pruning these keys
    excludes most documents from every table.
    """
    halves = sketches.select(
        "doc_id", "set_low", "weight", F.explode("halves").alias("half")
    )
    shared = materialize_as_table(
        halves.groupBy("half").count().filter("count > 1").select("half")
    )
    return (
        lookup(halves, shared, ["half"], "left_semi")
        .groupBy("doc_id", "set_low", "weight")
        .agg(F.collect_list("half").alias("halves"))
        .withColumn("first", F.explode("halves"))
        .withColumn(
            "second", F.explode(F.filter("halves", lambda half: half > F.col("first")))
        )
        .select("doc_id", "weight", F.xxhash64("first", "second").alias("bucket"))
    )


def _link_within_anchor_tiles(
    texts: DataFrame, members: DataFrame, banding: TensoredBanding, tile_bytes: int
) -> DataFrame:
    """Return (tile, doc_id, label, text) for LSH candidates, labeled by their verified matches."""
    heads = members.groupBy("bucket").agg(
        F.min("doc_id").alias("head"), F.count("*").alias("size")
    )
    heads = materialize_as_table(heads.filter("size > 1").drop("size"))
    doc_anchors = (
        lookup(members, heads, ["bucket"], "inner")
        .groupBy("doc_id")
        .agg(F.min("head").alias("venue"), F.max("weight").alias("weight"))
    )
    assignments = _assign_tiles(doc_anchors, tile_bytes)
    primary = assignments.select("doc_id", "tile", F.lit(True).alias("is_host"))
    anchors = assignments.select("venue", "tile", F.lit(False))
    tiles = (
        primary.union(anchors)
        .groupBy("doc_id", "tile")
        .agg(F.max("is_host").alias("is_host"))
    )
    # Tables with a row per candidate grow with the corpus, so they are never broadcast.
    tiled_docs = tiles.hint("merge").join(texts, "doc_id")
    defaults = {"label": F.col("doc_id"), "is_settled": F.lit(False)}
    return (
        _verify(tiled_docs.withColumns(defaults), banding)
        .filter("is_host")
        .drop("is_host", "is_settled")
    )


def _link_across_tiles(
    labeled: DataFrame, members: DataFrame, banding: TensoredBanding, tile_bytes: int
) -> DataFrame:
    """Return verified (doc_id, label) edges for candidate pairs that span different tiles."""
    candidates = _select_cross_tile_candidates(
        labeled.select("doc_id", "tile", "label"), members
    )
    assignments = _assign_tiles(candidates, tile_bytes)
    probes = assignments.select("doc_id", "tile").join(labeled.drop("tile"), "doc_id")
    tile_mapping = assignments.select("venue", "tile").distinct()
    targets = (
        labeled.withColumnRenamed("tile", "venue")
        .join(tile_mapping, "venue")
        .drop("venue")
    )
    tiled_docs = probes.withColumn("is_settled", F.lit(False)).unionByName(
        targets.withColumn("is_settled", F.lit(True))
    )
    return _verify(tiled_docs, banding)


def _select_cross_tile_candidates(labeled: DataFrame, members: DataFrame) -> DataFrame:
    """Return (doc_id, weight, venue) for each required cross-tile comparison.

    `venue` is another tile containing a document from the same bucket with a more frequent label.
    """
    label_counts = materialize_as_table(labeled.groupBy("label").count())
    ranked = lookup(labeled, label_counts, ["label"], "inner")
    members = materialize_as_table(members.join(ranked.hint("merge"), "doc_id"))
    rank = F.struct("count", "label")
    tile_ranks = members.groupBy("bucket", F.col("tile").alias("venue")).agg(
        F.max(rank).alias("best")
    )
    tile_ranks = materialize_as_table(tile_ranks)
    maxima = tile_ranks.groupBy("bucket").agg(
        F.max("best").alias("top"), F.count("*").alias("n")
    )
    maxima = materialize_as_table(maxima.filter("n > 1").drop("n"))

    lower_ranked = lookup(
        members, maxima, ["bucket"], "left_semi", where=rank < F.col("top")
    )
    target_tiles = lookup(tile_ranks, maxima.select("bucket"), ["bucket"], "left_semi")
    return (
        match(
            materialize_as_table(lower_ranked),
            materialize_as_table(target_tiles),
            ["bucket"],
        )
        .filter((F.col("venue") != F.col("tile")) & (rank < F.col("best")))
        .select("doc_id", "weight", "venue")
        .distinct()
    )


def _assign_tiles(df: DataFrame, tile_bytes: int) -> DataFrame:
    """Salt each `venue` key to split its documents into tiles of about `tile_bytes` by `weight`."""
    df = materialize_as_table(df)
    tile_counts = df.groupBy("venue").agg(
        F.ceil(F.sum("weight") / tile_bytes).alias("ways")
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("ways", F.lit(1)))
    joined = lookup(df, materialize_as_table(tile_counts.filter("ways > 1")), ["venue"])
    return joined.select("doc_id", "venue", F.xxhash64("venue", salt).alias("tile"))


def _verify(tiled_docs: DataFrame, banding: TensoredBanding) -> DataFrame:
    """Verify text similarity within each `tile` and give connected documents the same `label`."""

    def relabel(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_settled", "ascending"), ("doc_id", "ascending")])
        labels = tile["label"].to_numpy()
        is_settled = tile["is_settled"].to_numpy()
        labels = banding.merge_similar(tile["text"], labels, is_settled)
        return tile.set_column(
            tile.column_names.index("label"), "label", pa.array(labels)
        )

    return tiled_docs.groupBy("tile").applyInArrow(
        relabel, tiled_docs.schema.toNullable()
    )
