"""Exact verification of MinHash candidate pairs in *tiles* of bounded size.

Candidates that share a ``leader`` are partitioned into blocks, and a tile is a pair of blocks. Their
largest ``circle`` group gets dedicated *inner* blocks, which are never compared with each other.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.documents import DOC_KEY
from tallyhouse.llm.minhash import SimilarityConfig, jaccard_matrix, hash_ngrams
from tallyhouse.llm.staging import Stage

# Target documents per block. Blocks hold fewer if they would exceed the n-gram budget.
BLOCK_DOCUMENTS = 1024
NGRAMS_PER_BLOCK = 2**20

# Builds output rows from a tile, the row indices of its similar pairs and their similarities.
TileReporter = Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def required_block_count(doc_count: Column, size: Column) -> Column:
    """Return the number of blocks needed for ``doc_count`` documents with ``size`` n-grams in total."""
    return least(
        doc_count, ceil(greatest(doc_count / BLOCK_DOCUMENTS, size / NGRAMS_PER_BLOCK))
    )


def verify_candidate_pairs(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return the similar candidate pairs that do not share a ``circle``, as ``doc_a < doc_b`` with their ``jaccard``."""
    return _verify_tiles(
        candidates,
        texts,
        similarity,
        stage,
        _list_pairs,
        "doc_a long, doc_b long, jaccard double",
    )


def verify_candidate_links(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Summarise verified pairs per tile and linked ``node``: its number of ``links`` and its component's minimum id, ``root``."""
    return _verify_tiles(
        candidates,
        texts,
        similarity,
        stage,
        _summarise_links,
        "node long, root long, links long",
    )


def _count_blocks(candidates: DataFrame) -> DataFrame:
    """Return each ``leader``'s largest ``circle`` (``main``, if any) and its ``inner`` and ``outer`` block counts."""
    group_sizes = candidates.groupBy("leader", "circle").agg(
        count("*").alias("documents"), F.sum("size").alias("size")
    )
    largest = F.max(
        when(col("circle").isNotNull(), struct("documents", "size", "circle"))
    )
    inner_docs = zeroifnull(largest["documents"])
    inner_size = zeroifnull(largest["size"])
    return group_sizes.groupBy("leader").agg(
        largest["circle"].alias("main"),
        required_block_count(inner_docs, inner_size).alias("inner"),
        required_block_count(
            F.sum("documents") - inner_docs, F.sum("size") - inner_size
        ).alias("outer"),
    )


def _verify_tiles(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    stage: Stage,
    reporter: TileReporter,
    schema: str,
) -> DataFrame:
    outer = col("outer")
    inner = col("inner")
    doc_hash = xxhash64("doc_id")
    is_inner = col("circle") == col("main")
    non_default_counts = stage(
        _count_blocks(candidates).filter((outer != 1) | (inner != 0))
    )
    assignments = candidates.join(non_default_counts, "leader", "left").fillna(
        {"outer": 1, "inner": 0}
    )
    assignments = assignments.filter(outer > 0).withColumns(
        {
            "block": when(is_inner, outer + pmod(doc_hash, inner)).otherwise(
                pmod(doc_hash, outer)
            ),
            "partners": when(is_inner, outer).otherwise(outer + inner),
        }
    )
    tile_rows = assignments.join(texts, list(DOC_KEY)).withColumn(
        "other", explode(sequence(lit(0), col("partners") - 1))
    )
    low = least("block", "other").alias("low")
    high = greatest("block", "other").alias("high")
    tile_rows = tile_rows.select(
        "leader", low, high, "block", "doc_id", "copies", "leaders", "circle", "text"
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        batch = pa.concat_batches(tile.to_batches())
        return reporter(batch, *_find_tile_pairs(batch, similarity))

    return tile_rows.groupBy("leader", "low", "high").applyInArrow(verify_tile, schema)


def _find_tile_pairs(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarities of the similar pairs assigned to this tile."""
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    leaders = tile["leaders"].flatten().to_numpy().reshape(len(tile), -1)

    is_candidate = (
        left[:, None] < right if low == high else np.ones((len(left), len(right)), bool)
    )
    group_ids = tile["circle"].dictionary_encode().indices.fill_null(-1).to_numpy()
    is_candidate &= (group_ids[left, None] != group_ids[right]) | (group_ids[right] < 0)
    for start in range(0, len(left), 64):
        left_leaders = leaders[left[start : start + 64], None]
        is_shared = left_leaders == leaders[right]
        is_candidate[start : start + 64] &= (is_shared & (left_leaders == leader)).any(
            2
        ) & ~(is_shared & (left_leaders < leader)).any(2)

    rows = np.flatnonzero(is_candidate.any(1))
    columns = np.flatnonzero(is_candidate.any(0))
    if not len(rows):
        return rows, columns, np.zeros(0)
    left, right = left[rows], right[columns]
    candidate_rows = np.union1d(left, right)
    ngram_sets = hash_ngrams(tile["text"].take(candidate_rows), similarity.n)
    jaccard = jaccard_matrix(
        *ngram_sets,
        np.searchsorted(candidate_rows, left),
        np.searchsorted(candidate_rows, right)
    )
    a, b = np.nonzero(
        is_candidate[np.ix_(rows, columns)] & (jaccard >= similarity.threshold)
    )
    return left[a], right[b], jaccard[a, b]


def _list_pairs(
    tile: pa.RecordBatch, a: np.ndarray, b: np.ndarray, jaccard: np.ndarray
) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    return pa.table(
        {
            "doc_a": np.minimum(ids[a], ids[b]),
            "doc_b": np.maximum(ids[a], ids[b]),
            "jaccard": jaccard,
        }
    )


def _summarise_links(
    tile: pa.RecordBatch, a: np.ndarray, b: np.ndarray, _jaccard: np.ndarray
) -> pa.Table:
    """Return each linked document's link count and the minimum id of its connected component within this tile."""
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(a, copies[b], len(tile)) + np.bincount(
        b, copies[a], len(tile)
    )

    order = np.argsort(ids)
    rank = np.argsort(order)
    parent = np.arange(len(tile))
    a = rank[a]
    b = rank[b]
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]

    linked = np.flatnonzero(link_counts)
    roots = ids[order[parent[rank[linked]]]]
    return pa.table(
        {
            "node": ids[linked],
            "root": roots,
            "links": link_counts[linked].astype(np.int64),
        }
    )
