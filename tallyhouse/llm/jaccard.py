"""Find near-duplicate documents by word n-gram similarity, using MinHash LSH and exact Jaccard verification.

1. Documents with identical n-gram sets are deduplicated to one *representative*, the smallest ``doc_id``.
2. Band hashes are shuffled, and the smallest id in each bucket is its *leader*. Near duplicates
   share a small number of leaders, so a text is shuffled once per leader rather than per band or pair.
3. Leaders with too many candidates for one task are treated as skewed keys. Their closely matching
   candidates are proven similar with a single comparison each, against a pivot (see `circles`).
4. All other candidates that share a bucket are verified on their full sets (see `tiles`). Each pair is
   assigned to its smallest common leader, so it is counted exactly once without materializing the pairs.

``doc_id`` identifies a document. Rows with a null id are dropped, and among rows with the same id, the
one with the greatest text hash is used. Null texts are treated as empty, and empty texts are duplicates.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    map_values,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from tallyhouse.llm.circles import find_pivot_clusters
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    filter_and_dedup_by_key,
    valid_utf8_text,
)
from tallyhouse.llm.minhash import (
    SimilarityConfig,
    to_ngram_sets,
    band_hashes,
    hash_ngrams,
)
from tallyhouse.llm.staging import Stage, keep, workspace
from tallyhouse.llm.texts import split_batches
from tallyhouse.llm.tiles import (
    required_block_count,
    verify_candidate_links,
    verify_candidate_pairs,
)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``n_links`` and ``representative_id``.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact duplicates.
    ``class_id`` is the smallest ``doc_id`` in the connected component, and ``representative_id`` is the
    smallest ``doc_id`` with the same n-gram set.
    """
    return _build_clusters(docs, similarity, count_links=True).drop("variant")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest ``doc_id``, unchanged, from each `cluster_near_duplicates` cluster."""
    return filter_and_dedup_by_key(
        docs,
        _build_clusters(docs, similarity, count_links=False).filter(
            "doc_id = class_id"
        ),
        "semi",
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of representatives and the document-to-representative mapping.

    The first DataFrame has ``doc_a < doc_b`` and their ``jaccard``; the second has ``doc_id`` and
    ``representative_id``. The number of pairs is quadratic in cluster size, so prefer
    `cluster_near_duplicates` when clusters may be large.
    """
    with workspace() as stage:
        members = _assign_representatives(docs, similarity, stage)
        candidates = _assign_bucket_leaders(members, similarity, stage).withColumn(
            "circle", lit(None).cast("long")
        )
        pairs = verify_candidate_pairs(
            candidates, _fetch_candidate_texts(candidates, docs), similarity, stage
        )
        return keep(pairs, "similar-pairs"), keep(
            members.select("doc_id", "representative_id"), "representatives"
        )


def _build_clusters(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    with workspace() as stage:
        members = _assign_representatives(docs, similarity, stage)
        edges = stage(
            _build_edges(
                docs,
                _assign_bucket_leaders(members, similarity, stage),
                similarity,
                count_links,
                stage,
            )
        )
        roots = find_connected_components(edges.select("node", "root"), stage)
        node_stats = edges.drop("root").unionByName(roots, allowMissingColumns=True)
        node_stats = stage(
            node_stats.groupBy("node").agg(
                F.sum("links").alias("links"), F.min("root").alias("root")
            )
        )
        clusters = members.join(
            node_stats, col("representative_id") == col("node"), "left"
        ).select(
            *DOC_KEY,
            coalesce("root", "representative_id").alias("class_id"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            "representative_id",
        )
        return keep(
            clusters if count_links else clusters.drop("n_links"), "near-duplicates"
        )


def _assign_representatives(
    docs: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return each document's `DOC_KEY`, ``size``, ``bands``, ``representative_id`` and ``copies`` (including itself)."""
    row_signatures = _select_valid_texts(docs).mapInArrow(
        partial(_compute_signatures, similarity=similarity),
        f"{DOC_KEY_SCHEMA}, digest binary, size long, bands array<long>",
    )
    signature = F.max(struct("variant", "digest", "size", "bands")).alias("signature")
    signatures = stage(
        row_signatures.groupBy("doc_id").agg(signature).select("doc_id", "signature.*")
    )
    digest_groups = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("holders")
    )
    members = signatures.join(
        stage(digest_groups.filter("holders > 1")), "digest", "left"
    )
    representative = coalesce("first", "doc_id")
    copies = coalesce("holders", lit(1))
    return members.select(
        *DOC_KEY,
        "size",
        "bands",
        representative.alias("representative_id"),
        copies.alias("copies"),
    )


def _assign_bucket_leaders(
    members: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return one row per representative and ``leader`` of a shared bucket, with its ``leaders`` for all bands."""
    banded = members.filter("doc_id = representative_id").select(
        *DOC_KEY, "size", "copies", posexplode("bands").alias("band", "bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("members")
    )
    collisions = banded.join(
        stage(buckets.filter("members > 1").drop("members")), "bucket"
    )
    leader_by_band = map_from_entries(collect_list(struct("band", "leader")))
    candidates = collisions.groupBy(*DOC_KEY, "size", "copies").agg(
        leader_by_band.alias("seats")
    )

    # A document in a singleton bucket is its own leader.
    bands = sequence(lit(0), lit(similarity.banding()[0] - 1))
    leaders = transform(
        bands, lambda band: coalesce(try_element_at("seats", band), col("doc_id"))
    )
    leader = explode(array_distinct(map_values("seats")))
    return stage(
        candidates.select(
            *DOC_KEY, "size", "copies", leaders.alias("leaders"), leader.alias("leader")
        )
    )


def _select_valid_texts(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).withColumn("text", valid_utf8_text())


def _fetch_candidate_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    return (
        _select_valid_texts(docs)
        .dropDuplicates(list(DOC_KEY))
        .join(candidates.select(*DOC_KEY).distinct(), list(DOC_KEY))
    )


def _build_edges(
    docs: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    stage: Stage,
) -> DataFrame:
    """Build ``node``-to-``root`` edges spanning each cluster. A node's ``links`` sum to its non-exact matches."""
    texts = stage(_fetch_candidate_texts(candidates, docs))
    group_sizes = candidates.groupBy("leader").agg(
        count("*").alias("documents"), F.sum("size").alias("ngrams")
    )
    skewed_leaders = stage(
        group_sizes.filter(required_block_count(col("documents"), col("ngrams")) > 1)
    )
    if skewed_leaders.isEmpty():
        return verify_candidate_links(
            candidates.withColumn("circle", lit(None).cast("long")),
            texts,
            similarity,
            stage,
        )

    largest_group = F.max(struct("documents", "leader"))["leader"].alias("crowd")
    skewed_docs = stage(
        candidates.join(skewed_leaders, "leader")
        .groupBy(*DOC_KEY, "copies")
        .agg(largest_group)
        .join(texts, list(DOC_KEY))
    )
    pivot_clusters = find_pivot_clusters(skewed_docs, similarity, count_links, stage)
    cluster_totals = stage(
        pivot_clusters.groupBy("circle").agg(
            F.min("doc_id").alias("root"), F.sum("copies").alias("documents")
        )
    )
    intra_cluster_edges = pivot_clusters.join(cluster_totals, "circle").select(
        "doc_id", "root", col("documents") - col("copies")
    )
    candidates = candidates.join(
        pivot_clusters.select("doc_id", "circle"), "doc_id", "left"
    )
    return verify_candidate_links(candidates, texts, similarity, stage).union(
        intra_cluster_edges
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    num_bands, rows_per_band = similarity.banding()
    for batch in split_batches(batches):
        hashes, bounds = hash_ngrams(batch["text"], similarity.n)
        buckets = band_hashes(hashes, bounds, num_bands, rows_per_band).ravel()
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOC_KEY},
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, to_ngram_sets(hashes, bounds)),
                    pa.binary(),
                ),
                "size": np.diff(bounds),
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1, dtype=np.int32) * num_bands, buckets
                ),
            }
        )
