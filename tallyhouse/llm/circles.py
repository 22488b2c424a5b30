"""Cluster a group of near-duplicate candidates in linear time by comparing each text with one pivot, not pairwise.

A *pivot cluster* (``circle``) is the subset of a candidate group (``crowd``) that is close to its pivot.
Pairs within a cluster skip verification and all other pairs are verified as usual, so the choice of pivot
never affects the result.

* A *tight* cluster is guaranteed to be a clique. Suppose the pivot has ``p`` n-grams, and a text lacks ``m`` of
  them and has ``e`` extra ones. Two texts then have a similarity of at least ``(p - m1 - m2) / (p + e1 + e2)``,
  which reaches the threshold ``t`` if ``m + t * e < p * (1 - t) / 2`` holds for both. The pivot is
  the set of n-grams that occur in a majority of the sampled texts.
* A *wide* cluster is only guaranteed to be connected: its pivot is a member, and every member is similar to it.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from tallyhouse.llm.minhash import SimilarityConfig, to_ngram_sets, hash_ngrams
from tallyhouse.llm.staging import Stage
from tallyhouse.llm.texts import Texts, map_in_batches
from tallyhouse.operators.ordering import top_k_per_group

_PIVOT_SAMPLE_SIZE = 15


def find_pivot_clusters(
    candidates: DataFrame, similarity: SimilarityConfig, tight: bool, stage: Stage
) -> DataFrame:
    """Return the rows close to their group's pivot, with ``crowd`` renamed to ``circle`` and ``text`` dropped.

    ``candidates`` must already be staged and have ``doc_id``, ``text`` and ``crowd``.
    """

    def choose_pivot(sample: pa.Table) -> pa.Table:
        pivot = _select_pivot(
            sample.sort_by("doc_id")["text"].combine_chunks(), similarity, tight
        )
        return pa.table({"crowd": sample["crowd"][:1], "pivot": [pivot.tobytes()]})

    @arrow_udf("boolean")
    def is_close(column: pa.Array, pivots: pa.Array) -> pa.Array:
        return map_in_batches(
            partial(_is_near_pivot, similarity=similarity, tight=tight), column, pivots
        )

    samples = top_k_per_group(
        candidates, _PIVOT_SAMPLE_SIZE, ["crowd"], [xxhash64("doc_id"), "doc_id"]
    )
    pivots = stage(
        samples.groupBy("crowd").applyInArrow(choose_pivot, "crowd long, pivot binary")
    )
    flagged = candidates.join(pivots, "crowd").withColumn(
        "is_close", is_close.asNondeterministic()("text", "pivot")
    )
    return stage(
        flagged.filter("is_close")
        .drop("text", "pivot", "is_close")
        .withColumnRenamed("crowd", "circle")
    )


def _select_pivot(
    column: pa.Array, similarity: SimilarityConfig, tight: bool
) -> np.ndarray:
    ngram_sets = to_ngram_sets(*hash_ngrams(column, similarity.n))
    unique_ngrams, doc_counts = np.unique(
        np.concatenate(ngram_sets), return_counts=True
    )
    consensus = unique_ngrams[2 * doc_counts > len(ngram_sets)]
    return (
        consensus
        if tight
        else min(
            ngram_sets,
            key=lambda ngrams: len(np.setxor1d(ngrams, consensus, assume_unique=True)),
        )
    )


def _is_near_pivot(
    column: pa.Array, pivots: pa.Array, similarity: SimilarityConfig, tight: bool
) -> pa.Array:
    pivot_blobs = Texts.of(pivots)
    threshold = similarity.threshold
    results = []
    for ngrams, (start, end) in zip(
        to_ngram_sets(*hash_ngrams(column, similarity.n)), pairwise(pivot_blobs.bounds)
    ):
        pivot = pivot_blobs.data[start:end].view(np.uint64)
        num_shared = len(np.intersect1d(ngrams, pivot, assume_unique=True))
        num_missing = len(pivot) - num_shared
        num_extra = len(ngrams) - num_shared
        if tight:
            results.append(
                2 * (num_missing + threshold * num_extra)
                < len(pivot) * (1 - threshold) - 1e-9
            )
        else:
            results.append(num_shared / (len(pivot) + num_extra) >= threshold)
    return pa.array(results, pa.bool_())
