"""Approximate maximum inner product search (MIPS) over a sharded index with one pruned graph per shard.

Vectors are hash-partitioned into shards by id, so duplicates and dense regions cannot cause skew.
All vectors in a shard have the same dimension and norms within a factor of two, which keeps the graph
navigable for inner products. Queries are processed in blocks and search every shard of their dimension.

Input DataFrames have ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id
or vector is null, or if the vector is empty, all zeros, or has a null or non-finite component. Remaining
rows are deduplicated by id, keeping the lexicographically smallest vector.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    hypot,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tallyhouse.llm import ragged
from tallyhouse.llm.graph_index import (
    BATCH_SIZE,
    GraphConfig,
    project_queries,
    beam_search,
    build_graph,
    project_to_unit_sphere,
)
from tallyhouse.llm.staging import keep, workspace

QUERIES_PER_BLOCK = 8192

_SHARD_KEYS = ("dimension", "scale", "part")
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded graph index.

    ``nodes`` has one row per distinct vector in each shard, with its ``vec_ids`` and ``links``, and can be persisted.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        shard_rows: int = 8192,
        graph_config: GraphConfig = GraphConfig(),
    ) -> "VectorIndex":
        """Index all valid vectors. Larger shards make searches cheaper but use more memory per task."""

        def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
            nodes = _build_nodes(rows, graph_config)
            key_columns = {
                name: pa.repeat(value, len(nodes["node"]))
                for name, value in zip(_SHARD_KEYS, key)
            }
            return pa.table({**key_columns, **nodes})

        norm = aggregate("vector", lit(0.0), hypot)
        scale = F.round(least(log2(norm), lit(1024))).cast("int")
        with workspace() as stage:
            valid_vectors = stage(
                _filter_valid_vectors(vectors).withColumn("scale", scale)
            )
            shard_counts = valid_vectors.groupBy("dimension", "scale").agg(
                ceil(count("*") / shard_rows).alias("parts")
            )
            sharded = valid_vectors.join(
                stage(shard_counts), ["dimension", "scale"]
            ).withColumn("part", _hash_partition_id(col("parts")))
            schema = "dimension int, scale int, part long, node long, vector array<double>, vec_ids array<long>"
            nodes = sharded.groupBy(*_SHARD_KEYS).applyInArrow(
                build_shard, f"{schema}, links array<int>"
            )
            return cls(keep(nodes, "vector-index"))

    def search(
        self,
        queries: DataFrame,
        *,
        k: int = 20,
        beam: int = 128,
        exclude_self: bool = True,
    ) -> DataFrame:
        """Return the approximate top ``k`` per query: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        The score is the double-precision inner product of the original vectors, and ties are broken by
        ascending ``vec_id``. If a query has fewer than ``k`` candidates, all of them are returned.

        Args:
            beam: Beam width in each shard, raised to at least ``2 * k``. Larger values are slower but improve recall.
            exclude_self: Whether to exclude the row with the query's own id from the candidates.
        """

        def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
            return _search_nodes(
                nodes.sort_by("node"), block, k, max(beam, 2 * k), exclude_self
            )

        valid_queries = keep(_filter_valid_vectors(queries), "queries")
        num_blocks = max(1, math.ceil(valid_queries.count() / QUERIES_PER_BLOCK))
        shard_ranges = (
            self.nodes.groupBy("dimension", "scale")
            .agg(F.max("part"))
            .toDF("dimension", "scale", "last_part")
        )
        valid_queries = valid_queries.withColumn(
            "block", _hash_partition_id(lit(num_blocks)).cast("int")
        ).join(shard_ranges, "dimension")
        valid_queries = valid_queries.withColumn(
            "part", explode(sequence(lit(0), "last_part"))
        )
        nodes = self.nodes.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        cogrouped = nodes.groupBy(*_SHARD_KEYS, "block").cogroup(
            valid_queries.groupBy(*_SHARD_KEYS, "block")
        )
        candidates = cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )

        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    valid_vectors = valid_vectors.groupBy(
        col("vec_id").cast("long").alias("vec_id")
    ).agg(F.min(vector).alias("vector"))
    return valid_vectors.withColumn("dimension", size("vector"))


def _hash_partition_id(num_partitions: Column) -> Column:
    return pmod(xxhash64("vec_id"), num_partitions)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        ragged.lengths_to_bounds(lengths).astype(np.int32), values.ravel()
    )


def _build_nodes(rows: pa.Table, graph_config: GraphConfig) -> dict[str, pa.Array]:
    """Build a shard's graph nodes, merging duplicate vectors because they would otherwise link only to each other."""
    unique_vectors, inverse = np.unique(
        _to_matrix(rows["vector"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[permutation]
    node_ids = np.argsort(permutation)[inverse.ravel()]
    vec_ids = rows["vec_id"].to_numpy()
    num_nodes = len(vectors)
    return {
        "node": pa.array(np.arange(num_nodes)),
        "vector": _to_list_array(vectors, np.full(num_nodes, vectors.shape[1])),
        "vec_ids": _to_list_array(
            vec_ids[np.lexsort([vec_ids, node_ids])], np.bincount(node_ids)
        ),
        "links": _to_list_array(
            build_graph(project_to_unit_sphere(vectors), graph_config),
            np.full(num_nodes, graph_config.degree),
        ),
    }


def _search_nodes(
    nodes: pa.Table, block: pa.Table, k: int, beam: int, exclude_self: bool
) -> pa.Table:
    if not len(nodes) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    vectors = _to_matrix(nodes["vector"])
    graph = _to_matrix(nodes["links"])
    members = nodes["vec_ids"].combine_chunks()
    points = project_to_unit_sphere(vectors)
    member_counts = members.value_lengths().to_numpy()
    member_ids = members.flatten().to_numpy()
    member_bounds = ragged.lengths_to_bounds(member_counts)
    all_queries = _to_matrix(block["vector"])
    all_query_ids = block["vec_id"].to_numpy()
    results = []
    for start in range(0, len(block), BATCH_SIZE):
        queries = all_queries[start : start + BATCH_SIZE]
        query_ids = all_query_ids[start : start + BATCH_SIZE]
        top_nodes = beam_search(points, graph, project_queries(queries), beam)[0][
            :, : 2 * k
        ]
        # Sum in a fixed order so that duplicate vectors in different shards get identical scores.
        scores = np.zeros(top_nodes.shape)
        for coordinate in range(queries.shape[1]):
            scores += vectors[:, coordinate][top_nodes] * queries[:, coordinate, None]

        capped_counts = np.minimum(member_counts[top_nodes], k + 1).ravel()
        query_id = np.repeat(np.repeat(query_ids, top_nodes.shape[1]), capped_counts)
        vec_id = member_ids[
            ragged.expand_runs(member_bounds[top_nodes.ravel()], capped_counts)
        ]
        score = np.repeat(scores, capped_counts)
        order = np.lexsort([vec_id, -score, query_id])
        if exclude_self:
            order = order[vec_id[order] != query_id[order]]
        query_bounds = ragged.group_bounds(query_id[order])
        top_k = order[
            ragged.expand_runs(query_bounds[:-1], np.minimum(np.diff(query_bounds), k))
        ]
        results.append(
            pa.record_batch(
                [query_id[top_k], vec_id[top_k], score[top_k]], _RESULT_SCHEMA
            )
        )
    return pa.Table.from_batches(results)
