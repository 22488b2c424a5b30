import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import neighbours, queries
from tallyhouse.llm.neighbours import VectorIndex
from tests.helpers import make_df, rows
from tests.llm import corpora

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(result_rows, ids, vectors):
    """Return recall@20 over the query ids (multiples of 20). Also check scores, ranks and tie-breaking."""
    vectors = vectors.astype(np.float64)
    rows_by_query = defaultdict(list)
    hits = []
    for row in sorted(result_rows, key=lambda row: row.rank):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == sorted(ids[ids % 20 == 0])
    for query_id, query_rows in rows_by_query.items():
        scores = dict(
            zip(ids.tolist(), (vectors * vectors[ids == query_id]).sum(axis=1).tolist())
        )
        del scores[query_id]
        assert [row.rank for row in query_rows] == list(range(1, 21))
        assert [row.score for row in query_rows] == pytest.approx(
            [scores[row.vec_id] for row in query_rows], rel=1e-12
        )
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        ground_truth = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:20]
        hits += [row.vec_id in ground_truth for row in query_rows]
    return np.mean(hits)


@pytest.mark.parametrize("kind", ["clusters", "lengths", "copies"])
def test_recall_against_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 150)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 48))
    if kind == "clusters":
        vectors += 6 * rng.normal(size=(40, 48))[rng.integers(0, 40, 6000)]
    elif kind == "lengths":
        vectors *= rng.lognormal(0, 0.7, (6000, 1))
    else:
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32)
    df = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    index = VectorIndex.build(df, shard_rows=3000)
    assert (
        sum(len(row.vec_ids) for row in index.nodes.select("vec_ids").collect()) == 6000
    )
    assert (
        recall(
            index.search(df.filter("vec_id % 20 = 0")).collect(),
            np.arange(6000),
            vectors,
        )
        >= 0.95
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-(2.0**100), 1.0]),
        (4, [0.5, 0.0]),
        (3, [0.5, 0.0]),
        (5, [1.0]),
    ]
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), *valid_rows],
    )
    df = corpora.with_clashing_columns(vectors_df, "vector", "scale", "block", "rank")
    result_df = VectorIndex.build(df).search(df.filter("vec_id = 1 OR vec_id >= 5"))
    assert rows(result_df) == [(1, 1, 3, 0.5), (1, 2, 4, 0.5), (1, 3, 2, -(2.0**100))]


def test_empty_input(spark):
    df = make_df(spark, VECTORS_SCHEMA, [])
    assert VectorIndex.build(df).search(df).collect() == []


def test_query_meets_target_recall(spark, data_dir):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet")
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.array(embeddings["embedding"].to_pylist())
    assert (
        recall(queries.nearest_neighbours(spark, data_dir).collect(), ids, vectors)
        >= 0.95
    )
