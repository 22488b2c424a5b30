import random

import numpy as np
import pytest

from tallyhouse.llm import jaccard, queries, ragged, tiles
from tallyhouse.llm.circles import find_pivot_clusters
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.minhash import SimilarityConfig, band_hashes
from tallyhouse.llm.staging import workspace
from tests.helpers import make_df, rows
from tests.llm import brute_force, corpora


def collect_classes(df):
    return rows(df.select("doc_id", "class_id", "n_links"))


def make_near_duplicates():
    """Build near-duplicates above and below the threshold, some exact duplicates, and an edit chain with dissimilar ends."""
    article = corpora.generate_text(1, 150)
    chain = [corpora.generate_text(2, 150)]
    for step in range(25):
        chain.append(corpora.apply_random_edits(chain[-1], step, 2))
    texts = [
        corpora.apply_random_edits(article, seed % 50, seed % 50 % 5)
        for seed in range(70)
    ] + chain
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_lsh_banding_meets_target_recall():
    assert SimilarityConfig().banding() == (31, 6)
    bands, rows_per_band = SimilarityConfig(recall=0.9, max_hashes=64).banding()
    # 3,000 pairs of sets with Jaccard similarity 0.8 (intersection of 80, union of 100).
    elements = np.random.default_rng(0).integers(0, 2**64, (3000, 100), np.uint64)
    bounds = ragged.lengths_to_bounds([90] * 3000)
    a, b = (
        band_hashes(sets.ravel(), bounds, bands, rows_per_band)
        for sets in (elements[:, :90], elements[:, 10:])
    )
    assert (a == b).any(axis=1).mean() == pytest.approx(
        1 - (1 - 0.8**rows_per_band) ** bands, abs=0.015
    )
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.1, max_hashes=8)


def test_similarity_threshold_is_inclusive(spark):
    docs = [(1, "a b c d e f g h"), (2, "a b c d e f g h i"), (3, "A B C D E F G")]
    assert collect_classes(
        jaccard.cluster_near_duplicates(corpora.table(spark, docs))
    ) == [(1, 1, 1), (2, 1, 1), (3, 3, 0)]


@pytest.mark.parametrize("block", [1024, 7])
def test_counts_each_edge_once_regardless_of_block_size(
    spark, as_if_large, monkeypatch, block
):
    monkeypatch.setattr(tiles, "BLOCK_DOCUMENTS", block)
    docs = make_near_duplicates()
    result_df = jaccard.cluster_near_duplicates(corpora.table(spark, docs))
    assert collect_classes(result_df) == brute_force.near_duplicate_classes(docs)


def test_keeps_one_document_per_cluster_with_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_DOCUMENTS", 7)
    docs = make_near_duplicates()
    representative_ids = {
        root for _, root, _ in brute_force.near_duplicate_classes(docs)
    }
    assert rows(jaccard.drop_near_duplicates(corpora.table(spark, docs))) == [
        doc for doc in docs if doc[0] in representative_ids
    ]


@pytest.mark.parametrize(("tight", "most_added"), [(True, 12), (False, 25)])
def test_pivot_cluster_includes_bucket_members_close_to_pivot(spark, tight, most_added):
    # The article has 100 n-grams, and each appended word adds one more.
    article = corpora.generate_text(1, 104)
    bucket_docs = [
        (n_added, f"{article} {corpora.generate_text(100 + n_added, n_added)}", 0)
        for n_added in range(40)
    ]
    with workspace() as stage:
        cluster_df = find_pivot_clusters(
            make_df(spark, "doc_id long, text string, crowd long", bucket_docs),
            SimilarityConfig(),
            tight,
            stage,
        )
        assert rows(cluster_df.select("doc_id")) == [
            (n_added,) for n_added in range(most_added + 1)
        ]


def test_representative_pairs_and_members_expand_to_all_similar_pairs(spark):
    docs = make_near_duplicates()
    pairs_df, members_df = jaccard.find_similar_pairs(corpora.table(spark, docs))
    similarities, representatives = {
        (a, b): similarity for a, b, similarity in rows(pairs_df)
    }, dict(rows(members_df))
    assert len(similarities) == pairs_df.count()
    similarities |= {(doc_id, doc_id): 1.0 for doc_id in representatives}
    pair_keys = {
        (a, b): tuple(sorted((representatives[a], representatives[b])))
        for a in representatives
        for b in representatives
        if a < b
    }
    assert {
        pair: similarities[key]
        for pair, key in pair_keys.items()
        if key in similarities
    } == brute_force.similar_pairs(docs)


def test_edge_case_rows(spark):
    docs = corpora.make_edge_case_documents()
    df = corpora.with_clashing_columns(corpora.table(spark, docs))
    expected = brute_force.near_duplicate_classes(docs)
    assert collect_classes(jaccard.cluster_near_duplicates(df)) == expected
    deduped_df = jaccard.drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {root for _, root, _ in expected}
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(i, i + 1) for i in range(40)] + [(300, i) for i in range(100, 200)] + [(7, 7)]
    )
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)]
    expected = brute_force.roots(list(range(500)), edges)
    with workspace() as stage:
        result = rows(
            find_connected_components(make_df(spark, "a long, b long", edges), stage)
        )
    assert result == [(node, root) for node, root in expected.items() if node != root]


def test_empty_input(spark):
    assert jaccard.drop_near_duplicates(corpora.table(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force.near_duplicate_classes(corpora.load_documents(data_dir))
    assert collect_classes(queries.near_duplicates(spark, data_dir)) == expected
