import pytest
from pyspark.sql.functions import length

from tallyhouse.llm import queries, sql
from tallyhouse.llm.documents import bloom_filter_by_ids
from tallyhouse.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_copies,
    mark_exact_copies,
)
from tests.helpers import (
    assert_matches_sql,
    get_python_bytes_returned,
    measure_shuffle_bytes,
    make_df,
    rows,
)
from tests.llm import brute_force, corpora

COLLIDING_CHUNKING = ChunkingConfig(64, lambda chunk: length(chunk) % 2)


def expected_duplicate_flags(docs):
    docs = brute_force.normalize_documents(docs)
    groups = [
        (doc_id, [other_id for other_id, other_text in docs if other_text == text])
        for doc_id, text in docs
    ]
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids)) for doc_id, ids in groups
    )


def marks(result_rows):
    return sorted(
        (row.doc_id, row.keep_id, row.group_size, row.kept) for row in result_rows
    )


def test_edge_case_rows(spark):
    docs = corpora.make_edge_case_documents()
    result = mark_exact_copies(
        corpora.with_clashing_columns(corpora.table(spark, docs), "kept", "keep_id")
    ).collect()
    assert marks(result) == expected_duplicate_flags(docs)
    corpora.assert_extra_columns_preserved(result)


def test_hash_collisions_do_not_merge_different_texts(spark, as_if_large):
    article = corpora.generate_text(1, 200)
    docs = [
        (1, article),
        (2, article),
        (3, article[:-1] + "?"),
        (4, "ab"),
        (5, "ba"),
        (5, "ab"),
        (6, article[::-1]),
    ]
    assert marks(
        mark_exact_copies(corpora.table(spark, docs), COLLIDING_CHUNKING).collect()
    ) == expected_duplicate_flags(docs)


def test_python_workers_do_not_return_text_to_jvm(spark):
    docs = [(doc_id, corpora.generate_text(doc_id, 10_000)) for doc_id in range(10)]
    chunks_df = ChunkingConfig().chunks(corpora.table(spark, docs))
    total_bytes = sum(len(row.chunk) for row in chunks_df.collect())
    assert total_bytes == sum(len(text.encode()) for _, text in docs)
    assert 0 < get_python_bytes_returned(chunks_df) < total_bytes / 20


def test_unique_texts_are_not_shuffled(spark, as_if_large):
    docs = [(doc_id, corpora.generate_text(doc_id % 97, 3000)) for doc_id in range(100)]
    df, result = corpora.table(spark, docs), []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: result.extend(mark_exact_copies(df).drop("text").collect())
    )
    assert marks(result) == expected_duplicate_flags(docs)
    assert 0 < shuffle_bytes < sum(len(text.encode()) for _, text in docs) / 5


def test_resolves_hash_collisions_among_unique_texts_and_duplicate_rows(
    spark, as_if_large
):
    docs = [
        (1, "ab"),
        (1, "ab"),
        (2, "ba"),
        (3, "ab"),
        (3, "alone"),
        (4, "cde"),
        (5, "edc"),
        (6, None),
        (7, ""),
    ]
    result = mark_exact_copies(
        corpora.table(spark, docs), ChunkingConfig(hash=length)
    ).collect()
    assert marks(result) == expected_duplicate_flags(docs)


def test_bloom_filter_has_no_false_negatives_when_overloaded(spark):
    docs_df = spark.range(-1000, 1000).selectExpr(
        "int(id) doc_id", "'mine' word", "'mine' bits"
    )
    ids_df = spark.range(-1000, 1000, 10).toDF("doc_id")
    expected = rows(docs_df.filter("doc_id % 10 = 0"))
    assert rows(bloom_filter_by_ids(docs_df, ids_df)) == expected
    assert set(rows(bloom_filter_by_ids(docs_df, ids_df, words=4))) > set(expected)


def test_chunk_boundaries_do_not_depend_on_preceding_rows(spark):
    article = corpora.generate_text(1, 25_000)
    docs_df = corpora.table(
        spark, [(1, article), (2, "odd"), (3, article), (4, ""), (5, article)]
    ).coalesce(1)
    recipes = {
        row.doc_id: row.recipe for row in ChunkingConfig(64).recipes(docs_df).collect()
    }
    assert recipes[1] == recipes[3] == recipes[5] and len(recipes[1]) > 1000


def test_chunks_reconstruct_text_and_are_stable_under_insertion(spark):
    article = corpora.generate_text(1, 3000)
    result = (
        ChunkingConfig(256)
        .chunks(corpora.table(spark, [(1, article), (2, "new " + article)]))
        .sort("number")
        .collect()
    )
    before, after = (
        [bytes(row.chunk) for row in result if row.doc_id == doc_id]
        for doc_id in (1, 2)
    )
    assert b"".join(before) == article.encode()
    assert all(64 <= len(chunk) <= 2048 for chunk in before[:-1])
    assert len(before) > 30 and len(set(before) - set(after)) <= 3


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    docs = [
        (1, "a", "x"),
        (2, "a", "z"),
        (2, "a", "y"),
        (2, "b", "x"),
        (3, "", "x"),
        (4, None, None),
        (None, "c", "x"),
    ]
    df = make_df(spark, "doc_id int, text string, variant string", docs)
    assert rows(drop_exact_copies(df)) == [
        (2, "a", "y"),
        (2, "b", "x"),
        (4, None, None),
    ]


@pytest.mark.parametrize("operator", [mark_exact_copies, drop_exact_copies])
def test_empty_input(spark, operator):
    assert operator(corpora.table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), sql.EXACT_COPIES, data_dir
    )
