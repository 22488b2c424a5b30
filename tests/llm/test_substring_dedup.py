import pytest

from tallyhouse.llm import block_index, queries, sql, substring_dedup
from tallyhouse.llm.documents import select_keyed_texts
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tests.helpers import assert_matches_sql
from tests.llm import brute_force, corpora


def normalize_results(result_rows):
    return sorted(
        (
            row.doc_id,
            row.n_words,
            brute_force.words(row.text),
            [tuple(span) for span in row.removed],
        )
        for row in result_rows
    )


def test_keeps_passage_in_first_document_and_preserves_other_whitespace(spark):
    docs = [
        (1, " a b c\n"),
        (2, "x\ta  b\nc y\n"),
        (3, "p q r p q r"),
        (4, "a b"),
        (5, "A b c"),
        (6, "z a b c "),
    ]
    result = remove_repeated_passages(corpora.table(spark, docs), min_words=3).collect()
    assert sorted((row.doc_id, row.text) for row in result) == [
        *docs[:1],
        (2, "x\ty\n"),
        *docs[2:5],
        (6, "z "),
    ]


def test_detects_duplicate_when_block_first_appears_in_different_context(spark):
    docs = [(1, "p p p d e f q q q"), (2, "a b c d e f g h i"), (3, "c d e f g")]
    result = remove_repeated_passages(corpora.table(spark, docs), min_words=5).collect()
    assert sorted((row.doc_id, row.text) for row in result) == [*docs[:2], (3, "")]


def test_edge_case_rows(spark):
    docs = corpora.make_edge_case_documents()
    result = remove_repeated_passages(
        corpora.with_clashing_columns(corpora.table(spark, docs), "removed")
    ).collect()
    assert normalize_results(result) == brute_force.without_repeated_passages(docs, 50)
    corpora.assert_extra_columns_preserved(result)


@pytest.mark.parametrize(("width", "popular"), [(1, 1), (8, 1000), (11, 0), (12, 30)])
def test_overlapping_texts_match_brute_force_regardless_of_broadcast_limit(
    spark, as_if_large, monkeypatch, width, popular
):
    monkeypatch.setattr(substring_dedup, "POPULAR_COPIES", 1)
    monkeypatch.setattr(substring_dedup, "POPULAR_BLOCKS", popular)
    docs = corpora.make_overlapping_documents(width, ["a", "b" * 40], " ")
    result = remove_repeated_passages(
        corpora.table(spark, docs), min_words=width
    ).collect()
    assert normalize_results(result) == brute_force.without_repeated_passages(
        docs, width
    )


def test_hot_key_is_spread_across_partitions_and_matches_once_per_probe(spark):
    texts_df = select_keyed_texts(
        corpora.table(
            spark, [(i, "zz " * 100 + corpora.generate_text(i, 10)) for i in range(200)]
        )
    )
    index = block_index.build_index(texts_df, 25)
    assert block_index._plan_partitions(texts_df, index, 25).bounds[-1] >= 8 + 5
    assert (
        block_index.probe_index(texts_df, index, 25).filter("doc_id > 0").count()
        == 199 * 76
    )


def test_empty_input(spark):
    assert remove_repeated_passages(corpora.table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, data_dir), sql.REPEATED_PASSAGES, data_dir
    )
