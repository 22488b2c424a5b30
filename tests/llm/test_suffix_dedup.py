import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, ragged
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.suffix_sort import Suffixes, make_exact_lcp, make_hashed_lcp
from tallyhouse.llm.texts import HASH_BASE
from tests.llm import brute_force, corpora


def normalize_results(result_rows):
    return sorted(
        (row.doc_id, bytes(row.kept), [tuple(span) for span in row.removed])
        for row in result_rows
    )


# A hash base of 1 forces collisions, since all anagrams hash to the same value.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=20), min_size=1, max_size=12),
        min_size=1,
        max_size=4,
    )
)
def test_suffix_sort_matches_string_sort_despite_hash_collisions(base, groups):
    strings = [string for group in groups for string in group]
    bounds = ragged.lengths_to_bounds([len(string) for string in strings])
    data = np.frombuffer("".join(strings).encode(), np.uint8)
    order, lcp = Suffixes(
        data,
        bounds[:-1],
        np.diff(bounds),
        ragged.lengths_to_bounds(list(map(len, groups))),
    ).sort(base)

    sorted_groups = [sorted(group) for group in groups]
    assert [strings[i] for i in order] == [
        string for group in sorted_groups for string in group
    ]
    assert lcp.tolist() == [
        len(os.path.commonprefix(group[i - 1 : i + 1])) if i else -1
        for group in sorted_groups
        for i in range(len(group))
    ]


def test_hashed_lcp_matches_exact_lcp():
    rng = np.random.default_rng(0)
    data = (rng.random(5000) < 0.02).astype(np.uint8)
    a = rng.integers(0, 4000, 2000)
    b = rng.integers(0, 4000, 2000)
    limit = rng.integers(0, 1000, 2000)
    assert (
        make_hashed_lcp(data, HASH_BASE)(a, b, limit)
        == make_exact_lcp(data)(a, b, limit)
    ).all()


def test_removes_all_occurrences_including_overlaps(spark):
    docs = [(1, "xxabcdyy"), (2, "abcd"), (3, "ab"), (4, "cdzzzzz"), (5, "wwww")]
    assert normalize_results(
        remove_repeated_bytes(corpora.table(spark, docs), min_bytes=4).collect()
    ) == [
        (1, b"xxyy", [(2, 6)]),
        (2, b"", [(0, 4)]),
        (3, b"ab", []),
        (4, b"cd", [(2, 7)]),
        (5, b"wwww", []),
    ]


def test_edge_case_documents(spark):
    docs = corpora.make_edge_case_documents()
    actual = remove_repeated_bytes(
        corpora.with_clashing_columns(corpora.table(spark, docs), "kept")
    ).collect()
    assert normalize_results(actual) == brute_force.without_repeated_bytes(docs, 200)
    corpora.assert_extra_columns_preserved(actual)


@pytest.mark.parametrize(
    ("width", "max_contexts"), [(2, 1000), (11, 1000), (13, 1000), (13, 30), (13, 0)]
)
def test_overlapping_documents_with_sorted_or_split_anchors(
    spark, as_if_large, width, max_contexts
):
    docs = corpora.make_overlapping_documents(width, ["a", "b"], "")
    actual = remove_repeated_bytes(
        corpora.table(spark, docs), min_bytes=width, max_contexts=max_contexts
    ).collect()
    assert normalize_results(actual) == brute_force.without_repeated_bytes(docs, width)


def test_empty_input(spark):
    assert remove_repeated_bytes(corpora.table(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    docs = corpora.load_documents(small_dir)
    doc_sizes = {
        doc_id: len(text.encode())
        for doc_id, text in brute_force.normalize_documents(docs)
    }
    assert sorted(map(tuple, queries.repeated_bytes(spark, small_dir).collect())) == [
        (
            doc_id,
            doc_sizes[doc_id],
            doc_sizes[doc_id] - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, deduped, spans in brute_force.without_repeated_bytes(docs, 200)
    ]
