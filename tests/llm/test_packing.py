import math
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from tallyhouse.llm.packing_plan import plan_sequences
from tallyhouse.llm.tokens import TOKEN_DTYPE, tokenizer_path
from tests.llm import corpora


def pack_sequence_lengths(counts, capacity):
    patterns = plan_sequences(counts, capacity)
    return sorted(
        sorted(pattern.lengths.elements())
        for pattern in patterns
        for _ in range(pattern.sequences)
    )


def tokenize_into_pieces(df):
    return split_into_pieces(df, tokenizer_path(queries.BYTE_TOKENIZER), end_id=2)


def expected_pieces(docs):
    """Return a Counter of the expected ``(doc_id, piece, start, length, ids)`` tuples."""
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    pieces = Counter()
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_DTYPE,
        )
        ends = range(len(ids), 0, -1024)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces[doc_id, piece, start, end - start, ids[start:end].tobytes()] += 1
    return pieces


def get_sequence_lengths(assigned_pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and fit the capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(assigned_pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 1024
    return list(sequence_lengths.values())


def test_exact_fill_uses_fewer_sequences_than_best_fit():
    assert pack_sequence_lengths({5: 1, 4: 1, 3: 3, 2: 1}, 10) == [[2, 3, 5], [3, 3, 4]]
    assert pack_sequence_lengths({7: 2, 1: 6}, 10) == [[1, 1, 1, 7]] * 2


def test_falls_back_to_best_fit_without_exact_fill():
    assert pack_sequence_lengths({80: 1, 60: 1, 15: 1, 1: 2}, 100) == [
        [1, 1, 15, 80],
        [60],
    ]


def test_short_pieces_are_packed_with_long_pieces_first():
    assert pack_sequence_lengths({7: 5, 2: 5}, 10) == [[2, 7]] * 5


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_uses_every_piece_once_with_bounded_pattern_count(counts):
    patterns = plan_sequences(counts, 40)
    used_counts = Counter()
    for pattern in patterns:
        assert pattern.sequences > 0 and 0 < sum(pattern.lengths.elements()) <= 40
        used_counts.update(
            {
                length: count * pattern.sequences
                for length, count in pattern.lengths.items()
            }
        )
    assert used_counts == counts
    assert len(patterns) <= 40 * 40


def test_edge_case_rows(spark, as_if_large):
    docs = corpora.make_edge_case_documents() + [
        (100 + i, "the same length") for i in range(600)
    ]
    pieces_df = tokenize_into_pieces(
        corpora.with_clashing_columns(corpora.table(spark, docs), "length", "ids")
    )
    assigned_df = assign_pieces_to_sequences(
        corpora.with_clashing_columns(pieces_df, "offset", "salt", "count", "number")
    )
    result = assigned_df.collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in result) == expected_pieces(
        docs
    )
    corpora.assert_extra_columns_preserved(result)

    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(assigned_df).collect()
    }
    assert sorted(sequences) == list(range(len(get_sequence_lengths(result))))
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in result
    )


def test_empty_input(spark):
    assert (
        assemble_sequences(
            assign_pieces_to_sequences(tokenize_into_pieces(corpora.table(spark, [])))
        ).collect()
        == []
    )


def test_query_packs_all_tokens_into_near_minimal_sequence_count(spark, data_dir):
    result = queries.packed_pieces(spark, data_dir).collect()
    expected = expected_pieces(corpora.load_documents(data_dir))
    assert sorted(row[:5] for row in result) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    sequence_lengths = get_sequence_lengths(result)
    assert len(sequence_lengths) <= 1.005 * math.ceil(sum(sequence_lengths) / 1024)
