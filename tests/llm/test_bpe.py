import hashlib
import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tallyhouse.llm.tokens import TOKEN_DTYPE, read_tokenizer_definition, tokenizer_path
from tests.helpers import make_df
from tests.llm import corpora

CHARACTERS = " \n\t\xa0\u2003\u3000\x85\x1c'aes1!.,é×İΣ\u0301"
FRAGMENTS = [*CHARACTERS, "  ", "'ll", "aaaaa", "<|endoftext|>", "<|startoftext|>"]


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name):
    return bpe.BpeEncoder(read_tokenizer_definition(tokenizer_path(name))).cached()


def expected(name, text):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return np.array(ids, TOKEN_DTYPE).tobytes(), library(name).decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=15).map(
            "".join
        ),
        max_size=4,
    )
)
def test_encode_matches_reference_tokenizer(name, texts):
    assert encoder(name).encode(pa.array(texts, pa.string())).to_pylist() == [
        expected(name, text)[0] for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_edge_case_rows(spark, name):
    docs = [*corpora.make_edge_case_documents(), (20, "a  <|endoftext|> <|ENDOFTEXT|>")]
    path = tokenizer_path(name)
    df = corpora.with_clashing_columns(corpora.table(spark, docs), "ids")
    result = bpe.decode(bpe.encode(df, path), path).collect()
    assert [(bytes(row.ids), row.decoded) for row in result] == [
        expected(name, text) for _, text in docs
    ]
    corpora.assert_extra_columns_preserved(result)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    ids = [*library(BYTE_TOKENIZER).encode("a😀").ids[:-1], 999_999, 64]
    df = make_df(
        spark, "ids binary", [(np.array(ids, TOKEN_DTYPE).tobytes(),), (None,)]
    )
    result = bpe.decode(df, tokenizer_path(BYTE_TOKENIZER)).collect()
    assert [row.decoded for row in result] == [library(BYTE_TOKENIZER).decode(ids), ""]


def test_truncated_utf8_is_encoded_as_replacement_character(spark):
    result_df = bpe.encode(
        spark.sql("select string(x'61C3') as text"), tokenizer_path(BYTE_TOKENIZER)
    ).select("ids")
    assert result_df.first().ids == expected(BYTE_TOKENIZER, "a\ufffd")[0]


def test_text_is_not_split_when_pre_tokenizer_crosses_split_points():
    spec = json.loads(read_tokenizer_definition(tokenizer_path(BYTE_TOKENIZER)))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    text = "One, two.\nThree"
    definition = json.dumps(spec)
    ids = bpe.BpeEncoder(definition).cached().encode(pa.array([text]))[0].as_py()
    assert (
        np.frombuffer(ids, TOKEN_DTYPE).tolist()
        == Tokenizer.from_str(definition).encode(text).ids
    )


def test_rejects_unsupported_tokenizer_option(spark, tmp_path):
    spec = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text())
    spec["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="ignore_merges"):
        bpe.encode(corpora.table(spark, []), str(tmp_path / "other.json"))


def test_empty_input(spark):
    path = tokenizer_path(WORD_TOKENIZER)
    assert bpe.decode(bpe.encode(corpora.table(spark, []), path), path).collect() == []


def test_query_matches_reference_tokenizer(spark, small_dir):
    expected_rows = (
        (doc_id, *expected(WORD_TOKENIZER, text))
        for doc_id, text in corpora.load_documents(small_dir)
    )
    assert sorted(
        map(tuple, queries.token_round_trip(spark, small_dir).collect())
    ) == sorted(
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, ids, decoded in expected_rows
    )
