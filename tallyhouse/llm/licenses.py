"""Detect license notices and SPDX tags in full documents with a single Aho-Corasick pass and no shuffle.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A notice
matches wherever its words appear consecutively, regardless of the separators between them.
"""

import re
from collections.abc import Iterator
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    flatten,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.documents import limit_arrow_batch_size, text, expand_struct
from tallyhouse.llm.license_terms import (
    BASE_NOTICES,
    NOTICES,
    OPENNESS_SCORES,
    evaluate_spdx_expression,
)
from tallyhouse.llm.texts import CASE_FOLD_TABLE, map_in_batches

_SCAN_SCHEMA = """
    n_words long,
    mentions array<struct<word: long, kind: string, phrase: string, labels: array<string>, openness: double>>
"""

_SPDX_TAG_WORDS = "spdx license identifier"
_SPDX_TAG_PATTERN = re.compile(
    rb"spdx-license-identifier:([-\w.+:() \t]*)", re.IGNORECASE
)


def scan_licenses(docs: DataFrame, *, default_score: float = 0.5) -> DataFrame:
    """Scan each document for licenses and add ``n_words``, ``mentions``, ``labels`` and ``score`` columns.

    Each mention has the index of its first ``word``, its ``kind`` (``base``, ``notice`` or ``tag``), the
    ``phrase`` or expression, its ``labels`` and its ``openness``. Notices nested in a longer match are dropped,
    except base notices, which are kept with a null openness. Malformed tags are labeled ``unknown``.

    ``labels`` holds the sorted, distinct labels of all mentions. ``score`` is the minimum openness of the
    tags, falling back to that of the notices and then to ``default_score`` (e.g. for null or empty text).
    Rows are scanned independently, so duplicate rows and null ids are preserved.
    """
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for phrase in (*NOTICES, _SPDX_TAG_WORDS):
            automaton.add_word(f" {phrase} ", phrase)
        automaton.make_automaton()
        for column in batches:
            yield map_in_batches(partial(_scan_texts, automaton, arrow_type), column)

    def min_openness(is_tag: bool) -> Column:
        return array_min(
            F.filter("mentions", lambda mention: (mention["kind"] == "tag") == is_tag)[
                "openness"
            ]
        )

    return expand_struct(
        limit_arrow_batch_size(docs), scan.asNondeterministic()(text())
    ).withColumns(
        {
            "labels": array_sort(array_distinct(flatten(col("mentions")["labels"]))),
            "score": coalesce(
                min_openness(True), min_openness(False), lit(default_score)
            ),
        }
    )


def _scan_texts(
    automaton: ahocorasick.Automaton, arrow_type: pa.DataType, column: pa.Array
) -> pa.Array:
    return pa.array(
        [
            _scan_document(automaton, raw_text)
            for raw_text in column.cast(pa.binary()).to_pylist()
        ],
        arrow_type,
    )


def _scan_document(
    automaton: ahocorasick.Automaton, raw_text: bytes
) -> tuple[int, list[tuple]]:
    folded_text = raw_text.translate(CASE_FOLD_TABLE)
    words = folded_text.split()
    normalized_text = b" ".join([b"", *words, b""]).decode("latin-1")
    # Sort by start offset, longest first, so each match precedes the matches nested in it.
    matches = sorted(
        (end - len(phrase) - 1, -end, phrase)
        for end, phrase in automaton.iter(normalized_text)
    )

    mentions = []
    tag_word_indices = set()
    word_index = 0
    prev_start = 0
    max_end = 0
    for start, negative_end, phrase in matches:
        word_index = word_index + normalized_text.count(" ", prev_start, start)
        prev_start = start
        is_nested = -negative_end <= max_end
        max_end = max(max_end, -negative_end)
        if phrase == _SPDX_TAG_WORDS:
            tag_word_indices.add(word_index)
        elif phrase in BASE_NOTICES or not is_nested:
            kind = "base" if phrase in BASE_NOTICES else "notice"
            label = NOTICES[phrase]
            mentions.append(
                (
                    word_index,
                    kind,
                    phrase,
                    [label],
                    None if is_nested else OPENNESS_SCORES[label],
                )
            )
    return len(words), sorted(
        [*mentions, *_parse_spdx_tags(raw_text, folded_text, tag_word_indices)],
        key=lambda mention: mention[0],
    )


def _parse_spdx_tags(
    raw_text: bytes, folded_text: bytes, tag_word_indices: set[int]
) -> Iterator[tuple]:
    """Parse the SPDX tags at the given word indices from the raw text, which still has its parentheses."""
    prev_tag_end = 0
    for word_index, match in enumerate(
        re.finditer(rb"[^ ]+", folded_text) if tag_word_indices else ()
    ):
        if (
            word_index in tag_word_indices
            and match.start() >= prev_tag_end
            and (tag := _SPDX_TAG_PATTERN.match(raw_text, match.start()))
        ):
            expression = tag[1].decode().strip(" \t.-")
            prev_tag_end = tag.end()
            try:
                terms = evaluate_spdx_expression(expression)
            except ValueError:
                terms = evaluate_spdx_expression("unknown")
            yield word_index, "tag", expression, sorted(terms.families), terms.openness
