"""Small synthetic corpora for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df
from tests.llm.brute_force import Documents

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "variant",
    "found",
    "record",
    "place",
    "hash",
    "run",
    "leader",
    "size",
    "copies",
    "a.b`c",
)


def generate_text(seed: int, length: int) -> str:
    """Generate ``length`` random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopéß", k=rng.randint(2, 9)))
        for _ in range(length)
    )


def apply_random_edits(text: str, seed: int, edits: int) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{seed}x{edit}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_edge_case_documents() -> Documents:
    """Build documents covering nulls, blanks, duplicate rows, extreme ids, periodic and very long texts, and shared content."""
    passage = generate_text(1, 70)
    article = generate_text(2, 400)
    return [
        (None, article),
        (-(2**63), f"{generate_text(3, 13)} {passage}"),
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c "),
        (3, article),
        (4, article),
        (5, apply_random_edits(article, 1, 3)),
        (6, article.replace(" ", " \n")),
        (7, f"{generate_text(4, 31)} {passage} {generate_text(5, 60)} {passage}"),
        (8, generate_text(6, 90)),
        (8, generate_text(6, 90)),
        (9, "a" * 5000),
        (10, "ha " * 700),
        (11, "ha " * 60),
        (12, generate_text(7, 200_000)),
        (13, "\x00 😀 漢字 é " * 40),
        (14, "two words"),
        (2**63 - 1, passage),
    ]


def make_overlapping_documents(
    seed: int, alphabet: list[str], separator: str
) -> Documents:
    """Generate heavily overlapping texts from a small alphabet. Some rows share an id."""
    rng = random.Random(seed)
    return [
        (rng.randrange(70), separator.join(rng.choices(alphabet, k=rng.randrange(60))))
        for _ in range(60)
    ]


def table(spark: SparkSession, docs: Documents) -> DataFrame:
    return make_df(spark, "doc_id long, text string", docs)


def with_clashing_columns(docs_df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the internal and given output columns, all set to ``mine``."""
    return docs_df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_columns)}
    )


def assert_extra_columns_preserved(result_rows: list) -> None:
    assert {row[name] for row in result_rows for name in INTERNAL_COLUMN_NAMES} == {
        "mine"
    }


def load_documents(data_dir: str) -> Documents:
    docs = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
