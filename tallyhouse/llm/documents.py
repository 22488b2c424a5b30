"""Schema conventions and helpers shared by all document operators.

A documents DataFrame has an integer ``doc_id`` and a string ``text``. Null text is treated as empty.
Other columns pass through, unless an operator overwrites them with an output column of the same name.
Operators may scan their input several times, so the input must be deterministic.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    to_json,
    xxhash64,
)

from tallyhouse.functions.columns import column

# Composite key that identifies rows without carrying their text. The variant only matters for duplicate doc_ids.
DOC_KEY = ("doc_id", "variant")
DOC_KEY_SCHEMA = "doc_id long, variant int"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 1% at three million ids.
_BLOOM_FILTER_WORDS = 2**19


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at 4 MiB unless it is already configured, and return ``docs`` unchanged.

    Spark's default of 64 MiB suits short rows. Documents fill it, and each task then holds several
    off-heap copies of a batch.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return docs


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text` with invalid UTF-8 bytes replaced by U+FFFD, for character-level operators."""
    return make_valid_utf8(text())


def text_variant() -> Column:
    """Return the text hash used as the ``variant`` part of `DOC_KEY`."""
    return F.hash(text())


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``. Cross-document operators exclude these rows."""
    return docs.filter(col("doc_id").isNotNull())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY` and ``text`` from the rows with a non-null ``doc_id``."""
    valid_docs = limit_arrow_batch_size(drop_null_ids(docs))
    return valid_docs.select(
        col("doc_id").cast("long"),
        text_variant().alias("variant"),
        text().alias("text"),
    )


def bloom_filter_by_ids(
    docs: DataFrame, ids: DataFrame, words: int = _BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, plus some false positives, without shuffling any text.

    Only a Bloom filter of at most ``words`` 64-bit words is broadcast. More ids mean more false positives.
    """
    doc_id = col("doc_id").cast("long")
    word_index = pmod(xxhash64(doc_id), lit(words))
    bitmask = lit(0)
    for seed in range(3):
        bit_index = pmod(F.hash(doc_id, lit(seed)), lit(64))
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    word_col = unique_column_name(docs, "word")
    bits_col = unique_column_name(docs, "bits")
    bloom = ids.groupBy(word_index.alias(word_col)).agg(bit_or(bitmask).alias(bits_col))
    return docs.join(
        broadcast(bloom),
        (word_index == col(word_col)) & (bitmask.bitwiseAND(col(bits_col)) == bitmask),
        "semi",
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, prefixed with underscores as needed to avoid colliding with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct only once."""
    struct_col = unique_column_name(df, "record")
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def join_doc_results(
    docs: DataFrame, results: DataFrame, derive_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` to the documents with a non-null id, and add the fields built by ``derive_fields``.

    ``results`` has at most one row per `DOC_KEY`. ``derive_fields`` receives that row as a struct, or null if unmatched.
    """
    variant_col = unique_column_name(docs, "variant")
    match_col = unique_column_name(docs, "found")
    return expand_struct(
        _join_on_doc_key(docs, variant_col, results, match_col, "left"),
        derive_fields(col(match_col)),
    ).drop(variant_col, match_col)


def filter_and_dedup_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Deduplicate documents by `DOC_KEY` and keep those that are (``semi``) or are not (``anti``) in ``keys``.

    Rows with a null ``doc_id`` are dropped. Among rows that differ only in non-key columns, the one whose
    JSON representation sorts first is kept.
    """
    variant_col = unique_column_name(docs, "variant")
    row_number_col = unique_column_name(docs, "place")
    non_text_columns = [column(name) for name in docs.columns if name.lower() != "text"]
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", variant_col).orderBy(
            to_json(F.struct(*non_text_columns))
        )
    )
    deduplicated = (
        docs.withColumn(variant_col, text_variant())
        .withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return _join_on_doc_key(
        deduplicated,
        variant_col,
        keys.select(*DOC_KEY),
        unique_column_name(docs, "found"),
        how,
    ).drop(variant_col)


def _join_on_doc_key(
    docs: DataFrame, variant_col: str, right_df: DataFrame, match_col: str, how: str
) -> DataFrame:
    """Join on `DOC_KEY`. The variant is precomputed as ``variant_col`` so that otherwise unused text is not shuffled."""
    keyed_docs = (
        docs
        if variant_col in docs.columns
        else docs.withColumn(variant_col, text_variant())
    )
    join_condition = (col("doc_id") == col(match_col)["doc_id"]) & (
        col(variant_col) == col(match_col)["variant"]
    )
    return drop_null_ids(keyed_docs).join(
        right_df.select(F.struct("*").alias(match_col)), join_condition, how
    )
