"""Corpus pipeline: quality-filter raw documents, deduplicate them in three passes and pack training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents`` and ``labels`` as Parquet.
Every stage except the last preserves the input columns. Null text is treated as empty throughout, and
empty input produces empty output. See ``tallyhouse/llm/README.md``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.exact_dedup import drop_exact_copies
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.packing import split_into_pieces, assign_pieces_to_sequences
from tallyhouse.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    ratings_from_labels,
)
from tallyhouse.llm.queries import BYTE_TOKENIZER, END_OF_DOCUMENT_ID, read
from tallyhouse.llm.staging import keep, workspace
from tallyhouse.llm.substring_dedup import drop_repeated_passages
from tallyhouse.llm.tokens import tokenizer_path


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that a model trained on ``labels`` classifies as junk or toxic. Without labels, keep all rows."""
    return filter_by_quality(
        docs,
        fit_quality_model(docs, ratings_from_labels(read(spark, sf_dir, "labels"))),
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest ``doc_id``. Rows with a null id are dropped."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_shared_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each 50-word passage only in its first document, update ``n_chars`` and drop documents left empty."""
    deduped_df = drop_repeated_passages(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 1,024-token sequence."""
    return assign_pieces_to_sequences(
        split_into_pieces(
            docs, tokenizer_path(BYTE_TOKENIZER), end_id=END_OF_DOCUMENT_ID
        )
    )


STAGES = [
    ("quality_classifier", select_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("substring_dedup", remove_shared_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read(spark, sf_dir, "documents")
    *filter_stages, (final_stage_name, final_stage_fn) = STAGES
    with workspace() as materialize:
        for _, stage_fn in filter_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return keep(final_stage_fn(spark, docs, sf_dir), final_stage_name)
