"""Queries that run each operator on its full table with production parameters, given ``(spark, data_dir)``.

Large outputs such as texts and token ids are reduced to digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    crc32,
    flatten,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tallyhouse.llm import bpe, chat_template
from tallyhouse.llm.chat import turns_to_messages, format_conversations
from tallyhouse.llm.documents import text
from tallyhouse.llm.exact_dedup import mark_exact_copies
from tallyhouse.llm.jaccard import cluster_near_duplicates
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.neighbours import VectorIndex
from tallyhouse.llm.packing import split_into_pieces, assign_pieces_to_sequences
from tallyhouse.llm.quality import (
    JUNK,
    fit_quality_model,
    grade_documents,
    ratings_from_labels,
    tail_probability,
)
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.tokens import tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``data_dir/name.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id of the document retained from its group of exact duplicates."""
    docs = read(spark, data_dir, "documents").withColumn(
        "text_sha256", sha2(text(), 256)
    )
    return mark_exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, using 5-word shingles and Jaccard threshold 0.8."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize removed and retained text per document, keeping each 50-word passage only in its first document."""
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize removed and retained bytes per document after removing every duplicated 200-byte substring."""
    return remove_repeated_bytes(read(spark, data_dir, "documents")).select(
        "doc_id",
        (length("kept") + _total_span_length("removed")).alias("n_bytes"),
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and probability of being clean, from a model trained on ``labels``.

    ``not_toxic_probability`` is the probability of being either clean or non-toxic junk.
    """
    docs = read(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, ratings_from_labels(read(spark, data_dir, "labels"))
    )
    not_toxic_prob = tail_probability(model, col("score"), JUNK).alias(
        "not_toxic_probability"
    )
    graded = grade_documents(docs, model)
    return graded.select(
        "doc_id", "keep", "score", "expected_grade", "tail_probability", not_toxic_prob
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licences and their openness, and where it names the MIT, Apache or General Public License."""
    base_mentions = F.filter("mentions", lambda mention: mention["kind"] == "base")
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_mentions).cast("long").alias("n_base"),
        array_min(base_mentions["word"]).alias("first_word"),
        array_max(base_mentions["word"]).alias("last_word"),
        array_join(
            array_sort(array_distinct(flatten(base_mentions["labels"]))), ","
        ).alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the word-level tokenizer, then decode it again."""
    path = tokenizer_path(WORD_TOKENIZER)
    return bpe.decode(
        bpe.encode(read(spark, data_dir, "documents"), path), path
    ).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into sequences of 1,024 byte-level tokens."""
    pieces = split_into_pieces(
        read(spark, data_dir, "documents"),
        tokenizer_path(BYTE_TOKENIZER),
        end_id=END_OF_DOCUMENT_ID,
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids"))
    ).drop("ids")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format a log of turns and summarize each conversation using only its formatted text and loss mask."""
    parsed = format_conversations(turns_to_messages(turns)).select(
        "conv_id",
        "formatted",
        chat_template.parse_turns(col("formatted")).alias("turns"),
        array_join(
            chat_template.extract_masked_texts(col("formatted"), col("loss_spans")), ""
        ).alias("loss"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
