"""Bin-pack tokenized documents into training sequences, splitting only those that exceed the capacity.

`split_into_pieces` tokenizes and splits documents, `assign_pieces_to_sequences` gives each piece a
sequence and offset, and `assemble_sequences` concatenates the pieces. The plan (see `packing_plan`)
is computed for the whole corpus from a histogram of piece lengths, and each piece is mapped to a
slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyhouse.functions.columns import column
from tallyhouse.llm import ragged
from tallyhouse.llm.documents import limit_arrow_batch_size, valid_utf8_text
from tallyhouse.llm.packing_plan import PackingPattern, plan_sequences
from tallyhouse.llm.staging import keep, get_shuffle_partitions
from tallyhouse.llm.texts import Texts, slice_by_bytes
from tallyhouse.llm.tokens import (
    ENCODE_BATCH_BYTES,
    TOKEN_DTYPE,
    WordCache,
    serialize_token_ids,
    load_tokenizer,
    broadcast_word_cache,
    read_tokenizer_definition,
)

_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 64 * 2**20


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and binary ``ids``.

    ``end_id`` is appended to each document's tokens, so a null or empty text yields one piece of length 1.
    Longer documents are split into pieces of ``capacity`` tokens; only the first piece may be shorter. All
    rows are processed, including duplicates and rows with a null ``doc_id``. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_cache = broadcast_word_cache(
        docs.sparkSession,
        read_tokenizer_definition(tokenizer_file),
        _build_cached_tokenizer,
    )

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], ENCODE_BATCH_BYTES):
                yield _build_piece_batch(
                    batch["doc_id"][rows],
                    get_cache().encode(batch["text"][rows]),
                    end_id,
                    capacity,
                )

    texts = limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    return keep(
        texts.mapInArrow(
            tokenize_and_split,
            "doc_id long, piece int, start long, length long, ids binary",
        ),
        "pieces",
    )


def assign_pieces_to_sequences(pieces: DataFrame, *, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of `split_into_pieces`. Both are 0-based and contiguous."""
    spark = pieces.sparkSession
    # Lengths can be heavily skewed, so rank within salted buckets and add each bucket's cumulative offset.
    sort_key = xxhash64("doc_id", "piece", "ids")
    salt = pmod(xxhash64("doc_id", "piece"), lit(get_shuffle_partitions(spark)))
    bucket_counts = keep(
        pieces.groupBy("length", salt.alias("salt")).count(), "piece-counts"
    )
    slots = _build_slot_table(
        spark,
        plan_sequences(
            dict(bucket_counts.groupBy("length").sum("count").collect()), capacity
        ),
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")

    # Alias each input column separately to avoid name collisions while letting Spark prune unused ids before the shuffle.
    passthrough_columns = {
        f"carried{index}": name
        for index, name in enumerate(pieces.drop("sequence_id", "offset").columns)
    }
    salted = pieces.select(
        "length",
        salt.alias("salt"),
        sort_key.alias("order"),
        *(column(name).alias(alias) for alias, name in passthrough_columns.items()),
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("order")) - 1
    )
    ranked = salted.withColumn("number", rank_in_bucket).join(
        bucket_counts.withColumn("earlier", bucket_offset), ["length", "salt"]
    )
    rank_in_slot = col("earlier") + col("number") - col("first_rank")
    assigned = ranked.join(broadcast(slots), "length").filter(
        (rank_in_slot >= 0) & (rank_in_slot < col("pieces"))
    )
    return assigned.select(
        *(col(alias).alias(name) for alias, name in passthrough_columns.items()),
        (col("first_sequence") + call_function("div", rank_in_slot, col("each"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + rank_in_slot % col("each") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated binary ``ids``, ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return assigned_pieces.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _build_slot_table(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build a lookup table with one row per pattern and length, giving its rank range and starting sequence and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, pieces_per_sequence in pattern.lengths.items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    pieces_per_sequence * pattern.sequences,
                    pieces_per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += pieces_per_sequence * pattern.sequences
            offset += pieces_per_sequence * length
        sequence_id += pattern.sequences
    column_names = [
        "length",
        "first_rank",
        "pieces",
        "each",
        "first_sequence",
        "first_offset",
    ]
    return spark.createDataFrame(
        pa.table(
            list(np.array(slots, np.int64).reshape(-1, len(column_names)).T),
            column_names,
        )
    )


def _build_cached_tokenizer(definition: str) -> WordCache:
    tokenizer = load_tokenizer(definition)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return WordCache(partial(_encode_parts, tokenizer), added_tokens, _MAX_CACHE_BYTES)


def _encode_parts(tokenizer: Tokenizer, parts: list[str]) -> pa.Array:
    ids, token_counts = [], [np.zeros(0, np.int64)]
    for start in range(0, len(parts), _WORDS_PER_CALL):
        batch = parts[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        token_counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return serialize_token_ids(
        np.array(ids, TOKEN_DTYPE),
        ragged.lengths_to_bounds(np.concatenate(token_counts)),
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.Array, end_id: int, capacity: int
) -> pa.RecordBatch:
    tokens = Texts.of(encoded)
    doc_ends = tokens.bounds[1:] // TOKEN_DTYPE.itemsize
    ids = np.insert(tokens.data.view(TOKEN_DTYPE), doc_ends, end_id)
    doc_lengths = np.diff(doc_ends, prepend=0) + 1
    num_extra_pieces, remainder = np.divmod(doc_lengths - 1, capacity)
    bounds = ragged.lengths_to_bounds(num_extra_pieces + 1)
    doc_index = ragged.parent_indices(bounds)
    piece_index = np.arange(len(doc_index)) - bounds[doc_index]
    length = np.where(piece_index == 0, remainder[doc_index] + 1, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": remainder[doc_index] + 1 + piece_index * capacity - length,
            "length": length,
            "ids": serialize_token_ids(ids, ragged.lengths_to_bounds(length)),
        }
    )
