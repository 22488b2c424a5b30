"""Find exact duplicates by comparing *signatures* (``recipe``): the ordered ids of a text's content-defined chunks.

Chunk boundaries depend on content, so duplicates and shared passages produce the same chunks.
Chunks are hashed map-side. A text with a unique list of hashes has no duplicate, so its bytes are not shuffled.
For the remaining texts, each task sends its distinct chunks through one shuffle to check for hash collisions.
A chunk's id is its hash plus its index among the distinct chunks that share that hash.
After that only ids are shuffled, and equal signatures guarantee equal texts.
"""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    filter_and_dedup_by_key,
    bloom_filter_by_ids,
    join_doc_results,
)
from tallyhouse.llm.staging import Stage, keep, workspace
from tallyhouse.llm.texts import HASH_BASE, Texts, map_in_batches

# Rolling hash window before each cut point. Only a text's last chunk can be shorter, so it never spans two texts.
_WINDOW_BYTES = 16
_STRIDE = 2**16


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking and hashing settings. These affect the cost of deduplication, never the result.

    Attributes:
        usual_bytes: Mean distance between candidate cut points. Chunks range from 1/4 to 8 times this size.
        hash: Hashes a binary column using Spark's built-in functions.
    """

    usual_bytes: int = 2048
    hash: Callable[[Column], Column] = xxhash64

    def __post_init__(self) -> None:
        if self.usual_bytes < 4 * _WINDOW_BYTES:
            raise ValueError(f"usual_bytes must be at least {4 * _WINDOW_BYTES}")

    def chunks(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``chunk``, with its position (``number``) and ``hash``. An empty text has one chunk."""
        exploded = posexplode(self._map_chunks(lambda chunk: chunk)).alias(
            "number", "chunk"
        )
        chunks = select_keyed_texts(docs).select(*DOC_KEY, exploded)
        return chunks.withColumns(
            {"number": col("number").cast("long"), "hash": self.hash(col("chunk"))}
        )

    def recipes(self, docs: DataFrame) -> DataFrame:
        """Return one row per document, with its chunk hashes as ``recipe``. Different texts may collide."""
        return select_keyed_texts(docs).select(
            *DOC_KEY, self._map_chunks(self.hash).alias("recipe")
        )

    def _map_chunks(self, func: Callable[[Column], Column]) -> Column:
        """Apply ``func`` to each chunk of ``text`` and return the results as an array.

        The Python UDF returns only chunk spans. A worker that sends texts back while still receiving input
        can fill its socket buffers in both directions and deadlock the task.
        """
        compute_spans = partial(_compute_chunk_spans, usual_bytes=self.usual_bytes)

        @arrow_udf("array<struct<start: int, length: int>>")
        def chunk_spans(texts: pa.Array) -> pa.Array:
            return map_in_batches(compute_spans, texts)

        def transform_chunks(data: Column, spans: Column) -> Column:
            return transform(
                spans,
                lambda span: func(substring(data, span["start"] + 1, span["length"])),
            )

        # Passing the text as a lambda argument casts it to binary once instead of once per chunk.
        return zip_with(
            array(col("text").cast("binary")),
            array(chunk_spans("text")),
            transform_chunks,
        )[0]


def mark_exact_copies(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Add ``keep_id`` (the largest ``doc_id`` with identical text), ``group_size`` and ``kept``.

    Text is not normalised, except that null is treated as empty. Every row counts towards ``group_size``,
    including duplicate rows, and ``kept`` is true where ``doc_id`` equals ``keep_id``. Rows with a null
    ``doc_id`` are dropped.
    """

    def build_dedup_fields(match: Column) -> Column:
        keep_id = coalesce(match["keep_id"], col("doc_id"))
        group_size = coalesce(match["group_size"], lit(1))
        return struct(
            keep_id.alias("keep_id"),
            group_size.alias("group_size"),
            (keep_id == col("doc_id")).alias("kept"),
        )

    return join_doc_results(docs, _find_duplicates(docs, chunking), build_dedup_fields)


def drop_exact_copies(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return exactly one unmodified row per distinct text: the one that `mark_exact_copies` marks as ``kept``."""
    return filter_and_dedup_by_key(
        docs, _find_duplicates(docs, chunking).filter("doc_id != keep_id"), "anti"
    )


def _find_duplicates(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` per `DOC_KEY` for texts that occur more than once."""
    with workspace() as stage:
        candidates = keep(
            _find_duplicate_signatures(
                chunking.recipes(docs).withColumn("rows", lit(1)), stage
            ),
            "exact-copies",
        )
        chunks = chunking.chunks(bloom_filter_by_ids(docs, candidates))
        chunks_by_hash = chunks.groupBy("hash").agg(
            sort_array(collect_set("chunk")).alias("rivals")
        )
        collisions = stage(chunks_by_hash.filter(size("rivals") > 1))
        if collisions.isEmpty():
            return candidates
        return keep(
            _find_duplicate_signatures(
                _build_verified_signatures(chunks, collisions), stage
            ),
            "exact-copies",
        )


def _build_verified_signatures(chunks: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return the row count (``rows``) and a collision-free signature (``recipe``) per `DOC_KEY`."""
    collision_index = coalesce(array_position("rivals", col("chunk")), lit(0))
    chunk_entry = struct(
        "number", struct("hash", collision_index.alias("rival")).alias("identifier")
    )
    return (
        chunks.join(collisions, "hash", "left")
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_set(chunk_entry))["identifier"].alias("recipe"),
            count_if(col("number") == 0).alias("rows"),
        )
    )


def _find_duplicate_signatures(signatures: DataFrame, stage: Stage) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` per `DOC_KEY` for signatures shared by more than one row."""
    # Spark sorts integers much faster than arrays, so put a hash first in the join key.
    signatures = stage(signatures.withColumn("lead", F.hash("recipe")))
    join_keys = ["lead", "recipe"]
    groups = signatures.groupBy(join_keys).agg(
        F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    duplicates = signatures.join(stage(groups.filter("group_size > 1")), join_keys)
    return duplicates.select(*DOC_KEY, "keep_id", "group_size").dropDuplicates(
        list(DOC_KEY)
    )


def _find_cut_candidates(data: np.ndarray, usual_bytes: int) -> list[int]:
    """Return the offsets where the rolling hash of the preceding bytes is below a threshold, plus the end offset."""
    cut_points = []
    for block_start in range(0, len(data) - _WINDOW_BYTES, _STRIDE):
        # Use 32-bit hashes: unlike 64-bit ones, they have SIMD multiplication on all common processors.
        hashes = data[block_start : block_start + _STRIDE + _WINDOW_BYTES - 1].astype(
            np.uint32
        )
        window_size = 1
        while window_size < _WINDOW_BYTES:
            combined = hashes[:-window_size] * np.uint32(
                pow(HASH_BASE, window_size, 2**32)
            )
            combined += hashes[window_size:]
            hashes, window_size = combined, window_size * 2
        hashes *= np.uint32(HASH_BASE % 2**32)
        cut_points += (
            np.flatnonzero(hashes < 2**32 // usual_bytes) + block_start + _WINDOW_BYTES
        ).tolist()
    return [*cut_points, len(data)]


def _compute_chunk_spans(column: pa.Array, usual_bytes: int) -> pa.Array:
    """Return the ``start`` and ``length`` of each text's chunks, in bytes."""
    min_bytes = usual_bytes // 4
    max_bytes = usual_bytes * 8
    texts = Texts.of(column)
    cut_candidates = _find_cut_candidates(texts.data, usual_bytes)
    cut_points, bounds = [0], [0]
    for position, end in pairwise(texts.bounds.tolist()):
        if position == end:
            cut_points.append(end)
        while position < end:
            next_candidate = cut_candidates[
                bisect_left(cut_candidates, min(position + min_bytes, end))
            ]
            position = min(next_candidate, position + max_bytes, end)
            cut_points.append(position)
        bounds.append(len(cut_points) - 1)
    starts = cut_points[:-1] - np.repeat(texts.bounds[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), np.diff(cut_points).astype(np.int32)],
        ["start", "length"],
    )
    return pa.ListArray.from_arrays(bounds, spans)
