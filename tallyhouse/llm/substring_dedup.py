"""Deduplicate passages that already appear in an earlier document, using an index of fixed-size word blocks.

Every 50-word *window* fully contains a 25-word block of the first document it appears in. The steps are:

1. Index the non-overlapping blocks of all documents and probe the index with every rolling 25-word
   window (`block_index`). Only a block's earliest occurrence is indexed, so a passage shared by a
   million documents produces a million hits rather than one per document pair.
2. Join each matched block and its two neighbours to the probing document, then extend the hit word
   by word in both directions. Overlapping extensions merge into maximal exact repeats.
3. A *contested* block also occurs elsewhere with different surrounding words. Windows around it that the
   extension did not cover are *unresolved* in every document that has them, and are compared by digest.

Boilerplate is indexed at every alignment, so each of its words produces a hit. A bounded number of the most
frequent (hot) blocks is therefore broadcast, then probed and extended map-side.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    collect_set,
    desc,
    exists,
    explode,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm import ragged
from tallyhouse.llm.block_index import build_index, probe_index, compute_probe_hashes
from tallyhouse.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    unique_column_name,
    select_keyed_texts,
    text,
    join_doc_results,
)
from tallyhouse.llm.staging import Stage, keep, workspace
from tallyhouse.llm.texts import (
    Texts,
    Words,
    split_batches,
    map_in_batches,
    splitmix64,
    rolling_hashes,
    find_window_starts,
)

# The role a block plays for a document. If several apply, the highest value takes precedence.
_NEIGHBOUR, _HIT, _CONTESTED_HIT = range(3)

# A hot block has at least POPULAR_COPIES copies. The other two limits cap the broadcast at 16 MiB.
POPULAR_COPIES = 16
POPULAR_BLOCKS = 4096
_POPULAR_BYTES = 4096


def remove_repeated_passages(docs: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Remove every passage of ``min_words`` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Matching uses the original input.
    Passages that repeat only within a document, or among rows with the same ``doc_id``, are kept.

    Replaces ``text`` with the remaining text: each word is removed with its trailing whitespace, and the
    rest is unchanged. Adds ``n_words``, the original word count, and ``removed``, the maximal removed runs
    as ``start`` and ``end`` word offsets. Null text becomes empty, texts shorter than ``min_words`` are
    unchanged, and rows with a null ``doc_id`` are dropped.
    """
    return join_doc_results(
        docs, _find_repeats(docs, min_words), _remove_passages_column
    )


def drop_repeated_passages(docs: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Like `remove_repeated_passages`, but add no columns and drop documents whose words are all removed."""
    result_col = unique_column_name(docs, "outcome")
    result = col(result_col)
    deduplicated = join_doc_results(
        docs,
        _find_repeats(docs, min_words),
        lambda row: struct(_remove_passages_column(row).alias(result_col)),
    )
    is_fully_removed = exists(
        result["removed"], lambda span: span["end"] - span["start"] == result["n_words"]
    )
    return (
        deduplicated.filter(~is_fully_removed)
        .withColumn("text", result["text"])
        .drop(result_col)
    )


def _remove_passages_column(found: Column) -> Column:
    @arrow_udf(f"text string, n_words long, removed {ragged.SPANS_TYPE}")
    def remove_passages(column: pa.Array, repeats: pa.Array) -> pa.Array:
        return map_in_batches(_remove_word_runs, column, repeats)

    return remove_passages.asNondeterministic()(text(), found["repeats"])


def _find_repeats(docs: DataFrame, min_words: int) -> DataFrame:
    """Return ``repeats`` as packed word runs, keyed by `DOC_KEY`, for each document that has any."""
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = select_keyed_texts(docs)
    block_size = (min_words + 1) // 2
    with workspace() as stage:
        index = stage(build_index(texts, block_size))
        hot_blocks = stage(_fetch_hot_blocks(texts, index, block_size, stage))
        cold_index = index.join(broadcast(hot_blocks.select("hash")), "hash", "anti")
        required_blocks = stage(
            _get_required_blocks(probe_index(texts, cold_index, block_size))
        )

        hot_broadcast = docs.sparkSession.sparkContext.broadcast(
            hot_blocks.toArrow().sort_by("hash")
        )
        extend = partial(_extend_hits, size=block_size, width=min_words)
        schema = f"{DOC_KEY_SCHEMA}, run long, digest binary"
        hot_runs = texts.mapInArrow(
            lambda batches: extend(
                _probe_hot_blocks(batches, hot_broadcast.value, block_size)
            ),
            schema,
        )
        runs = stage(
            texts.join(_fetch_excerpts(texts, required_blocks, block_size), "doc_id")
            .mapInArrow(extend, schema)
            .union(hot_runs)
        )

        unresolved = runs.filter(col("digest").isNotNull())
        doc_id_ranges = unresolved.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        duplicate_windows = unresolved.join(
            stage(doc_id_ranges.filter("first < last")), "digest"
        ).filter("doc_id > first")
        repeats = runs.filter(col("digest").isNull()).unionByName(
            duplicate_windows.select(*runs.columns)
        )
        return keep(
            repeats.groupBy(*DOC_KEY).agg(collect_set("run").alias("repeats")),
            "repeated-passages",
        )


def _get_required_blocks(hits: DataFrame) -> DataFrame:
    """Return the distinct blocks each document needs to extend its hits, with their ``role``."""
    exploded_hits = hits.withColumn("step", explode(lit([-1, 0, 1])))
    role = (
        when(col("step") != 0, _NEIGHBOUR)
        .when(col("contested"), _CONTESTED_HIT)
        .otherwise(_HIT)
    )
    block = (col("block") + col("step")).alias("block")
    return (
        exploded_hits.groupBy("doc_id", "source", block)
        .agg(F.max(role).alias("role"))
        .filter("block >= 0")
    )


def _fetch_hot_blocks(
    texts: DataFrame, index: DataFrame, size: int, stage: Stage
) -> DataFrame:
    """Return the ``hash`` and ``excerpts`` of each hot block, using the hash as a surrogate probing ``doc_id``."""
    top_blocks = (
        index.filter(col("copies") >= POPULAR_COPIES)
        .orderBy(desc("copies"), "hash")
        .limit(POPULAR_BLOCKS)
    )
    required_blocks = stage(
        _get_required_blocks(top_blocks.withColumnRenamed("hash", "doc_id"))
    )
    excerpts = _fetch_excerpts(
        texts.join(
            broadcast(required_blocks), col("source") == texts["doc_id"], "semi"
        ),
        required_blocks,
        size,
    )
    total_bytes = aggregate(
        "excerpts.words", lit(0), lambda acc, words: acc + length(words)
    )
    return excerpts.filter(total_bytes <= _POPULAR_BYTES).withColumnRenamed(
        "doc_id", "hash"
    )


def _probe_hot_blocks(
    batches: Iterable[pa.RecordBatch], hot_blocks: pa.Table, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows with a window that matches a hot block, with those blocks' ``excerpts`` appended."""
    hot_hashes = hot_blocks["hash"].to_numpy()
    excerpts = hot_blocks["excerpts"].combine_chunks()
    for batch in split_batches(batches):
        hashes, counts = compute_probe_hashes(batch, size)
        hot_indices = (
            pc.index_in(hashes.view(np.int64), pa.array(hot_hashes))
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(hot_indices >= 0)
        pairs = np.unique(
            ragged.parent_index_at(ragged.lengths_to_bounds(counts), hits) << 32
            | hot_indices[hits]
        )
        row_bounds = ragged.group_bounds(pairs >> 32)
        matched_excerpts = excerpts.take(pairs & 0xFFFFFFFF)
        excerpts_per_row = pa.ListArray.from_arrays(
            matched_excerpts.offsets.take(row_bounds), matched_excerpts.values
        )
        yield batch.take(pairs[row_bounds[:-1]] >> 32).append_column(
            "excerpts", excerpts_per_row
        )


def _fetch_excerpts(
    texts: DataFrame, required_blocks: DataFrame, size: int
) -> DataFrame:
    """Collect the required blocks and their words into a sorted array per ``doc_id``, at most three per document word."""
    blocks_by_source = required_blocks.groupBy(col("source").alias("doc_id")).agg(
        collect_set("block").alias("blocks")
    )
    blocks = texts.join(blocks_by_source, "doc_id").mapInArrow(
        partial(_extract_blocks, size=size),
        "source long, variant int, block int, words binary",
    )
    excerpt = struct("source", "variant", "block", "role", "words")
    blocks_with_words = required_blocks.join(blocks, ["source", "block"])
    return blocks_with_words.groupBy("doc_id").agg(
        sort_array(collect_list(excerpt)).alias("excerpts")
    )


def _extract_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = Texts.of(batch["text"])
        words = Words.of(texts)
        block_ids = batch["blocks"].flatten().to_numpy()
        row_indices = pc.list_parent_indices(batch["blocks"]).to_numpy()
        starts = words.bounds[row_indices] + block_ids.astype(np.int64) * size
        ends = np.minimum(starts + size, words.bounds[row_indices + 1])
        non_empty = starts < ends
        yield pa.record_batch(
            {
                "source": batch["doc_id"].take(row_indices[non_empty]),
                "variant": batch["variant"].take(row_indices[non_empty]),
                "block": block_ids[non_empty],
                "words": texts.excerpts(
                    words.starts[starts[non_empty]], words.ends[ends[non_empty] - 1]
                ),
            }
        )


def _extend_hits(
    batches: Iterable[pa.RecordBatch], size: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Extend hits and yield confirmed repeated runs (null digest) and unresolved windows (non-null digest)."""
    for batch in split_batches(batches):
        # Many sources can contribute the same passage, so the excerpts may be larger than the text itself.
        excerpt_bounds = ragged.lengths_to_bounds(
            batch["excerpts"].value_lengths().to_numpy()
        )
        for row_slice in ragged.batch_slices(excerpt_bounds, 2**18 // size):
            yield from _extend_batch_hits(batch[row_slice], size, width)


def _extend_batch_hits(
    batch: pa.RecordBatch, size: int, width: int
) -> Iterator[pa.RecordBatch]:
    excerpts = batch["excerpts"].flatten()
    excerpt_rows = pc.list_parent_indices(batch["excerpts"]).to_numpy()
    source, variant, block, role = (
        excerpts.field(name).to_numpy()
        for name in ("source", "variant", "block", "role")
    )
    doc_words = Words.of(Texts.of(batch["text"]))
    excerpt_words = Words.of(Texts.of(excerpts.field("words")))
    doc_pos, hit_excerpts = _locate_hits(
        doc_words, excerpt_words, excerpt_rows, role, size
    )

    # Consecutive blocks from one source form a segment, and an extension stops at its segment's boundary.
    segment_bounds = excerpt_words.bounds[
        ragged.group_bounds(
            excerpt_rows, source, variant, block - np.arange(len(block))
        )
    ]
    excerpt_pos = excerpt_words.bounds[hit_excerpts]
    hit_rows = excerpt_rows[hit_excerpts]
    hit_segments = ragged.parent_index_at(segment_bounds, excerpt_pos)
    max_left = np.minimum(width - size, doc_pos - doc_words.bounds[hit_rows])
    max_right = np.minimum(width, doc_words.bounds[hit_rows + 1] - doc_pos)

    word_array = doc_words.to_arrow()
    word_ids = (
        pa.concat_arrays([word_array, excerpt_words.to_arrow()])
        .dictionary_encode()
        .indices.to_numpy()
    )
    count_matches = partial(
        _count_matching_words, word_ids[: len(word_array)], word_ids[len(word_array) :]
    )
    left_len = count_matches(
        doc_pos - 1,
        excerpt_pos - 1,
        np.minimum(max_left, excerpt_pos - segment_bounds[hit_segments]),
        -1,
    )
    right_len = count_matches(
        doc_pos,
        excerpt_pos,
        np.minimum(max_right, segment_bounds[hit_segments + 1] - excerpt_pos),
        1,
    )

    def to_record_batch(
        starts: np.ndarray, ends: np.ndarray, digests: pa.Array
    ) -> pa.RecordBatch:
        row_indices = ragged.parent_index_at(doc_words.bounds, starts)
        packed_runs = ragged.pack_runs(
            starts - doc_words.bounds[row_indices], ends - doc_words.bounds[row_indices]
        )
        return pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in DOC_KEY},
                "run": packed_runs,
                "digest": digests,
            }
        )

    is_repeat = (left_len + right_len >= width) & (
        source[hit_excerpts] < batch["doc_id"].to_numpy()[hit_rows]
    )
    starts = (doc_pos - left_len)[is_repeat]
    ends = (doc_pos + right_len)[is_repeat]
    merged_runs = ragged.merge_runs_per_list(doc_words.bounds, starts, ends)
    yield to_record_batch(*merged_runs, pa.nulls(len(merged_runs[0]), pa.binary()))

    # A window around a contested hit is unresolved if it starts before the extension or ends after it.
    is_contested = role[hit_excerpts] == _CONTESTED_HIT
    range_start = (doc_pos - max_left)[is_contested]
    range_end = (doc_pos + max_right - width + 1)[is_contested]
    left_gap_end = np.minimum(range_end, (doc_pos - left_len)[is_contested])
    right_gap_start = np.maximum(
        range_start, (doc_pos + right_len - width + 1)[is_contested]
    )
    is_uncovered = ragged.coverage_mask(
        np.append(range_start, right_gap_start),
        np.append(left_gap_end, range_end),
        len(word_array),
    )
    window_starts = np.flatnonzero(
        is_uncovered & ~ragged.coverage_mask(starts, ends - width + 1, len(word_array))
    )
    yield to_record_batch(
        window_starts,
        window_starts + width,
        _compute_window_digests(word_array, window_starts, width),
    )


def _locate_hits(
    own: Words, theirs: Words, excerpt_rows: np.ndarray, role: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Recompute each hit's start word in ``own`` and matching excerpt in ``theirs``, as probes carry no positions."""
    anchors = np.flatnonzero((role != _NEIGHBOUR) & (np.diff(theirs.bounds) == size))
    salts = splitmix64(np.arange(len(own.bounds) - 1, dtype=np.uint64))
    keys = (
        rolling_hashes(theirs.hashes(), size)[theirs.bounds[anchors]]
        + salts[excerpt_rows[anchors]]
    )
    order = np.argsort(keys)
    starts, counts = find_window_starts(own.bounds, size)
    probe_indices, key_indices = ragged.match_sorted_keys(
        keys[order],
        rolling_hashes(own.hashes(), size)[starts] + np.repeat(salts, counts),
    )
    return starts[probe_indices], anchors[order[key_indices]]


def _count_matching_words(
    own: np.ndarray,
    theirs: np.ndarray,
    here: np.ndarray,
    there: np.ndarray,
    limit: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive equal words from ``own[here]`` and ``theirs[there]`` in direction ``step``, up to ``limit``."""
    counts = np.zeros(len(here), np.int64)
    active = np.arange(len(here))
    for distance in range(int(limit.max(initial=0))):
        active = active[limit[active] > distance]
        active = active[
            own[here[active] + step * distance]
            == theirs[there[active] + step * distance]
        ]
        counts[active] = distance + 1
    return counts


def _compute_window_digests(
    words: pa.Array, starts: np.ndarray, width: int
) -> pa.Array:
    """Compute a 128-bit digest of the words in each window."""
    delimited_words = Texts.of(pc.binary_join_element_wise(words, b"", b" "))
    data = memoryview(delimited_words.data)
    byte_ranges = zip(
        delimited_words.bounds[starts].tolist(),
        delimited_words.bounds[starts + width].tolist(),
    )
    return pa.array(
        [xxhash.xxh3_128_digest(data[start:end]) for start, end in byte_ranges],
        pa.binary(),
    )


def _remove_word_runs(column: pa.Array, repeats: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    words = Words.of(texts)
    starts, ends = ragged.merge_runs_per_list(
        words.bounds, *ragged.unpack_runs(repeats, words.bounds)
    )
    text_ends = texts.bounds[ragged.parent_index_at(words.bounds, starts) + 1]
    remaining_texts = texts.without(
        words.starts[starts],
        np.minimum(np.append(words.starts, len(texts.data))[ends], text_ends),
    )
    fields = [
        remaining_texts.to_arrow().view(pa.string()),
        np.diff(words.bounds),
        ragged.to_span_lists(words.bounds, starts, ends),
    ]
    return pa.StructArray.from_arrays(fields, ["text", "n_words", "removed"])
