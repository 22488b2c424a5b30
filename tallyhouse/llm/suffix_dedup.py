"""Exact substring deduplication across a corpus, using sparse suffix arrays.

A *window* is ``min_bytes`` consecutive bytes. Its *anchor* is its minimizer: the quarter-length substring
with the smallest hash. Identical windows have the same anchor at the same offset, and adjacent windows
usually share one. Only suffixes that start at an anchor are sorted, about one in 75:

1. Count anchors by hash. Windows whose anchor occurs once are unique, so their text is not shuffled.
2. Extract every other anchor with its *context*, the bytes of the windows that selected it. Identical
   contexts are combined map-side, regardless of their count, and all their windows are duplicates.
3. Send the distinct contexts of an anchor to one task, which builds forward and backward suffix arrays
   from the anchor. Two contexts share a window if their common prefixes in both arrays are long enough.
4. Remove every window that was not marked unique.

Skewed anchors, with too many distinct contexts for one task, are partitioned by window digest instead.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    flatten,
    length,
    lit,
    sequence,
    sha2,
    shiftleft,
    substring,
    unhex,
)

from tallyhouse.llm import ragged
from tallyhouse.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    text,
    join_doc_results,
)
from tallyhouse.llm.staging import keep, workspace
from tallyhouse.llm.suffix_sort import Suffixes
from tallyhouse.llm.texts import (
    HASH_BASE,
    MAX_BATCH_BYTES,
    Texts,
    split_batches,
    map_in_batches,
    rolling_hashes,
)

# Windows per chunk during anchor selection, sized so that the hashes fit in the CPU cache.
_STRIDE = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)


def remove_repeated_bytes(
    docs: DataFrame, *, min_bytes: int = 200, max_contexts: int = 20_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes, and substrings never span documents. Occurrences may be in the
    same document and may overlap. All are removed, including the first, based on the original input.

    Adds ``kept``, the remaining bytes (binary, because a removal may split a character), and
    ``removed``, the maximal removed runs as ``start`` and ``end`` byte offsets. Null text is treated as
    empty, texts shorter than ``min_bytes`` are unchanged, and rows without ``doc_id`` are dropped. Every
    row counts as an occurrence, so duplicate rows have their text removed.

    Args:
        max_contexts: Maximum number of contexts per anchor to sort in one task. Does not affect the result.
    """
    if not 2 <= min_bytes <= 2**16:
        raise ValueError("min_bytes must be from 2 to 65536")
    texts = select_keyed_texts(docs)
    with workspace() as stage:
        anchors = texts.mapInArrow(
            partial(_list_anchors, width=min_bytes),
            f"{DOC_KEY_SCHEMA}, anchor long, run long",
        )
        unique_anchors = _count_by_key(anchors, ["anchor"]).filter("copies = 1")
        known_unique = stage(
            unique_anchors.groupBy(*DOC_KEY).agg(collect_list("run").alias("unique"))
        )

        occurrences = texts.join(known_unique, list(DOC_KEY), "left").mapInArrow(
            partial(_extract_contexts, width=min_bytes),
            f"{DOC_KEY_SCHEMA}, start long, anchor long, lead long, text binary",
        )
        contexts = stage(_count_by_key(occurrences, ["anchor", "lead", "text"]))
        skewed_anchors = stage(
            contexts.groupBy("anchor").count().filter(col("count") > max_contexts)
        )

        sortable = (
            contexts.join(skewed_anchors, "anchor", "anti")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        runs = sortable.mapInArrow(
            partial(_sort_contexts, width=min_bytes), f"{DOC_KEY_SCHEMA}, run long"
        )
        runs = runs.union(
            _find_unique_by_digest(
                contexts.join(skewed_anchors, "anchor", "semi"), min_bytes
            )
        )
        runs = runs.select(*DOC_KEY, array("run").alias("unique")).union(known_unique)
        unique = keep(
            runs.groupBy(*DOC_KEY).agg(flatten(collect_list("unique")).alias("unique")),
            "unique-windows",
        )

    @arrow_udf(f"kept binary, removed {ragged.SPANS_TYPE}")
    def remove_duplicates(column: pa.Array, unique_runs: pa.Array) -> pa.Array:
        return map_in_batches(
            partial(_remove_byte_runs, width=min_bytes), column, unique_runs
        )

    return join_doc_results(
        docs,
        unique,
        lambda result: remove_duplicates.asNondeterministic()(text(), result["unique"]),
    )


def _count_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count the rows per key as ``copies``. The other columns are only meaningful when ``copies`` is 1."""
    other_aggs = [F.max(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(count("*").alias("copies"), *other_aggs)


def _find_unique_by_digest(contexts: DataFrame, width: int) -> DataFrame:
    """Find the unique windows of skewed anchors, grouping by window digest to spread them across tasks."""
    windows = contexts.withColumn(
        "skip", explode(sequence(lit(0), length("text") - width))
    )
    digest = unhex(sha2(substring("text", col("skip") + 1, width), 256))
    run = shiftleft(col("start") + col("skip"), 32) + 1
    window_counts = windows.groupBy(digest).agg(
        F.sum("copies").alias("copies"),
        F.max(run).alias("run"),
        *(F.max(name).alias(name) for name in DOC_KEY),
    )
    return window_counts.filter("copies = 1").select(*DOC_KEY, "run")


class _Anchors(NamedTuple):
    """Anchors as parallel arrays. Windows starting in ``[first, end)`` share the anchor at ``position``."""

    owner: np.ndarray
    hash: np.ndarray
    position: np.ndarray
    first: np.ndarray
    end: np.ndarray


def _choose_anchors(texts: Texts, width: int) -> _Anchors:
    anchor_width = max(1, width // 4)
    num_candidates = width - anchor_width + 1
    num_windows = max(0, len(texts.data) - width + 1)
    chunks = [np.zeros((3, 0), np.int64)]
    prev_position = -1
    for offset in range(0, num_windows, _STRIDE):
        values = texts.data[offset : offset + _STRIDE + width - 1].astype(np.uint64)
        hashes = rolling_hashes(values, anchor_width) * np.uint64(HASH_BASE)
        # Pack the position into the low bits so that the minimum breaks ties by leftmost position.
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        min_positions = (minima & _POSITION_MASK).view(np.int64)
        first = np.flatnonzero(
            np.diff(min_positions, prepend=prev_position - offset) != 0
        )
        chunks.append(
            np.stack(
                [
                    hashes[min_positions[first]].view(np.int64),
                    min_positions[first] + offset,
                    first + offset,
                ]
            )
        )
        prev_position = min_positions[-1] + offset

    hashes, position, first = np.concatenate(chunks, axis=1)
    text_idx = ragged.parent_index_at(texts.bounds, position)
    end = np.minimum(
        np.append(first, num_windows)[1:], texts.bounds[text_idx + 1] - width + 1
    )
    first = np.maximum(first, texts.bounds[text_idx])
    return _Anchors(
        *(field[first < end] for field in (text_idx, hashes, position, first, end))
    )


def _non_unique_byte_runs(texts: Texts, unique: pa.Array, width: int) -> ragged.Runs:
    """Return the byte range covered by each run of windows not listed in ``unique``."""
    starts, ends = ragged.unpack_runs(unique, texts.bounds)
    tail_starts = np.maximum(texts.bounds[:-1], texts.bounds[1:] - width + 1)
    starts, ends = ragged.find_gaps(
        np.append(starts, tail_starts),
        np.append(ends, texts.bounds[1:]),
        len(texts.data),
    )
    return starts, ends + width - 1


def _list_anchors(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = Texts.of(batch["text"])
        anchors = _choose_anchors(texts, width)
        text_starts = texts.bounds[anchors.owner]
        run = ragged.pack_runs(anchors.first - text_starts, anchors.end - text_starts)
        keys = {name: batch[name].take(anchors.owner) for name in DOC_KEY}
        yield pa.record_batch({**keys, "anchor": anchors.hash, "run": run})


def _extract_contexts(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = Texts.of(batch["text"])
        starts, ends = _non_unique_byte_runs(texts, batch["unique"], width)
        row_idx = ragged.parent_index_at(texts.bounds, starts)
        candidates = Texts.of(texts.excerpts(starts, ends))
        shift = starts - texts.bounds[row_idx] - candidates.bounds[:-1]
        all_anchors = _choose_anchors(candidates, width)
        # Periodic text has an anchor in every period, so its contexts can be far larger than the input.
        for chunk in ragged.batch_slices(
            ragged.lengths_to_bounds(all_anchors.end - all_anchors.first + width),
            4 * MAX_BATCH_BYTES,
        ):
            anchors = _Anchors(*(field[chunk] for field in all_anchors))
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(row_idx[anchors.owner])
                        for name in DOC_KEY
                    },
                    "start": anchors.first + shift[anchors.owner],
                    "anchor": anchors.hash,
                    "lead": anchors.position - anchors.first,
                    "text": candidates.excerpts(anchors.first, anchors.end + width - 1),
                }
            )


def _sort_contexts(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield unique window runs from contexts sorted by anchor, buffering each batch's last anchor until it is complete."""
    pending = []
    for chunk in split_batches(batches):
        batch = pa.concat_batches([*pending, chunk])
        last_group_start = ragged.group_bounds(batch["anchor"].to_numpy())[-2]
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield _find_unique_by_sorting(batch[:last_group_start], width)
    for batch in pending:
        yield _find_unique_by_sorting(batch, width)


def _find_unique_by_sorting(contexts: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the runs of windows that occur in no other context."""
    texts = Texts.of(contexts["text"])
    lead = contexts["lead"].to_numpy()
    groups = ragged.group_bounds(contexts["anchor"].to_numpy())
    position = texts.bounds[:-1] + lead
    tail = np.diff(texts.bounds) - lead
    forward = Suffixes(texts.data, position, tail, groups).sort()
    backward = Suffixes(
        texts.data[::-1], len(texts.data) - position, lead, groups
    ).sort()

    is_single_copy = contexts["copies"].to_numpy() == 1
    is_unique = np.zeros(len(texts.data), bool)
    for offset in range(int(lead.max()) + 1):
        context_idx = np.flatnonzero((lead >= offset) & (tail >= width - offset))
        window_keys = (
            _assign_lcp_intervals(*backward, offset)[context_idx] << 32
            | _assign_lcp_intervals(*forward, width - offset)[context_idx]
        )
        order = np.argsort(window_keys)
        key_bounds = ragged.group_bounds(window_keys[order])
        singletons = context_idx[order[key_bounds[:-1][np.diff(key_bounds) == 1]]]
        is_unique[position[singletons[is_single_copy[singletons]]] - offset] = True

    unique_starts = np.flatnonzero(is_unique)
    starts, ends = ragged.merge_runs(unique_starts, unique_starts + 1)
    row_idx = ragged.parent_index_at(texts.bounds, starts)
    shift = contexts["start"].to_numpy()[row_idx] - texts.bounds[row_idx]
    keys = {name: contexts[name].take(row_idx) for name in DOC_KEY}
    return pa.record_batch(
        {**keys, "run": ragged.pack_runs(starts + shift, ends + shift)}
    )


def _assign_lcp_intervals(
    suffix_array: np.ndarray, lcp: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's LCP interval id. Suffixes in one interval share their first ``depth`` bytes."""
    interval_ids = np.empty(len(suffix_array), np.int64)
    interval_ids[suffix_array] = np.cumsum(lcp < depth)
    return interval_ids


def _remove_byte_runs(column: pa.Array, unique: pa.Array, width: int) -> pa.Array:
    texts = Texts.of(column)
    removed = ragged.merge_runs_per_list(
        texts.bounds, *_non_unique_byte_runs(texts, unique, width)
    )
    fields = [
        texts.without(*removed).to_arrow(),
        ragged.to_span_lists(texts.bounds, *removed),
    ]
    return pa.StructArray.from_arrays(fields, ["kept", "removed"])
