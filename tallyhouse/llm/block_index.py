"""Hash index of non-overlapping word blocks, probed with every rolling window of the corpus.

There is one probe per word, so probes are packed for the shuffle as four-byte fingerprints, with one row
per text batch and partition. The ``lane`` column holds the partition id. The index is bucketed by hash,
and to handle skew, a bucket that receives N times the average probe load is replicated to N partitions.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tallyhouse.llm import ragged
from tallyhouse.llm.staging import get_shuffle_partitions
from tallyhouse.llm.texts import (
    HASH_BASE,
    Texts,
    Words,
    split_batches,
    splitmix64,
    rolling_hashes,
    find_window_starts,
)

# At this bucket size, about 1 in 4,000 probes is a false positive, which is rejected when the match is extended.
_BLOCKS_PER_BUCKET = 2**20
_SAMPLED_PROBES_PER_BUCKET = 20_000
_PREFILTER_MASK = np.uint32(2**23 - 1)

_ENTRY_DTYPE = np.dtype(
    [("print", "<u4"), ("source", "<i8"), ("block", "<i4"), ("contested", "?")]
)
_OWNER_DTYPE = np.dtype([("doc_id", "<i8"), ("probes", "<i4")])


def build_index(texts_df: DataFrame, size: int) -> DataFrame:
    """Return one row per distinct block of ``size`` words, keyed by ``hash``, with its first occurrence.

    ``source`` is the smallest ``doc_id`` containing the block, and ``block`` is its index in that document.
    ``copies`` counts its occurrences, and ``contested`` is true if their adjacent blocks differ.
    """
    blocks_df = texts_df.mapInArrow(
        partial(_hash_blocks, size=size),
        "hash long, source long, block int, setting long",
    )
    index_df = blocks_df.groupBy("hash").agg(
        F.min(struct("source", "block")).alias("place"),
        (F.min("setting") != F.max("setting")).alias("contested"),
        count("*").alias("copies"),
    )
    return index_df.select("hash", "place.*", "contested", "copies")


def probe_index(texts_df: DataFrame, index_df: DataFrame, size: int) -> DataFrame:
    """Look up every window of ``size`` words in a materialized index.

    Returns ``doc_id``, ``source``, ``block`` and ``contested`` for each hit whose source is an earlier
    document, or the same document if the block is ``contested``.
    """
    partition_plan = _plan_partitions(texts_df, index_df, size)
    entries_df = index_df.mapInArrow(
        partial(_pack_entries, lanes=partition_plan),
        "lane int, is_probe boolean, payload binary",
    )
    probes_df = texts_df.mapInArrow(
        partial(_pack_probes, lanes=partition_plan, size=size),
        "lane int, is_probe boolean, payload binary, owners binary",
    )
    combined_df = entries_df.unionByName(probes_df, allowMissingColumns=True)
    partitioned_df = combined_df.repartitionById(
        int(partition_plan.bounds[-1]), "lane"
    ).sortWithinPartitions("lane", "is_probe")
    return partitioned_df.mapInArrow(
        _probe_partitions, "doc_id long, source long, block int, contested boolean"
    )


def compute_probe_hashes(
    batch: pa.RecordBatch, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every window and the number of windows per row."""
    words = Words.of(Texts.of(batch["text"]))
    starts, window_counts = find_window_starts(words.bounds, size)
    return rolling_hashes(words.hashes(), size)[starts], window_counts


@dataclass(frozen=True)
class _PartitionPlan:
    """Maps hash bucket ``i`` to the partitions from ``bounds[i]`` (inclusive) to ``bounds[i + 1]`` (exclusive)."""

    bounds: np.ndarray

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first partition id and the replica count for each hash."""
        bucket = (
            (hashes >> np.uint64(32)) * np.uint64(len(self.bounds) - 1) >> np.uint64(32)
        ).view(np.int64)
        return self.bounds[bucket], np.diff(self.bounds)[bucket]


def _plan_partitions(
    texts_df: DataFrame, index_df: DataFrame, size: int
) -> _PartitionPlan:
    """Sample documents to detect hot buckets. The sample only affects routing; no probe is skipped."""
    num_blocks = index_df.count()
    num_buckets = max(
        get_shuffle_partitions(texts_df.sparkSession),
        math.ceil(num_blocks / _BLOCKS_PER_BUCKET),
    )
    uniform_plan = _PartitionPlan(np.arange(num_buckets + 1))

    def count_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            bucket_ids, probe_counts = np.unique(
                uniform_plan.of(compute_probe_hashes(batch, size)[0])[0],
                return_counts=True,
            )
            yield pa.record_batch({"bucket": bucket_ids, "probes": probe_counts})

    sample_fraction = min(
        1.0, num_buckets * _SAMPLED_PROBES_PER_BUCKET / max(1, num_blocks * size)
    )
    sample_counts_df = texts_df.sample(fraction=sample_fraction, seed=0).mapInArrow(
        count_probes, "bucket long, probes long"
    )
    bucket_load = np.zeros(num_buckets)
    for bucket, num_probes in (
        sample_counts_df.groupBy("bucket").sum("probes").collect()
    ):
        bucket_load[bucket] = num_probes
    return _PartitionPlan(
        ragged.lengths_to_bounds(
            np.maximum(1, bucket_load // max(1.0, bucket_load.mean())).astype(np.int64)
        )
    )


def _hash_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    weights = np.array(
        [pow(HASH_BASE, power, 2**64) for power in reversed(range(size))], np.uint64
    )
    for batch in split_batches(batches):
        words = Words.of(Texts.of(batch["text"]))
        word_rows = ragged.parent_indices(words.bounds)
        block_idx, offset_in_block = np.divmod(
            np.arange(len(word_rows)) - words.bounds[word_rows], size
        )
        starts = np.flatnonzero(offset_in_block == 0)
        hashes = np.add.reduceat(words.hashes() * weights[offset_in_block], starts)

        # A trailing partial block is not indexed, but it contributes to the previous block's context hash.
        block_rows = word_rows[starts]
        block_idx = block_idx[starts]
        remaining_words = words.bounds[block_rows + 1] - starts
        context_hashes = splitmix64(np.roll(hashes, 1) * (block_idx > 0)) + np.roll(
            hashes, -1
        ) * (remaining_words > size)
        is_full = remaining_words >= size
        yield pa.record_batch(
            {
                "hash": hashes[is_full].view(np.int64),
                "source": batch["doc_id"].take(block_rows[is_full]),
                "block": block_idx[is_full].astype(np.int32),
                "setting": context_hashes[is_full].view(np.int64),
            }
        )


def _to_binary_array(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return Texts(records.view(np.uint8), bounds * records.itemsize).to_arrow()


def _build_shuffle_batch(
    partition_ids: np.ndarray, is_probe: bool, **binary_columns: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lane": partition_ids.astype(np.int32),
            "is_probe": np.full(len(partition_ids), is_probe),
            **binary_columns,
        }
    )


def _pack_entries(
    batches: Iterable[pa.RecordBatch], lanes: _PartitionPlan
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch["hash"].to_numpy().view(np.uint64)
        entry_fields = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in _ENTRY_DTYPE.names[1:]
        ]
        entries = np.asarray(
            np.rec.fromarrays(
                [hashes.astype(np.uint32), *entry_fields], dtype=_ENTRY_DTYPE
            )
        )
        first_partition_ids, replica_counts = lanes.of(hashes)
        partition_ids = ragged.expand_runs(first_partition_ids, replica_counts)
        order = np.argsort(partition_ids)
        bounds = ragged.group_bounds(partition_ids[order])
        yield _build_shuffle_batch(
            partition_ids[order[bounds[:-1]]],
            False,
            payload=_to_binary_array(np.repeat(entries, replica_counts)[order], bounds),
        )


def _pack_probes(
    batches: Iterable[pa.RecordBatch], lanes: _PartitionPlan, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        hashes, window_counts = compute_probe_hashes(batch, size)
        doc_ids = batch["doc_id"].to_numpy()
        partition_ids, replica_counts = lanes.of(hashes)
        hot_idx = np.flatnonzero(replica_counts > 1)
        partition_ids[hot_idx] += (
            np.repeat(
                splitmix64(doc_ids.view(np.uint64)).view(np.int64), window_counts
            )[hot_idx]
            % replica_counts[hot_idx]
        )

        sorted_keys = np.sort(partition_ids << 32 | np.arange(len(partition_ids)))
        partition_ids = sorted_keys >> 32
        order = sorted_keys & 0xFFFFFFFF
        probe_doc_ids = np.repeat(doc_ids, window_counts)[order]
        partition_bounds = ragged.group_bounds(partition_ids)
        doc_bounds = ragged.group_bounds(partition_ids, probe_doc_ids)
        doc_runs = np.asarray(
            np.rec.fromarrays(
                [probe_doc_ids[doc_bounds[:-1]], np.diff(doc_bounds)],
                dtype=_OWNER_DTYPE,
            )
        )
        yield _build_shuffle_batch(
            partition_ids[partition_bounds[:-1]],
            True,
            payload=_to_binary_array(hashes.astype("<u4")[order], partition_bounds),
            owners=_to_binary_array(
                doc_runs, np.searchsorted(doc_bounds, partition_bounds)
            ),
        )


def _probe_partitions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Load each partition's index entries into memory, then stream its probes against them. Entries must sort first."""
    for _, partition_batches in groupby(
        _split_by_partition_and_kind(batches),
        key=lambda batch: batch["lane"][0].as_py(),
    ):
        entries = np.zeros(0, _ENTRY_DTYPE)
        for is_probe, batch_group in groupby(
            partition_batches, key=lambda batch: batch["is_probe"][0].as_py()
        ):
            if is_probe:
                yield from _find_hits(
                    entries[np.argsort(entries["print"])], batch_group
                )
            else:
                entries = np.concatenate(
                    [
                        Texts.of(batch["payload"]).data.view(_ENTRY_DTYPE)
                        for batch in batch_group
                    ]
                )


def _split_by_partition_and_kind(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield small batches that each contain only entries or only probes from a single partition."""
    for batch in split_batches(batches, column="payload"):
        bounds = ragged.group_bounds(
            batch["lane"].to_numpy(), batch["is_probe"].to_numpy(zero_copy_only=False)
        )
        for start, end in pairwise(bounds):
            yield batch[start:end]


def _find_hits(
    entries: np.ndarray, probe_batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entry_fingerprints = np.ascontiguousarray(entries["print"])
    prefilter = np.zeros(int(_PREFILTER_MASK) + 1, bool)
    prefilter[entry_fingerprints & _PREFILTER_MASK] = True
    for batch in probe_batches:
        probe_fingerprints = Texts.of(batch["payload"]).data.view("<u4")
        doc_runs = Texts.of(batch["owners"]).data.view(_OWNER_DTYPE)
        candidates = np.flatnonzero(prefilter[probe_fingerprints & _PREFILTER_MASK])
        candidate_idx, entry_idx = ragged.match_sorted_keys(
            entry_fingerprints, probe_fingerprints[candidates]
        )
        doc_ids = doc_runs["doc_id"][
            ragged.parent_index_at(
                ragged.lengths_to_bounds(doc_runs["probes"]), candidates[candidate_idx]
            )
        ]
        hits = entries[entry_idx]
        is_valid = (hits["source"] < doc_ids) | (
            (hits["source"] == doc_ids) & hits["contested"]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[is_valid],
                **{name: hits[name][is_valid] for name in _ENTRY_DTYPE.names[1:]},
            }
        )
