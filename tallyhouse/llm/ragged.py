"""Helpers for ragged arrays and runs of positions stored as flat NumPy arrays, for use inside Spark tasks.

List ``i`` is ``values[bounds[i]:bounds[i + 1]]``. A run is the half-open interval ``[start, end)``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Spark SQL type for a list of runs.
SPANS_TYPE = "array<struct<start: long, end: long>>"

Runs = tuple[np.ndarray, np.ndarray]


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to bounds (cumulative offsets)."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for every value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def parent_index_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def expand_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return all positions in the given runs, concatenated in run order."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each group of consecutive rows with equal keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def match_sorted_keys(
    sorted_keys: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Equi-join ``probes`` to ``sorted_keys`` and return the probe indices and key indices of all matches."""
    first_match = np.searchsorted(sorted_keys, probes)
    counts = np.searchsorted(sorted_keys, probes, side="right") - first_match
    return np.repeat(np.arange(len(probes)), counts), expand_runs(first_match, counts)


def batch_slices(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of consecutive lists with at most ``size`` values in total. An oversized list gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(start + 1, int(parent_index_at(bounds, bounds[start] + size)))
        yield slice(start, stop)
        start = stop


def merge_runs(starts: np.ndarray, ends: np.ndarray) -> Runs:
    """Merge overlapping or adjacent runs and return them sorted. Empty runs are ignored."""
    non_empty = starts < ends
    starts = np.sort(starts[non_empty])
    ends = np.sort(ends[non_empty])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def merge_runs_per_list(
    bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Runs:
    """Like `merge_runs`, but never merge runs across list boundaries."""
    shift = parent_index_at(bounds, starts)
    starts, ends = merge_runs(starts + shift, ends + shift)
    shift = parent_index_at(bounds + np.arange(len(bounds)), starts)
    return starts - shift, ends - shift


def find_gaps(starts: np.ndarray, ends: np.ndarray, size: int) -> Runs:
    """Return the maximal runs in ``[0, size)`` that the given runs do not cover."""
    starts, ends = merge_runs(starts, ends)
    return merge_runs(np.append(0, ends), np.append(starts, size))


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions in ``[0, size)`` that are covered by a run."""
    edges = np.concatenate(
        [[0], np.column_stack(merge_runs(starts, ends)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def pack_runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pack each run's start and length into one 64-bit integer, the format used in shuffles."""
    return starts.astype(np.int64) << 32 | (ends - starts)


def unpack_runs(packed_lists: pa.Array, bounds: np.ndarray) -> Runs:
    """Decode lists of `pack_runs` values into runs of the flat array given by ``bounds``. Null lists count as empty."""
    packed_runs = packed_lists.flatten().to_numpy()
    starts = (packed_runs >> 32) + np.repeat(
        bounds[:-1], packed_lists.value_lengths().fill_null(0).to_numpy()
    )
    return starts, starts + (packed_runs & 0xFFFFFFFF)


def to_span_lists(bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Convert sorted runs of the flat array to one `SPANS_TYPE` value per list, relative to that list's start."""
    list_starts = bounds[parent_index_at(bounds, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - list_starts, ends - list_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, bounds).astype(np.int32), spans
    )
