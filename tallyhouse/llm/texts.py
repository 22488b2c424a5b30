"""Executor-side helpers for text batches stored as flat byte arrays: word splitting and rolling hashes."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm import ragged

# Limit the text processed at once, because intermediate arrays are many times larger than the input.
MAX_BATCH_BYTES = 2**20

# Odd multiplier for all polynomial hashes, which are computed modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII to spaces.
CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as a binary column."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the given byte ranges, which may overlap, as a binary column."""
        # Slicing a memoryview would avoid a copy, but Arrow never releases those slices.
        data = self.data.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the texts with the given byte ranges removed. Ranges must be sorted, disjoint and each within one text."""
        removed_before = ragged.lengths_to_bounds(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return Texts(
            self.data[~ragged.coverage_mask(starts, ends, len(self.data))],
            self.bounds - removed_before,
        )


@dataclass(frozen=True)
class Words:
    """Word ``j`` is ``data[starts[j]:ends[j]]``. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Split texts on ASCII whitespace: space, and tab through carriage return."""
        is_space = (texts.data == 32) | (texts.data - np.uint8(9) < 5)
        is_boundary = np.zeros(len(is_space) + 1, bool)
        is_boundary[texts.bounds] = True
        is_boundary[1:-1] |= is_space[1:] | is_space[:-1]
        starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
        ends = np.flatnonzero(is_boundary[1:] & ~is_space) + 1
        return cls(texts.data, starts, ends, np.searchsorted(starts, texts.bounds))

    def to_arrow(self) -> pa.Array:
        """Return all words as a binary column."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return (
            Texts(self.data, offsets)
            .to_arrow()
            .take(np.arange(0, 2 * len(self.starts), 2))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        lengths = self.ends - self.starts
        uint64_view = sliding_uint64(self.data)
        hashes = lengths.astype(np.uint64) * np.uint64(HASH_BASE)
        active = np.arange(len(lengths))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            excess_bits = (8 * np.maximum(0, offset + 8 - lengths[active])).astype(
                np.uint64
            )
            hashes[active] = splitmix64(
                hashes[active]
                ^ (uint64_view[self.starts[active] + offset] << excess_bits)
            )
            active = active[lengths[active] > offset + 8]
        for word_idx in active.tolist():
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of every ``width`` consecutive values by combining windows of doubling size."""
    count = max(0, len(values) - width + 1)
    hashes = np.zeros(count, np.uint64)
    hashed_width = 0
    size = 1
    while count and hashed_width < width:
        factor = np.uint64(pow(HASH_BASE, size, 2**64))
        if width & size:
            hashes = hashes * factor + values[hashed_width : hashed_width + count]
            hashed_width += size
        if hashed_width < width:
            values = values[:-size] * factor + values[size:]
        size *= 2
    return hashes


def find_window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of windows that fit within one text, and the window count per text."""
    counts = np.maximum(0, np.diff(bounds) - width + 1)
    return ragged.expand_runs(bounds[:-1], counts), counts


def slice_by_bytes(column: pa.Array, size: int = MAX_BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``size`` bytes. An oversized row gets its own slice."""
    return ragged.batch_slices(
        ragged.lengths_to_bounds(pc.binary_length(column).to_numpy()), size
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split Spark's record batches by applying `slice_by_bytes` to ``column``."""
    for batch in batches:
        for rows in slice_by_bytes(batch[column]):
            yield batch[rows]
    _release_memory()


def map_in_batches(
    func: Callable[..., pa.Array], *columns: pa.Array, size: int = MAX_BATCH_BYTES
) -> pa.Array:
    """Apply a row-wise function to ``columns`` in batches, sized by `slice_by_bytes` on the first column."""
    slices = list(slice_by_bytes(columns[0], size)) or [slice(0, 0)]
    result = pa.concat_arrays(
        [func(*(column[rows] for column in columns)) for rows in slices]
    )
    _release_memory()
    return result


def _release_memory() -> None:
    """Release unused Arrow memory so that idle Python workers do not retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
