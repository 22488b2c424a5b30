"""Hashed binary features per document: words, stems and binned text statistics."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyhouse.llm import ragged
from tallyhouse.llm.texts import (
    CASE_FOLD_TABLE,
    Texts,
    Words,
    sliding_uint64,
    splitmix64,
    rolling_hashes,
    find_window_starts,
)

FEATURE_BITS = 22

# Character classes whose relative frequency in a text is used as a feature.
_SENTENCE_MARKS = ".,"
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS),
    "\n",
)
_BYTE_TO_CHAR_CLASS = np.uint8(
    [
        sum(n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ]
)

# Word prefixes of these lengths act as stems, so weights generalize to word forms unseen in training.
_STEM_BYTES = range(4, 8)

# Each text statistic is binned at these widths, on a log2 scale.
_BIN_WIDTHS = (0.5, 1.0, 2.0, 3.0)


def extract_text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `FEATURE_BITS`-bit feature indices of each text, and the per-text offsets."""
    texts = Texts.of(column)
    words = Words.of(
        Texts(
            np.frombuffer(texts.data.tobytes().translate(CASE_FOLD_TABLE), np.uint8),
            texts.bounds,
        )
    )
    hashes, num_rows = words.hashes(), len(column)
    log_stats = np.log2(_compute_text_stats(texts, words, hashes) + 2.0**-10)
    bins = np.hstack([np.floor(log_stats / width) for width in _BIN_WIDTHS]).astype(
        np.int64
    )
    stat_hashes = splitmix64(
        (bins + (np.arange(1, bins.shape[1] + 1) << 32)).view(np.uint64)
    ).ravel()

    feature_groups = [
        (ragged.parent_indices(words.bounds), hashes),
        (np.repeat(np.arange(num_rows), bins.shape[1]), stat_hashes),
    ]
    group_rows, group_hashes = zip(*feature_groups, *_hash_stems(words))
    row_idx, features = _distinct_hash_pairs(
        np.concatenate(group_rows), np.concatenate(group_hashes), FEATURE_BITS
    )
    return features.astype(np.int32), np.searchsorted(row_idx, np.arange(num_rows + 1))


def _hash_stems(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length, yield the row indices and stem hashes of the words that are long enough."""
    row_idx = ragged.parent_indices(words.bounds)
    prefixes = sliding_uint64(words.data)[words.starts]
    for size in _STEM_BYTES:
        has_stem = words.ends - words.starts >= size
        yield row_idx[has_stem], splitmix64(
            prefixes[has_stem] << np.uint64(64 - 8 * size)
        )


def _compute_text_stats(texts: Texts, words: Words, hashes: np.ndarray) -> np.ndarray:
    """Compute each text's character class ratios, word count, bytes per word, and trigram and adjacent-word repeat rates."""
    num_rows = len(texts.bounds) - 1
    sizes = np.maximum(1, np.diff(texts.bounds))
    word_counts = np.diff(words.bounds)
    char_class = _BYTE_TO_CHAR_CLASS.take(texts.data)
    classified = np.flatnonzero(char_class > 0)
    class_ratios = [
        np.diff(
            np.searchsorted(classified[char_class[classified] == n + 1], texts.bounds)
        )
        / sizes
        for n in range(len(_CHAR_CLASSES))
    ]

    starts, trigram_counts = find_window_starts(words.bounds, 3)
    row_idx, _ = _distinct_hash_pairs(
        np.repeat(np.arange(num_rows), trigram_counts),
        rolling_hashes(hashes, 3)[starts],
        40,
    )
    dup_trigram_ratio = (
        trigram_counts - np.bincount(row_idx, minlength=num_rows)
    ) / np.maximum(1, trigram_counts)
    starts, _ = find_window_starts(words.bounds, 2)
    adjacent_repeats = np.diff(
        np.searchsorted(starts[hashes[starts] == hashes[starts + 1]], words.bounds)
    )
    return np.column_stack(
        [
            *class_ratios,
            word_counts,
            sizes / np.maximum(1, word_counts),
            dup_trigram_ratio,
            adjacent_repeats / np.maximum(1, word_counts),
        ]
    )


def _distinct_hash_pairs(
    row_idx: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, hash) pairs, with each hash truncated to its top ``bits`` bits."""
    pairs = np.sort(row_idx << bits | (hashes >> np.uint64(64 - bits)).view(np.int64))
    pairs = pairs[ragged.group_bounds(pairs)[:-1]]
    return pairs >> bits, pairs & (2**bits - 1)
