"""Executor-side helpers for word n-gram hashing, MinHash LSH banding and exact Jaccard similarity."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import ragged
from tallyhouse.llm.texts import Texts, Words, splitmix64, rolling_hashes

_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall target for near-duplicate detection.

    Attributes:
        n: Words per n-gram. Text is lowercased and split on ASCII whitespace. A text with fewer than
            ``n`` words, including an empty one, yields a single n-gram of all its words.
        threshold: Minimum Jaccard similarity between the n-gram sets of two near duplicates.
        recall: Minimum probability that a pair exactly at the threshold becomes a candidate.
        max_hashes: Maximum length of the MinHash signature.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    def __post_init__(self) -> None:
        if self.n < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "n must be positive, threshold in (0, 1] and recall in (0, 1)"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the most rows that meet the recall target to limit false positives."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            miss_probability = 1 - self.threshold**rows_per_band
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - miss_probability**num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def hash_ngrams(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit n-gram hashes, including duplicates, and per-text bounds. Every text has at least one hash."""
    words = Words.of(Texts.of(pc.utf8_lower(column)))
    word_counts = np.diff(words.bounds)
    padded_bounds = ragged.lengths_to_bounds(np.maximum(word_counts, n))
    hashes = np.zeros(padded_bounds[-1], np.uint64)
    hashes[ragged.expand_runs(padded_bounds[:-1], word_counts)] = words.hashes()
    ngram_counts = np.diff(padded_bounds) - n + 1
    return splitmix64(
        rolling_hashes(hashes, n)[ragged.expand_runs(padded_bounds[:-1], ngram_counts)]
    ), ragged.lengths_to_bounds(ngram_counts)


def to_ngram_sets(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Sort and deduplicate each text's hashes from `hash_ngrams`."""
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in pairwise(bounds.tolist())
    )
    return [
        ngrams[np.append(True, ngrams[1:] != ngrams[:-1])] for ngrams in sorted_hashes
    ]


def band_hashes(
    hashes: np.ndarray, bounds: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Compute LSH bucket hashes with one row per set and one column per band. Each band is seeded differently."""
    seeds = splitmix64(
        np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)
    ).reshape(num_bands, rows_per_band)
    values = hashes.astype(np.uint32)
    result = np.empty((len(bounds) - 1, num_bands), np.uint64)
    permuted = np.empty_like(values)
    for band in range(num_bands):
        combined = seeds[band, :1]
        for seed in seeds[band].tolist():
            np.multiply(values, np.uint32(seed >> 32 | 1), out=permuted)
            permuted += np.uint32(seed & 0xFFFFFFFF)
            combined = splitmix64(combined + np.minimum.reduceat(permuted, bounds[:-1]))
        result[:, band] = combined
    return result.view(np.int64)


def jaccard_matrix(
    hashes: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity between the sets indexed by ``left`` and ``right``.

    N-grams present on both sides form the columns of a binary incidence matrix, whose product gives
    the intersection sizes.
    """
    num_sets = len(bounds) - 1
    unique_hashes, codes = np.unique(hashes, return_inverse=True)
    pairs = np.sort(codes * num_sets + ragged.parent_indices(bounds))
    ngram_ids, set_ids = np.divmod(pairs[ragged.group_bounds(pairs)[:-1]], num_sets)
    set_sizes = np.bincount(set_ids, minlength=num_sets)

    def count_doc_frequencies(selected_sets: np.ndarray) -> np.ndarray:
        return np.bincount(
            ngram_ids[np.bincount(selected_sets, minlength=num_sets)[set_ids] > 0],
            minlength=len(unique_hashes),
        )

    is_shared = (
        (count_doc_frequencies(left) > 0)
        & (count_doc_frequencies(right) > 0)
        & (np.bincount(ngram_ids) > 1)
    )
    column_ids, set_ids = (np.cumsum(is_shared) - 1)[
        ngram_ids[is_shared[ngram_ids]]
    ], set_ids[is_shared[ngram_ids]]
    num_columns = int(is_shared.sum())
    chunk_width = math.ceil(_MAX_MATRIX_CELLS / num_sets)
    intersection = np.zeros((len(left), len(right)))
    for start in range(0, num_columns, chunk_width):
        chunk = slice(*np.searchsorted(column_ids, [start, start + chunk_width]))
        incidence = np.zeros(
            (num_sets, min(chunk_width, num_columns - start)), np.float32
        )
        incidence[set_ids[chunk], column_ids[chunk] - start] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (set_sizes[left, None] + set_sizes[right] - intersection)
