"""Plan how to bin-pack pieces into sequences, using only a histogram of piece lengths.

Runtime and plan size depend on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import product
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A layout with ``lengths[n]`` pieces of length ``n``, repeated for ``sequences`` sequences."""

    lengths: Counter
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use exactly ``counts[n]`` pieces of each length ``n``.

    The free space next to a piece is filled exactly with one, two or three other pieces while their counts
    allow, and pieces with no exact complement are placed by best fit. Pieces longer than half the capacity
    each need their own sequence, so both strategies fill those before short pieces open new sequences.
    When short pieces are scarce, using fewer per exact fill packs better, so all three limits are tried
    and the plan with the fewest sequences is returned.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plans = (
        _build_plan(Counter(counts), capacity, max_parts) for max_parts in (3, 2, 1)
    )
    return min(
        plans, key=lambda patterns: sum(pattern.sequences for pattern in patterns)
    )


def _build_plan(
    remaining: Counter, capacity: int, max_parts: int
) -> list[PackingPattern]:
    sum_index = _SumIndex(remaining)
    long_lengths = sorted(
        (length for length in remaining if 2 * length > capacity), reverse=True
    )
    patterns = [*_find_exact_fills(long_lengths, sum_index, capacity, max_parts)]
    open_patterns = [
        PackingPattern(Counter([length]), remaining.pop(length))
        for length in long_lengths
        if remaining[length]
    ]
    open_patterns = _best_fit_decreasing(
        remaining, open_patterns, capacity, may_open=False
    )
    patterns += _find_exact_fills(
        sorted(remaining, reverse=True), sum_index, capacity, 3
    )
    return patterns + _best_fit_decreasing(
        remaining, open_patterns, capacity, may_open=True
    )


class _SumIndex:
    """Look up single lengths, pairs and triples in ``stock`` by sum. Entries are evicted as lengths are exhausted."""

    def __init__(self, stock: Counter):
        self.stock = stock
        self._pairs: dict[int, list[int]] = {}

    def singles(self, total: int) -> Iterator[tuple[int, ...]]:
        yield (total,) if total else ()

    def pairs(self, total: int) -> Iterator[tuple[int, ...]]:
        """Return pairs that sum to ``total``, most balanced first, to save short pieces for small gaps."""
        candidates = self._pairs.get(total, range(total // 2, 0, -1))
        self._pairs[total] = [
            part for part in candidates if self.stock[part] and self.stock[total - part]
        ]
        return ((part, total - part) for part in self._pairs[total])

    def triples(self, total: int) -> Iterator[tuple[int, ...]]:
        for shortest in range(total // 3, 0, -1):
            for middle, longest in (
                self.pairs(total - shortest) if self.stock[shortest] else ()
            ):
                if middle < shortest or not self.stock[shortest]:
                    break
                yield shortest, middle, longest


def _find_exact_fills(
    seed_lengths: list[int], sum_index: _SumIndex, capacity: int, max_parts: int
) -> Iterator[PackingPattern]:
    """Yield and consume exact fills of one seed length plus up to ``max_parts`` other pieces, fewest pieces first."""
    for find_complements, seed_length in product(
        [sum_index.singles, sum_index.pairs, sum_index.triples][:max_parts],
        seed_lengths,
    ):
        for complement in (
            find_complements(capacity - seed_length)
            if sum_index.stock[seed_length]
            else ()
        ):
            lengths = Counter((seed_length, *complement))
            num_sequences = min(
                sum_index.stock[part] // count for part, count in lengths.items()
            )
            if num_sequences:
                sum_index.stock.subtract(
                    {part: count * num_sequences for part, count in lengths.items()}
                )
                yield PackingPattern(lengths, num_sequences)
            if not sum_index.stock[seed_length]:
                break


def _best_fit_decreasing(
    remaining: Counter,
    open_patterns: list[PackingPattern],
    capacity: int,
    may_open: bool,
) -> list[PackingPattern]:
    """Place each piece, longest first, in the smallest gap that fits. Identical sequences are filled in bulk."""

    def free_space(pattern: PackingPattern) -> int:
        return capacity - sum(
            length * count for length, count in pattern.lengths.items()
        )

    by_free_space = sorted(open_patterns, key=free_space)
    for length in sorted(remaining, reverse=True):
        while num_unplaced := remaining[length]:
            index = bisect_left(by_free_space, length, key=free_space)
            if index == len(by_free_space) and not may_open:
                break
            pattern = (
                by_free_space.pop(index)
                if index < len(by_free_space)
                else PackingPattern(Counter(), num_unplaced)
            )
            per_sequence = min(free_space(pattern) // length, num_unplaced)
            num_filled = min(pattern.sequences, num_unplaced // per_sequence)
            remaining[length] -= num_filled * per_sequence
            insort(
                by_free_space,
                PackingPattern(
                    pattern.lengths + Counter({length: per_sequence}), num_filled
                ),
                key=free_space,
            )
            if pattern.lengths and num_filled < pattern.sequences:
                insort(
                    by_free_space,
                    PackingPattern(pattern.lengths, pattern.sequences - num_filled),
                    key=free_space,
                )
    return by_free_space
