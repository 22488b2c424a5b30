"""Suffix mergesort that compares prefix hashes instead of bytes, then verifies the result."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm import ragged
from tallyhouse.llm.texts import HASH_BASE, sliding_uint64

# Maps two arrays of positions to their longest common prefix (LCP) lengths, capped by the third array.
LcpFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def make_hashed_lcp(data: np.ndarray, base: int) -> LcpFunction:
    """Build an LCP function that binary-searches polynomial prefix hashes. Collisions can only overestimate the LCP."""
    powers = np.cumprod(np.full(len(data) + 1, base, np.uint64))
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.multiply(data, powers[:-1], out=prefix[1:]), out=prefix[1:])

    def compute_lcp(a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        prefix_a = prefix[a]
        prefix_b = prefix[b]
        scale_a = powers[a]
        scale_b = powers[b]
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            is_match = (prefix[a + candidate] - prefix_a) * scale_b == (
                prefix[b + candidate] - prefix_b
            ) * scale_a
            lcp = np.where(is_match, candidate, lcp)
        return lcp

    return compute_lcp


def make_exact_lcp(data: np.ndarray) -> LcpFunction:
    """Build an LCP function that compares raw bytes, eight at a time."""
    uint64_view = sliding_uint64(data)

    def compute_lcp(a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        lcp = np.zeros(len(a), np.int64)
        active = np.flatnonzero(limit > 0)
        while len(active):
            diff_bits = (
                uint64_view[a[active] + lcp[active]]
                ^ uint64_view[b[active] + lcp[active]]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            lcp[active] += equal_bytes
            active = active[(equal_bytes == 8) & (lcp[active] < limit[active])]
        return np.minimum(lcp, limit)

    return compute_lcp


@dataclass(frozen=True)
class Suffixes:
    """Suffix ``i`` is ``lengths[i]`` bytes of ``data`` from ``starts[i]``. ``groups`` delimits independently sorted groups."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    groups: np.ndarray

    def sort(self, base: int = HASH_BASE) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and the LCP array, which is -1 at the start of each group.

        Adjacent suffixes are verified byte by byte. If a hash collision misplaced a suffix, the sort is
        repeated with exact comparisons, so the result never depends on ``base``.
        """
        exact_lcp = make_exact_lcp(self.data)
        non_first = np.setdiff1d(np.arange(len(self.starts)), self.groups)
        order = self._mergesort(make_hashed_lcp(self.data, base))
        in_order, lcp = self._compare(order[non_first - 1], order[non_first], exact_lcp)
        if not in_order.all():
            order = self._mergesort(exact_lcp)
            _, lcp = self._compare(order[non_first - 1], order[non_first], exact_lcp)
        lcp_array = np.full(len(order), -1)
        lcp_array[non_first] = lcp
        return order, lcp_array

    def _compare(
        self, left: np.ndarray, right: np.ndarray, lcp_fn: LcpFunction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether ``left <= right`` for each pair of suffixes, and their LCP length."""
        a, b = self.starts[left], self.starts[right]
        lcp = lcp_fn(a, b, np.minimum(self.lengths[left], self.lengths[right]))
        in_order = lcp == self.lengths[left]
        mismatched = np.flatnonzero(~in_order & (lcp < self.lengths[right]))
        in_order[mismatched] = (
            self.data[(a + lcp)[mismatched]] < self.data[(b + lcp)[mismatched]]
        )
        return in_order, lcp

    def _mergesort(self, lcp_fn: LcpFunction) -> np.ndarray:
        """Sort bottom-up, vectorizing each level: every entry of a right run binary-searches its left run."""
        order = np.arange(len(self.starts))
        group_pos = order - self.groups[ragged.parent_indices(self.groups)]
        for level in range(int(group_pos.max(initial=0)).bit_length()):
            width = 1 << level
            is_right = (group_pos & width) > 0
            right = np.flatnonzero(is_right)
            low = right - group_pos[right] % (2 * width)
            high = low + width
            active = np.arange(len(right))
            while len(active):
                middle = (low[active] + high[active]) // 2
                is_after, _ = self._compare(order[middle], order[right[active]], lcp_fn)
                low[active[is_after]], high[active[~is_after]] = (
                    middle[is_after] + 1,
                    middle[~is_after],
                )
                active = active[low[active] < high[active]]
            # A hash collision can make insertion points non-monotonic. The running max keeps the result a permutation.
            merged = np.full(len(order), -1)
            merged[np.maximum.accumulate(low) + group_pos[right] % width] = order[right]
            merged[merged < 0] = order[~is_right]
            order = merged
        return order
