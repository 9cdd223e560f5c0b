"""Internal pattern matching: find the occurrences of a substring within a short window of the same text.

The suffixes that start with a substring form a contiguous range of the suffix array, so finding its next occurrence is
a range successor query. A wavelet tree over the suffix array answers it (Keller, Kopelowitz, Landau Feibish and
Lewenstein, "Generalized substring compression", 2014). Every method is vectorized over an array of queries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NOT_FOUND = np.iinfo(np.int32).max


class WaveletTree:
    """Range order queries over non-negative ``values``. Each level's nodes share one bit vector, zero branch first."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = []
        for shift in reversed(range(int(values.max(initial=0) + 1).bit_length())):
            is_set = (values & 1 << shift) != 0
            bits = np.packbits(
                np.append(is_set, np.zeros(64 - len(is_set) % 64, bool)),
                bitorder="little",
            ).view("<u8")
            popcounts = np.bitwise_count(bits).astype(np.int64)
            self._levels.append(
                (
                    shift,
                    bits,
                    np.cumsum(popcounts) - popcounts,
                    len(values) - popcounts.sum(),
                )
            )
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def count_below(
        self, low: np.ndarray, high: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        """Count the elements of ``values[low:high]`` that are less than ``bound``."""
        bound = np.minimum(bound, (1 << len(self._levels)) - 1)
        count = np.zeros(len(low), np.int64)
        for shift, *level in self._levels:
            left, right = self._children(np.stack([low, high]), *level)
            go_right = (bound >> shift & 1) == 1
            count += go_right * (left[1] - left[0])
            low, high = np.where(go_right, right, left)
        return count

    def successor(
        self, low: np.ndarray, high: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        """Return the smallest element of ``values[low:high]`` that is at least ``bound``, or ``NOT_FOUND``."""
        rank = self.count_below(low, high, bound)
        value = np.zeros(len(low), np.int64)
        exists = rank < high - low
        for shift, *level in self._levels:
            left, right = self._children(np.stack([low, high]), *level)
            go_right = rank >= left[1] - left[0]
            rank -= go_right * (left[1] - left[0])
            value += go_right * (1 << shift)
            low, high = np.where(go_right, right, left)
        return np.where(exists, value, NOT_FOUND)

    @staticmethod
    def _children(
        bounds: np.ndarray, bits: np.ndarray, ranks: np.ndarray, n_zeros: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map range bounds to the left (zero bit) and right (one bit) child ranges in the next level."""
        low_mask = (np.uint64(1) << (bounds & 63).astype(np.uint64)) - np.uint64(1)
        n_ones = ranks[bounds >> 6] + np.bitwise_count(bits[bounds >> 6] & low_mask)
        return bounds - n_ones, n_zeros + n_ones


class ArithmeticProgression(NamedTuple):
    """A sequence of ``count`` positions: ``first``, ``first + step`` and so on."""

    first: np.ndarray
    step: np.ndarray
    count: np.ndarray


class SubstringIndex:
    """A suffix array over ``symbols``, whose first and last elements must be unique sentinels.

    It is built by prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane, "Faster
    suffix sorting", 2007). Each round's ranks are retained: ``names[k][i]`` is the start of the suffix array range that
    shares its first ``2 ** k`` symbols with suffix ``i``. Beyond the last stored level, all such substrings are unique.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.size = len(symbols)
        self.names = []
        self._block_ranges = []
        rank = np.zeros(self.size, np.int32)
        tied = np.arange(self.size)
        keys = symbols
        while True:
            order = np.argsort(keys)
            tied, (starts, sizes) = tied[order], _find_tie_ranges(keys[order])
            rank = rank.copy()
            rank[tied] += starts - _find_tie_ranges(rank[tied])[0]
            tied = tied[sizes > 1]
            sizes = sizes[sizes > 1]
            width = 1 << len(self.names)
            if not tied.size:
                break
            is_aligned = (tied & width - 1) == 0
            self.names.append(rank)
            self._block_ranges.append((tied[is_aligned], sizes[is_aligned]))
            keys = rank[tied].astype(np.int64) * self.size + rank[tied + width]
        self.suffixes = np.empty(self.size, np.int32)
        self.suffixes[rank] = np.arange(self.size)
        self._tree = WaveletTree(self.suffixes)

    def block_occurrences(
        self, level: int, distances: range
    ) -> tuple[np.ndarray, ArithmeticProgression]:
        """Find the aligned blocks of ``2 ** level`` symbols that recur at any of ``distances``.

        Returns the block starts and the matching distances. ``len(distances)`` must not exceed the block length. The
        occurrences then overlap and form an arithmetic progression, determined by the first two and their count.
        """
        starts, sizes = self._block_ranges[level]
        low = self.names[level][starts].astype(np.int64)
        first = self._tree.successor(low, low + sizes, starts + distances.start)
        starts, low, high, first = np.stack([starts, low, low + sizes, first])[
            :, first < starts + distances.stop
        ]
        count = self._tree.count_below(
            low, high, starts + distances.stop
        ) - self._tree.count_below(low, high, first)
        step = np.where(
            count > 1, self._tree.successor(low, high, first + 1) - first, 0
        )
        return starts, ArithmeticProgression(first - starts, step, count)

    def common_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix starting at each pair of distinct positions."""
        length = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self.names))):
            length += (ranks[left + length] == ranks[right + length]) * (1 << level)
        return length

    def common_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common suffix ending just before each pair of positions ``left < right``."""
        length = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self.names))):
            offset = np.minimum(length + (1 << level), left)
            length += (ranks[left - offset] == ranks[right - offset]) * (1 << level)
        return length


def _find_tie_ranges(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of the run of equal values that contains each element."""
    starts = np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))
    sizes = np.diff(starts, append=len(sorted_values))
    return np.repeat(starts, sizes), np.repeat(sizes, sizes)
