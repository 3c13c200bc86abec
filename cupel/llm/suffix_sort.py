"""Suffix mergesort that uses polynomial hashes to compare two suffixes in logarithmic time.

Each step is vectorized across groups, so many small groups of suffixes are sorted at once.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from cupel.llm.batches import find_run_offsets

_MODULUS = 2**31 - 1

# Hash bases, tried in order when a collision forces a retry.
HASH_BASES = tuple(pow(48271, exponent, _MODULUS) for exponent in range(101, 229, 2))


@dataclass(frozen=True)
class Suffixes:
    """Suffixes of the byte array `data`, each defined by a start offset and a truncated length."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def follows(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Check pairwise if `left` sorts after `right`, given their common prefix lengths."""
        return self.byte_at(left, lcp) > self.byte_at(right, lcp)

    def byte_at(self, indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte at the given offset in each suffix, or -1 past its end."""
        values = self.data.take(self.starts[indices] + offsets, mode="clip").astype(
            np.int16
        )
        return np.where(offsets < self.lengths[indices], values, -1)


class PrefixHashes:
    """Polynomial prefix hashes of the data, used to compute the hash of any substring."""

    def __init__(self, suffixes: Suffixes, base: int):
        self.suffixes = suffixes
        size = len(suffixes.data)
        self.powers = _powers(base, size + 1)
        self.sums = np.zeros(size + 1, np.int64)
        np.cumsum(_reduce_modulo(suffixes.data * self.powers[:-1]), out=self.sums[1:])

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Binary search for each pair's common prefix length. A hash collision overestimates it."""
        starts = self.suffixes.starts
        lengths = self.suffixes.lengths
        left_start = starts[left]
        right_start = starts[right]
        left_sum = self.sums[left_start]
        right_sum = self.sums[right_start]
        left_power = self.powers[left_start]
        right_power = self.powers[right_start]
        low = np.zeros_like(left_start)
        high = np.minimum(lengths[left], lengths[right])
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) >> 1
            left_hash = (
                _reduce_modulo(self.sums[left_start + middle] - left_sum) * right_power
            )
            right_hash = (
                _reduce_modulo(self.sums[right_start + middle] - right_sum) * left_power
            )
            is_match = _reduce_modulo(left_hash - right_hash) == 0
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        return low


def sort_suffixes(
    suffixes: Suffixes, groups: np.ndarray, bases: Iterable[int] = HASH_BASES
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array for each run of equal `groups`.

    The LCP is measured against the previous entry, and is -1 for the first entry of a group. Both
    arrays are exact: all adjacent pairs are verified byte by byte, and the sort is retried with the
    next base after a hash collision.
    """
    lcp = np.full(len(groups), -1)
    non_first = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    if not len(non_first):
        return np.arange(len(groups)), lcp
    for base in bases:
        hashes = PrefixHashes(suffixes, base)
        order = _mergesort(hashes, find_run_offsets(groups))
        left = order[non_first - 1]
        right = order[non_first]
        lcp[non_first] = hashes.common_extension(left, right)
        if _is_valid_order(suffixes, left, right, lcp[non_first]):
            return order, lcp
    raise ArithmeticError("The hashes of suffixes collided under every base")


def _mergesort(hashes: PrefixHashes, offsets: np.ndarray) -> np.ndarray:
    """Mergesort each group bottom-up, ranking each suffix of a left run within the right run."""
    sizes = np.diff(offsets)
    group_start = np.repeat(offsets[:-1], sizes)
    group_end = np.repeat(offsets[1:], sizes)
    positions = np.arange(offsets[-1])
    order, width = positions, 1
    while width < sizes.max():
        run_start = positions - (positions - group_start) % (2 * width)
        is_left = positions < run_start + width
        right_start = np.minimum(run_start + width, group_end)[is_left]
        low = right_start.copy()
        high = np.minimum(run_start + 2 * width, group_end)[is_left]
        left = order[is_left]
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            pairs = left[active], order[middle]
            is_greater = hashes.suffixes.follows(
                *pairs, hashes.common_extension(*pairs)
            )
            low[active[is_greater]] = middle[is_greater] + 1
            high[active[~is_greater]] = middle[~is_greater]
        # Ranks only decrease after a hash collision; the running maximum keeps this a permutation.
        merged = np.full_like(order, -1)
        merged[positions[is_left] + np.maximum.accumulate(low) - right_start] = left
        merged[merged < 0] = order[~is_left]
        order, width = merged, 2 * width
    return order


def _is_valid_order(
    suffixes: Suffixes, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
) -> bool:
    """Check that adjacent suffixes share `lcp` bytes and that their next bytes are in order."""
    left_byte = suffixes.byte_at(left, lcp)
    right_byte = suffixes.byte_at(right, lcp)
    raw = suffixes.data.tobytes()
    matches = np.column_stack(
        [suffixes.starts[left], suffixes.starts[right], lcp]
    ).tolist()
    return bool(((left_byte < right_byte) | (left_byte < 0)).all()) and all(
        raw[i : i + size] == raw[j : j + size] for i, j, size in matches
    )


def _powers(base: int, count: int) -> np.ndarray:
    powers, filled = np.ones(count, np.int64), 1
    while filled < count:
        step = min(filled, count - filled)
        powers[filled : filled + step] = _reduce_modulo(
            powers[:step] * pow(base, filled, _MODULUS)
        )
        filled += step
    return powers


def _reduce_modulo(values: np.ndarray) -> np.ndarray:
    # In NumPy, floor division by a constant is several times faster than the modulo operator.
    return values - values // _MODULUS * _MODULUS
