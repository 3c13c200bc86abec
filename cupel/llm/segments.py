"""Split texts into segments so that identical windows share a key, regardless of position.

A window is any `width` consecutive bytes of a text. Its *core* is its minimizer: the quarter-width
substring with the smallest hash, which depends only on the window's content. Consecutive windows
usually share a core and together form a segment, keyed by the hash of that core. Every window
belongs to exactly one segment.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import xxhash

from cupel.llm.batches import expand_ranges
from cupel.llm.suffix_sort import Suffixes, sort_suffixes

# Number of windows per block when computing cores, sized to fit in the CPU cache.
_BLOCK_SIZE = 1 << 15

_ROLLING_HASH_BASE = 0x9E3779B1


@dataclass(frozen=True)
class Segments:
    """Byte ranges of `data`, each with its source row index and the start offset of its core."""

    data: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    cores: np.ndarray
    stops: np.ndarray

    @classmethod
    def cut(cls, data: np.ndarray, offsets: np.ndarray, width: int) -> "Segments":
        """Split concatenated texts into segments with cores of `core_bytes(width)` bytes."""
        change_points, cores = _find_core_changes(data, width)
        start_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
        boundaries = np.unique(np.concatenate([change_points, offsets, start_limits]))
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < start_limits[rows]
        starts = boundaries[:-1][in_bounds]
        stops = boundaries[1:][in_bounds] + width - 1
        segment_cores = cores[np.searchsorted(change_points, starts, "right") - 1]
        return cls(data, rows[in_bounds], starts, segment_cores, stops)

    def only(self, selection: np.ndarray) -> "Segments":
        columns = self.rows, self.starts, self.cores, self.stops
        return Segments(self.data, *(column[selection] for column in columns))

    def narrowed(self, width: int, windows: int) -> "Segments":
        """Split into segments of at most `windows` windows, with `width - windows + 1`-byte cores.

        Split points are relative to the core, so identical windows still get identical cores.
        """
        min_steps = (self.cores - (self.stops - width)) // windows
        max_steps = (self.cores - self.starts) // windows
        parent_indices, steps = expand_ranges(min_steps, max_steps - min_steps + 1)
        parents = self.only(parent_indices)
        cores = parents.cores - steps * windows
        starts = np.maximum(parents.starts, cores - windows + 1)
        return Segments(
            self.data,
            parents.rows,
            starts,
            cores,
            np.minimum(parents.stops, cores + width),
        )

    def keys(self, core_size: int) -> np.ndarray:
        buffer = self.data.tobytes()
        hash_fn = xxhash.xxh3_64_intdigest
        hashes = [
            hash_fn(buffer[core : core + core_size]) for core in self.cores.tolist()
        ]
        return np.array(hashes, np.uint64).view(np.int64)

    def contents(self) -> list[bytes]:
        buffer = self.data.tobytes()
        spans = zip(self.starts.tolist(), self.stops.tolist(), strict=True)
        return [buffer[start:stop] for start, stop in spans]

    def copies(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of all duplicated segments and of the redundant ones (all but one copy)."""
        _, key_indices, key_counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        candidates = np.flatnonzero(key_counts[key_indices] > 1)
        contents = self.only(candidates).contents()
        content_counts = Counter(contents)
        representatives = dict(zip(contents, candidates.tolist(), strict=True))
        is_repeated = np.zeros(len(keys), bool)
        is_repeated[candidates] = [content_counts[content] > 1 for content in contents]
        is_redundant = is_repeated.copy()
        is_redundant[list(representatives.values())] = False
        return is_repeated, is_redundant

    def shared_parts(self, bucket_ids: np.ndarray, width: int) -> "Segments":
        """Return the span of each segment covered by windows shared with another in its bucket.

        `bucket_ids` must be in ascending order. A maximal match through two cores starts where the
        preceding bytes diverge. Sorting those bytes in reverse gives all such branch points as
        longest common prefix (LCP) lengths, so only suffixes starting there need a forward sort.
        """
        reversed_prefixes = Suffixes(
            self.data[::-1], len(self.data) - self.cores, self.cores - self.starts
        )
        order, lcp = sort_suffixes(reversed_prefixes, bucket_ids)
        branch_keys = np.unique((bucket_ids * width + lcp)[lcp >= 0])
        lower = np.searchsorted(
            branch_keys, bucket_ids * width + self.cores - (self.stops - width)
        )
        upper = np.searchsorted(
            branch_keys, bucket_ids * width + _longest_match(order, lcp), "right"
        )
        segment_ids, branch_ids = expand_ranges(lower, np.maximum(upper - lower, 0))
        branch_order = np.argsort(branch_ids, kind="stable")
        segment_ids = segment_ids[branch_order]
        branch_ids = branch_ids[branch_order]

        match_starts = self.cores[segment_ids] - branch_keys[branch_ids] % width
        suffixes = Suffixes(
            self.data, match_starts, self.stops[segment_ids] - match_starts
        )
        match_lengths = _longest_match(*sort_suffixes(suffixes, branch_ids))
        is_match = match_lengths >= width
        # All matches in a segment contain its core, so their union is one contiguous span.
        starts = self.cores.copy()
        stops = self.cores.copy()
        np.minimum.at(starts, segment_ids[is_match], match_starts[is_match])
        np.maximum.at(
            stops, segment_ids[is_match], (match_starts + match_lengths)[is_match]
        )
        return Segments(self.data, self.rows, starts, self.cores, stops).only(
            starts < stops
        )


def core_bytes(width: int) -> int:
    return max(1, width // 4)


def _longest_match(order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's maximum LCP length, which is always with a neighbour in sort order."""
    max_lcp = np.empty_like(lcp)
    max_lcp[order] = np.maximum(lcp, np.roll(lcp, -1))
    return max_lcp


def _find_core_changes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the core changes, and the start offsets of the new cores."""
    core_size = core_bytes(width)
    block_bytes = _BLOCK_SIZE + width - 1
    powers = np.cumprod(
        np.full(block_bytes, _ROLLING_HASH_BASE, np.uint32), dtype=np.uint32
    )
    inverse_powers = np.cumprod(
        np.full(block_bytes, pow(_ROLLING_HASH_BASE, -1, 2**32), np.uint32),
        dtype=np.uint32,
    )
    positions = np.arange(block_bytes)
    block_results = [np.empty((2, 0), np.int64)]
    for offset in range(0, len(data) - width + 1, _BLOCK_SIZE):
        block = data[offset : offset + block_bytes]
        prefix_sums = np.zeros(len(block) + 1, np.uint32)
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
        hashes = (prefix_sums[core_size:] - prefix_sums[:-core_size]) * inverse_powers[
            : len(prefix_sums) - core_size
        ]
        # Pack the position into the low bits so the minimum also gives the leftmost argmin.
        packed_keys = hashes.astype(np.int64) << 31 | positions[: len(hashes)]
        minima = _sliding_minimum(packed_keys, width - core_size + 1)
        change_points = np.flatnonzero(
            np.concatenate([[True], minima[1:] != minima[:-1]])
        )
        block_results.append(
            offset + np.array([change_points, minima[change_points] & (2**31 - 1)])
        )
    change_points, cores = np.concatenate(block_results, axis=1)
    is_new_core = np.diff(cores, prepend=-1) != 0
    return change_points[is_new_core], cores[is_new_core]


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
