"""Word shingles and their circulant MinHash signatures (Li and Li, 2021)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from cupel.llm.batches import flatten_bytes
from cupel.llm.words import Words, combine_hashes

# Number of shingles processed per chunk, sized to fit in the CPU cache.
_STRIDE = 1024


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    words = Words.find(data, offsets, (data != 32) & ((data < 9) | (data > 13)))
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    shingles = combine_hashes(sliding_window_view(padded, width).T).view(np.int64)
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(word_counts))
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _sorted_unique(shingles[start:stop])
        for start, stop in zip(starts, stops, strict=True)
    ]


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the exact intersection size for every pair of shingle sets in `left` and `right`."""
    common = np.intersect1d(left.flatten(), right.flatten())

    def iter_indicator_chunks(sets: pa.ListArray) -> Iterator[np.ndarray]:
        """Yield the set membership matrix for the common shingles, `_STRIDE` columns at a time."""
        shingles = np.asarray(sets.flatten())
        common_indices = np.flatnonzero(np.isin(shingles, common))
        common_indices = common_indices[np.argsort(shingles[common_indices])]
        rows = np.asarray(sets.value_parent_indices())[common_indices]
        columns = np.searchsorted(common, shingles[common_indices])
        for start in range(0, len(common), _STRIDE):
            chunk = slice(*np.searchsorted(columns, [start, start + _STRIDE]))
            indicators = np.zeros((len(sets), _STRIDE), np.float32)
            indicators[rows[chunk], columns[chunk] - start] = 1
            yield indicators

    counts = np.zeros((len(left), len(right)), np.int64)
    for left_chunk, right_chunk in zip(
        iter_indicator_chunks(left), iter_indicator_chunks(right), strict=True
    ):
        counts += (left_chunk @ right_chunk.T).astype(np.int64)
    return counts


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures of length `bands * rows`, built from two permutations of `universe` slots.

    The first permutation maps a set's shingles to slots. Signature element k is the minimum over
    those slots of the second permutation, circularly shifted by k. Two sets with Jaccard similarity
    j share no LSH band with probability (1 - j^rows)^bands, which is 1 in 20 million at j = 0.8
    with the default settings.
    """

    bands: int = 32
    rows: int = 4
    universe: int = 1 << 21
    seed: int = 0

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        permutation, shifts = self._permutations
        slots = permutation[shingles % self.universe]
        min_hashes = np.full(self.bands * self.rows, self.universe, np.uint32)
        for start in range(0, len(slots), _STRIDE):
            np.minimum(
                min_hashes,
                shifts[slots[start : start + _STRIDE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one 64-bit LSH bucket key per signature band for each set."""
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        band_rows = signatures.reshape(len(sets), self.rows, self.bands).transpose(
            1, 0, 2
        )
        return combine_hashes(
            [np.arange(1, self.bands + 1, dtype=np.uint64), *band_rows]
        ).view(np.int64)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The first permutation, and each slot's value under every circular shift of the second."""
        rng = np.random.default_rng(self.seed)
        first, second = (
            rng.permutation(self.universe).astype(np.uint32) for _ in range(2)
        )
        length = self.bands * self.rows
        return first, sliding_window_view(
            np.resize(second, self.universe + length - 1), length
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
