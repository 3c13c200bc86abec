"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import xxhash

# Hashing is vectorized for words up to this many bytes. Longer words are rare and hashed in a loop.
_SHORT_WORD_BYTES = 32

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(columns) -> np.ndarray:
    """Combine hash columns into one hash per row. The result depends on column order."""
    combined = np.uint64(0)
    for column in columns:
        combined = (combined + column) * np.uint64(0x9E3779B97F4A7C15)
        combined ^= combined >> 32
    return combined


@dataclass(frozen=True)
class Words:
    """Word offsets into concatenated texts. Text i spans words bounds[i] to bounds[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def find(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Find the maximal runs of bytes in `word_mask` that do not cross a text boundary."""
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        return cls(padded, starts, lengths, np.searchsorted(starts, text_offsets))

    def heads(self, num_bytes: int) -> np.ndarray:
        """Return the first `num_bytes` bytes (at most 8) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.lengths, num_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        hashes = mix64(self.heads(8)) + self.lengths.astype(np.uint64)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            block = self._read(
                self.starts[pending] + offset, np.minimum(remaining_bytes, 8)
            )
            hashes[pending] = mix64(mix64(hashes[pending]) ^ block)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            start = self.starts[index]
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + self.lengths[index]]
            )
        return hashes

    def _read(self, starts: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return sliding_view[starts] & _LOW_BYTE_MASKS[byte_counts]
