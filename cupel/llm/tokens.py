"""Tokenize full texts, using a per-task cache to avoid re-encoding repeated words.

Throughout this package, a token id sequence is a binary value of little-endian unsigned 32-bit
integers. This format is compact to shuffle and can be memory-mapped by training jobs.
"""

import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Split
from tokenizers.pre_tokenizers import Sequence as Steps

from cupel.llm.batches import (
    MEGABYTE,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Maps an array of texts to an array of token id sequences.
Encode = Callable[[pa.Array], pa.Array]

# Bytes of text to encode per batch and per task. Larger tasks get a higher hit rate from the word
# cache.
BATCH_BYTES = 6 * MEGABYTE
TASK_BYTES = 160 * MEGABYTE

_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL, _WORDS_PER_TEXT = 8192, 32

# Lookup table of the bytes that can start a whitespace or control character in UTF-8.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Cased Latin-1 letters, which are unchanged by NFC and NFKC normalization.
_PLAIN_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"

# Synthetic text for detecting tokenizer behavior that crosses word boundaries.
PROBE_TEXT = "  It's one of the  2,048 Ｗide ﬁelds, e.g.\nin New York,\n\tisn't it?   é 𝄞𝄞 世界 ok "


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder) / name


def packed(ids: Sequence[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def to_id_array(sequences: list[list[int]]) -> pa.Array:
    ids = np.fromiter(chain.from_iterable(sequences), TOKEN_ID_DTYPE)
    return to_binary_array(ids, lengths_to_offsets(list(map(len, sequences))))


def to_string_list(values: pa.Array) -> list[str]:
    return values.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def flatten_ids(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the offsets that delimit each sequence."""
    data, offsets = flatten_bytes(sequences)
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


def wrap_sequences(
    sequences: pa.Array, before: Sequence[int], after: Sequence[int]
) -> pa.Array:
    """Prepend the `before` ids and append the `after` ids to each sequence."""
    prefix, suffix, sep = (
        pa.scalar(packed(ids), sequences.type) for ids in (before, after, [])
    )
    return pc.binary_join_element_wise(prefix, sequences, suffix, sep)


class WordCache:
    """Encodes texts word by word, with a bounded cache of encoded words.

    `find_word_starts` returns the offsets at which words start in a byte array. For each offset, it
    may inspect only the previous, current and next byte. `encode_words` maps an array of words to
    an array of token id sequences.
    """

    def __init__(
        self, find_word_starts: Callable[[np.ndarray], np.ndarray], encode_words: Encode
    ):
        # In a reused worker, Arrow's memory pool still holds memory freed by earlier tasks.
        pa.default_memory_pool().release_unused()
        self.find_cuts = find_word_starts
        self.encode_words = encode_words
        self.words = self.ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self.find_cuts(data)] = True
        # Ignore a boundary at the last byte of a text, where the lookahead reads the next text.
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        # Keep the earliest words when trimming the cache, as they are most likely to be frequent.
        cached_words = self.words[:_CACHED_WORDS]
        cached_ids = self.ids[:_CACHED_WORDS]
        hits = pc.index_in(cached_words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(misses))
        batches = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self.words = pa.concat_arrays([cached_words, misses])
        self.ids = pa.concat_arrays([cached_ids, *map(self.encode_words, batches)])
        return self.ids.take(cache_indices)


@dataclass(frozen=True)
class DocumentTokenizer:
    """A serialized Hugging Face tokenizer and the EOS id appended to each document.

    The definition is embedded, so executors do not need the file. No other special tokens are
    added. As in the library, special token strings in a text map to their ids, unless
    `plain_specials` is set.
    """

    definition: str
    end_id: int
    plain_specials: bool = False

    @classmethod
    def from_file(cls, path: str | Path, end_id: int, **options) -> "DocumentTokenizer":
        return cls(Path(path).read_text(encoding="utf-8"), end_id, **options)

    def start(self) -> Encode:
        """Build a function that encodes texts, to be reused for all batches of a task."""
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.plain_specials
        encode_direct = partial(_encode_individually, tokenizer)
        encode_cached = WordCache(_word_starts, _build_word_encoder(tokenizer)).encode
        probe = pa.array(
            [PROBE_TEXT, *map(str, tokenizer.get_added_tokens_decoder().values())]
        )
        encode = (
            encode_cached
            if encode_cached(probe) == encode_direct(probe)
            else encode_direct
        )
        return lambda texts: wrap_sequences(encode(texts), [], [self.end_id])


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of isolated spaces or newlines, and periods or commas after a letter."""
    inner = data[1:-1]
    spaces = np.flatnonzero(_is_space_or_newline(inner) & (data[:-2] > 32)) + 1
    punct = np.flatnonzero((inner == ord(".")) | (inner == ord(","))) + 1
    return np.append(
        spaces[~_MAY_BE_SPACE[data[spaces + 1]]], punct[_IS_LETTER[data[punct - 1]]]
    )


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _build_word_encoder(tokenizer: Tokenizer) -> Encode:
    """Build a word encoder with a fast path for the common case of a space and plain letters."""
    fallback = partial(_encode_words, tokenizer)
    plain_tokenizer = _build_plain_word_tokenizer(tokenizer)
    if plain_tokenizer is None:
        return fallback

    def encode(words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(
            words.cast(pa.large_string()), f"^ {_PLAIN_LETTER_PATTERN}+$"
        )
        return _encode_by_mask(
            words,
            np.asarray(is_plain),
            partial(_encode_concatenated, plain_tokenizer),
            fallback,
        )

    return encode


def _build_plain_word_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Build a tokenizer without Unicode rules or regexes, or None if plain words would differ."""
    added_tokens = map(str, tokenizer.get_added_tokens_decoder().values())
    if any(
        re.fullmatch(f" ?{_PLAIN_LETTER_PATTERN}*", token) for token in added_tokens
    ):
        return None
    letters = "".join(
        re.findall(_PLAIN_LETTER_PATTERN, bytes(range(256)).decode("latin-1"))
    )
    probe = f" {letters} {letters[::-1]}"
    for normalizer, splitter in (
        (None, Split(" ", "merged_with_next")),
        (Lowercase(), CharDelimiterSplit(" ")),
    ):
        candidate = Tokenizer(tokenizer.model)
        candidate.normalizer = normalizer
        candidate.pre_tokenizer = Steps(
            [splitter, ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        if _pre_tokenize(candidate, probe) == _pre_tokenize(tokenizer, probe):
            return candidate
    return None


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _encode_by_mask(
    words: pa.Array, mask: np.ndarray, encode: Encode, fallback: Encode
) -> pa.Array:
    """Encode words with `encode` where `mask` is set and `fallback` elsewhere, preserving order."""
    fallback_ids = fallback(words.filter(~mask))
    indices = np.where(mask, len(fallback_ids) + np.cumsum(mask), np.cumsum(~mask)) - 1
    return pa.concat_arrays([fallback_ids, encode(words.filter(mask))]).take(indices)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode words, concatenating those the tokenizer will re-split to reduce per-call overhead."""
    data, offsets = flatten_bytes(words)
    first, second, last = data.take(
        [offsets[:-1], offsets[:-1] + 1, offsets[1:] - 1], mode="clip"
    )
    can_concat = _is_space_or_newline(first) & ~_MAY_BE_SPACE[second] & (last > 32)
    encode_concat = partial(_encode_concatenated, tokenizer)
    fallback = partial(_encode_individually, tokenizer)
    return _encode_by_mask(words, can_concat, encode_concat, fallback)


def _encode_individually(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    return to_id_array(
        [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in to_string_list(texts)
        ]
    )


def _encode_concatenated(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(words)
    texts = to_binary_array(data, np.append(offsets[:-1:_WORDS_PER_TEXT], len(data)))
    encodings = [
        tokenizer.encode(text, add_special_tokens=False)
        for text in to_string_list(texts)
    ]
    ids, text_offsets = flatten_ids(to_id_array([enc.ids for enc in encodings]))
    # The library reports token offsets in characters, relative to the start of each text.
    word_starts = lengths_to_offsets(pc.utf8_length(words.cast(pa.large_string())))
    token_starts = np.array(
        [start for enc in encodings for start, _ in enc.offsets], np.int64
    )
    token_starts += np.repeat(word_starts[:-1:_WORDS_PER_TEXT], np.diff(text_offsets))
    return to_binary_array(ids, np.searchsorted(token_starts, word_starts))
