"""SentencePiece BPE encoding and decoding that exactly matches the library's output.

BPE produces the unique segmentation in which every pair of adjacent pieces is compatible, meaning
that re-encoding the pair on its own yields the same two pieces. The encoder searches for that
segmentation instead of applying merges to the whole text: it greedily takes the longest piece
compatible with the previous one and backtracks from dead ends.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cupel.llm.batches import (
    MEGABYTE,
    Batches,
    to_binary_array,
    flatten_bytes,
    rebatch_by_size,
    limit_arrow_batch_size,
)
from cupel.llm.documents import select_texts
from cupel.llm.tokens import (
    BATCH_BYTES,
    PROBE_TEXT,
    WordCache,
    wrap_sequences,
    flatten_ids,
    to_id_array,
    packed,
    to_string_list,
)

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"

_PAIR_CACHE_SIZE = 1 << 18
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary. `ids` and `scores` are keyed by mergeable piece, with literal spaces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceModel":
        """Load a BPE model with byte fallback whose only normalization is a leading space."""
        processor = SentencePieceProcessor(model_file=str(path))
        ids, scores, byte_ids, surfaces = {}, {}, [], []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([len(byte_ids)]))
                byte_ids.append(piece_id)
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                ids[piece], scores[piece] = piece_id, processor.get_score(piece_id)
        model = cls(
            ids, scores, byte_ids, surfaces, processor.bos_id(), processor.eos_id()
        )
        is_supported = len(byte_ids) == 256 and (
            PieceEncoder(model).encode_word(f" {PROBE_TEXT}")
            == processor.encode(PROBE_TEXT)
        )
        if not is_supported:
            raise ValueError(
                f"{path} is no BPE model with byte fallback that leaves text as it is"
            )
        return model


class PieceEncoder:
    """A backtracking BPE encoder with per-task lookup tables and caches."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.matcher = ahocorasick.Automaton()
        for piece in model.ids:
            if len(piece) > 1:
                self.matcher.add_word(piece, (len(piece) - 1, piece))
        self.matcher.make_automaton()
        self.compatible = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)
        self.shorter = lru_cache(len(model.ids))(self._shorter)
        # A merge can only span two bytes that are adjacent in some piece or UTF-8 character.
        self.may_join = np.zeros((256, 256), bool)
        self.may_join[:, 0x80:0xC0] = True
        for byte_pair in {
            pair for piece in model.ids for pair in pairwise(piece.encode())
        }:
            self.may_join[byte_pair] = True
        self.cache = WordCache(self._word_starts, self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, adding the BOS and EOS ids."""
        normalized = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARKER, " ")
        prefix = pc.if_else(pc.equal(normalized, ""), "", " ")
        ids = self.cache.encode(pc.binary_join_element_wise(prefix, normalized, ""))
        return wrap_sequences(ids, [self.model.begin_id], [self.model.end_id])

    def encode_word(self, word: str) -> list[int]:
        """Encode a string as token ids, using byte fallback for out-of-vocabulary characters."""
        vocab, ids = self.model.ids, []
        for piece in self.split(word):
            if piece in vocab:
                ids.append(vocab[piece])
            else:
                ids += [self.model.byte_ids[byte] for byte in piece.encode()]
        return ids

    def split(self, word: str) -> list[str]:
        """Split a non-empty string into its BPE pieces in linear time."""
        longest_match = [*word, ""]
        for last_index, (start_distance, piece) in self.matcher.iter(word):
            longest_match[last_index - start_distance] = piece
        compatible = self.compatible
        shorter = self.shorter
        size = len(word)
        dead_ends = bytearray(size // 8 + 1)
        pieces, pos, piece = [""], 0, longest_match[0]
        while pos < size:
            end = pos + len(piece)
            if not piece:
                # No candidates remain: mark this position as a dead end and backtrack.
                dead_ends[pos >> 3] |= 1 << (pos & 7)
                pos -= len(pieces[-1])
                piece = shorter(pieces.pop())
            elif dead_ends[end >> 3] >> (end & 7) & 1 or not compatible(
                pieces[-1], piece
            ):
                piece = shorter(piece)
            else:
                pieces.append(piece)
                pos, piece = end, longest_match[end]
        return pieces[1:]

    def merge(self, text: str) -> list[str]:
        """Apply reference BPE: repeatedly merge the highest-scoring pair, leftmost on ties."""
        scores, parts = self.model.scores, list(text)
        while len(parts) > 1:
            pair_scores = [
                scores.get(left + right, -np.inf) for left, right in pairwise(parts)
            ]
            if (best_score := max(pair_scores)) == -np.inf:
                break
            pos = pair_scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        return (
            np.flatnonzero(
                ~self.may_join.ravel()[data[:-1] * np.uint16(256) + data[1:]]
            )
            + 1
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return to_id_array(list(map(self.encode_word, to_string_list(words))))

    def _compatible(self, left: str, right: str) -> bool:
        return self.merge(left + right) == ([left, right] if left else [right])

    def _shorter(self, piece: str) -> str:
        """Return the longest proper prefix that is a piece or one character, or "" if none."""
        piece = piece[:-1]
        while len(piece) > 1 and piece not in self.model.ids:
            piece = piece[:-1]
        return piece


class PieceDecoder:
    """Decodes ids by joining their surface forms and dropping the encoder's leading space."""

    def __init__(self, model: PieceModel):
        self.surfaces = pa.array(model.surfaces, pa.large_binary())
        self.is_piece = np.zeros(len(model.surfaces), bool)
        self.is_piece[list(model.ids.values())] = True

    def decode(self, sequences: pa.Array) -> pa.Array:
        ids, offsets = flatten_ids(sequences)
        data, surface_offsets = flatten_bytes(self.surfaces.take(ids))
        text_offsets = surface_offsets[offsets]
        first_nonempty = (
            np.searchsorted(surface_offsets, text_offsets[:-1], "right") - 1
        )
        texts = []
        for raw, first_index in zip(
            to_binary_array(data, text_offsets).to_pylist(), first_nonempty, strict=True
        ):
            has_dummy_prefix = raw.startswith(b" ") and self.is_piece[ids[first_index]]
            texts.append(_decode_utf8(raw[1:] if has_dummy_prefix else raw))
        return pa.array(texts, pa.string())


def encode_pieces(
    documents: DataFrame, model: PieceModel, decoded: bool = False
) -> DataFrame:
    """Tokenize each full text into `doc_id` and `ids`, plus the decoded `text` if `decoded` is set.

    Null or empty text yields only the BOS and EOS ids. Rows are encoded independently, so `doc_id`
    may be null or duplicated. Other columns are ignored, and no shuffle is needed.
    """

    def encode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        encoded = (
            pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            )
            for batch in rebatch_by_size(batches, "text", BATCH_BYTES)
        )
        return _decode_batches(encoded, model) if decoded else encoded

    limit_arrow_batch_size(documents.sparkSession)
    schema = "doc_id long, ids binary" + (", text string" if decoded else "")
    return select_texts(documents).mapInArrow(encode_partition, schema)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's token ids, returning `doc_id`, `ids` and `text`.

    Null `ids` decode to an empty string, and each invalid UTF-8 byte becomes U+FFFD. An
    out-of-vocabulary id raises an error.
    """
    ids = F.coalesce("ids", F.lit(packed([]))).alias("ids")
    return encoded.select(F.col("doc_id").cast("long"), ids).mapInArrow(
        lambda batches: _decode_batches(batches, model),
        "doc_id long, ids binary, text string",
    )


def _decode_batches(batches: Batches, model: PieceModel) -> Iterator[pa.RecordBatch]:
    decoder = PieceDecoder(model)
    for batch in rebatch_by_size(batches, "ids", MEGABYTE):
        yield batch.append_column("text", decoder.decode(batch["ids"]))


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", raw.decode(errors="surrogateescape"))
