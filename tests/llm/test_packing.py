"""Sequence packing: each token ID is packed exactly once, with no overflows or gaps."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import packing
from cupel.llm.jobs import packed_pieces
from cupel.llm.packing import (
    fit_windows,
    largest_differencing,
    pack_documents,
    build_padded_sequences,
)
from cupel.llm.tokens import DocumentTokenizer, packed, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_prose,
    unpacked,
    with_conflicting_columns,
)
from tests.support import to_multiset

VOCABULARY = "word_bpe_49k.json"
SIZES = dict(enumerate([8, 7, 6, 5, 4]))


def tokenizer() -> DocumentTokenizer:
    return DocumentTokenizer.from_file(get_tokenizer_path(VOCABULARY), end_id=2)


def sequence_lengths(pieces: list, capacity: int) -> dict[int, int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return lengths


def test_largest_differencing_matches_known_partitions():
    assert [load for load, _ in largest_differencing(SIZES, 2)] == [14, 16]
    assert [load for load, _ in largest_differencing(SIZES, 3)] == [8, 11, 11]


def test_window_count_increases_only_when_capacity_is_exceeded():
    assert [len(fit_windows(SIZES, capacity)) for capacity in (30, 16, 15, 10)] == [
        1,
        2,
        3,
        4,
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 50)))
def test_each_item_is_assigned_to_one_window_within_capacity(sizes):
    windows = fit_windows(dict(enumerate(sizes)), 50)
    assert sorted(item for _, items in windows for item in items) == list(
        range(len(sizes))
    )
    assert all(
        load == sum(sizes[item] for item in items) <= 50 for load, items in windows
    )


def test_edge_case_rows_are_fully_packed_regardless_of_partitioning(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 20_000),
        "a " * 63,
        *(generate_prose(rng, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (None, "x"), (5, "x"), (5, "y")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "pool", "ids", "offset"
    )
    pieces_df = pack_documents(docs_df, tokenizer(), 64, pool_bytes=20_000)
    pieces = pieces_df.collect()
    lengths = sequence_lengths(pieces, 64)
    encoded = reference_token_ids(VOCABULARY, [text for _, text in rows], 2)
    assert to_multiset(
        (p.doc_id, p.start, p.length, p.ids, p.doc_tokens) for p in pieces
    ) == to_multiset(
        (
            doc_id,
            start,
            len(ids[start : start + 64]),
            packed(ids[start : start + 64]),
            len(ids),
        )
        for (doc_id, _), ids in zip(rows, encoded, strict=True)
        for start in range(0, len(ids), 64)
    )
    repartitioned_df = pack_documents(
        docs_df.repartition(3), tokenizer(), 64, pool_bytes=20_000
    )
    assert to_multiset(repartitioned_df) == to_multiset(pieces)

    sequences = {
        row.sequence_id: unpacked(row.ids)
        for row in build_padded_sequences(pieces_df, 99, 64).collect()
    }
    assert all(
        sequences[p.sequence_id][p.offset :][: p.length] == unpacked(p.ids)
        for p in pieces
    )
    for sequence_id, length in lengths.items():
        assert sequences[sequence_id][length:] == [99] * (
            0 if length.bit_count() == 1 else 64 - length
        )


def test_heavily_duplicated_rows_are_distributed_across_pools(spark, at_scale):
    rows = (
        [(None, "a b c")] * 300
        + [(7, "a b c")] * 300
        + [(n, "a b c") for n in range(10, 20)]
    )
    docs_df = create_documents_df(spark, rows)
    pieces = pack_documents(docs_df, tokenizer(), 64, pool_bytes=5000).collect()
    assert to_multiset((p.doc_id, p.length) for p in pieces) == to_multiset(
        (doc_id, 4) for doc_id, _ in rows
    )
    sequence_lengths(pieces, 64)
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 100
    assert to_multiset(
        pack_documents(docs_df.repartition(3), tokenizer(), 64, pool_bytes=5000)
    ) == to_multiset(pieces)


def test_oversized_pool_is_packed_in_bounded_batches():
    batch = pa.record_batch(
        {"doc_id": [1] * 500, "text": ["a b c"] * 500, "pool": [3] * 500}
    )
    output_batches = list(
        packing._pack_pools([batch] * 4, tokenizer(), 64, pool_bytes=2000)
    )
    assert max(map(len, output_batches)) <= 100
    pieces = list(pa.Table.from_batches(output_batches).to_pandas().itertuples())
    assert sum(sequence_lengths(pieces, 64).values()) == 4 * 2000


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces_df = pack_documents(create_documents_df(spark, [(1, "a b c")]), tokenizer())
    assert len(unpacked(build_padded_sequences(pieces_df, 99).first().ids)) == 4


def test_empty_input(spark):
    assert pack_documents(create_documents_df(spark, []), tokenizer()).isEmpty()


def test_sample_data_is_packed_with_low_padding_overhead(spark, sample):
    texts = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = dict(
        zip(texts, reference_token_ids(VOCABULARY, texts.values(), 2), strict=True)
    )
    pieces = packed_pieces(spark, sample).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(packed(ids_by_doc[p.doc_id][p.start :][: p.length]))
        for p in pieces
    )
    lengths = sequence_lengths(pieces, 4096)
    assert (
        sum(lengths.values())
        == sum(map(len, ids_by_doc.values()))
        > 0.985 * 4096 * len(lengths)
    )
