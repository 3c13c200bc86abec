"""Encoding and decoding, checked against the sentencepiece library."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cupel.llm.jobs import piece_round_trip
from cupel.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from cupel.llm.tokens import packed, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    unpacked,
    with_conflicting_columns,
)
from tests.support import to_multiset

FRAGMENTS = [
    *"aeinrst .-=\n\r\t▁é世𝄞",
    "  ",
    " " * 7,
    "the",
    "ing",
    "tion",
    "====",
    " ",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        str(get_tokenizer_path("piece_bpe_32k.model")), add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.from_file(get_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return PieceDecoder(model)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(library, encoder, texts):
    assert list(
        map(unpacked, encoder.encode(pa.array(texts)).to_pylist())
    ) == library.encode(texts)


def test_encoding_matches_reference_for_all_pieces_and_space_runs(
    library, model, encoder
):
    texts = [
        *model.ids,
        *(f"{' ' * n}{suffix}" for n in range(70) for suffix in ("", "x", "\r", "世")),
    ]
    assert list(
        map(unpacked, encoder.encode(pa.array(texts)).to_pylist())
    ) == library.encode(texts)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.integers(3, 280) | st.integers(3, 31_999) | st.just(0)), min_size=1
    )
)
def test_decoding_matches_reference_for_arbitrary_ids(library, decoder, sequences):
    sequences = [[1, *ids, 2] for ids in sequences]
    actual = decoder.decode(pa.array(map(packed, sequences), pa.binary())).to_pylist()
    assert actual == [library.decode(ids) for ids in sequences]


def test_edge_case_rows_and_long_texts_round_trip(spark, library, model):
    long_text = generate_prose(random.Random(0), 20_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, long_text.replace(" ", "")]),
        (None, "x"),
        (5, "x"),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(create_documents_df(spark, rows), "ids"), model
    )
    decoded_df = decode_pieces(with_conflicting_columns(encoded_df, "text"), model)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, packed(ids), library.decode(ids)) for doc_id, ids in expected
    )


def test_empty_input_and_null_token_ids(spark, model):
    assert encode_pieces(create_documents_df(spark, []), model, decoded=True).isEmpty()
    assert (
        decode_pieces(spark.sql("SELECT 1 AS doc_id, binary(NULL) AS ids"), model)
        .first()
        .text
        == ""
    )


def test_sample_data_matches_reference(spark, sample, library):
    rows = spark.read.parquet(f"{sample}/documents.parquet").collect()
    encoded = [(row.doc_id, library.encode(row.text)) for row in rows]
    assert to_multiset(piece_round_trip(spark, sample)) == to_multiset(
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(raw).hexdigest()
                for raw in (packed(ids), library.decode(ids).encode())
            ),
        )
        for doc_id, ids in encoded
    )
