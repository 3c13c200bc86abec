"""Write/read round-trip tests for token files."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from cupel.llm.jobs import stored_tokens
from cupel.llm.token_files import (
    TokenFileLayout,
    from_planes,
    read_token_files,
    read_token_range,
    to_planes,
    write_token_files,
)
from cupel.llm.tokens import (
    TOKEN_ID_DTYPE,
    DocumentTokenizer,
    packed,
    get_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset

VOCABULARY = "byte_bpe_50k.json"


def tokenizer() -> DocumentTokenizer:
    return DocumentTokenizer.from_file(get_tokenizer_path(VOCABULARY), end_id=0)


def expected_token_rows(rows: list[tuple]) -> list[tuple]:
    encoded = reference_token_ids(VOCABULARY, [text for _, text in rows], 0)
    starts = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], start, len(ids), packed(ids))
        for row, ids, start in zip(rows, encoded, starts)
    ]


def test_ids_round_trip_through_byte_and_bit_planes():
    ids = np.array([0x04030201, 0x80000000, 3], TOKEN_ID_DTYPE)
    assert to_planes(ids, False) == [b"\1\0\3", b"\2\0\0", b"\3\0\0", b"\4\x80\0"]
    bit_planes = to_planes(ids, True)
    assert (len(bit_planes), bit_planes[0], bit_planes[31]) == (
        32,
        bytes([0b1010_0000]),
        bytes([0b0100_0000]),
    )
    assert from_planes(bit_planes, 3).tolist() == ids.tolist()
    assert from_planes(to_planes(ids, False), 3).tolist() == ids.tolist()


@pytest.mark.parametrize(
    "layout",
    [TokenFileLayout(), TokenFileLayout(101, bit_planes=True, file_text_bytes=20_000)],
)
def test_edge_case_rows_round_trip_in_sorted_order(spark, tmp_path, layout):
    rng = random.Random(0)
    output_dir = str(tmp_path / "with space")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 8000),
        *(generate_prose(rng, n) for n in range(30)),
    ]
    rows = [(None, "x"), (-3, "a"), (-3, "a"), (-3, "b"), *enumerate(texts)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rng.sample(rows, len(rows))), "file", "start"
    )
    write_token_files(docs_df, tokenizer(), output_dir, layout)
    # Simulate a partial file left by a lost executor.
    (tmp_path / "with space/planes/00000000-unfinished.bin").write_bytes(b"\0")

    expected = expected_token_rows(rows)
    assert to_multiset(read_token_files(spark, output_dir)) == to_multiset(expected)
    chunks = sorted(read_token_range(spark, output_dir, 150, 777).collect())
    assert chunks[0].start == 150
    all_ids = b"".join(row[3] for row in expected)
    assert b"".join(ids for _, ids in chunks) == all_ids[4 * 150 : 4 * 777]


def test_rows_with_skewed_doc_ids_are_distributed_across_files(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (None, text) for text in sorted(generate_prose(rng, 20) for _ in range(400))
    ]
    rows += [(7, generate_prose(rng, 20))] * 400
    docs_df = create_documents_df(spark, rows).repartition(16)
    layout = TokenFileLayout(file_text_bytes=30_000)
    write_token_files(docs_df, tokenizer(), str(tmp_path), layout)
    assert to_multiset(read_token_files(spark, str(tmp_path))) == to_multiset(
        expected_token_rows(rows)
    )
    chunks = spark.read.parquet(str(tmp_path / "index")).collect()
    assert max(len(chunk.doc_ids) for chunk in chunks) < 200


def test_empty_input_round_trips_and_overwrite_raises(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), tokenizer(), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, [(1, "a")]), tokenizer(), str(tmp_path)
        )


def test_sample_data_is_compressed_and_corruption_is_detected(spark, sample, tmp_path):
    rows = sorted(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_token_rows(rows)
    ]
    assert to_multiset(stored_tokens(spark, sample, str(tmp_path))) == to_multiset(
        expected
    )
    files = list(tmp_path.glob("planes/*.bin"))
    assert sum(file.stat().st_size for file in files) < 1.7 * sum(
        row[2] for row in expected
    )

    # Flip one bit to simulate file corruption.
    corrupted = bytearray(files[0].read_bytes())
    corrupted[1000] ^= 1
    files[0].write_bytes(corrupted)
    with pytest.raises(PythonException, match="ZstdError"):
        read_token_files(spark, str(tmp_path)).collect()
