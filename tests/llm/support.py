"""Test data and helpers for the LLM tests. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cupel.llm.tokens import get_tokenizer_path
from cupel.specs import load_specs
from tests.support import to_multiset, create_df

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        " \t\r\x0b\x0c",
        "x",
        "x",
        "X",
        " two  words ",
        "\0",
        "a\0 b",
    ),
    *("a  b    c 　d\u0085 e", "ÉCOLE école İ ΟΔΟΣ ς", "é ́x", "𝄞 世界🙂"),
    *(
        "it's  'll 's\r\n\r\n  12345 678",
        "<|endoftext|> <s> </s> <unk> <0x41> <*>",
        "a\x1f \x1cb",
    ),
    *("▁ a▁ ▁b ▁▁c", "� ﻿", " " * 37 + "indented" + " " * 19, "a" * 301, "ab" * 150),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate random sentences of about eight words each. Duplicate words are unlikely."""
    syllables = ["ka", "lo", "mi", "ne", "pu", "ré", "sa", "ti", "vö", "wy", "ch", "on"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(3, 6))) for _ in range(num_words)
    )
    return " ".join(
        word + "." * (index % 8 == 0) for index, word in enumerate(words, 1 - num_words)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus two with the same name."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in (*names, "twin", "twin"))
    )


def reference_token_ids(
    vocabulary: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(vocabulary)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def assert_matches_spec(result_df: DataFrame, source_dir: str, spec_name: str) -> None:
    with duckdb.connect() as connection:
        for table_path in Path(source_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        expected = pa.table(connection.sql(load_specs()[spec_name]))
    assert result_df.columns == expected.column_names
    assert to_multiset(result_df) == to_multiset(
        row.values() for row in expected.to_pylist()
    )
