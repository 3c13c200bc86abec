"""Tests for removing recurring boilerplate lines. All bylines and footers are synthetic."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cupel.llm import line_templates as module
from cupel.llm.jobs import line_dedup
from cupel.llm.line_templates import TemplateTree, drop_recurring_lines
from cupel.operators.skew import HOT_KEY_ROWS
from cupel.session import overridden
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_spec,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset


@pytest.mark.parametrize("keep_first", [False, True])
def test_variable_fields_become_wildcards(spark, keep_first):
    rng = random.Random(0)
    bodies = [
        f"{generate_prose(rng, 9)}\n\nPosted by {generate_prose(rng, 5)}"
        for _ in range(8)
    ]
    texts = [
        f"Posted  by {generate_prose(rng, 1)} on May {n}th, 20{n}\r\n{body}"
        for n, body in enumerate(bodies)
    ]
    result_rows = sorted(
        drop_recurring_lines(
            create_documents_df(spark, enumerate(texts)), keep_first=keep_first
        ).collect()
    )
    assert [row.text for row in result_rows] == [
        texts[0] if keep_first else bodies[0],
        *bodies[1:],
    ]
    assert list(map(tuple, result_rows[-1].dropped_lines)) == [
        (1, "Posted by <*> on May <*>th, <*>")
    ]


def test_template_threshold_counts_distinct_documents(spark):
    rows = [(n, "in five\nin four\nin four") for n in (None, 1, 2, 3)] * 2 + [
        (3, "in five"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "key", "found", "line", "n_lines"
    )
    result_df = drop_recurring_lines(docs_df)
    expected = [(n, "in four\nin four") for n in (None, 1, 2, 3)] * 2 + [
        (3, ""),
        (4, ""),
    ]
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(expected)
    assert result_df.columns == [*docs_df.columns, "dropped_lines"]


@pytest.mark.parametrize("max_leaf_tokens", [10**6, 150])
def test_large_and_hot_leaves_match_spec(
    spark, either_scale, tmp_path, max_leaf_tokens
):
    rng = random.Random(1)

    def generate_line() -> str:
        return " ".join(
            rng.choices(
                ["a", "b", "c7", "d\t", "é"], [8, 3, 2, 1, 1], k=rng.randint(0, 8)
            )
        )

    texts = ["\n".join(generate_line() for _ in range(8)) for _ in range(80)]
    docs_df = create_documents_df(
        spark,
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, "a a\n" * 5000 + generate_prose(rng, 50_000)]
        ),
    )
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    result_df = drop_recurring_lines(
        docs_df, TemplateTree(max_leaf_tokens=max_leaf_tokens)
    )
    result_df = result_df.select(
        "doc_id", "n_lines", F.size("dropped_lines").alias("n_dropped"), "text"
    )
    assert_matches_spec(result_df, str(tmp_path), "line_dedup")


def test_leaf_with_few_long_lines_is_treated_as_hot_key(spark, monkeypatch):
    long_line = generate_prose(random.Random(2), 1000)
    original_split_hot = module.split_hot
    hot_lines = []

    def spy_split_hot(*args, **kwargs):
        regular_df, hot_df = original_split_hot(*args, **kwargs)
        hot_lines.extend([] if hot_df is None else hot_df.select("line_no").collect())
        return regular_df, hot_df

    monkeypatch.setattr(module, "split_hot", spy_split_hot)
    docs_df = create_documents_df(
        spark, enumerate([f"a short footer\n{long_line}"] * 8)
    )
    with overridden(spark, {HOT_KEY_ROWS: "50"}):
        result_df = drop_recurring_lines(docs_df)
    assert to_multiset(hot_lines) == to_multiset([(2,)] * 8)
    assert to_multiset(result_df.select("text")) == to_multiset([("",)] * 8)


def test_empty_input(spark):
    assert drop_recurring_lines(create_documents_df(spark, [])).isEmpty()


def test_matches_spec_on_sample_data(spark, sample):
    assert_matches_spec(line_dedup(spark, sample), sample, "line_dedup")
