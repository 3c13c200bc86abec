"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cupel.llm.tokens import packed
from cupel.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_prose,
)
from tests.support import to_multiset


def test_applies_each_stage_and_preserves_clean_documents(spark):
    rng = random.Random(0)
    clean_texts = {
        n: generate_prose(rng, 20_000 if n == 0 else 150) for n in (None, *range(10))
    }
    footer = "Printed on day {} of the fair."
    passage = generate_prose(rng, 51)
    texts = clean_texts | {
        n: f"{clean_texts[n]}\n{footer.format(n)}" for n in range(1, 6)
    }
    texts |= {
        6: f"{clean_texts[6]}\nHome | News | Help",
        7: f"{clean_texts[7]}({passage})",
        8: f"{clean_texts[8]}[{passage}]",
    }
    texts |= {20: f"{clean_texts[9]} Again.", 21: "spam " * 50}
    rows = [*texts.items(), (9, clean_texts[9]), *enumerate(EDGE_CASE_TEXTS, 100)]
    extra_columns = {
        "n_chars": F.length("text").cast("long"),
        "kept": F.lit("a"),
        "spans": F.lit(None).cast("string"),
    }
    docs_df = create_documents_df(spark, rows).withColumns(extra_columns)

    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, ""))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        counts.append(docs_df.count())
    assert counts == [13, 13, 11, 11]
    expected_texts = clean_texts | {
        1: texts[1],
        7: f"{clean_texts[7]}()",
        8: f"{clean_texts[8]}[]",
    }
    assert to_multiset(docs_df) == to_multiset(
        (n, text, len(text), "a", None) for n, text in expected_texts.items()
    )

    segments = (
        corpus_pipeline.pack_sequences(spark, docs_df, "").orderBy("start").collect()
    )
    token_ids = reference_token_ids(
        corpus_pipeline.VOCABULARY, expected_texts.values(), corpus_pipeline.END_ID
    )
    for doc_id, expected_ids in zip(expected_texts, token_ids, strict=True):
        assert b"".join(
            segment.ids for segment in segments if segment.doc_id == doc_id
        ) == packed(expected_ids)


@pytest.mark.parametrize("count", [0, 3])
def test_run_reads_input_without_modifying_it(spark, tmp_path, count):
    rows = [(n, generate_prose(random.Random(n), 40)) for n in range(count)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    segments_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(segment.doc_id for segment in segments_df.collect()) == list(
        range(count)
    )
    assert spark.read.parquet(str(tmp_path / "documents.parquet")).count() == count
