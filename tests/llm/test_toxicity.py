"""Toxicity scoring. The toxic terms in these tests are synthetic."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.llm.jobs import toxicity_scores
from cupel.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_example(rng: random.Random, *phrases: str) -> str:
    """Generate prose containing `phrases`. Every text also has non-adjacent "go" and "rot"."""
    return " ".join(
        f"{generate_prose(rng, 6)} {phrase}"
        for phrase in (*phrases, *["go", "rot"] * 3)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    insults = [["Blorp!"], ["go rot"], ["zonk{}"], *[[]] * 7]
    texts = [
        generate_example(rng, *(template.format(n) for template in insults[n % 10]))
        for n in range(600)
    ]
    duplicate_text = generate_example(rng, "blorp", "teapot")
    rows = [
        *enumerate(texts + [duplicate_text] * 50),
        (None, "blorp"),
        (650, None),
        (3, texts[3]),
    ]
    labels = [(n, int(n % 10 < 3 or n >= 600)) for n in range(650)]
    labels += [(None, 1), (5, None), (650, 0), (9999, 1), (0, 0), (4, 7)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "is_toxic", "toxic", "word"
    )
    return fit_toxicity(
        docs_df,
        with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA), "text"),
    )


def predict_labels(spark, model, texts) -> list[int]:
    scores_df = score_toxicity(create_documents_df(spark, enumerate(texts)), model)
    return [row.predicted for row in sorted(scores_df.collect())]


def test_detects_toxic_words_phrases_and_unseen_stem_variants(spark, model):
    rng = random.Random(2)
    texts = [
        generate_example(rng, phrase)
        for phrase in ("“BLORP”", "go, rot", "zonkish", "go on rot", "")
    ]
    assert predict_labels(spark, model, texts) == [1, 1, 1, 0, 0]


def test_duplicate_toxic_texts_do_not_make_neutral_words_toxic(spark, model):
    assert predict_labels(spark, model, ["teapot teapot"]) == [0]


def test_long_text_is_scored_without_truncation(spark, model):
    long_text = generate_prose(random.Random(3), 200_000)
    assert predict_labels(spark, model, [long_text, long_text + " blorp" * 8000]) == [
        0,
        1,
    ]


def test_next_token_probabilities_are_positive_and_sum_to_one_per_class(model):
    class_models = model.classes
    token_ids = np.arange(len(class_models.tokens))
    assert len(class_models.pairs)
    for previous_id in token_ids:
        probabilities = class_models.chances(
            np.full_like(token_ids, previous_id), token_ids
        )
        assert (probabilities > 0).all() and probabilities.sum(axis=0) == pytest.approx(
            [1, 1]
        )


def test_each_edge_case_row_gets_a_low_score(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (0, None)]
    scored_rows = score_toxicity(
        with_conflicting_columns(create_documents_df(spark, rows), "score"), model
    ).collect()
    assert to_multiset((row.doc_id,) for row in scored_rows) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= row.score < 0.3 and row.predicted == 0 for row in scored_rows)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([(0, 0), (1, 0)], 1 / 4), ([(0, 1)], 2 / 3)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = create_documents_df(spark, enumerate(["blorp", "a b", None]))
    model = fit_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert scores == pytest.approx([score] * 3)
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_row_with_null_id_is_not_held_out(spark, tmp_path):
    create_documents_df(spark, [(None, "a b")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_df(spark, [(None, 1)], LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scores_df = toxicity_scores(spark, str(tmp_path)).select(
        "doc_id", "held_out", "score"
    )
    assert to_multiset(scores_df) == to_multiset([(None, False, 0.5)])


def test_held_out_f1_score_meets_threshold(spark, sample):
    larger_sample_dir = str(Path(sample).with_name("sf0.1"))
    labels_df = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    held_out_pdf = (
        toxicity_scores(spark, larger_sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        2 * (held_out_pdf.predicted & held_out_pdf.toxic).sum()
        >= 0.95 * (held_out_pdf.predicted + held_out_pdf.toxic).sum()
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample, tmp_path):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    scores_df = toxicity_scores(spark, sample)
    spark.read.parquet(f"{sample}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = (
        F.when(F.col("held_out"), 1 - F.col("toxic"))
        .otherwise(F.col("toxic"))
        .alias("toxic")
    )
    labels_df.join(scores_df, "doc_id").select("doc_id", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert to_multiset(toxicity_scores(spark, str(tmp_path))) == to_multiset(scores_df)
