"""Line filtering rules and document quality metrics. The menus and notices are synthetic."""

import random
from collections import Counter

from cupel.llm.jobs import document_quality
from cupel.llm.quality_rules import clean_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, physical_plan

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    long_text = generate_prose(rng, 100_000)
    texts = [
        "".join(rng.choices(["a ", "b# ", "\n", "a\t"], k=size)) for size in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{long_text}\n{long_text[:300]}",
        "a a a a a",
        "a a a a a a",
        "ab c d e f a bc d e f",
    ]
    rows = [*enumerate(texts), (None, "x"), (5, texts[5])]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "report", "words"
    )
    result_df = clean_lines(docs_df).select("doc_id", *METRIC_COLUMNS, "report")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *expected_metrics(text), "extra") for doc_id, text in rows
    )
    assert (
        clean_lines(docs_df)
        .where("base_failed AND kept OR kept IS NULL OR text IS NULL")
        .isEmpty()
    )


def test_failing_lines_are_removed_and_reasons_recorded(spark):
    reason_by_line = {
        "Home | News | Contact us.": "navigation",
        "A sentence stays, even with a | in it.": None,
        "« Read more… »": "navigation",
        " ": None,
        "© 2031 Nobody. All Rights Reserved.": "boilerplate",
        f"It was licensed under protest. {generate_prose(random.Random(0), 30)}": None,
        "just some keywords on example.org": "punctuation",
        "buy### now$$$ cheap***.": "punctuation",
        '"Is it over?" they asked': None,
        "这是一句话。": None,
    }
    row = clean_lines(
        create_documents_df(spark, [(1, "\n".join(reason_by_line))])
    ).first()
    assert row.kept and row.text == "\n".join(
        line for line in reason_by_line if not reason_by_line[line]
    )
    removed = [
        (n, reason, len(line))
        for n, (line, reason) in enumerate(reason_by_line.items(), 1)
        if reason
    ]
    assert list(map(tuple, row.removed_lines)) == removed
    assert row.lost_chars == sum(n_chars for *_, n_chars in removed)


def test_document_is_rejected_when_over_half_its_text_is_removed(spark):
    valid_text = generate_prose(random.Random(0), 12)
    rows = [
        (extra, f"{valid_text}\n{'x' * (len(valid_text) + 1 + extra)}")
        for extra in (0, 1)
    ]
    assert to_multiset(
        clean_lines(create_documents_df(spark, rows)).select("doc_id", "kept")
    ) == to_multiset([(0, True), (1, False)])


def test_empty_input(spark):
    assert clean_lines(create_documents_df(spark, [])).isEmpty()


def test_sample_data_agrees_with_labels_without_udfs_or_shuffles(spark, sample):
    result_df = document_quality(spark, sample)
    assert not any(
        node in physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(result_df.select("doc_id", *METRIC_COLUMNS)) == to_multiset(
        (doc_id, *expected_metrics(text)) for doc_id, text in rows
    )
    labeled_pdf = result_df.join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    ).toPandas()
    assert (
        labeled_pdf[(labeled_pdf.quality == 1) & ~labeled_pdf.base_failed].kept.mean()
        >= 0.99
    )
    assert labeled_pdf[labeled_pdf.quality == 0].kept.mean() <= 0.1
