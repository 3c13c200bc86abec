"""Tests for the Arrow batch helpers used in Spark tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.batches import (
    ARROW_BATCH_BYTES_KEY,
    flatten_bytes,
    rebatch_by_size,
    limit_arrow_batch_size,
    rebatch_by_group,
)
from cupel.llm.words import Words


def make_batches(
    values: list, dtype: pa.DataType, rows_per_batch: int
) -> list[pa.RecordBatch]:
    return pa.table({"value": pa.array(values, dtype)}).to_batches(rows_per_batch)


@settings(deadline=None)
@given(st.lists(st.text(max_size=90)), st.integers(1, 5), st.integers(1, 500))
def test_rebatch_by_size_preserves_rows_and_splits_at_target_size(
    texts, rows_per_batch, target_bytes
):
    batches = [
        batch["value"].to_pylist()
        for batch in rebatch_by_size(
            make_batches(texts, pa.string(), rows_per_batch), "value", target_bytes
        )
    ]
    assert sum(batches, []) == texts
    assert all(
        batch and sum(len(text.encode()) for text in batch[:-1]) < target_bytes
        for batch in batches
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 8)).map(sorted), st.integers(1, 5))
def test_rebatch_by_group_does_not_split_groups(keys, rows_per_batch):
    keys = [None if key % 3 == 1 else key for key in keys]
    batches = [
        batch["value"].to_pylist()
        for batch in rebatch_by_group(
            make_batches(keys, pa.int64(), rows_per_batch), "value"
        )
    ]
    assert sum(batches, []) == keys and all(batches)
    assert all(
        sum(key in batch for batch in batches) == 1 for key in set(keys) - {None}
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([" ", "a", "é", "\0", "a" * 8, "a" * 15])).map("".join)
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    data, bounds = flatten_bytes(pa.array(texts, pa.string()))
    parsed = Words.find(data, bounds, data != 32)
    words = [word for text in texts for word in text.split()]
    assert np.diff(parsed.bounds).tolist() == [len(text.split()) for text in texts]
    hashes = parsed.hashes().tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_limits_arrow_batch_size_unless_already_configured(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    for session in (default_session, tuned_session):
        limit_arrow_batch_size(session)
    assert (
        default_session.conf.get(ARROW_BATCH_BYTES_KEY),
        tuned_session.conf.get(ARROW_BATCH_BYTES_KEY),
    ) == ("2097152", "32m")
