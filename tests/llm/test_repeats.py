"""Repeated substring removal, checked against a brute-force sliding-window count."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import accumulate, compress, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.batches import lengths_to_offsets
from cupel.llm.jobs import repeated_passages
from cupel.llm.repeats import remove_repeated_substrings
from cupel.llm.segments import Segments, core_bytes
from cupel.llm.suffix_sort import HASH_BASES, Suffixes, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset


def covered_bytes(texts: list[bytes], width: int) -> list[bytearray]:
    """Return a mask for each text, set to 1 at every byte inside a repeated window."""
    counts = Counter(
        hash(raw[n : n + width]) for raw in texts for n in range(len(raw) - width + 1)
    )
    masks = [bytearray(len(raw)) for raw in texts]
    for raw, mask in zip(texts, masks, strict=True):
        for start in range(len(raw) - width + 1):
            if counts[hash(raw[start : start + width])] > 1:
                mask[start : start + width] = b"\1" * width
    return masks


def expected_rows(rows: list[tuple], width: int) -> list[tuple]:
    raw_texts = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc_id, _), raw, mask in zip(
        rows, raw_texts, covered_bytes(raw_texts, width), strict=True
    ):
        byte_offsets = accumulate(
            (len(char.encode()) for char in raw.decode()), initial=0
        )
        text = "".join(
            char for char, offset in zip(raw.decode(), byte_offsets) if not mask[offset]
        )
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        expected.append(
            (doc_id, text, len(raw), spans, bytes(compress(raw, (not m for m in mask))))
        )
    return expected


def collect_rows(df) -> list[tuple]:
    rows = df.select("doc_id", "text", "n_bytes", "spans", "kept_bytes").collect()
    return [
        (*row[:3], tuple(map(tuple, row.spans)), bytes(row.kept_bytes)) for row in rows
    ]


def all_suffixes(raw: bytes) -> Suffixes:
    starts = np.arange(len(raw))
    return Suffixes(np.frombuffer(raw, np.uint8), starts, len(raw) - starts)


@settings(deadline=None)
@given(
    st.text("ab\0", min_size=2, max_size=60).map(str.encode),
    st.sampled_from([HASH_BASES, (1, *HASH_BASES)]),
)
def test_suffix_sort_recovers_from_collision_in_first_hash(raw, bases):
    order, lcp_lengths = sort_suffixes(all_suffixes(raw), np.zeros(len(raw)), bases)
    suffixes = [raw[start:] for start in order]
    assert suffixes == sorted(raw[start:] for start in range(len(raw)))
    assert lcp_lengths.tolist() == [
        -1,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)),
    ]


def test_unresolved_hash_collision_raises():
    with pytest.raises(ArithmeticError):
        sort_suffixes(all_suffixes(b"xabyxbay"), np.zeros(8), bases=[1])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=70).map(str.encode), min_size=1),
    st.integers(1, 14),
    st.data(),
)
def test_sorted_segments_cover_exactly_the_repeated_windows(
    texts, width, hypothesis_data
):
    data = np.frombuffer(b"".join(texts), np.uint8)
    segments = Segments.cut(data, lengths_to_offsets(list(map(len, texts))), width)
    keys = segments.keys(core_bytes(width))
    for n_windows in hypothesis_data.draw(st.lists(st.integers(1, width), max_size=2)):
        segments = segments.narrowed(width, n_windows)
        keys = segments.keys(width - n_windows + 1)
    order = np.argsort(keys)
    shared_segments = segments.only(order).shared_parts(
        np.unique(keys[order], return_inverse=True)[1], width
    )
    mask = bytearray(len(data))
    for start, stop in zip(shared_segments.starts, shared_segments.stops, strict=True):
        mask[start:stop] = b"\1" * (stop - start)
    assert mask == b"".join(covered_bytes(texts, width))


@pytest.mark.parametrize(("width", "max_bucket"), [(40, 2000), (16, 4)])
def test_substring_removal_matches_brute_force(spark, at_scale, width, max_bucket):
    rng = random.Random(width)
    passage = generate_prose(rng, 30)
    long_text = generate_prose(rng, 12_000)
    texts = [
        f"{generate_prose(rng, 3)}{passage[rng.randrange(90) :]}{generate_prose(rng, 3)}"
        for _ in range(60)
    ]
    texts += ["".join(rng.choices("éè", k=60)) for _ in range(20)]
    texts += [
        long_text + long_text[500:560],
        *[generate_prose(rng, 20)] * 30,
        "q" * width,
        "r" * (width + 1),
        *EDGE_CASE_TEXTS,
    ]
    duplicate_row = (1, generate_prose(rng, 9))
    rows = [
        *enumerate(texts),
        (None, passage),
        (None, generate_prose(rng, 9)),
        duplicate_row,
        duplicate_row,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "key", "found", "doc", "spans"
    ).repartition(9)
    result_df = remove_repeated_substrings(docs_df, width, max_bucket)
    assert to_multiset(collect_rows(result_df)) == to_multiset(
        expected_rows(rows, width)
    )
    assert result_df.columns == [*docs_df.columns, "n_bytes", "kept_bytes"]


@pytest.mark.parametrize("rows", [[], [(1, "abcd"), (2, "efgh"), (3, "cdef")]])
def test_no_matches_for_empty_input_or_across_document_boundaries(spark, rows):
    assert to_multiset(
        collect_rows(
            remove_repeated_substrings(create_documents_df(spark, rows).coalesce(1), 4)
        )
    ) == to_multiset(expected_rows(rows, 4))


def test_sample_data_matches_brute_force(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(repeated_passages(spark, sample)) == to_multiset(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, _, n_bytes, spans, kept_bytes in expected_rows(rows, 400)
    )
