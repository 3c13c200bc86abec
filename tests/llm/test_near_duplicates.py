"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from cupel.llm import near_duplicates as module
from cupel.llm.jobs import near_duplicates
from cupel.llm.minhash import CirculantMinHash
from cupel.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_spec,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset

# With a universe of size 1, every document hashes to the same LSH bucket.
SINGLE_BUCKET_MINHASH = CirculantMinHash(bands=1, rows=1, universe=1)


def brute_force_clusters(texts: list, width: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    roots = list(range(len(texts)))
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        if shingles_a and 100 * len(shingles_a & shingles_b) >= 80 * len(
            shingles_a | shingles_b
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = [min_root if root == max_root else root for root in roots]
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)]


def generate_near_duplicates(seed: int) -> list:
    """Generate transitive matches, near-threshold variants, copies and texts sharing a passage."""
    rng = random.Random(seed)
    chain_words = generate_prose(rng, 200).split()
    base_words = generate_prose(rng, 120).split()
    passage = generate_prose(rng, 60)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 9)]
    for _ in range(30):
        texts.append(
            " ".join(
                rng.choice("ab") if rng.random() < 0.025 else word
                for word in base_words
            )
        )
    texts += [f"{passage} {generate_prose(rng, rng.randint(3, 30))}" for _ in range(30)]
    texts += [texts[0].upper()] * 12 + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "minhash"), [(5, None), (4, SINGLE_BUCKET_MINHASH)])
def test_clusters_match_brute_force(spark, at_scale, monkeypatch, width, minhash):
    monkeypatch.setattr(module, "_BLOCK_SHINGLES", 1200)
    texts = generate_near_duplicates(width)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "node", "kept", "digest"
    )
    assert to_multiset(
        near_duplicate_groups(docs_df, width, minhash=minhash)
    ) == to_multiset(brute_force_clusters(texts, width))


def test_jaccard_threshold_is_exact_and_uses_full_text(spark):
    rng = random.Random(0)
    words_a = generate_prose(rng, 104).split()
    words_b = generate_prose(rng, 105).split()
    long_text = generate_prose(rng, 120_000)
    texts = [
        " ".join(words) for words in (words_a, words_a[:84], words_b, words_b[:84])
    ]
    texts += [
        long_text,
        f"{long_text} end",
        f"{long_text} {generate_prose(rng, 40_000)}",
    ]
    result_rows = sorted(
        near_duplicate_groups(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.component_id for row in result_rows] == [0, 0, 2, 3, 4, 4, 6]


def test_hot_bucket_needs_about_one_comparison_per_document(spark, monkeypatch):
    rng, comparison_counts = random.Random(1), []
    base_text = generate_prose(rng, 100)
    passage = generate_prose(rng, 60)
    texts = [f"{base_text} {n}" for n in range(300)] + [
        f"{passage} {generate_prose(rng, 20)}" for _ in range(300)
    ]

    def count_comparisons(compare, df, *args):
        comparison_counts.append(df.count())
        return compare(df, *args)

    for name in ("_confirmed", "_linked_in_blocks"):
        monkeypatch.setattr(
            module, name, partial(count_comparisons, getattr(module, name))
        )
    result_df = near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), minhash=SINGLE_BUCKET_MINHASH
    )
    assert result_df.filter("kept").count() == 301
    assert sum(comparison_counts) < len(texts)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (5, "c d"),
        (7, "C  D"),
        (8, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "kept_id", "place"
    )
    expected = (
        [(None, 1, None, True)] * 2
        + [(5, 1, 5, True)] * 3
        + [(7, 1, 5, False), (8, 0, 8, True)]
    )
    assert to_multiset(near_duplicate_groups(docs_df)) == to_multiset(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(None,), (None,), (5,), (8,)]
    )


def test_id_with_two_texts_merges_both_clusters(spark):
    rows = [(1, "a b"), (2, "c d"), (5, "a b"), (5, "c d")]
    result_df = near_duplicate_groups(create_documents_df(spark, rows))
    assert to_multiset(result_df) == to_multiset(
        (doc_id, 1, 1, doc_id == 1) for doc_id, _ in rows
    )


def test_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_signature_is_minimum_per_circular_shift_of_permutation():
    minhash = CirculantMinHash(bands=3, rows=4, universe=64)
    members = np.array([3, 17, 40, 63])
    first_perm, shifts = minhash._permutations
    second_perm = shifts[:, 0]
    assert sorted(first_perm) == sorted(second_perm) == list(range(64))
    expected = [
        np.roll(second_perm, -shift)[first_perm[members]].min() for shift in range(12)
    ]
    assert minhash.signature(members).tolist() == expected


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = CirculantMinHash(bands=256, rows=4, universe=1 << 16)
    agreement = minhash.signature(np.arange(900)) == minhash.signature(
        np.arange(100, 1000)
    )
    assert agreement.mean() == pytest.approx(0.8, abs=0.05)


def test_matches_spec_on_sample_data(spark, sample):
    assert_matches_spec(near_duplicates(spark, sample), sample, "near_duplicates")
