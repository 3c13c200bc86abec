"""Top-k vector search, checked against brute-force pairwise scoring."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.llm.jobs import nearest_vectors
from cupel.llm.kd_tree import TopKMatches, build_tree, search_tree
from cupel.llm.vector_search import quantize, top_matches
from tests.llm.support import assert_matches_spec, with_conflicting_columns
from tests.support import to_multiset

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict, queries: dict, k: int) -> list[tuple]:
    expected = []
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id},
            key=lambda vec_id, scores=scores: (-scores[vec_id], vec_id),
        )[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return expected


@pytest.mark.parametrize(("shard_rows", "block_rows"), [(1000, 1000), (70, 9), (3, 50)])
def test_top_k_matches_brute_force(spark, shard_rows, block_rows):
    rng = random.Random(shard_rows)
    vectors = {
        vec_id: [rng.randint(-3, 3) for _ in range(rng.choice([0, 2, *[4] * 9]))]
        for vec_id in range(-50, 400)
    }
    vectors |= dict.fromkeys(range(400, 700), [3, 3, -3, 1])
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(vectors.items(), VECTORS_SCHEMA), "score", "shard"
    )
    result_df = top_matches(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 5, shard_rows, block_rows
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(
            vectors,
            {vec_id: vectors[vec_id] for vec_id in vectors if vec_id % 20 == 0},
            5,
        )
    )


def test_handles_edge_case_rows_and_scores_beyond_float_precision(spark):
    valid_vectors = {1: [2**31, 1], 2: [2**31, 2], 3: [2**31, 3], 4: [-5]}
    edge_case_rows = [
        (None, [9, 9]),
        (5, None),
        (6, [1, None]),
        (7, [2**40]),
        (4, [-6]),
        (4, [-5]),
    ]
    vectors_df = spark.createDataFrame(
        [*valid_vectors.items(), *edge_case_rows], VECTORS_SCHEMA
    )
    assert to_multiset(top_matches(vectors_df, vectors_df, 5)) == to_multiset(
        brute_force_top_k(valid_vectors, valid_vectors, 5)
    )


def test_empty_vectors_or_queries_return_no_matches(spark):
    vectors_df = spark.createDataFrame([(1, [1])], VECTORS_SCHEMA)
    assert top_matches(vectors_df.limit(0), vectors_df, 5).isEmpty()
    assert top_matches(vectors_df, vectors_df.limit(0), 5).isEmpty()


def test_quantize_floors_components_and_nulls_invalid_values(spark):
    values = [0.5, -0.001, None, float("nan"), float("-inf"), 3e38]
    embeddings_df = spark.createDataFrame(
        [(values,), (None,)], "embedding array<float>"
    )
    actual = [
        vector
        for (vector,) in embeddings_df.select(
            quantize(F.col("embedding"), 256)
        ).collect()
    ]
    assert actual == [[128, -1, None, None, None, None], None]


def test_bounding_boxes_and_min_score_prune_most_candidates():
    points = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3)).astype(float)
    root = build_tree(np.arange(len(points)), points)
    queries = points[:1]

    def count_scored_points(min_score: float) -> int:
        return search_tree(
            root,
            np.array([-1]),
            queries,
            TopKMatches(np.array([min_score]), np.array([0]), 5),
        )

    assert 0 < count_scored_points(-np.inf) < len(points) / 20
    assert count_scored_points(4e6) == 0


def test_sample_data_matches_spec(spark, sample):
    assert_matches_spec(nearest_vectors(spark, sample), sample, "nearest_vectors")
