"""Exact top-k maximum inner product search, using one KD-tree per shard of vectors.

Each task processes one shard and one query block, both bounded in size, so neither side is
broadcast. Each block searches the shards in rounds of increasing size. A query's k-th best score
carries over to the next round as a threshold, so tree nodes can be pruned from the start.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.llm.kd_tree import TopKMatches, build_tree, search_tree
from cupel.sources.scratch import materialize, materialize_with_count, self_cleaning

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_ROUND_GROWTH_FACTOR = 8

# Up to this squared norm, the inner product of any two vectors fits in 64 bits.
_MAX_SQUARED_NORM = 9.2e18


def quantize(embedding: Column, scale: int) -> Column:
    """Map each component to floor(scale * x), or null if that is null, non-finite or overflows."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


@self_cleaning
def top_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top k matches by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need a `vec_id` and an integer array `vector`; other columns are ignored. A query
    never matches its own id, and ties are broken by the smaller id. If there are fewer than k
    candidates, all are returned.

    Rows are dropped if the id, the vector or any component is null, or if the norm is large enough
    for scores to overflow 64 bits. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. Vectors with fewer dimensions are zero-padded.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k and the sizes of shards and blocks must be at least 1")
    points, n_points = materialize_with_count(_filter_valid_vectors(vectors))
    valid_queries, n_queries = materialize_with_count(
        _filter_valid_vectors(queries).toDF("query_id", "vector")
    )
    n_shards = math.ceil(n_points / shard_rows) or 1
    n_blocks = math.ceil(n_queries / block_rows) or 1
    points = points.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), n_shards).cast("int")
    )
    valid_queries = valid_queries.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), n_blocks).cast("int")
    )

    top_k = valid_queries.selectExpr(
        "query_id", "0 AS rank", "0L AS vec_id", "0L AS score"
    ).limit(0)
    n_searched = 0
    while n_searched < n_shards:
        shard_offsets = range(
            n_searched, min(n_shards, n_searched * _ROUND_GROWTH_FACTOR or 1)
        )
        thresholds = top_k.filter(F.col("rank") == k).select(
            "query_id", "vec_id", "score"
        )
        round_queries = valid_queries.join(
            thresholds.toDF("query_id", "floor_id", "floor"), "query_id", "left"
        )
        matches = _search_round(
            points, round_queries, shard_offsets, n_shards, n_blocks, k
        )
        top_k = materialize(_rank_top_k(matches.union(top_k.drop("rank")), k))
        n_searched = shard_offsets.stop
    return top_k


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        .filter(F.isnotnull("vec_id") & (squared_norm <= _MAX_SQUARED_NORM))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _search_round(
    points: DataFrame,
    queries: DataFrame,
    shard_offsets: range,
    n_shards: int,
    n_blocks: int,
    k: int,
) -> DataFrame:
    """For each query block, search shard (block + offset) % n_shards for every given offset."""
    in_round = F.pmod(F.col("shard") - F.col("block"), n_shards).between(
        shard_offsets[0], shard_offsets[-1]
    )
    block_col = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    offset_col = F.explode(
        F.sequence(F.lit(shard_offsets[0]), F.lit(shard_offsets[-1]))
    )
    replicated_points = points.withColumn("block", block_col).filter(in_round)
    replicated_queries = queries.withColumn("step", offset_col).withColumn(
        "shard", (F.col("block") + F.col("step")) % n_shards
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k)

    cogrouped = replicated_points.groupBy("shard", "block").cogroup(
        replicated_queries.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search, _MATCH_SCHEMA)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    as_table = partial(pa.table, names=["query_id", "vec_id", "score"])
    if not len(shard) or not len(block):
        return as_table([np.empty(0, np.int64)] * 3)
    matrix = _to_exact_matrix(
        pa.concat_arrays(shard["vector"].chunks + block["vector"].chunks)
    )
    points = matrix[: len(shard)]
    queries = matrix[len(shard) :]
    query_ids = block["query_id"].to_numpy()
    thresholds = block["floor"].fill_null(0).to_numpy().astype(matrix.dtype)
    thresholds[block["floor"].is_null().to_numpy()] = -np.inf

    top_k = TopKMatches(thresholds, block["floor_id"].fill_null(0).to_numpy(), k)
    search_tree(
        build_tree(shard["vec_id"].to_numpy(), points), query_ids, queries, top_k
    )
    is_match = top_k.found
    match_query_ids = np.repeat(query_ids, is_match.sum(axis=1))
    return as_table(
        [match_query_ids, top_k.ids[is_match], top_k.scores[is_match].astype(np.int64)]
    )


def _to_exact_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors as zero-padded rows: float64 if inner products stay exact, else Python ints."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    max_inner_product = int(np.abs(matrix).max()) ** 2 * matrix.shape[1]
    return matrix.astype(np.float64 if max_inner_product < 2**53 else object)
