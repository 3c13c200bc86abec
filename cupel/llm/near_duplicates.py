"""Near-duplicate clustering: MinHash LSH finds candidates, and exact Jaccard verifies them.

Buckets are neither capped nor expanded into all pairs:

1. Documents with identical shingle sets are deduplicated before banding.
2. Each bucket member is compared only with the bucket's pivot. This connects a near-duplicate
   cluster of any size with a few comparisons per document.
3. In buckets that still span several components, each member counts its shingles that occur outside
   its own component. This is an upper bound on its overlap with any member of another component,
   which prunes texts that merely share a passage.
4. The remaining candidates are compared exactly, one block pair at a time, in bounded-size tasks
   that emit at most one edge per input member.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.llm.batches import MEGABYTE, Batches, lengths_to_offsets, rebatch_by_size
from cupel.llm.documents import select_texts, unique_column_name, text_or_empty
from cupel.llm.minhash import CirculantMinHash, count_overlaps, shingle_sets
from cupel.operators.components import connected_components
from cupel.operators.joins import salted_join
from cupel.sources.scratch import materialize, materialize_with_count, self_cleaning

# Target block size in shingles, and the fixed overhead added to each member's shingle count.
_BLOCK_SHINGLES, _MEMBER_SHINGLES = 400_000, 256


@self_cleaning
def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    minhash: CirculantMinHash | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Two documents share an edge if the Jaccard similarity of their `shingle_sets` is at least
    `similarity`. `component_id` is the smallest id in the connected component, and the document
    with that id is kept.

    Null, empty or blank texts have no shingles and match nothing. Rows with a null id also match
    nothing: they get a null component and are kept. Rows that share an id are treated as one
    document with the edges of all their texts. Other columns are ignored.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "The similarity must be above 0 and at most 1, and a shingle needs a word"
        )
    threshold = Fraction(similarity).limit_denominator(10_000)
    texts = select_texts(documents)
    sketches = materialize(
        texts.mapInArrow(
            partial(
                _compute_sketches,
                width=shingle_words,
                minhash=minhash or CirculantMinHash(),
            ),
            "doc_id long, n_shingles long, digest binary, buckets array<long>",
        )
    )
    is_matchable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    representatives = materialize(
        sketches.filter(is_matchable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"))
    )
    known_edges = _same_id_edges(sketches.filter(is_matchable), representatives)
    roots = _cluster_representatives(
        representatives, known_edges, texts, shingle_words, threshold
    )
    components = representatives.join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("root")
    )
    component_id = F.when(is_matchable, F.col("root")).otherwise(F.col("doc_id"))
    return salted_join(sketches.drop("buckets"), components, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return one row per id kept by `near_duplicate_groups`, plus all rows with a null id."""
    kept_id_col = unique_column_name(documents, "kept_id")
    row_num_col = unique_column_name(documents, "place")
    kept_ids = (
        near_duplicate_groups(documents, **options)
        .filter("kept")
        .select("doc_id")
        .toDF(kept_id_col)
    )
    id_window = Window.partitionBy("doc_id").orderBy(F.xxhash64(text_or_empty()))
    return (
        documents.join(kept_ids, F.col("doc_id") == F.col(kept_id_col), "left_semi")
        .withColumn(row_num_col, F.row_number().over(id_window))
        .filter(F.col(row_num_col) == 1)
        .drop(row_num_col)
        .union(documents.filter(F.isnull("doc_id")))
    )


def _same_id_edges(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return edges from each id with several distinct shingle sets to each set's representative."""
    digests = sketches.select("doc_id", "digest")
    digest_hash = F.xxhash64("digest")
    conflicting_ids = (
        digests.groupBy("doc_id")
        .agg((F.min(digest_hash) < F.max(digest_hash)).alias("varies"))
        .filter("varies")
    )
    return (
        digests.join(conflicting_ids, "doc_id")
        .distinct()
        .join(representatives, "digest")
        .select("doc_id", "node")
    )


def _cluster_representatives(
    representatives: DataFrame,
    known_edges: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Map each non-root `node` to its component's `root`, using similarity and known edges."""
    members = representatives.select("node", F.explode("buckets").alias("bucket"))
    pivots = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
        .filter("pivot < last")
        .drop("last")
    )
    pivot_pairs = materialize(
        salted_join(members, pivots, ["bucket"], "inner").filter("node > pivot")
    )
    candidate_ids = pivot_pairs.select(
        F.explode(F.array("node", "pivot")).alias("doc_id")
    ).distinct()
    node_shingles = materialize(
        texts.join(candidate_ids, "doc_id", "left_semi").mapInArrow(
            partial(_compute_shingle_sets, width=width),
            "node long, shingles array<long>",
        )
    )
    pivot_edges = _confirmed(
        pivot_pairs.select("node", "pivot"), node_shingles, threshold
    )
    roots = connected_components(pivot_edges.union(known_edges))

    unresolved, count = materialize_with_count(
        _find_mixed_bucket_members(pivot_pairs, roots)
    )
    if not count:
        return roots
    candidates = materialize(_prune_candidates(unresolved, node_shingles, threshold))
    block_edges, count = materialize_with_count(
        _linked_in_blocks(candidates, node_shingles, threshold)
    )
    return connected_components(roots.union(block_edges)) if count else roots


def _find_mixed_bucket_members(pivot_pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `node`, `root` and `main` for the members of buckets that span several components.

    `main` is the bucket's largest component. Buckets with the same `main` have mostly the same
    members, so later steps treat them as one.
    """
    labeled = pivot_pairs.join(roots, "node", "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("root")
    )
    mixed_buckets = (
        labeled.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("main"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
        .drop("groups")
    )
    members = salted_join(
        labeled, mixed_buckets, ["bucket"], "inner", sizes_from=pivot_pairs
    )
    return members.drop("bucket").distinct()


def _prune_candidates(
    unresolved: DataFrame, node_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep members that share enough shingles with other components to match, and add `size`."""
    member_shingles = materialize(
        node_shingles.join(unresolved.select("node", "root").distinct(), "node")
    )
    member_shingles = member_shingles.withColumn("size", F.size("shingles"))
    member_shingles = member_shingles.select(
        "node", "root", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        member_shingles.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("wide"))
        .filter("wide")
    )
    candidates = (
        salted_join(
            member_shingles, shared_shingles.select("shingle"), ["shingle"], "left_semi"
        )
        .groupBy("node", "size")
        .count()
        .filter(
            _meets_jaccard_threshold(
                F.col("count"), F.col("size") + F.col("count"), threshold
            )
        )
    )
    return unresolved.join(candidates.drop("count"), "node")


def _linked_in_blocks(
    candidates: DataFrame, node_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find edges between component roots by comparing candidates in block pairs.

    The main component's blocks are numbered last and are never compared with each other.
    """
    is_outside_main = F.col("root") != F.col("main")
    node_hash = F.xxhash64("node")

    def count_blocks(condition: Column) -> Column:
        weight = F.when(condition, F.col("size") + _MEMBER_SHINGLES).otherwise(0)
        return F.ceil(F.sum(weight) / _BLOCK_SHINGLES)

    block_counts = candidates.groupBy("main").agg(
        count_blocks(is_outside_main).alias("outer"),
        count_blocks(~is_outside_main).alias("inner"),
    )
    inner_block = F.col("outer") + F.pmod(node_hash, "inner")
    num_partners = F.col("outer") + F.when(is_outside_main, F.col("inner")).otherwise(0)
    replicated = (
        salted_join(
            candidates, block_counts.filter(F.col("outer") > 0), ["main"], "inner"
        )
        .join(node_shingles, "node")
        .withColumn(
            "block",
            F.when(is_outside_main, F.pmod(node_hash, "outer")).otherwise(inner_block),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .select(
            "main",
            "root",
            "shingles",
            "block",
            F.least("block", "partner").alias("first"),
            F.greatest("block", "partner").alias("second"),
        )
    )

    def compare(block_pair: pa.Table) -> pa.Table:
        return _compare_blocks(block_pair, threshold)

    return replicated.groupBy("main", "first", "second").applyInArrow(
        compare, "node long, root long"
    )


def _compare_blocks(block_pair: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare two blocks and map each root to its smallest connected root, omitting self-loops."""
    blocks = [
        block_pair.filter(pc.field("block") == pc.field(name))
        for name in ("first", "second")
    ]
    shingles = [block["shingles"].combine_chunks() for block in blocks]
    size_sums = np.add.outer(
        *(np.asarray(array.value_lengths(), np.int64) for array in shingles)
    )
    matches = np.nonzero(
        _meets_jaccard_threshold(count_overlaps(*shingles), size_sums, threshold)
    )
    endpoints = [
        block["root"].to_numpy()[rows]
        for block, rows in zip(blocks, matches, strict=True)
    ]
    roots = np.unique(endpoints)
    (src, dst), labels = np.searchsorted(roots, endpoints), np.arange(len(roots))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
        labels = labels[labels]
    edges = pa.table({"node": roots, "root": roots[labels]})
    return edges.filter(pc.field("node") != pc.field("root"))


def _confirmed(
    pairs: DataFrame, node_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter materialized node pairs to those whose exact Jaccard similarity meets `threshold`."""
    pairs = pairs.toDF("node", "other")
    with_left_set = salted_join(
        pairs.distinct(), node_shingles, ["node"], "inner", sizes_from=pairs
    )
    with_both_sets = salted_join(
        with_left_set,
        node_shingles.toDF("other", "others"),
        ["other"],
        "inner",
        sizes_from=pairs,
    )
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    size_sum = F.size("shingles").cast("long") + F.size("others")
    return with_both_sets.filter(
        _meets_jaccard_threshold(overlap, size_sum, threshold)
    ).select("node", "other")


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, threshold: Fraction
):
    """Check `overlap / (size_sum - overlap) >= threshold` using integer arithmetic."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _compute_sketches(
    batches: Batches, width: int, minhash: CirculantMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", MEGABYTE):
        shingles = shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingle_set) for shingle_set in shingles],
                "digest": [
                    hashlib.sha256(shingle_set).digest() for shingle_set in shingles
                ],
                "buckets": _to_list_array(minhash.buckets(shingles)),
            }
        )


def _compute_shingle_sets(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", MEGABYTE):
        shingles = _to_list_array(shingle_sets(batch["text"], width))
        yield pa.record_batch({"node": batch["doc_id"], "shingles": shingles})


def _to_list_array(rows) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), np.concatenate(rows)
    )
