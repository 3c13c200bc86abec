"""Exact edit-distance self-join that avoids all-pairs comparison within a block.

Texts are compared only if they share a signature. Segment signatures are cheap: k edits leave at
least one of a text's k + 1 segments intact (Li, Deng, Wang and Feng, 2011). When many texts share a
segment, such as a common first name, they fall back to costlier but more selective deletion
signatures: two texts within k edits become equal after deleting at most k characters from each.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.bags import repartition_by_keys
from cupel.operators.joins import lookup_join, salted_join
from cupel.sources.scratch import materialize, materialize_with_count

# Maximum number of texts per segment signature, and approximate maximum number of ids per entry.
BUCKET_SIZE = 32


def find_similar_pairs(
    df: DataFrame,
    blocking_keys: Sequence[str],
    max_edits: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Find all id pairs `a` < `b` in the same block whose texts are within `max_edits` edits.

    `df` must have a unique `id`, a `text` and the blocking keys, all non-null. The result also
    includes the blocking keys and the edit `distance`.
    """
    entries = materialize(_group_identical_texts(df, blocking_keys, bucket_size))
    candidates = _generate_candidate_pairs(entries, max_edits, bucket_size)
    distance = F.levenshtein("x.text", "y.text", max_edits)
    matches = candidates.filter(
        (F.col("x.block") == F.col("y.block")) & (distance >= 0)
    ).distinct()
    self_pairs = (
        entries.filter(F.size("entry.ids") > 1).select("entry", "entry").toDF("x", "y")
    )
    return (
        repartition_by_keys(matches.unionByName(self_pairs), "x", "y")
        .select("x", "y", distance.alias("distance"), F.explode("x.ids").alias("first"))
        .withColumn("second", F.explode("y.ids"))
        .filter(
            (F.col("first") < F.col("second"))
            | (F.col("x.ids")[0] != F.col("y.ids")[0])
        )
        .select(
            F.least("first", "second").alias("a"),
            F.greatest("first", "second").alias("b"),
            "x.block.*",
            "distance",
        )
    )


def _group_identical_texts(
    df: DataFrame, blocking_keys: Sequence[str], bucket_size: int
) -> DataFrame:
    """Collect ids into one `entry` per block and text, or several if the text has many ids."""
    keys = [*blocking_keys, "text"]
    frequent_texts = df.groupBy(*keys).count().filter(F.col("count") > bucket_size)
    salt = F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / bucket_size))
    return (
        lookup_join(df, frequent_texts, keys)
        .groupBy(*keys, salt)
        .agg(F.collect_list("id").alias("ids"))
        .select(
            F.struct("ids", "text", F.struct(*blocking_keys).alias("block")).alias(
                "entry"
            )
        )
    )


def _generate_candidate_pairs(
    entries: DataFrame, max_edits: int, bucket_size: int
) -> DataFrame:
    """Generate pairs `x`, `y` of distinct entries that include every true match at least once."""
    segments = range(max_edits + 1)
    indexed = _segment_signatures(
        entries, max_edits, [(segment, 0, 0) for segment in segments]
    )
    # Each entry probes for texts up to k characters shorter. At least one intact segment has no
    # more edits than segments on either side of it, which bounds its shift.
    probe_specs = [
        (segment, length_diff, shift)
        for segment in segments
        for length_diff in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    probes = _segment_signatures(entries, max_edits, probe_specs)
    sizes = indexed.groupBy("signature").count()
    hot_buckets, num_hot_buckets = materialize_with_count(
        sizes.filter(F.col("count") > bucket_size)
    )
    if num_hot_buckets == 0:
        return _join_on_signature(indexed, probes)

    def exclude_hot_buckets(signatures: DataFrame) -> DataFrame:
        return lookup_join(signatures, hot_buckets, ["signature"], "left_anti")

    # Each entry also probes its own segments, so this finds both sides of every hot bucket.
    hot_entries = lookup_join(probes, hot_buckets, ["signature"], "left_semi").select(
        "entry"
    )
    variants = _deletion_signatures(
        repartition_by_keys(hot_entries, "entry").distinct(), max_edits
    )
    segment_pairs = _join_on_signature(
        exclude_hot_buckets(indexed), exclude_hot_buckets(probes)
    )
    return segment_pairs.unionByName(_join_on_signature(variants, variants))


def _segment_signatures(
    entries: DataFrame, max_edits: int, specs: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Generate one signature per entry and (segment index, length difference, shift) spec."""
    exploded = entries.withColumn(
        "place", F.explode(F.lit([list(spec) for spec in specs]))
    )
    segment, length_diff, shift = (F.col("place")[index] for index in range(3))
    length = F.length("entry.text") - length_diff
    start, end = (
        (length * n / (max_edits + 1)).cast("int") for n in (segment, segment + 1)
    )
    substring = F.substring("entry.text", start + shift + 1, end - start)
    signature = F.xxhash64("entry.block", length, segment, substring)
    return exploded.select(signature.alias("signature"), "entry")


def _deletion_signatures(entries: DataFrame, max_edits: int) -> DataFrame:
    """Hash each entry's variants with up to `max_edits` deletions, keeping only shared ones."""
    tagged = entries.withColumn("tag", F.col("entry.ids")[0])
    variants = tagged.withColumns({"rest": F.col("entry.text"), "place": F.lit(1)})
    for _ in range(max_edits):
        # Deletions are applied left to right. Deleting past the end of the text is a no-op.
        positions = F.explode(F.sequence("place", F.length("rest") + 1))
        variants = variants.withColumn("place", positions)
        variants = variants.withColumn("rest", F.overlay("rest", F.lit(""), "place", 1))
    # There are many variants and few are shared, so shuffle only the signature and tag of each.
    hashed = variants.select(
        F.xxhash64("entry.block", "rest").alias("signature"), "tag"
    )
    flagged = hashed.groupBy("signature").agg(
        (F.min("tag") != F.max("tag")).alias("are_several")
    )
    shared = flagged.filter("are_several").select("signature")
    matched = materialize(
        salted_join(hashed, shared, ["signature"], "left_semi").distinct()
    )
    return matched.join(tagged, "tag").select("signature", "entry")


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair entries that share a signature. `x` has the shorter text, or the smaller id on a tie."""
    x, y = (
        F.struct(F.length(f"{side}.text"), F.col(f"{side}.ids")[0]) for side in "xy"
    )
    # Spark underestimates the size of exploded tables, so hint a sort-merge join over a broadcast.
    hinted_right = right.toDF("signature", "y").hint("merge")
    pairs = salted_join(
        left.toDF("signature", "x"), hinted_right, ["signature"], "inner"
    )
    return pairs.filter(x < y).select("x", "y")
