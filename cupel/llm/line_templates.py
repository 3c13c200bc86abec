"""Removes lines whose template recurs across documents, such as "Posted by <*> on <*> May".

Templates are extracted as in log parsing. After masking numbers, a fixed-depth parse tree routes
each line to a leaf, first by token count and then by leading tokens. A token's *support* is the
number of lines in that leaf with the same token at the same position. A line's highest-support
tokens are constants, and the rest are variable fields. Unlike incremental clustering, this is
independent of line order, so support can be counted in parallel for a leaf of any size.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.llm.batches import (
    MEGABYTE,
    Batches,
    flatten_bytes,
    rebatch_by_size,
    expand_ranges,
    rebatch_by_group,
)
from cupel.llm.documents import ROW_KEY, let, row_key, text_or_empty, join_annotations
from cupel.llm.words import Words, combine_hashes
from cupel.operators.joins import salted_join
from cupel.operators.skew import KeySample, get_sample_fraction, split_hot
from cupel.sources.scratch import materialize, materialize_with_count, self_cleaning

WILDCARD = "<*>"

# For hot leaf detection, a line is weighted as one row per this many bytes, rounded up.
_BYTES_PER_ROW = 256

_SUPPORT_SCHEMA = (
    f"doc {ROW_KEY}, line_no int, leaf long, line string, support array<long>"
)


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and the minimum document frequency for dropping a template.

    The top `constant_percent` of a line's tokens by support, including ties, are kept as constants
    in its template. `max_leaf_tokens` only affects whether a leaf is counted in one task or many.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    constant_percent: int = 70
    max_leaf_tokens: int = 500_000

    def __post_init__(self):
        if self.min_documents < 2 or not 0 < self.constant_percent <= 100:
            raise ValueError(
                "A template needs two documents, and a constant share up to 100%"
            )


def drop_recurring_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove the lines found by `recurring_lines` from each document's `text`.

    With `keep_first`, each template is kept in the lowest-id document that contains it, so heavily
    duplicated text is not removed entirely.

    Also adds `n_lines` and `dropped_lines`, an array of (1-based `line_no`, `template`) structs,
    replacing existing columns with those names. Other columns pass through. Null text becomes an
    empty string, and blank lines are preserved. Ids may be null or duplicated; rows with the same
    id and text count as one document.
    """
    recurring_df = recurring_lines(documents, tree)
    if keep_first:
        recurring_df = recurring_df.filter(~F.col("is_first"))
    dropped_lines_agg = F.sort_array(F.collect_set(F.struct("line_no", "template")))
    lines = F.split(text_or_empty(), "\n")

    def build_columns(dropped: Column) -> Mapping[str, Column]:
        def rebuild_text(all_lines: Column) -> Column:
            kept_line_nos = F.array_except(
                F.sequence(F.lit(1), F.size(all_lines)), dropped["line_no"]
            )
            return F.array_join(
                F.transform(kept_line_nos, lambda line_no: all_lines[line_no - 1]), "\n"
            )

        text = F.when(F.size(dropped) > 0, let(lines, rebuild_text)).otherwise(
            text_or_empty()
        )
        return {
            "text": text,
            "n_lines": F.size(lines).cast("long"),
            "dropped_lines": dropped,
        }

    return join_annotations(
        documents, recurring_df.groupBy("doc").agg(dropped_lines_agg), build_columns
    )


@self_cleaning
def recurring_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Find lines whose template recurs: `doc`, `line_no`, `template`, `n_documents`, `is_first`."""
    support_df = _with_support(_explode_lines(documents), tree)
    templates_df = support_df.select(
        "doc", "line_no", _build_template(tree).alias("template")
    )
    templates_df = materialize(templates_df.withColumn("digest", _digest("template")))
    recurring_df = (
        templates_df.select("digest", "doc")
        .distinct()
        .groupBy("digest")
        .agg(F.count("*").alias("n_documents"), F.min("doc").alias("first"))
        .filter(F.col("n_documents") >= tree.min_documents)
    )
    matched_df = salted_join(templates_df, recurring_df, ["digest"], "inner")
    return matched_df.withColumn("is_first", F.col("doc") == F.col("first")).drop(
        "digest", "first"
    )


def _digest(text: str) -> Column:
    """Hash the column named by `text` into a fixed-size SHA-256 key."""
    return F.unhex(F.sha2(text, 256))


def _explode_lines(documents: DataFrame) -> DataFrame:
    exploded_lines = F.posexplode(F.split(text_or_empty(), "\n")).alias("place", "raw")
    return (
        documents.select(row_key().alias("doc"), "text")
        .select("doc", exploded_lines)
        .select("doc", (F.col("place") + 1).alias("line_no"), "raw")
    )


def _assign_leaves(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Drop blank lines, mask numbers, normalize whitespace and add `leaf`, the tree path hash."""
    raw, line = F.col("raw"), F.col("line")
    masked = F.regexp_replace(F.regexp_replace(raw, r"\s+", " "), "[0-9]+", WILDCARD)
    # Most lines need no replacement, and checking is much cheaper than running regexp_replace.
    is_normalized = ~(raw.contains("  ") | raw.rlike(r"[\t-\r0-9]"))
    token_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
    prefix = F.substring_index(line, " ", tree.leading_tokens)
    return (
        lines.filter(raw.rlike(r"\S"))
        .withColumn("line", F.trim(F.when(is_normalized, raw).otherwise(masked)))
        .withColumn("n_tokens", token_count)
        .withColumn("leaf", F.xxhash64("n_tokens", prefix))
        .drop("raw")
    )


def _sample_leaves(lines: DataFrame, tree: TemplateTree) -> KeySample:
    """Sample leaf keys, weighted by line length. Only the sampled lines are parsed."""
    fraction = get_sample_fraction(lines.sparkSession)
    expected_draws = fraction * F.ceil(F.octet_length("raw") / _BYTES_PER_ROW)
    sampled_df = lines.withColumn(
        "draws", F.floor(expected_draws + F.rand(0)).cast("int")
    ).filter("draws > 0")
    leaves = F.explode(F.array_repeat("leaf", F.col("draws"))).alias("leaf")
    return KeySample(_assign_leaves(sampled_df, tree).select(leaves), fraction)


def _with_support(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Add per-token `support` and filter out lines whose support is too low to recur.

    Leaves that fit in memory are counted in a single task; the rest use a distributed aggregation.
    """
    regular_df, hot_df = split_hot(
        _assign_leaves(lines, tree), ["leaf"], _sample_leaves(lines, tree)
    )
    fits_in_task = F.col("leaf_lines") * F.col("n_tokens") <= tree.max_leaf_tokens
    support_df, n_large_leaf_rows = materialize_with_count(
        regular_df.withColumn(
            "leaf_lines", F.count("*").over(Window.partitionBy("leaf"))
        )
        .filter(F.col("leaf_lines") >= tree.min_documents)
        .sortWithinPartitions("leaf")
        .select(
            "doc",
            "line_no",
            "leaf",
            "line",
            F.when(fits_in_task, F.col("leaf")).alias("small_leaf"),
        )
        .mapInArrow(partial(_count_support_in_task, tree=tree), _SUPPORT_SCHEMA),
        F.isnull("support"),
    )
    if hot_df is None and not n_large_leaf_rows:
        return support_df
    large_df = support_df.filter(F.isnull("support")).drop("support")
    if hot_df is not None:
        large_df = large_df.union(materialize(hot_df.select(*large_df.columns)))
    return support_df.filter(F.isnotnull("support")).unionByName(
        _count_support_across_tasks(large_df, tree)
    )


def _count_support_in_task(
    batches: Batches, tree: TemplateTree
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(
        rebatch_by_size(batches, "line", MEGABYTE), "small_leaf"
    ):
        data, offsets = flatten_bytes(batch["line"])
        tokens = Words.find(data, offsets, data != 32)
        token_counts = np.diff(tokens.bounds)
        row_indices, positions = expand_ranges(
            np.zeros_like(token_counts), token_counts
        )
        leaves = batch["leaf"].to_numpy().view(np.uint64)
        token_keys = combine_hashes(
            [leaves[row_indices], positions.view(np.uint64), tokens.hashes()]
        )
        _, inverse, counts = np.unique(
            token_keys, return_inverse=True, return_counts=True
        )
        support = counts[inverse]

        n_frequent = np.bincount(
            row_indices[support >= tree.min_documents], minlength=len(batch)
        )
        is_large = np.asarray(batch["small_leaf"].is_null())
        support_lists = pa.ListArray.from_arrays(
            tokens.bounds, support, mask=pa.array(is_large)
        )
        output_batch = batch.drop_columns("small_leaf").append_column(
            "support", support_lists
        )
        yield output_batch.filter(
            is_large | (100 * n_frequent >= tree.constant_percent * token_counts)
        )


def _count_support_across_tasks(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    line_counts_df = materialize(
        lines.groupBy("leaf", "line").agg(F.count("*").alias("copies"))
    )
    join_keys = ["leaf", "place", "token"]
    tokens_df = line_counts_df.withColumn("digest", _digest("line")).select(
        "digest",
        "leaf",
        "copies",
        F.posexplode(F.split("line", " ")).alias("place", "token"),
    )
    tokens_df = tokens_df.withColumn("token", F.xxhash64("token"))
    token_support_df = tokens_df.groupBy(*join_keys).agg(
        F.sum("copies").alias("support")
    )
    line_support_df = (
        salted_join(tokens_df, token_support_df, join_keys, "inner")
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "support")))["support"].alias(
                "support"
            )
        )
        .filter(_min_constant_support(tree) >= tree.min_documents)
    )
    keyed_df = lines.withColumn("digest", _digest("line"))
    return salted_join(keyed_df, line_support_df, ["digest"], "inner").drop("digest")


def _min_constant_support(tree: TemplateTree) -> Column:
    n_constants = F.ceil(F.size("support").cast("long") * tree.constant_percent / 100)
    return F.element_at(F.sort_array("support", asc=False), n_constants.cast("int"))


def _build_template(tree: TemplateTree) -> Column:
    def mask_variable_tokens(min_support: Column) -> Column:
        return F.zip_with(
            F.split("line", " "),
            "support",
            lambda token, support: F.when(support >= min_support, token).otherwise(
                WILDCARD
            ),
        )

    return F.array_join(let(_min_constant_support(tree), mask_variable_tokens), " ")
