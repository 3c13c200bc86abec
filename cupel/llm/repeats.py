"""Exact substring deduplication: remove all repeated substrings of a minimum length from a corpus.

The corpus's suffix array is built per bucket, and only where a duplicate is possible. Texts are
split into `segments` so that identical windows share a key. Segments with a unique key are ruled
out without shuffling their bytes. The rest are sorted within each bucket; see `suffix_sort`.

Identical segments in a batch are deduplicated before the shuffle. Buckets that are still oversized
are split into narrower segments with longer keys, until each bucket is small or holds a single
window that deduplicates to one row.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.llm.batches import (
    MEGABYTE,
    Batches,
    flatten_bytes,
    rebatch_by_size,
    limit_arrow_batch_size,
    rebatch_by_group,
)
from cupel.llm.documents import ROW_KEY, let, row_key, text_or_empty, join_annotations
from cupel.llm.segments import Segments, core_bytes
from cupel.operators.joins import salted_join
from cupel.sources.scratch import materialize, materialize_with_count, self_cleaning

_RUN_SCHEMA = f"doc {ROW_KEY}, start long, stop long"
_SEGMENT_SCHEMA = f"{_RUN_SCHEMA}, core long, key long, repeated boolean"


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = 400, max_bucket: int = 2000
) -> DataFrame:
    """Remove every byte covered by a `min_bytes`-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. All occurrences
    are removed, including overlapping ones and those within a single text. `max_bucket` only
    controls how finely the work is partitioned.

    Adds `n_bytes`, `spans` (the maximal removed byte ranges, as `[start, stop)`) and `kept_bytes`.
    A character is removed from `text` if its first byte is, so the text stays valid UTF-8.
    Existing columns with these names are overwritten; others pass through.

    A null text becomes empty. Ids do not affect the result, so they may be null or duplicated; a
    duplicate row counts as another occurrence.
    """
    if min_bytes < 1 or max_bucket < 4:
        raise ValueError(
            "A repeat needs at least one byte, and a bucket room for four segments"
        )
    limit_arrow_batch_size(documents.sparkSession)
    text_bytes = text_or_empty().cast("binary")
    texts = documents.select(row_key().alias("doc"), text_bytes.alias("content"))

    def build_columns(spans: Column) -> Mapping[str, Column]:
        cleaned_text = let(
            text_bytes,
            lambda data: _remove_spans(data, _align_to_char_boundaries(data, spans)),
        )
        return {
            "text": cleaned_text,
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "spans": spans,
            "kept_bytes": let(text_bytes, lambda data: _remove_spans(data, spans)).cast(
                "binary"
            ),
        }

    return join_annotations(
        documents, _find_repeated_spans(texts, min_bytes, max_bucket), build_columns
    )


@self_cleaning
def _find_repeated_spans(texts: DataFrame, width: int, max_bucket: int) -> DataFrame:
    levels = [
        materialize(
            texts.mapInArrow(partial(_segment_texts, width=width), _SEGMENT_SCHEMA)
        )
    ]
    candidates = _with_content(_filter_shared_keys(levels[0]), texts)
    is_oversized = F.col("company") > max_bucket
    sortable_dfs = []
    for windows in chain([math.isqrt(width)], repeat(1)):
        candidates, num_oversized = materialize_with_count(candidates, is_oversized)
        sortable_dfs.append(candidates.filter(~is_oversized))
        if not num_oversized:
            break
        levels.append(
            materialize(
                _split_oversized_buckets(
                    candidates.filter(is_oversized), width, windows, max_bucket
                )
            )
        )
        candidates = _filter_shared_keys(levels[-1])

    matched_spans = (
        reduce(DataFrame.unionByName, sortable_dfs)
        .select("key", "doc", "start", "core", "content")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_sort_buckets, width=width), _RUN_SCHEMA)
    )
    duplicate_spans = (
        level.filter("repeated").select(*matched_spans.columns) for level in levels
    )
    return _merge_spans(reduce(DataFrame.union, duplicate_spans, matched_spans))


def _filter_shared_keys(segments: DataFrame) -> DataFrame:
    """Keep segments whose key occurs more than once, adding the bucket size as `company`."""
    keyed_segments = segments.filter(F.isnotnull("key")).drop("repeated")
    bucket_sizes = (
        keyed_segments.groupBy("key")
        .agg(F.count("*").alias("company"))
        .filter("company > 1")
    )
    return salted_join(keyed_segments, bucket_sizes, ["key"], "inner")


def _with_content(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's bytes. The segments collected per text are bounded by its length."""
    segment_struct = F.struct(*segments.drop("doc").columns)
    doc_segments = segments.groupBy("doc").agg(
        F.sort_array(F.collect_list(segment_struct)).alias("segments")
    )

    def add_content(segment: Column) -> Column:
        return segment.withField(
            "content", _slice_bytes(F.col("content"), segment["start"], segment["stop"])
        )

    # Duplicate rows produce identical segments, and each row needs only one copy of them.
    deduplicated = doc_segments.withColumn(
        "segments", _drop_consecutive_duplicates(F.col("segments"))
    )
    return texts.join(deduplicated, "doc").select(
        "doc", F.inline(F.transform("segments", add_content))
    )


def _drop_consecutive_duplicates(items: Column) -> Column:
    return F.filter(
        items, lambda item, index: ~item.eqNullSafe(F.get(items, index - 1))
    )


def _split_oversized_buckets(
    segments: DataFrame, width: int, windows: int, max_bucket: int
) -> DataFrame:
    salt = F.pmod(F.xxhash64("doc", "start"), F.ceil(F.col("company") / max_bucket))
    return (
        segments.repartition("key", salt)
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(_refine_segments, width=width, windows=windows),
            f"{_SEGMENT_SCHEMA}, content binary",
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array per document."""
    running_window = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prev_max_stop = F.max("stop").over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", F.col("start") > prev_max_stop)
        .withColumn("span", F.count_if("is_apart").over(running_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def _slice_bytes(data: Column, start: Column, stop: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (stop - start).cast("int"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into a string."""

    def extract_gaps(removed_spans: Column) -> Column:
        starts = F.array_prepend(removed_spans["stop"], F.lit(0).cast("long"))
        stops = F.array_append(removed_spans["start"], F.length(data).cast("long"))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: _slice_bytes(data, start, stop).cast("string"),
        )

    return F.array_join(let(spans, extract_gaps), "")


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Round both ends of each span up to a UTF-8 character boundary."""

    def align(offset: Column) -> Column:
        def is_char_boundary(pos: Column) -> Column:
            return ~_slice_bytes(data, pos, pos + 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        return F.coalesce(
            F.get(F.filter(F.sequence(offset, offset + 3), is_char_boundary), 0), offset
        )

    return F.transform(
        spans,
        lambda span: F.struct(
            *(align(span[field]).alias(field) for field in ("start", "stop"))
        ),
    )


def _segment_texts(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "content", 8 * MEGABYTE):
        data, offsets = flatten_bytes(batch["content"])
        segments = Segments.cut(data, offsets, width)
        yield _to_keyed_batch(
            segments, segments.keys(core_bytes(width)), batch["doc"], -offsets[:-1]
        )


def _refine_segments(
    batches: Batches, width: int, windows: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "content", MEGABYTE):
        segments, shifts = _deserialize_segments(batch)
        refined = segments.narrowed(width, windows)
        keyed_batch = _to_keyed_batch(
            refined, refined.keys(width - windows + 1), batch["doc"], shifts
        )
        is_redundant = np.asarray(keyed_batch["key"].is_null())
        yield keyed_batch.append_column(
            "content", pa.array(refined.contents(), mask=is_redundant)
        )


def _sort_buckets(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(rebatch_by_size(batches, "content", MEGABYTE), "key"):
        segments, shifts = _deserialize_segments(batch)
        _, bucket_ids = np.unique(batch["key"], return_inverse=True)
        yield pa.record_batch(
            _to_document_spans(
                segments.shared_parts(bucket_ids, width), batch["doc"], shifts
            )
        )


def _deserialize_segments(batch: pa.RecordBatch) -> tuple[Segments, np.ndarray]:
    """Return one segment per row, and the shifts that convert batch offsets to document offsets."""
    data, offsets = flatten_bytes(batch["content"])
    shifts = batch["start"].to_numpy() - offsets[:-1]
    cores = batch["core"].to_numpy() - shifts
    return (
        Segments(data, np.arange(len(batch)), offsets[:-1], cores, offsets[1:]),
        shifts,
    )


def _to_document_spans(
    segments: Segments, doc_keys: pa.Array, shifts: np.ndarray
) -> dict:
    rows = segments.rows
    starts = segments.starts + shifts[rows]
    stops = segments.stops + shifts[rows]
    return {"doc": doc_keys.take(rows), "start": starts, "stop": stops}


def _to_keyed_batch(
    segments: Segments, keys: np.ndarray, doc_keys: pa.Array, shifts: np.ndarray
) -> pa.RecordBatch:
    """Build a segment batch. Duplicates are flagged `repeated`, and only one copy keeps its key."""
    is_repeated, is_redundant = segments.copies(keys)
    return pa.record_batch(
        {
            **_to_document_spans(segments, doc_keys, shifts),
            "core": segments.cores + shifts[segments.rows],
            "key": pa.array(keys, mask=is_redundant),
            "repeated": is_repeated,
        }
    )
