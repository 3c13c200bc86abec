"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing.

A document is split only if it is longer than a sequence: it then fills whole sequences, and the
remainder is packed like a short document. Documents are hash-partitioned into pools of a few
megabytes, and each pool is packed independently. Only the text is shuffled, once, before
tokenization. Pools skewed by duplicate rows are packed in chunks to keep task memory bounded.
"""

import heapq
import math
from bisect import insort
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import (
    Batches,
    to_binary_array,
    rebatch_by_size,
    find_run_offsets,
    expand_ranges,
    limit_arrow_batch_size,
)
from cupel.llm.documents import compute_task_count, estimate_text_bytes, select_texts
from cupel.llm.tokens import (
    BATCH_BYTES,
    TOKEN_ID_DTYPE,
    TASK_BYTES,
    DocumentTokenizer,
    flatten_ids,
    packed,
)
from cupel.operators.ordered import RunningTotal, scan_all
from cupel.operators.skew import split_hot

_NEARLY_FULL_RATIO = 0.98

# A bin being filled: (total size, item ids).
Bin = tuple[int, list[int]]


def pack_documents(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = 4096,
    pool_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Tokenize documents and assign their pieces to sequences of at most `capacity` tokens.

    Returns one row per piece: its `doc_id`, its `start` and `length` within the document's
    `doc_tokens` tokens, its token `ids`, its `sequence_id` and its `offset` in that sequence.
    Sequence ids are unique but not consecutive. The result does not depend on input partitioning.

    A null or empty text yields only the end token. Each row is treated as a separate document, so
    ids may be null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token")
    limit_arrow_batch_size(documents.sparkSession)
    texts = select_texts(documents)
    total_bytes = estimate_text_bytes(texts)
    num_pools = math.ceil(total_bytes / pool_bytes) or 1
    return (
        _with_pool_key(texts)
        .select("doc_id", "text", F.pmod("lot", num_pools).cast("int").alias("pool"))
        .repartitionById(
            min(num_pools, compute_task_count(texts, total_bytes, TASK_BYTES)), "pool"
        )
        .sortWithinPartitions("pool", "doc_id", "text")
        .mapInArrow(
            partial(
                _pack_pools,
                tokenizer=tokenizer,
                capacity=capacity,
                pool_bytes=pool_bytes,
            ),
            "doc_id long, start long, length long, ids binary, doc_tokens long, "
            "sequence_id long, offset long",
        )
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with its `n_tokens` and `ids`.

    Sequences are padded to `capacity` unless `n_tokens` is a power of two.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts.alias("parts")
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, capacity - F.col("n_tokens")
    ).otherwise(0)
    padding = F.unhex(F.repeat(F.lit(packed([pad_id]).hex()), pad_length.cast("int")))
    token_ids = F.concat(
        F.aggregate("parts", F.lit(b""), lambda acc, x: F.concat(acc, x)), padding
    )
    return sequences.select("sequence_id", "n_tokens", token_ids.alias("ids"))


def fit_windows(sizes: Mapping[int, int], capacity: int) -> list[Bin]:
    """Pack items into balanced bins, starting from the lower bound on the bin count.

    Whenever a bin overflows, the bin count is increased and the items are redistributed, except
    for those in nearly full bins.
    """
    num_bins, closed_bins = math.ceil(sum(sizes.values()) / capacity), []
    while True:
        bins = largest_differencing(sizes, num_bins - len(closed_bins))
        overflow = sum(load - capacity for load, _ in bins if load > capacity)
        if not overflow:
            return closed_bins + bins
        num_bins += max(1, overflow // (2 * capacity))
        closed_bins += [
            bin_
            for bin_ in bins
            if _NEARLY_FULL_RATIO * capacity <= bin_[0] <= capacity
        ]
        assigned_items = {item for _, items in closed_bins for item in items}
        sizes = {
            item: size for item, size in sizes.items() if item not in assigned_items
        }


def largest_differencing(sizes: Mapping[int, int], num_bins: int) -> list[Bin]:
    """Partition items into `num_bins` bins, sorted by ascending load. Empty bins are omitted.

    Each item starts as its own partition. The two partitions with the largest load spread are
    merged, pairing the heaviest bin of one with the lightest of the other, until one remains.
    """
    heap = [(-size, item, [(size, [item])]) for item, size in sizes.items()]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, merged), (_, _, other) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        if len(merged) < len(other):
            merged, other = other, merged
        # Each side's heaviest bins pair with the other's empty bins; the rest pair with each other.
        num_pairs = max(0, len(merged) + len(other) - num_bins)
        bin_pairs = zip(merged[:num_pairs], reversed(other[:num_pairs]), strict=True)
        combined = [
            (load + other_load, items + other_items)
            for (load, items), (other_load, other_items) in bin_pairs
        ]
        del merged[:num_pairs]
        for bin_ in combined + other[num_pairs:]:
            insort(merged, bin_)
        min_load = merged[0][0] if len(merged) == num_bins else 0
        heapq.heappush(heap, (min_load - merged[-1][0], tiebreaker, merged))
    return heap[0][2] if heap else []


def _with_pool_key(texts: DataFrame) -> DataFrame:
    """Add the pool key `lot`: a row hash, or a serial number for rows with a hot `doc_id`."""
    regular_rows, hot_rows = split_hot(
        texts.withColumn("lot", F.xxhash64("doc_id", "text")), ["doc_id"]
    )
    if hot_rows is None:
        return regular_rows
    numbered_rows = scan_all(hot_rows, ["lot"], {"serial": RunningTotal(F.lit(1))})
    return regular_rows.union(numbered_rows.select("doc_id", "text", "serial"))


def _pack_pools(
    batches: Batches, tokenizer: DocumentTokenizer, capacity: int, pool_bytes: int
) -> Iterator[pa.RecordBatch]:
    encode = tokenizer.start()
    encoded_batches = (
        batch.drop_columns("text").append_column("ids", encode(batch["text"]))
        for batch in rebatch_by_size(batches, "text", BATCH_BYTES)
    )
    runs = (
        batch[start:stop]
        for batch in encoded_batches
        for start, stop in pairwise(find_run_offsets(batch["pool"].to_numpy()))
    )
    for pool_id, pool_batches in groupby(runs, lambda run: run["pool"][0].as_py()):
        next_sequence_id = pool_id << 32
        for chunk in rebatch_by_size(
            pool_batches, "ids", TOKEN_ID_DTYPE.itemsize * pool_bytes
        ):
            pieces = _pack_pool(chunk, capacity, next_sequence_id)
            next_sequence_id = int(pieces["sequence_id"].to_numpy().max()) + 1
            yield pieces


def _pack_pool(
    pool: pa.RecordBatch, capacity: int, first_sequence_id: int
) -> pa.RecordBatch:
    token_ids, doc_offsets = flatten_ids(pool["ids"])
    doc_lengths = np.diff(doc_offsets)
    rows, piece_indices = expand_ranges(
        np.zeros_like(doc_lengths), -(-doc_lengths // capacity)
    )
    starts = piece_indices * capacity
    lengths = np.minimum(doc_lengths[rows] - starts, capacity)

    remainders = {
        piece: size for piece, size in enumerate(lengths.tolist()) if size < capacity
    }
    bins = [pieces for _, pieces in fit_windows(remainders, capacity)]
    bins += list(np.flatnonzero(lengths == capacity)[:, None])
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    for sequence_id, pieces in enumerate(bins, first_sequence_id):
        sequence_ids[pieces] = sequence_id
        offsets[pieces] = np.cumsum(lengths[pieces]) - lengths[pieces]
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "ids": to_binary_array(
                token_ids, np.append(doc_offsets[rows] + starts, len(token_ids))
            ),
            "doc_tokens": doc_lengths[rows],
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
    )
