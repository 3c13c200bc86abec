"""Helpers for resizing Arrow batches within a task and viewing their columns as NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Batches = Iterable[pa.RecordBatch]

MEGABYTE = 1 << 20

# Assumed per-row overhead on top of the text, so that batches of empty strings are also bounded.
ROW_BYTES = 64

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches to Python at 2 MB, unless a limit is already configured.

    An in-flight batch has several off-heap copies, which costs an executor hundreds of megabytes at
    Spark's default size. The setting is left in place, as Spark reads it only at execution time.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, 2 * MEGABYTE)


def rebatch_by_size(
    batches: Batches, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into non-empty batches, ending each once `column` reaches `target_bytes`."""
    pending, remaining = [], target_bytes
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + ROW_BYTES
        )
        start, consumed = 0, 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(cumulative_bytes, consumed + remaining)) + 1,
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining -= cumulative_bytes[stop - 1] - consumed
            start, consumed = stop, cumulative_bytes[stop - 1]
            if remaining <= 0:
                yield pa.concat_batches(pending)
                pending, remaining = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key` so that no group spans batches. Null keys are not grouped."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_key = batch[key][-1]
        split_index = (
            pc.index(batch[key], last_key).as_py() if last_key.is_valid else len(batch)
        )
        if split_index or (pending and pending[0][key][0] != last_key):
            yield pa.concat_batches([*pending, batch[:split_index]])
            pending = []
        if split_index < len(batch):
            pending.append(batch[split_index:])
    if pending:
        yield pa.concat_batches(pending)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and n + 1 offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array, inverting `flatten_bytes`. Offsets are in `data` elements, not bytes."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert n run lengths to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values in a non-empty array."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and the value of each element."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(counts)[:-1])[range_ids],
    )
