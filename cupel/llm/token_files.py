"""Read and write the token ids of a corpus as compressed byte or bit planes.

    <folder>/planes/*.bin   concatenated chunks, each with one zstandard frame per plane
    <folder>/index/         one Parquet row per chunk

A chunk holds a fixed number of 32-bit ids, though the last chunk of a file may be shorter. Plane p
holds byte p, or bit p, of every id, least significant first. The high-order planes are nearly
constant and compress to almost nothing.

Each task attempt writes its own file, and Spark commits the index last. Orphaned files from lost
executors are not referenced by the index, so they are never read.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_size,
    limit_arrow_batch_size,
)
from cupel.llm.documents import compute_task_count, estimate_text_bytes, select_texts
from cupel.llm.tokens import (
    BATCH_BYTES,
    TOKEN_ID_DTYPE,
    TASK_BYTES,
    DocumentTokenizer,
    flatten_ids,
)
from cupel.operators.ordered import RunningTotal, scan_all
from cupel.sources.files import Location
from cupel.sources.scratch import materialize, scratch_scope

# Ties on `doc_id` are broken by a text prefix of this length, then by a hash. Sorting on the full
# text would make the range partition boundaries as large as the texts themselves.
_SORT_PREFIX_CHARS = 32

# `doc_ids` and `doc_tokens` describe the documents that end in the chunk.
_CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "plane_sizes": pa.list_(pa.int64()),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
    }
)

# `start` is the global token offset of the chunk.
INDEX_SCHEMA = _CHUNK_SCHEMA.append(pa.field("start", pa.int64()))


@dataclass(frozen=True)
class TokenFileLayout:
    """Tokens per chunk, plane type, target input text size per file and compression level."""

    chunk_tokens: int = 1 << 18
    bit_planes: bool = False
    file_text_bytes: int = TASK_BYTES
    level: int = 3


def write_token_files(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: str,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Write all documents' token ids in `doc_id` order to a folder with no existing index.

    Executors must be able to access the folder through Arrow: shared mount, HDFS, S3, GCS or Azure.

    Null or empty text yields only the EOS id. Each row is a separate document. Null `doc_id` values
    sort first, and duplicates are ordered by text prefix, then by text hash. Empty input produces
    an empty index. Other columns are ignored.
    """
    spark = documents.sparkSession
    target = Location(spark, folder).absolute()
    if (target / "index").exists():
        raise FileExistsError(f"{folder} already holds token files")
    (target / "planes").make_folder()
    limit_arrow_batch_size(spark)
    texts = select_texts(documents)
    n_files = compute_task_count(
        texts, estimate_text_bytes(texts), layout.file_text_bytes
    )
    write = partial(_write_file, tokenizer=tokenizer, folder=target.path, layout=layout)
    with scratch_scope():
        chunks = materialize(
            _partition_and_sort(texts, n_files).mapInArrow(
                write, from_arrow_schema(_CHUNK_SCHEMA)
            )
        )
        totals = scan_all(
            chunks, ["file", "offset"], {"stop": RunningTotal(F.col("n_tokens"))}
        )
        index = totals.withColumn("start", F.col("stop") - F.col("n_tokens")).drop(
            "stop"
        )
        index.write.parquet((target / "index").path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
    index, path = _open_index(spark, folder)
    partition_id = F.substring_index("file", "-", 1).cast("int")
    n_files = (index.agg(F.max(partition_id)).first()[0] or 0) + 1
    return (
        index.repartitionById(n_files, partition_id)
        .sortWithinPartitions("start")
        .mapInArrow(
            partial(_read_documents, folder=path),
            "doc_id long, start long, n_tokens long, ids binary",
        )
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at offsets [`start`, `stop`), as one row of `start` and `ids` per chunk."""
    index, path = _open_index(spark, folder)

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for entry, ids in _read_chunks(batches, path):
            slice_start = max(start, entry["start"])
            slice_ids = ids[slice_start - entry["start"] : stop - entry["start"]]
            yield pa.record_batch(
                {"start": [slice_start], "ids": [slice_ids.tobytes()]}
            )

    overlaps_range = (F.col("start") < stop) & (
        F.col("start") + F.col("n_tokens") > start
    )
    return index.where(overlaps_range).mapInArrow(
        read_partition, "start long, ids binary"
    )


def to_planes(ids: np.ndarray, bit_planes: bool) -> list[bytes]:
    """Split token ids into 4 byte planes or 32 bit planes."""
    planes = ids.view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
    if bit_planes:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    return [plane.tobytes() for plane in planes]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """Reconstruct `count` token ids from byte planes or bit planes."""
    rows = [np.frombuffer(plane, np.uint8) for plane in planes]
    if len(rows) > TOKEN_ID_DTYPE.itemsize:
        rows = np.packbits(
            np.unpackbits(rows, axis=1, count=count), axis=0, bitorder="little"
        )
    return np.stack(list(rows), axis=1).view(TOKEN_ID_DTYPE).ravel()


def _partition_and_sort(texts: DataFrame, n_files: int) -> DataFrame:
    """Range partition and sort rows, salting by source partition so duplicates can be split up."""
    tiebreakers = {
        "opening": F.left("text", F.lit(_SORT_PREFIX_CHARS)),
        "version": F.xxhash64("text"),
    }
    return (
        texts.withColumns({**tiebreakers, "origin": F.spark_partition_id()})
        .repartitionByRange(n_files, "doc_id", *tiebreakers, "origin")
        .sortWithinPartitions("doc_id", *tiebreakers)
        .select("doc_id", "text")
    )


def _open_index(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    target = Location(spark, folder).absolute()
    return (
        spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            (target / "index").path
        ),
        target.path,
    )


def _resolve_path(folder: str, file_name: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path of a plane file, mapping Hadoop's s3a scheme to s3."""
    uri = f"{folder}/planes/{file_name}"
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_file(
    batches: Batches, tokenizer: DocumentTokenizer, folder: str, layout: TokenFileLayout
) -> Iterator[pa.RecordBatch]:
    chunks = _split_into_chunks(batches, tokenizer, layout.chunk_tokens)
    if (first_chunk := next(chunks, None)) is None:
        return
    file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
    file_system, path = _resolve_path(folder, file_name)
    compressor = zstandard.ZstdCompressor(level=layout.level, write_checksum=True)
    with file_system.open_output_stream(path) as file:
        for ids, doc_ids, doc_tokens in chain([first_chunk], chunks):
            frames = [
                compressor.compress(plane)
                for plane in to_planes(ids, layout.bit_planes)
            ]
            entry = (
                file_name,
                file.tell(),
                list(map(len, frames)),
                len(ids),
                doc_ids,
                doc_tokens,
            )
            file.write(b"".join(frames))
            yield pa.record_batch([[value] for value in entry], schema=_CHUNK_SCHEMA)


def _split_into_chunks(
    batches: Batches, tokenizer: DocumentTokenizer, size: int
) -> Iterator[tuple[np.ndarray, list, list]]:
    """Yield chunks of up to `size` tokens, with the ids and lengths of documents ending in each."""
    encode = tokenizer.start()
    buffer = np.empty(0, TOKEN_ID_DTYPE)
    doc_ids = []
    doc_tokens = []
    for batch in rebatch_by_size(batches, "text", BATCH_BYTES):
        ids, offsets = flatten_ids(encode(batch["text"]))
        doc_end = len(buffer)
        buffer = np.concatenate([buffer, ids])
        for doc_id, n_tokens in zip(
            batch["doc_id"].to_pylist(), np.diff(offsets).tolist(), strict=True
        ):
            doc_end += n_tokens
            while doc_end > size:
                yield buffer[:size], doc_ids, doc_tokens
                doc_end = doc_end - size
                buffer = buffer[size:]
                doc_ids = []
                doc_tokens = []
            doc_ids.append(doc_id)
            doc_tokens.append(n_tokens)
    if len(buffer):
        yield buffer, doc_ids, doc_tokens


def _read_chunks(batches: Batches, folder: str) -> Iterator[tuple[dict, np.ndarray]]:
    decompressor = zstandard.ZstdDecompressor()
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        file_system, path = _resolve_path(folder, file_name)
        with file_system.open_input_file(path) as file:
            for entry in file_entries:
                offsets = lengths_to_offsets(entry["plane_sizes"])
                compressed = file.read_at(offsets[-1], entry["offset"])
                planes = [
                    decompressor.decompress(compressed[a:b])
                    for a, b in pairwise(offsets)
                ]
                yield entry, from_planes(planes, entry["n_tokens"])


def _read_documents(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    for entry, chunk in _read_chunks(batches, folder):
        buffer.append(chunk)
        if entry["doc_ids"]:
            ids = np.concatenate(buffer)
            offsets = lengths_to_offsets(entry["doc_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(entry["doc_ids"], pa.int64()),
                    "start": entry["start"] + len(chunk) - len(ids) + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )
            buffer = [ids[offsets[-1] :]]
