"""Digests parsed from formatted conversations, used to validate them against the source data."""

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cupel.llm.batches import Batches
from cupel.llm.chat import extract_loss_texts, parse_turns
from cupel.sources.scratch import materialize_with_count

_COUNT_COLUMNS = ["n_turns", "loss_chars", "formatted_chars"]


def digest_chats(chats: DataFrame) -> DataFrame:
    """Materialize the output of `format_chats` and return one row of digests per conversation.

    `turns_sha256` hashes the role and text of all `n_turns` turns, each followed by a newline.
    `loss_sha256` hashes the `loss_chars` characters selected by the loss mask. `formatted_chars` is
    the total length of all parts.
    """
    materialized, continuation_count = materialize_with_count(chats, F.col("part") > 0)
    if not continuation_count:
        return _digest_single_part(_parse_chats(materialized))
    multipart_ids = materialized.where("part = 1").select(
        F.col("conv_id").alias("long_id")
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    single_part_digests = _digest_single_part(
        _parse_chats(materialized.join(multipart_ids, join_condition, "left_anti"))
    )
    schema = to_arrow_schema(single_part_digests.schema)
    # Parts must be hashed in order, but hashing is incremental and needs only one part at a time.
    return single_part_digests.union(
        _parse_chats(materialized.join(multipart_ids, join_condition, "left_semi"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(
            lambda batches: _digest_multipart(batches, schema),
            single_part_digests.schema,
        )
    )


def _parse_chats(chats: DataFrame) -> DataFrame:
    formatted = F.col("formatted")
    loss_text = F.array_join(extract_loss_texts(formatted, F.col("loss_spans")), "")
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return chats.withColumns(
        {"turns": parse_turns(formatted), "loss": loss_text}
    ).select(
        "conv_id",
        "part",
        F.array_join(serialized_turns, "").alias("turns"),
        "loss",
        F.size("turns").cast("long").alias("n_turns"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def _digest_single_part(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _digest_multipart(batches: Batches, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        counts = dict.fromkeys(_COUNT_COLUMNS, 0)
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in parts:
            for name in counts:
                counts[name] += part[name]
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        hex_digests = {
            f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **hex_digests}], schema
        )
