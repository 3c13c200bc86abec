"""Join a full fact table to dimensions of any size by shuffling join keys instead of fact rows."""

import math
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.skew import fits_broadcast, estimate_source_bytes
from cupel.session import overridden
from cupel.sources.buckets import read_buckets, write_buckets
from cupel.sources.scratch import draft_folder, create_scratch_folder

# A block holds at most 2 ** _BLOCK_BITS fact rows, which bounds the hash table of its keys.
_BLOCK_BITS = 20

# Allocate several buckets per block so that few blocks end up in the same task.
_BYTES_PER_BUCKET, _MOST_BUCKETS = 2 << 20, 10_000

_BUCKETED_JOIN_CONF = {
    # Let each task write its blocks' buckets without sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Let bucketing by block alone satisfy a join on block and key.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


@contextmanager
def joined_by_block(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Left-join facts to each key column's dimension. Read the result inside the `with` block.

    Small dimensions are broadcast. If any is too large, the facts are written in blocks of adjacent
    rows, in input order, and each block receives one dimension row per distinct key. A hot key's
    fact rows are therefore never shuffled into a single task.
    """
    spark, joined = facts.sparkSession, facts
    large_dim_keys = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    with ExitStack() as stack:
        if large_dim_keys:
            stack.enter_context(overridden(spark, _BUCKETED_JOIN_CONF))
            staging_dir = stack.enter_context(
                draft_folder(create_scratch_folder(spark))
            )
            block_id = F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS)
            tagged = facts.withColumn("_block", block_id)
            num_buckets = _get_bucket_count(facts)
            write_buckets(tagged, staging_dir, "_block", num_buckets)
            joined = blocks = read_buckets(
                staging_dir, tagged.schema, "_block", num_buckets
            )
        for key, dimension in dimensions.items():
            if key in large_dim_keys:
                block_lookup = (
                    blocks.select("_block", key).distinct().join(dimension, key)
                )
                copartitioned = block_lookup.repartition(num_buckets, "_block").hint(
                    "shuffle_hash"
                )
                joined = joined.join(copartitioned, ["_block", key], "left")
            else:
                joined = joined.join(F.broadcast(dimension), key, "left")
        yield joined.drop("_block")


def _get_bucket_count(facts: DataFrame) -> int:
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        _MOST_BUCKETS,
        max(
            num_partitions, math.ceil(estimate_source_bytes(facts) / _BYTES_PER_BUCKET)
        ),
    )
