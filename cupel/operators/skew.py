"""Broadcast size checks and hot key detection."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.sources.scratch import materialize_with_count

# Session config keys and their defaults.
HOT_KEY_ROWS = "spark.cupel.hotKeyRows"
BROADCAST_ROWS = "spark.cupel.broadcastRows"
_DEFAULTS = {HOT_KEY_ROWS: 100_000, BROADCAST_ROWS: 2_000_000}

# The hot key list is broadcast, so its size is capped. Any key beyond the cap holds under 0.01% of
# the rows and takes the regular path, which gives the same result.
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 100

# Skip the row count for sources larger than this many bytes times the broadcast row limit. Smaller
# sources must still be counted, since a small file can hold any number of rows.
_MAX_BYTES_PER_ROW = 64

_SHUFFLE_OPERATOR_PATTERN = re.compile(r"\b(Aggregate|Deduplicate|Join|Window) ")


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across several tasks."""
    return _get_int_conf(spark, HOT_KEY_ROWS)


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect every hot key."""
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / get_hot_key_threshold(spark))


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of a DataFrame's sources. Unknown sizes count as very large.

    Sums the leaf statistics because Spark's whole-plan estimate multiplies sizes at every join,
    which overestimates tables built from several small ones.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast, based on its actual row count."""
    return _may_fit_broadcast(rows) and rows.count() <= _get_int_conf(
        rows.sparkSession, BROADCAST_ROWS
    )


def prepare_for_broadcast(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the table and whether it `fits_broadcast`, materializing to avoid a repeat shuffle."""
    plan = rows._jdf.queryExecution().analyzed()
    if _may_fit_broadcast(rows) and _SHUFFLE_OPERATOR_PATTERN.search(plan.toString()):
        materialized, count = materialize_with_count(rows)
        return materialized, count <= _get_int_conf(rows.sparkSession, BROADCAST_ROWS)
    return rows, fits_broadcast(rows)


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Materialize a summary of a large input and mark it for broadcast; return None if too big."""
    materialized, count = materialize_with_count(df)
    return (
        F.broadcast(materialized)
        if count <= _get_int_conf(df.sparkSession, BROADCAST_ROWS)
        else None
    )


def group_key(keys: Sequence[str]) -> Column:
    """Combine the key columns into a struct for null-safe comparison."""
    return F.struct(*keys)


@dataclass(frozen=True)
class KeySample:
    """A sample of key columns, large enough to detect every hot key in each."""

    rows: DataFrame
    fraction: float

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "KeySample":
        fraction = get_sample_fraction(rows.sparkSession)
        return cls(rows.select(*keys).sample(fraction=fraction, seed=0), fraction)


def find_hot_keys(rows: DataFrame | KeySample, keys: Sequence[str]) -> DataFrame | None:
    """Return keys above the hot key threshold as `_hot_key` and `_hot_rows`, or None if none are.

    Counts are estimated from a sample of the key columns. They affect only how work is distributed,
    never the result.
    """
    sample = rows if isinstance(rows, KeySample) else KeySample.of(rows, keys)
    spark = sample.rows.sparkSession
    hot_keys = (
        sample.rows.groupBy(*keys)
        .agg((F.count("*") / sample.fraction).alias("_hot_rows"))
        .filter(F.col("_hot_rows") > get_hot_key_threshold(spark))
        .select(group_key(keys).alias("_hot_key"), "_hot_rows")
        .orderBy(F.desc("_hot_rows"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None


def split_hot(
    rows: DataFrame,
    keys: Sequence[str],
    sizes_from: DataFrame | KeySample | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into cold-key and hot-key DataFrames. The latter is None if no key is hot.

    `sizes_from` is a table with the same key distribution that is cheaper to sample than `rows`, or
    an existing `KeySample`.
    """
    hot_keys = find_hot_keys(rows if sizes_from is None else sizes_from, keys)
    if hot_keys is None:
        return rows, None
    is_hot = group_key(keys) == F.col("_hot_key")
    return (
        rows.join(F.broadcast(hot_keys), is_hot, "left_anti"),
        rows.join(F.broadcast(hot_keys), is_hot, "left_semi"),
    )


def _may_fit_broadcast(rows: DataFrame) -> bool:
    spark = rows.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return (
        estimate_source_bytes(rows)
        <= _get_int_conf(spark, BROADCAST_ROWS) * _MAX_BYTES_PER_ROW
    )


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))
