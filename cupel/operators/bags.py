"""Bag (multiset) operators for tables that have no key and may contain duplicate rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.skew import get_hot_key_threshold
from cupel.operators.tasks import materialize_in_small_tasks


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions, ahead of a step that fans them out.

    An explicit partition count stops AQE from coalescing partitions that are about to grow.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def replicate_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row `count` times, numbered from 1 in `index_col`. Large counts span tasks."""
    chunk_size = get_hot_key_threshold(df.sparkSession)
    starts = F.explode(F.sequence(F.lit(1), count, F.lit(chunk_size)))
    chunks = repartition_by_keys(
        df.filter(count > 0).withColumn("_first", starts), *df.columns, "_first"
    )
    end = F.least(F.col("_first") + (chunk_size - 1), count)
    return chunks.select(
        *df.columns, F.explode(F.sequence("_first", end)).alias(index_col)
    )


def diff_bags(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between two snapshots of a table."""
    combined = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True))
    )
    counts = combined.groupBy(*old_df.columns).agg(
        F.count_if(~F.col("_is_new")).alias("old_copies"),
        F.count_if("_is_new").alias("new_copies"),
    )
    before = F.col("old_copies")
    after = F.col("new_copies")
    change = (
        F.when(before == 0, "added").when(after == 0, "removed").otherwise("recounted")
    )
    return materialize_in_small_tasks(
        counts.filter(before != after).withColumn("change_type", change)
    )
