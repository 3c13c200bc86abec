"""Top-N selection and deduplication per group.

Spark applies a `row_number` filter both before and after the shuffle, so each input partition
shuffles only its own top rows and a hot key never overloads a single task.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Keep = Literal["earliest", "latest"]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Null keys form their own group."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def dedup(
    df: DataFrame, keys: Sequence[str], order_col: str, keep: Keep = "earliest"
) -> DataFrame:
    """Deduplicate by key, keeping the earliest or latest row by `order_col`. Nulls sort earliest.

    Ties resolve to the smallest values of the remaining columns, left to right, so the result does
    not depend on input order or partitioning.
    """
    directions = {"earliest": F.asc_nulls_first, "latest": F.desc_nulls_last}
    if keep not in directions:
        raise ValueError(f"keep must be 'earliest' or 'latest', not {keep!r}")
    tiebreakers = [name for name in df.columns if name not in (*keys, order_col)]
    return first_per_group(df, keys, [directions[keep](order_col), *tiebreakers])
