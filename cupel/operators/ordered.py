"""Running totals and lead/lag values within ordered groups of any size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cupel.operators.skew import group_key, split_hot
from cupel.sources.scratch import materialize


@dataclass(frozen=True)
class RunningTotal:
    """Cumulative sum of a non-null value from the group's first row through the current row."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, carry_window: WindowSpec) -> Column:
        return RunningTotal(summary).over(carry_window) - summary

    def over_block(self, window: WindowSpec, carry: Column) -> Column:
        return self.over(window) + carry


@dataclass(frozen=True)
class Neighbour:
    """Value from the next row (lead) or previous row (lag); null at the group boundary."""

    value: Column
    following: bool

    def over(self, window: WindowSpec) -> Column:
        return self._shifted(self.value, window)

    def summary(self, sort_key: Column) -> Column:
        return (F.min_by if self.following else F.max_by)(self.value, sort_key)

    def carry(self, summary: Column, carry_window: WindowSpec) -> Column:
        return self._shifted(summary, carry_window)

    def over_block(self, window: WindowSpec, carry: Column) -> Column:
        within_block = self._shifted(F.lit(True), window)
        return F.when(within_block, self.over(window)).otherwise(carry)

    def _shifted(self, value: Column, window: WindowSpec) -> Column:
        return (F.lead if self.following else F.lag)(value).over(window)


Measures = Mapping[str, RunningTotal | Neighbour]


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Measures,
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Add a column per measure, computed over each group in ascending `order_by`, nulls first.

    Hot groups are split into blocks (see `_scan_range_partitions`); the rest use a single window.
    `sizes_from` is a table with the same key distribution that is cheaper to sample than `df`.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    cold_df, hot_df = split_hot(df, keys, sizes_from)
    result = cold_df.withColumns(
        {name: measure.over(window) for name, measure in measures.items()}
    )
    if hot_df is None:
        return result
    return result.unionByName(
        _scan_range_partitions(hot_df, group_key(keys), order_by, measures)
    )


def scan_all(df: DataFrame, order_by: Sequence[str], measures: Measures) -> DataFrame:
    """Compute measures as in `scan_groups`, treating the whole table as one group."""
    return _scan_range_partitions(df, F.lit(0), order_by, measures)


def _scan_range_partitions(
    df: DataFrame, group: Column, order_by: Sequence[str], measures: Measures
) -> DataFrame:
    """Scan consecutive blocks of each group in parallel, carrying values across block boundaries.

    Blocks are range partitions. They are materialized because their boundaries are sampled and must
    match in both passes. The input partition id breaks ties, so identical rows can be split too.
    """
    blocks = materialize(
        df.withColumns({"_group": group, "_origin": F.spark_partition_id()})
        .repartitionByRange("_group", *order_by, "_origin")
        .withColumn("_block", F.spark_partition_id())
    )
    sort_key = F.struct(*order_by)
    summaries = blocks.groupBy("_group", "_block").agg(
        *(measure.summary(sort_key).alias(name) for name, measure in measures.items())
    )
    carry_window = Window.partitionBy("_group").orderBy("_block")
    carries = summaries.select(
        "_group",
        "_block",
        *(
            measure.carry(F.col(name), carry_window).alias(f"_carry_{name}")
            for name, measure in measures.items()
        ),
    )
    block_window = Window.partitionBy("_group", "_block").orderBy(*order_by)
    # Safe to broadcast: the row count is at most the number of shuffle partitions plus hot keys.
    return blocks.join(F.broadcast(carries), ["_group", "_block"]).select(
        *df.columns,
        *(
            measure.over_block(block_window, F.col(f"_carry_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )
