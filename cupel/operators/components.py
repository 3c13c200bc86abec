"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

The edge count never grows, and long paths shrink by a constant factor on each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import salted_join
from cupel.sources.scratch import materialize_with_count, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node of its component.

    Root nodes themselves are omitted from the result.
    """
    src, dst = edge_list.columns
    oriented = edge_list.select(F.greatest(src, dst), F.least(src, dst)).toDF(
        "high", "low"
    )
    edges, num_changed = materialize_with_count(
        oriented.filter("high > low").distinct()
    )
    while num_changed:
        previous_edges = edges
        next_edges = _small_star(_large_star(previous_edges), sizes_from=previous_edges)
        edges, num_changed = materialize_with_count(next_edges, F.col("moved"))
        release(previous_edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return salted_join(edges, min_neighbours, ["low"]).select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame, sizes_from: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and relink other lower neighbours to it."""
    needs_relink = F.col("low") != F.col("lowest")
    min_neighbours = _min_neighbours(edges)
    relinked = salted_join(
        edges, min_neighbours, ["high"], "inner", sizes_from=sizes_from
    ).select(
        F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        (F.col("moved") | needs_relink).alias("moved"),
    )
    return relinked.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
