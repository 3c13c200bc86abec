"""Reports that use fixed-size sketches where an exact computation would need a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.dates import month_start
from cupel.sources.warehouse import Table

BUYER_SKETCHES = Table(
    "gold",
    "buyer_sketches",
    {
        "country": "string",
        "order_month": "date",
        "line_count": "bigint",
        "buyers": "binary",
    },
)

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def build_buyer_sketches(facts_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers for each country and month."""
    return (
        facts_df.dropna(subset=["customer_id", "order_date"])
        .groupBy("country", month_start("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers per country by month, year and overall, using only the sketches."""
    date_str = F.col("order_month").cast("string")
    periods = F.array(
        F.substring(date_str, 1, 7), F.substring(date_str, 1, 4), F.lit("all")
    )
    merged_df = (
        sketches_df.withColumn("period", F.explode(periods))
        .groupBy("country", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_union_agg("buyers").alias("buyers"),
        )
    )
    # Self-union for a row-order-independent result: only merged sketches use just their registers.
    estimate = F.hll_sketch_estimate(F.hll_union("buyers", "buyers"))
    return merged_df.select(
        "country", "period", "line_count", estimate.alias("customers")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each column's non-null values that occur in at least a `min_support` fraction of rows.

    A Misra-Gries summary with 2 / `min_support` counters per column finds candidates with no false
    negatives, and a second scan counts only those candidates. Neither scan shuffles the keys.
    """
    candidates = df.stat.freqItems(list(columns), min_support / 2).first()
    candidate_values_df = df.select(
        *(
            F.when(F.col(name).isin(frequent_items), F.col(name).cast("string")).alias(
                name
            )
            for name, frequent_items in zip(columns, candidates, strict=True)
        )
    )
    return (
        candidate_values_df.unpivot([], list(columns), "column_name", "key_value")
        .dropna()
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", df.agg(F.count("*")).scalar())
        .filter(F.col("estimated_rows") / F.col("total_rows") >= min_support)
    )
