"""Recommend products based on the purchases of similar customers.

Customers are grouped into cohorts (`taste`) by their most informative purchase. A product's score
within a cohort is the number of members who bought it, plus a prior from its global popularity.
Products that no member bought rank after those, by popularity alone. The cost scales with the
number of purchases; no product or customer pairs are generated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.bags import replicate_rows, union_all
from cupel.operators.joins import lookup_join
from cupel.operators.ordered import RunningTotal, scan_all, scan_groups
from cupel.operators.ranking import top_n_per_group
from cupel.sources.scratch import materialize

# Weight of the global popularity prior, as an equivalent number of cohort members.
_PRIOR_CUSTOMERS = 10

# `demerit` is the negated score, so an ascending sort puts the best product first.
_RANKING_COLUMNS = ["demerit", "product_key"]


def recommend(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Recommend up to `top_n` products per `customer_id` that only other customers have bought.

    `purchases` has one row per order line, with a `customer_id` and a `product_key`.
    """
    interactions = materialize(purchases.groupBy("customer_id", "product_key").count())
    popularity_df = materialize(_compute_popularity(interactions))
    enriched_df = lookup_join(interactions, popularity_df, ["product_key"], "inner")
    customers = materialize(_build_customer_profiles(enriched_df))
    scores = materialize(_score_products(enriched_df, customers, interactions))
    cohort_rankings = scan_groups(
        scores, ["taste"], _RANKING_COLUMNS, {"place": RunningTotal(F.lit(1))}
    )

    # A customer who bought n products only needs the first n + top_n entries of their cohort's
    # ranking. If that ranking is too short, add candidates from the global ranking.
    max_rank = F.col("owns") + top_n
    ranking_sizes = scores.groupBy("taste").agg(F.count("*").alias("listed"))
    fallback_customers = lookup_join(
        customers, ranking_sizes, ["taste"], "inner"
    ).filter(F.col("listed") < max_rank)
    candidate_dfs = (
        lookup_join(
            replicate_rows(customers, max_rank, "place"),
            cohort_rankings,
            ["taste", "place"],
            "inner",
        ),
        lookup_join(
            replicate_rows(fallback_customers, max_rank, "place"),
            popularity_df,
            ["place"],
            "inner",
        ),
    )
    group_keys = ["customer_id", "product_key"]
    eligible_df = (
        union_all(df.select(*group_keys, "demerit") for df in candidate_dfs)
        .unionByName(interactions, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(F.min("demerit").alias("demerit"), F.count("count").alias("owned"))
        .filter(F.col("owned") == 0)
    )
    top_n_df = top_n_per_group(
        eligible_df, ["customer_id"], _RANKING_COLUMNS, top_n, "pick_no"
    )
    return top_n_df.select("customer_id", "pick_no", "product_key")


def _compute_popularity(interactions: DataFrame) -> DataFrame:
    """Compute each product's buyer count, share of all customers, negated prior score and rank."""
    total_customers = interactions.agg(F.count_distinct("customer_id")).scalar()
    products = interactions.groupBy("product_key").agg(F.count("*").alias("buyers"))
    products = products.withColumn("share", F.col("buyers") / total_customers)
    products = products.withColumn("demerit", -_PRIOR_CUSTOMERS * F.col("share"))
    return scan_all(products, _RANKING_COLUMNS, {"place": RunningTotal(F.lit(1))})


def _build_customer_profiles(enriched_df: DataFrame) -> DataFrame:
    """Return each customer's cohort (`taste`) and distinct product count (`owns`)."""
    # A product is informative if the customer bought it often, it is not universally popular, and
    # it has other buyers to learn from.
    buyers = F.col("buyers")
    informativeness = (
        F.col("count") * (1 - F.col("share")) * buyers / (buyers + _PRIOR_CUSTOMERS)
    )
    return enriched_df.groupBy("customer_id").agg(
        F.min(F.struct(-informativeness, "product_key"))["product_key"].alias("taste"),
        F.count("*").alias("owns"),
    )


def _score_products(
    enriched_df: DataFrame, customers: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Compute `demerit` per cohort and purchased product, offset to outrank prior-only scores."""
    return (
        lookup_join(
            enriched_df, customers, ["customer_id"], "inner", sizes_from=interactions
        )
        .groupBy("taste", "product_key")
        .agg((F.min("demerit") - F.count("*") - _PRIOR_CUSTOMERS).alias("demerit"))
    )
