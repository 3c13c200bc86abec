"""Customer matching by shared customer number and by fuzzy name comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.conventions import EARLIEST_BIRTHDATE
from cupel.functions.text import normalized
from cupel.operators.components import connected_components
from cupel.operators.joins import lookup_join
from cupel.operators.similarity import find_similar_pairs
from cupel.sources.scratch import materialize


def build_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Cluster ids by shared customer number and return each with its cluster's minimum id and size.

    Ids that share a number are linked to the smallest of them rather than pairwise.
    """
    records = raw_customers.dropna(subset="cst_id")
    customer_numbers = records.select(
        "cst_id", normalized(F.col("cst_key")).alias("number")
    )
    customer_numbers = customer_numbers.filter(F.col("number") != "")
    shared = (
        customer_numbers.groupBy("number")
        .agg(F.min("cst_id").alias("smallest"), F.max("cst_id").alias("greatest"))
        .filter("smallest < greatest")
    )
    edges = lookup_join(customer_numbers, shared, ["number"], "inner").select(
        "cst_id", "smallest"
    )
    non_master_ids = connected_components(edges).toDF("cst_id", "master_id")

    sizes = non_master_ids.groupBy("master_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = lookup_join(non_master_ids, sizes, ["master_id"], "inner").unionByName(
        sizes.withColumn("cst_id", F.col("master_id"))
    )
    return (
        records.select("cst_id")
        .distinct()
        .join(members, "cst_id", "left")
        .select(
            "cst_id",
            F.coalesce("master_id", "cst_id").alias("master_id"),
            "cluster_size",
        )
        .fillna(1, "cluster_size")
    )


def find_similar_customers(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find pairs in the customer dimension with similar names, blocked on birthdate and country."""
    full_name = F.lower(F.concat("first_name", F.lit(" "), "last_name"))
    blocking_keys = ["birthdate", "country"]
    candidates = (
        customers.filter(F.col("birthdate") >= EARLIEST_BIRTHDATE)
        .select(
            F.col("customer_id").alias("id"), full_name.alias("text"), *blocking_keys
        )
        .dropna()
    )
    return find_similar_pairs(materialize(candidates), blocking_keys, max_edits).select(
        F.col("a").alias("customer_a"),
        F.col("b").alias("customer_b"),
        "birthdate",
        "distance",
    )
