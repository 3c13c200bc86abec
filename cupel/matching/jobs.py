"""Customer deduplication jobs that read from a directory of raw extracts."""

from pyspark.sql import DataFrame, SparkSession

from cupel.gold import derived
from cupel.matching.customers import build_identity_clusters, find_similar_customers
from cupel.matching.golden import build_golden_records
from cupel.schemas import CUSTOMERS
from cupel.silver import jobs as silver
from cupel.sources.extracts import read_extract


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by shared customer numbers."""
    return build_identity_clusters(read_extract(spark, source, CUSTOMERS))


def similar_customer_pairs(
    spark: SparkSession, source: str, max_edits: int = 2
) -> DataFrame:
    """Find likely duplicate customers, allowing for typos in their names."""
    return find_similar_customers(derived.customers(spark, source), max_edits)


def customer_golden_records(spark: SparkSession, source: str) -> DataFrame:
    """Build one golden record per identity cluster from the best known value of each column."""
    return build_golden_records(
        read_extract(spark, source, CUSTOMERS),
        silver.silver_erp_cust_az12(spark, source),
        silver.silver_erp_loc_a101(spark, source),
    )
