"""Compute the star schema directly from a directory of raw extracts, without persisting it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cupel.gold import star
from cupel.schemas import PRODUCTS
from cupel.silver import jobs as silver
from cupel.silver.tables import clean_products_without_end_date
from cupel.sources.extracts import read_extract


def product_versions(spark: SparkSession, source: str) -> DataFrame:
    """Return cleaned product versions without end dates, which the star schema does not use."""
    return clean_products_without_end_date(read_extract(spark, source, PRODUCTS))


def customers(spark: SparkSession, source: str) -> DataFrame:
    """Build the customer dimension without its surrogate key."""
    return star.build_customer_dimension(
        silver.silver_crm_cust_info(spark, source),
        silver.silver_erp_cust_az12(spark, source),
        silver.silver_erp_loc_a101(spark, source),
    )


def countries(spark: SparkSession, source: str) -> DataFrame:
    """Return the country of each customer in the dimension."""
    return star.get_customer_countries(
        silver.silver_crm_cust_info(spark, source),
        silver.silver_erp_loc_a101(spark, source),
    )


def products(spark: SparkSession, source: str) -> DataFrame:
    """Build the product dimension without its surrogate key."""
    return star.build_product_dimension(
        product_versions(spark, source), silver.silver_erp_px_cat_g1v2(spark, source)
    )


def facts(
    spark: SparkSession,
    source: str,
    customer_dim: DataFrame | None = None,
    product: Sequence[str] = (),
) -> DataFrame:
    """Enrich order lines with all `customer_dim` columns and the requested `product` columns."""
    lines = star.order_lines(silver.silver_crm_sales_details(spark, source))
    product_dim = (
        products(spark, source).select("product_key", *product) if product else None
    )
    return star.with_dimensions(lines, customer_dim, product_dim)
