"""Jobs that compute the silver tables from a directory of raw extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cupel.conventions import AS_OF
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from cupel.silver import tables
from cupel.sources.extracts import read_extract


def silver_crm_cust_info(spark: SparkSession, source: str) -> DataFrame:
    """Clean customers: keep the earliest record per ID, trim names and map codes to labels."""
    return tables.clean_customers(read_extract(spark, source, CUSTOMERS))


def dedup_customers_latest(spark: SparkSession, source: str) -> DataFrame:
    """Clean customers, keeping the latest record per ID instead of the earliest."""
    return tables.clean_customers(read_extract(spark, source, CUSTOMERS), keep="latest")


def silver_crm_prd_info(spark: SparkSession, source: str) -> DataFrame:
    """Clean product versions: split keys, fill null costs, decode lines and derive end dates."""
    return tables.clean_products(read_extract(spark, source, PRODUCTS))


def product_end_dates_next_start(spark: SparkSession, source: str) -> DataFrame:
    """Build non-overlapping product history: each version ends the day before the next starts."""
    return tables.clean_products(
        read_extract(spark, source, PRODUCTS), basis="next_start"
    )


def silver_crm_sales_details(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Clean order lines: parse dates and reconcile sales amount and price."""
    return tables.clean_sales(read_extract(spark, source, SALES), strict)


def silver_erp_cust_az12(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Clean ERP demographics: conform IDs to the CRM, null future birthdates, normalize genders."""
    return tables.clean_demographics(read_extract(spark, source, DEMOGRAPHICS), as_of)


def silver_erp_loc_a101(spark: SparkSession, source: str) -> DataFrame:
    """Clean ERP locations: conform IDs to the CRM and standardize country names."""
    return tables.clean_locations(read_extract(spark, source, LOCATIONS))


def silver_erp_px_cat_g1v2(spark: SparkSession, source: str) -> DataFrame:
    """Pass the product categories through to the silver layer unchanged."""
    return tables.clean_categories(read_extract(spark, source, CATEGORIES))
