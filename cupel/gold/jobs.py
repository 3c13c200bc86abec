"""Jobs that build the gold tables from a directory of raw extracts.

Tables are written to the warehouse at `root`, or to scratch space if `root` is not given.
"""

from pyspark.sql import DataFrame, SparkSession

from cupel.gold import derived, history, star
from cupel.plans.gold import load_dim_customers, load_dim_products, load_gold
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from cupel.silver import jobs as silver
from cupel.sources.extracts import read_extract
from cupel.sources.scratch import materialize
from cupel.sources.warehouse import Warehouse


def gold_dim_customers(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Build the customer dimension: CRM customers with ERP birthdate, gender and country."""
    warehouse = Warehouse.at(spark, root)
    load_dim_customers(warehouse, _load_customer_tables(spark, source))
    return warehouse.read(star.DIM_CUSTOMERS)


def gold_dim_products(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Build the product dimension: each product's latest version with its ERP category."""
    warehouse = Warehouse.at(spark, root)
    load_dim_products(warehouse, _load_product_tables(spark, source))
    return warehouse.read(star.DIM_PRODUCTS)


def gold_fact_sales(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Build the fact table: every cleaned order line joined to both stored dimensions."""
    warehouse = Warehouse.at(spark, root)
    silver_tables = {
        **_load_customer_tables(spark, source),
        **_load_product_tables(spark, source),
        SALES: silver.silver_crm_sales_details(spark, source),
    }
    load_gold(warehouse, clean=silver_tables)
    return warehouse.read(star.FACT_SALES)


def gold_customer_history(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Build SCD Type 2 history, keeping repeated customer records as effective-dated versions."""
    warehouse = Warehouse.at(spark, root)
    versions = history.customer_history(read_extract(spark, source, CUSTOMERS))
    warehouse.replace(history.CUSTOMER_HISTORY, versions)
    return warehouse.read(history.CUSTOMER_HISTORY)


def sales_margin_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Compute each order line's margin using the product cost as of the order date."""
    return history.margins(
        silver.silver_crm_sales_details(spark, source),
        derived.product_versions(spark, source),
    )


def sales_customer_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Join each order line to the customer version valid as of the order date."""
    versions = materialize(
        history.customer_history(read_extract(spark, source, CUSTOMERS))
    )
    return history.with_customer_versions(
        silver.silver_crm_sales_details(spark, source), versions
    )


def _load_customer_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {
        CUSTOMERS: silver.silver_crm_cust_info(spark, source),
        DEMOGRAPHICS: silver.silver_erp_cust_az12(spark, source),
        LOCATIONS: silver.silver_erp_loc_a101(spark, source),
    }


def _load_product_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {
        PRODUCTS: derived.product_versions(spark, source),
        CATEGORIES: silver.silver_erp_px_cat_g1v2(spark, source),
    }
