"""Jobs that apply the incremental deliveries in an extract folder on top of its full extract.

Each job keeps its tables in its own store at `root`, or in scratch space if `root` is omitted.
Rerunning with the same `root` applies only new deliveries.
"""

from pyspark.sql import DataFrame, SparkSession

from cupel.conventions import AS_OF
from cupel.incremental import customers, deletions, deliveries, products, sales
from cupel.incremental.star import IncrementalStar
from cupel.operators.bags import diff_bags
from cupel.plans.full_run import load_extracts
from cupel.plans.load_log import LoadLog
from cupel.schemas import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    PRODUCT_CHANGES,
    PRODUCTS,
    SALES_CHANGES,
)
from cupel.silver import jobs as silver
from cupel.sources.extracts import read_deliveries, read_extract
from cupel.sources.store import Store
from cupel.sources.warehouse import Warehouse


def merge_customers(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Upsert all customer deliveries and return the clean customers with their merge outcome."""
    store = Store.at(spark, root)
    customers.store_customers(store, silver.silver_crm_cust_info(spark, source))
    customers.merge_customers(store, read_extract(spark, source, CUSTOMER_CHANGES))
    return customers.customers_with_outcome(store)


def resolve_late_customers(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Return order lines held for an unknown customer, with any delivery that released them."""
    store = Store.at(spark, root)
    order_lines = silver.silver_crm_sales_details(spark, source)
    customers.hold_lines(store, order_lines, read_extract(spark, source, CUSTOMERS))
    customers.release_lines(store, read_extract(spark, source, CUSTOMER_CHANGES))
    return customers.lines_with_status(store)


def merge_product_versions(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Merge new, backdated and corrected versions and return the clean product history."""
    store = Store.at(spark, root)
    products.store_products(store, read_extract(spark, source, PRODUCTS))
    products.merge_products(store, read_extract(spark, source, PRODUCT_CHANGES))
    return store.read(products.CLEAN_HISTORY).drop("raw_key")


def merge_sales_orders(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected orders in full and return the clean order lines."""
    return _build_merged_sales_store(spark, source, root, with_totals=False).read(
        sales.STORED_SALES
    )


def refresh_monthly_totals(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Return monthly product totals, updated incrementally from delivered and replaced lines."""
    return _build_merged_sales_store(spark, source, root, with_totals=True).read(
        sales.MONTHLY_TOTALS
    )


def sales_snapshot_diff(spark: SparkSession, source: str) -> DataFrame:
    """Return clean order lines added or removed between the full extract and the last delivery."""
    baseline = silver.silver_crm_sales_details(spark, source)
    return diff_bags(
        baseline,
        sales.preview_sales_merge(baseline, read_extract(spark, source, SALES_CHANGES)),
    )


def merge_deletions(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Apply changes and deletions and summarize them per customer, product version and order."""
    store = Store.at(spark, root)
    initial_tables = deletions.build_initial_tables(
        silver.silver_crm_cust_info(spark, source),
        read_extract(spark, source, PRODUCTS),
        silver.silver_crm_sales_details(spark, source),
    )
    deliveries.initialize_store(store, initial_tables)
    deletions.merge_with_deletions(store, *read_deliveries(spark, source))
    return deletions.summarize_key_changes(store)


def merge_gold_dimensions(spark: SparkSession, source: str) -> DataFrame:
    """Return both dimensions after changes and deletions, with keys and initial fact counts."""
    incremental_star = _build_incremental_star(
        Warehouse.scratch(spark), source, in_place=True
    )
    incremental_star.apply(*read_deliveries(spark, source, [CUSTOMERS, PRODUCTS]))
    return incremental_star.member_changes()


def warehouse_incremental_run(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Return the facts after all changes and deletions. `root` is a warehouse, loaded if new."""
    incremental_star = _build_incremental_star(
        Warehouse.at(spark, root), source, in_place=not root
    )
    incremental_star.apply(*read_deliveries(spark, source))
    return incremental_star.facts()


def _build_incremental_star(
    warehouse: Warehouse, source: str, in_place: bool
) -> IncrementalStar:
    if not LoadLog(warehouse).is_loaded("gold"):
        load_extracts(warehouse, source, AS_OF)
    return IncrementalStar(warehouse, in_place)


def _build_merged_sales_store(
    spark: SparkSession, source: str, root: str | None, with_totals: bool
) -> Store:
    store = Store.at(spark, root)
    sales.store_sales(
        store, silver.silver_crm_sales_details(spark, source), with_totals
    )
    sales.merge_sales(store, read_extract(spark, source, SALES_CHANGES))
    return store
