"""Transformations from raw to clean tables. Only customers and products require a shuffle."""

from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.dates import timestamp_ntz_literal
from cupel.operators.ranking import Keep, dedup
from cupel.operators.versions import Basis, close_versions
from cupel.schemas import (
    CATEGORIES,
    CLEAN_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCTS,
    RAW_SCHEMAS,
    SALES,
)
from cupel.silver import rules

Cleaners = Mapping[str, Callable[[DataFrame], DataFrame]]


def deduplicate_customers(raw: DataFrame, keep: Keep = "earliest") -> DataFrame:
    """Return one raw record per customer ID. Null IDs are treated as a single customer."""
    return dedup(
        raw.select(*RAW_SCHEMAS[CUSTOMERS]), ["cst_id"], "cst_create_date", keep
    )


def clean_customers(raw: DataFrame, keep: Keep = "earliest") -> DataFrame:
    """Deduplicate customers by ID, trim names and map codes to labels."""
    return deduplicate_customers(raw, keep).withColumns(rules.customer_rules())


def with_version_end(raw: DataFrame, basis: Basis = "next_end") -> DataFrame:
    """Add `version_end` to raw product rows, grouping versions by the full raw product key."""
    versions_df = raw.select(*RAW_SCHEMAS[PRODUCTS])
    return close_versions(
        versions_df, ["prd_key"], "prd_start_dt", "prd_end_dt", basis, "version_end"
    )


def clean_products(raw: DataFrame, basis: Basis = "next_end") -> DataFrame:
    """Clean each product version, splitting its key and deriving its end date from the next one.

    Versions of a key never overlap with `next_start`, but may overlap with `next_end`.
    """
    column_rules = {**rules.product_rules(), "prd_end_dt": F.col("version_end")}
    return (
        with_version_end(raw, basis)
        .withColumns(column_rules)
        .select(*CLEAN_SCHEMAS[PRODUCTS])
    )


def clean_products_without_end_date(raw: DataFrame) -> DataFrame:
    """Clean products like `clean_products`, but omit the end date to avoid a shuffle."""
    return raw.withColumns(rules.product_rules()).drop("prd_end_dt")


def clean_sales(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse dates and repair measures on each order line. Other columns pass through.

    Invalid dates and measures that overflow 32 bits become null, or fail the job in strict mode.
    """
    return raw.withColumns(rules.sales_rules(strict))


def clean_demographics(raw: DataFrame, as_of: date | None = None) -> DataFrame:
    """Strip ERP customer ID prefixes, null out future birthdates and standardize gender."""
    return raw.withColumns(rules.demographic_rules(as_of))


def clean_locations(raw: DataFrame) -> DataFrame:
    """Remove dashes from customer IDs and standardize country names."""
    return raw.withColumns(rules.location_rules())


def clean_categories(raw: DataFrame) -> DataFrame:
    """Select the category columns unchanged. The data quality checks report any issues."""
    return raw.select(*CLEAN_SCHEMAS[CATEGORIES])


def get_cleaners(
    as_of: date | None = None,
    strict: bool = False,
    keep: Keep = "earliest",
    basis: Basis = "next_end",
) -> Cleaners:
    """Return the cleaning function for each table, in load order."""
    return {
        CUSTOMERS: partial(clean_customers, keep=keep),
        PRODUCTS: partial(clean_products, basis=basis),
        SALES: partial(clean_sales, strict=strict),
        DEMOGRAPHICS: partial(clean_demographics, as_of=as_of),
        LOCATIONS: clean_locations,
        CATEGORIES: clean_categories,
    }


def clean_all(
    raw: Mapping[str, DataFrame], as_of: date | None = None
) -> dict[str, DataFrame]:
    """Clean the given raw tables and return them keyed by table name."""
    cleaners = get_cleaners(as_of)
    return {name: cleaners[name](df) for name, df in raw.items()}


def with_load_timestamp(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the load timestamp column, defaulting to the current time."""
    return df.withColumn(
        LOAD_TIMESTAMP_COLUMN,
        timestamp_ntz_literal(loaded_at) if loaded_at else F.localtimestamp(),
    )
