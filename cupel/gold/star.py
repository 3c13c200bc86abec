"""Build the customer and product dimensions and the sales fact table from silver tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.conventions import UNKNOWN
from cupel.functions.codes import trim_or_default
from cupel.operators.block_joins import joined_by_block
from cupel.operators.joins import lookup_join
from cupel.operators.ranking import first_per_group
from cupel.schemas import CLEAN_SCHEMAS, SALES, Columns
from cupel.sources.warehouse import Table

DIM_CUSTOMERS = Table(
    "gold",
    "dim_customers",
    {
        "customer_sk": "bigint",
        "customer_id": "bigint",
        "customer_number": "string",
        "first_name": "string",
        "last_name": "string",
        "marital_status": "string",
        "gender": "string",
        "birthdate": "date",
        "country": "string",
        "create_date": "date",
    },
)
DIM_PRODUCTS = Table(
    "gold",
    "dim_products",
    {
        "product_sk": "bigint",
        "product_key": "string",
        "product_id": "bigint",
        "product_name": "string",
        "category_id": "string",
        "category": "string",
        "subcategory": "string",
        "maintenance": "string",
        "cost": "int",
        "product_line": "string",
        "start_date": "date",
    },
)

# Business names for the silver order line columns, in the same order as the silver schema.
ORDER_LINE_COLUMNS: Columns = {
    "order_number": "string",
    "product_key": "string",
    "customer_id": "bigint",
    "order_date": "date",
    "ship_date": "date",
    "due_date": "date",
    "sales_amount": "int",
    "quantity": "int",
    "price": "int",
}
FACT_SALES = Table(
    "gold",
    "fact_sales",
    {
        **ORDER_LINE_COLUMNS,
        "customer_sk": "bigint",
        "product_sk": "bigint",
        "country": "string",
        "category": "string",
        "product_line": "string",
    },
)

# Dimension columns that default to 'n/a' for unmatched order lines.
_LABEL_COLUMNS = ("country", "gender", "marital_status", "category", "product_line")


def build_customer_dimension(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build one row per CRM customer, with ERP birthdate and country, and ERP gender as a fallback.

    ERP rows are deduplicated by customer number first to prevent join fan-out. Conflicts
    resolve to the earliest birthdate and the lexicographically smallest known label.
    """
    erp_attributes = get_erp_attributes(demographics, locations)
    enriched = lookup_join(
        customers.dropna(subset="cst_id"), erp_attributes, ["cst_key"]
    )
    return enriched.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        F.coalesce(_null_if_unknown(F.col("cst_gndr"), UNKNOWN), "erp_gender").alias(
            "gender"
        ),
        "birthdate",
        "country",
        F.col("cst_create_date").alias("create_date"),
    ).fillna(UNKNOWN, ["gender", "country"])


def get_erp_attributes(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Return ERP `birthdate`, `erp_gender` and `country` per `cst_key`; null where unknown."""
    deduped_demographics = demographics.groupBy(F.col("cid").alias("cst_key")).agg(
        F.min("bdate").alias("birthdate"),
        F.min(_null_if_unknown(F.col("gen"), UNKNOWN)).alias("erp_gender"),
    )
    return deduped_demographics.join(
        _deduplicate_locations(locations), "cst_key", "full"
    )


def get_customer_countries(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Return only `customer_id` and `country`; cheaper than building the full dimension."""
    with_country = lookup_join(
        customers.dropna(subset="cst_id"),
        _deduplicate_locations(locations),
        ["cst_key"],
    )
    return with_country.select(F.col("cst_id").alias("customer_id"), "country").fillna(
        UNKNOWN
    )


def get_latest_versions(products: DataFrame, *priority_order: Column) -> DataFrame:
    """Return one version per product key, ranked by `priority_order`, then latest start date."""
    sort_columns = (
        "prd_start_dt",
        "prd_id",
        "cat_id",
        "prd_nm",
        "prd_cost",
        "prd_line",
    )
    order_by = [*priority_order, *map(F.desc, sort_columns)]
    return first_per_group(
        products.filter(F.col("prd_key") != ""), ["prd_key"], order_by
    )


def build_product_dimension(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build one row per product key from its latest version by start date, with its ERP category.

    End dates are ignored because several versions of a product may be open at once.
    """
    category_columns = ("cat", "subcat", "maintenance")
    category_lookup = first_per_group(
        categories.select(F.col("id").alias("cat_id"), *category_columns),
        ["cat_id"],
        list(map(F.desc, category_columns)),
    )
    return lookup_join(
        get_latest_versions(products), category_lookup, ["cat_id"], sizes_from=products
    ).select(
        F.col("prd_key").alias("product_key"),
        F.col("prd_id").alias("product_id"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        trim_or_default(F.col("cat")).alias("category"),
        trim_or_default(F.col("subcat")).alias("subcategory"),
        trim_or_default(F.col("maintenance")).alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def with_surrogate_keys(
    dimension: DataFrame, existing_keys: DataFrame, max_sk: int
) -> DataFrame:
    """Reuse surrogate keys from `existing_keys` and generate keys above `max_sk` for new rows.

    Keys are generated per partition, which needs no shuffle. Always read new keys back from the
    stored result, so that a task retry cannot leave facts and dimension with inconsistent keys.
    """
    natural_key, surrogate_key = existing_keys.columns
    new_sk = F.monotonically_increasing_id() + max_sk + 1
    if not max_sk:
        return dimension.withColumn(surrogate_key, new_sk)
    return dimension.join(existing_keys, natural_key, "left").withColumn(
        surrogate_key, F.coalesce(surrogate_key, new_sk)
    )


def order_lines(sales: DataFrame) -> DataFrame:
    """Rename silver order line columns to their fact table names."""
    return sales.withColumnsRenamed(
        dict(zip(CLEAN_SCHEMAS[SALES], ORDER_LINE_COLUMNS, strict=True))
    )


def with_dimensions(
    lines: DataFrame,
    customers: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Join the given dimensions to order lines without dropping or duplicating any line."""
    joined = lines
    join_keys = ("customer_id", "product_key")
    for dimension, join_key in zip((customers, products), join_keys, strict=True):
        if dimension is not None:
            joined = lookup_join(joined, dimension, [join_key], sizes_from=lines)
    return _fill_missing_labels(joined)


@contextmanager
def sales_facts(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> Iterator[DataFrame]:
    """Yield order lines with the stored dimensions' surrogate keys; write them inside the context.

    Country, category and product line are denormalized so that most reports avoid a join.
    """
    lookups = {
        "customer_id": customers.select("customer_id", "customer_sk", "country"),
        "product_key": products.select(
            "product_key", "product_sk", "category", "product_line"
        ),
    }
    with joined_by_block(lines, lookups) as joined:
        yield _fill_missing_labels(joined).select(*FACT_SALES.columns)


def _fill_missing_labels(lines: DataFrame) -> DataFrame:
    return lines.fillna(
        UNKNOWN, [name for name in _LABEL_COLUMNS if name in lines.columns]
    )


def _deduplicate_locations(locations: DataFrame) -> DataFrame:
    country = F.min(_null_if_unknown(F.upper("cntry"), UNKNOWN.upper())).alias(
        "country"
    )
    return locations.groupBy(F.col("cid").alias("cst_key")).agg(country)


def _null_if_unknown(label: Column, placeholder: str) -> Column:
    return F.nullif(label, F.lit(placeholder))
