"""Previews of individual cleansing rules, for reviewing their effect on a batch before loading.

A preview lists each distinct raw input to a rule, its output in columns named `clean_...`,
and its row count.
"""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.conventions import AS_OF
from cupel.operators.bags import union_all
from cupel.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
    SALES_MEASURES,
)
from cupel.silver import rules, tables
from cupel.sources.extracts import read_extract


def trim_names(spark: SparkSession, source: str) -> DataFrame:
    """Preview trimming leading and trailing spaces from customer names."""
    name_columns = ["cst_firstname", "cst_lastname"]
    return _preview(
        read_extract(spark, source, CUSTOMERS), rules.customer_rules(), name_columns
    )


def decode_gender(spark: SparkSession, source: str) -> DataFrame:
    """Preview mapping CRM gender codes to labels."""
    return _preview(
        read_extract(spark, source, CUSTOMERS), rules.customer_rules(), ["cst_gndr"]
    )


def decode_marital_status(spark: SparkSession, source: str) -> DataFrame:
    """Preview mapping marital status codes to labels."""
    raw = read_extract(spark, source, CUSTOMERS)
    return _preview(raw, rules.customer_rules(), ["cst_marital_status"])


def dedup_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw record that deduplication keeps for each customer ID."""
    return tables.deduplicate_customers(read_extract(spark, source, CUSTOMERS))


def extract_category_id(spark: SparkSession, source: str) -> DataFrame:
    """Preview extracting the category ID from raw product keys."""
    raw = read_extract(spark, source, PRODUCTS)
    return _preview(raw, rules.product_rules(), ["prd_key"], ["cat_id"])


def extract_product_key(spark: SparkSession, source: str) -> DataFrame:
    """Preview extracting the join key used by order lines from raw product keys."""
    return _preview(
        read_extract(spark, source, PRODUCTS), rules.product_rules(), ["prd_key"]
    )


def default_cost(spark: SparkSession, source: str) -> DataFrame:
    """Preview filling null product costs with 0."""
    return _preview(
        read_extract(spark, source, PRODUCTS), rules.product_rules(), ["prd_cost"]
    )


def decode_product_line(spark: SparkSession, source: str) -> DataFrame:
    """Preview mapping product line codes to labels."""
    return _preview(
        read_extract(spark, source, PRODUCTS), rules.product_rules(), ["prd_line"]
    )


def datetime_to_date(spark: SparkSession, source: str) -> DataFrame:
    """Preview casting product version start timestamps to dates."""
    return _preview(
        read_extract(spark, source, PRODUCTS), rules.product_rules(), ["prd_start_dt"]
    )


def product_end_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return every raw product version with its derived end date as `version_end`."""
    return tables.with_version_end(read_extract(spark, source, PRODUCTS))


def parse_int_dates(spark: SparkSession, source: str) -> DataFrame:
    """Preview parsing the three integer-encoded date columns of order lines."""
    raw = read_extract(spark, source, SALES)
    cleansing_rules = rules.sales_rules()
    return union_all(
        _preview(raw, cleansing_rules, [name])
        .toDF("raw_date", "clean_date", "row_count")
        .select(F.lit(name).alias("column_name"), "*")
        for name in SALES_DATES
    )


def repair_sales(spark: SparkSession, source: str) -> DataFrame:
    """Preview the repaired amount for each combination of amount, quantity and price."""
    raw = read_extract(spark, source, SALES)
    return _preview(raw, rules.sales_rules(), SALES_MEASURES, ["sls_sales"])


def repair_price(spark: SparkSession, source: str) -> DataFrame:
    """Preview the repaired price for each combination of amount, quantity and price."""
    raw = read_extract(spark, source, SALES)
    return _preview(raw, rules.sales_rules(), SALES_MEASURES, ["sls_price"])


def reconcile_measures(spark: SparkSession, source: str) -> DataFrame:
    """Preview the interdependent amount and price repairs for each combination of measures."""
    raw = read_extract(spark, source, SALES)
    return _preview(
        raw, rules.sales_rules(), SALES_MEASURES, ["sls_sales", "sls_price"]
    )


def passthrough_columns(spark: SparkSession, source: str) -> DataFrame:
    """Return the order line columns with no cleansing rule, whose bad values reach silver as is."""
    return tables.clean_sales(read_extract(spark, source, SALES)).drop(
        *rules.sales_rules()
    )


def strip_id_prefix(spark: SparkSession, source: str) -> DataFrame:
    """Preview stripping the prefix from ERP customer IDs."""
    return _preview(
        read_extract(spark, source, DEMOGRAPHICS), rules.demographic_rules(), ["cid"]
    )


def null_future_dates(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Preview replacing future birthdates with null."""
    raw = read_extract(spark, source, DEMOGRAPHICS)
    return _preview(raw, rules.demographic_rules(as_of), ["bdate"])


def normalize_gender(spark: SparkSession, source: str) -> DataFrame:
    """Preview normalizing ERP gender values to standard labels."""
    return _preview(
        read_extract(spark, source, DEMOGRAPHICS), rules.demographic_rules(), ["gen"]
    )


def strip_id_separators(spark: SparkSession, source: str) -> DataFrame:
    """Preview stripping spaces and dashes from ERP location IDs."""
    return _preview(
        read_extract(spark, source, LOCATIONS), rules.location_rules(), ["cid"]
    )


def normalize_country(spark: SparkSession, source: str) -> DataFrame:
    """Preview normalizing country values to standard names."""
    return _preview(
        read_extract(spark, source, LOCATIONS), rules.location_rules(), ["cntry"]
    )


def audit_timestamp(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Return silver locations with the load timestamp set to the start of `as_of`."""
    locations_df = tables.clean_locations(read_extract(spark, source, LOCATIONS))
    return tables.with_load_timestamp(locations_df, datetime.combine(as_of, time()))


def _preview(
    raw: DataFrame,
    cleansing_rules: rules.Rules,
    input_columns: Sequence[str],
    output_columns: Sequence[str] = (),
) -> DataFrame:
    clean_exprs = (
        cleansing_rules[name].alias(f"clean_{name}")
        for name in output_columns or input_columns
    )
    counts_df = raw.groupBy(*input_columns).agg(F.count("*").alias("row_count"))
    return counts_df.select(*input_columns, *clean_exprs, "row_count")
