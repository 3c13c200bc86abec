"""Audits of the data that cleansing changed, repaired or dropped."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.conventions import UNKNOWN
from cupel.functions.dates import date_to_int
from cupel.functions.measures import expected_amount, is_inconsistent, sum_or_zero
from cupel.functions.text import join_true_condition_names
from cupel.operators.bags import count_duplicates, replicate_rows, union_all
from cupel.operators.joins import lookup_join
from cupel.operators.ranking import dedup
from cupel.schemas import (
    CUSTOMER_DETAILS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    RAW_SCHEMAS,
    SALES,
    SALES_DATES,
    SALES_MEASURES,
)
from cupel.silver import rules, tables


def audit_sales_repairs(raw_sales: DataFrame) -> DataFrame:
    """Return line counts and revenue before and after repair, by order year and error type."""
    amount, quantity, price = map(F.col, SALES_MEASURES)
    sales_rules = rules.sales_rules()

    def classify_error(value: Column) -> Column:
        return F.when(value.isNull(), "missing").when(value <= 0, "not_positive")

    amount_error = classify_error(amount).when(
        amount != expected_amount(quantity, price), "mismatch"
    )
    lines_df = raw_sales.select(
        F.year(sales_rules["sls_order_dt"]).alias("order_year"),
        amount_error.otherwise("none").alias("sales_fault"),
        classify_error(price).otherwise("none").alias("price_fault"),
        amount,
        sales_rules["sls_sales"].alias("repaired"),
        is_inconsistent(
            sales_rules["sls_sales"], quantity, sales_rules["sls_price"]
        ).alias("is_wrong"),
    )
    return lines_df.groupBy("order_year", "sales_fault", "price_fault").agg(
        F.count("*").alias("line_count"),
        sum_or_zero(amount).alias("raw_revenue"),
        sum_or_zero("repaired").alias("clean_revenue"),
        F.count_if("is_wrong").alias("still_wrong"),
    )


def cleansing_impact(raw: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Count the changed, nulled, filled and 'n/a' values in each cleaned column.

    Rules are evaluated alongside the raw values, which avoids a join back to the source rows.
    """
    product_rules = rules.product_rules()
    inputs_by_table = {
        CUSTOMERS: (
            tables.deduplicate_customers(raw[CUSTOMERS]),
            rules.customer_rules(),
        ),
        PRODUCTS: (
            tables.with_version_end(raw[PRODUCTS]),
            {
                "prd_cost": product_rules["prd_cost"],
                "prd_line": product_rules["prd_line"],
                "prd_end_dt": F.col("version_end"),
            },
        ),
        SALES: (raw[SALES], rules.sales_rules()),
        DEMOGRAPHICS: (raw[DEMOGRAPHICS], rules.demographic_rules(as_of)),
        LOCATIONS: (raw[LOCATIONS], rules.location_rules()),
    }
    return union_all(
        _compute_table_impact(table, *inputs)
        for table, inputs in inputs_by_table.items()
    )


def _compute_table_impact(
    table: str, df: DataFrame, cleansing_rules: rules.Rules
) -> DataFrame:
    def build_column_metrics(name: str) -> Column:
        before = F.col(name)
        after = F.col(f"clean_{name}")
        is_unknown = (
            after == UNKNOWN if dict(df.dtypes)[name] == "string" else F.lit(False)
        )
        # A date is unchanged if it represents the same calendar day as the raw value.
        if name in SALES_DATES:
            is_unchanged = before.eqNullSafe(date_to_int(after))
        elif RAW_SCHEMAS[table][name] == "timestamp_ntz":
            is_unchanged = before.cast("date").eqNullSafe(after)
        else:
            is_unchanged = before.eqNullSafe(after)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(~is_unchanged).alias("changed"),
            F.count_if(before.isNotNull() & after.isNull()).alias("nulled"),
            F.count_if(before.isNull() & after.isNotNull()).alias("filled"),
            F.count_if(is_unknown).alias("na_values"),
        )

    comparison_df = df.withColumns(
        {f"clean_{name}": rule for name, rule in cleansing_rules.items()}
    )
    summary_df = comparison_df.agg(
        F.array(*map(build_column_metrics, cleansing_rules)).alias("columns")
    )
    return summary_df.select(F.lit(table).alias("table_name"), F.inline("columns"))


def find_discarded_duplicates(raw_customers: DataFrame) -> DataFrame:
    """Return raw records dropped by deduplication and how each differs from the retained record."""
    records_df = raw_customers.select(*RAW_SCHEMAS[CUSTOMERS])
    deduped_df = dedup(count_duplicates(records_df), ["cst_id"], "cst_create_date")
    record = F.struct(*records_df.columns)
    cleansing_rules = rules.customer_rules()
    attributes = {
        name: cleansing_rules.get(name, F.col(name)) for name in CUSTOMER_DETAILS
    }
    retained_df = deduped_df.select(
        "cst_id",
        record.alias("kept"),
        *(value.alias(f"kept_{name}") for name, value in attributes.items()),
    )
    diff_conditions = {
        name: ~value.eqNullSafe(F.col(f"kept_{name}"))
        for name, value in attributes.items()
    }
    output_columns = ("cst_id", "cst_key", "cst_create_date")
    discarded_df = (
        lookup_join(records_df, retained_df, ["cst_id"], "inner", match_nulls=True)
        .filter(record != F.col("kept"))
        .select(
            *output_columns,
            F.col("kept.cst_create_date").alias("kept_create_date"),
            join_true_condition_names(diff_conditions).alias("differing"),
        )
    )
    # The filter above misses exact duplicates of a retained record, so add back `copies` - 1 rows.
    exact_duplicates_df = replicate_rows(
        deduped_df, F.col("copies") - 1, "copy"
    ).select(
        *output_columns,
        F.col("cst_create_date").alias("kept_create_date"),
        F.lit("").alias("differing"),
    )
    return discarded_df.unionByName(exact_duplicates_df)
