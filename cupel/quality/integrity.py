"""Cross-row and cross-table integrity checks for the silver layer."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.measures import sum_or_zero
from cupel.operators.bags import union_all
from cupel.operators.distinct import distinct_per_key
from cupel.operators.joins import lookup_join, anti_join_aggregated
from cupel.operators.tasks import materialize_in_small_tasks
from cupel.schemas import (
    CATEGORIES,
    CLEAN_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from cupel.sources.literals import create_date_range

# Relationship name -> ((child table, foreign key column), (parent table, referenced column)).
FOREIGN_KEYS = {
    "sales_customer": ((SALES, "sls_cust_id"), (CUSTOMERS, "cst_id")),
    "sales_product": ((SALES, "sls_prd_key"), (PRODUCTS, "prd_key")),
    "product_category": ((PRODUCTS, "cat_id"), (CATEGORIES, "id")),
    "demographics_customer": ((DEMOGRAPHICS, "cid"), (CUSTOMERS, "cst_key")),
    "location_customer": ((LOCATIONS, "cid"), (CUSTOMERS, "cst_key")),
}


def orphan_keys(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Return the unmatched values of each foreign key, including null, with their row counts.

    Both sides are reduced to distinct keys first to avoid join skew.
    """

    def find_orphans(relationship: str) -> DataFrame:
        child_keys_df, parent_keys_df = (
            clean[table].select(F.col(column).alias("key_value"))
            for table, column in FOREIGN_KEYS[relationship]
        )
        key_counts_df = child_keys_df.groupBy("key_value").agg(
            F.count("*").alias("row_count")
        )
        return anti_join_aggregated(key_counts_df, parent_keys_df.distinct()).select(
            F.lit(relationship).alias("link_name"),
            F.col("key_value").cast("string"),
            "row_count",
        )

    return materialize_in_small_tasks(union_all(map(find_orphans, FOREIGN_KEYS)))


def find_version_overlaps(products: DataFrame, as_of: date) -> DataFrame:
    """Return products with version gaps or overlaps up to `as_of`, or multiple open versions.

    A running sum counts active versions: +1 on each start date and -1 the day after each end date.
    Deltas are aggregated by day first, so even a hot key's window has at most one row per day.
    """
    start = F.col("prd_start_dt")
    end = F.col("prd_end_dt")
    start_delta = (end.isNull() | (end >= start)).cast("int")
    boundaries_df = products.dropna(subset=["prd_key", "prd_start_dt"]).select(
        "prd_key",
        end.isNull().alias("is_open"),
        start_delta.alias("covers"),
        F.posexplode(F.array(start, F.when(end >= start, F.date_add(end, 1)))).alias(
            "side", "day"
        ),
    )
    is_start = F.col("side") == 0
    daily_deltas_df = (
        boundaries_df.dropna(subset="day")
        .groupBy("prd_key", "day")
        .agg(
            F.count_if(is_start).alias("versions"),
            F.count_if("is_open").alias("open_versions"),
            F.sum(F.when(is_start, F.col("covers")).otherwise(-1)).alias("change"),
        )
    )
    product_window = Window.partitionBy("prd_key").orderBy("day")
    interval_end = F.least(
        F.lead("day").over(product_window), F.lit(as_of + timedelta(days=1))
    )
    intervals_df = daily_deltas_df.withColumns(
        {
            "cover": F.sum("change").over(product_window),
            "days": F.greatest(F.datediff(interval_end, "day"), F.lit(0)),
        }
    )
    return (
        intervals_df.groupBy("prd_key")
        .agg(
            F.sum("versions").alias("versions"),
            F.sum("open_versions").alias("open_versions"),
            sum_or_zero(F.when(F.col("cover") == 0, F.col("days"))).alias("gap_days"),
            sum_or_zero(F.when(F.col("cover") > 1, F.col("days"))).alias(
                "overlap_days"
            ),
        )
        .filter("gap_days > 0 OR overlap_days > 0 OR open_versions > 1")
    )


def find_order_conflicts(sales: DataFrame) -> DataFrame:
    """Return orders with multiple customers, multiple order dates or duplicate lines."""
    lines_df = sales.select(*CLEAN_SCHEMAS[SALES]).dropna(subset="sls_ord_num")
    distinct_exprs = {
        "customers": F.col("sls_cust_id"),
        "order_dates": F.col("sls_order_dt"),
        "different_lines": F.struct(*lines_df.columns[1:]),
    }
    orders_df = distinct_per_key(lines_df, "sls_ord_num", distinct_exprs).select(
        "sls_ord_num",
        F.col("count").alias("line_count"),
        "customers",
        "order_dates",
        (F.col("count") - F.col("different_lines")).alias("repeated_lines"),
    )
    return orders_df.filter("customers > 1 OR order_dates > 1 OR repeated_lines > 0")


def find_gender_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return customers whose CRM and ERP genders differ, counting conflicting and agreeing rows."""
    gender_counts_df = demographics.groupBy(F.col("cid").alias("cst_key")).agg(
        F.count_if(F.col("gen") == "Male").alias("male"),
        F.count_if(F.col("gen") == "Female").alias("female"),
    )
    known_gender_df = customers.filter(
        F.isnotnull("cst_id") & F.col("cst_gndr").isin("Male", "Female")
    )
    is_male = F.col("cst_gndr") == "Male"
    return (
        lookup_join(known_gender_df, gender_counts_df, ["cst_key"], "inner")
        .select(
            "cst_id",
            "cst_key",
            F.col("cst_gndr").alias("crm_gender"),
            F.when(is_male, "Female").otherwise("Male").alias("erp_gender"),
            F.when(is_male, F.col("female"))
            .otherwise(F.col("male"))
            .alias("conflicting_rows"),
            F.when(is_male, F.col("male"))
            .otherwise(F.col("female"))
            .alias("agreeing_rows"),
        )
        .filter(F.col("conflicting_rows") > 0)
    )


def check_daily_volume(
    sales: DataFrame, start_date: date, end_date: date, lookback_days: int = 28
) -> DataFrame:
    """Flag daily line counts as low (under half the trailing median) or high (over twice it)."""
    counts_df = sales.groupBy(F.col("sls_order_dt").alias("day")).count()
    daily_df = (
        create_date_range(sales.sparkSession, start_date, end_date, "day")
        .join(counts_df, "day", "left")
        .fillna(0)
    )
    # Each count is used for its own day (offset 0) and in the baselines of the following days.
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
    is_same_day = F.col("distance") == 0
    comparison_df = (
        daily_df.withColumn("distance", day_offset)
        .groupBy(F.date_add("day", "distance").alias("order_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("count"))).alias("line_count"),
            F.median(F.when(~is_same_day, F.col("count"))).alias("baseline"),
        )
        .filter(
            F.col("order_date").between(
                start_date + timedelta(days=lookback_days), end_date
            )
        )
    )
    line_count = F.col("line_count")
    baseline = F.col("baseline")
    status = (
        F.when(line_count < baseline / 2, "low")
        .when(line_count > baseline * 2, "high")
        .otherwise("ok")
    )
    return comparison_df.withColumn("status", status)
