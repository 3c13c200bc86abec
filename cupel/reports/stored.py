"""Business reports computed from a warehouse's persisted star schema."""

from collections.abc import Callable, Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from cupel.conventions import PERIOD_START
from cupel.gold.history import margins
from cupel.gold.star import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, with_dimensions
from cupel.operators.bags import union_all
from cupel.reports import backlog, customers, products, sales
from cupel.schemas import PRODUCTS, SALES
from cupel.session import map_concurrently
from cupel.sources.warehouse import SILVER, Warehouse

# Reports published by default.
STANDARD_VIEWS = (
    "key_metrics",
    "sales_by_category_country_year",
    "monthly_sales_trend",
    "yearly_product_performance",
    "top_products_by_country",
    "sales_by_demographics",
    "sales_margin_as_of",
    "shipping_performance",
    "customer_report",
    "customer_rfm_segments",
    "customer_order_sequence",
    "cohort_retention",
    "rolling_active_customers",
    "product_abc_classes",
    "products_bought_together",
)


def publish_reports(
    warehouse: Warehouse,
    as_of: date,
    names: Iterable[str] = STANDARD_VIEWS,
    workers: int = 1,
) -> list[str]:
    """Compute reports from the warehouse, publish them as gold views, and return the view names.

    The views read materialized results, so querying them does not scan the fact table. Republish
    after each load.
    """
    builders = get_report_builders(warehouse, as_of)

    def publish(name: str) -> str:
        return warehouse.publish_view("gold", name, builders[name]())

    return map_concurrently(warehouse.spark, publish, names, workers)


def profile_views(spark: SparkSession, views: Iterable[str]) -> DataFrame:
    """Profile each view column in the given session: row count, null count and numeric total."""

    def profile_column(ordinal: int, field: StructField) -> Column:
        numeric_value = (
            F.col(field.name)
            if isinstance(field.dataType, NumericType)
            else F.lit(None)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
            F.sum(numeric_value.cast("double")).alias("total"),
        )

    def profile_view(view: str) -> DataFrame:
        df = spark.sql(f"SELECT * FROM {view}")
        column_stats = F.array(
            *(profile_column(*entry) for entry in enumerate(df.schema, start=1))
        )
        view_name = F.lit(view.rpartition(".")[2]).alias("view_name")
        return df.agg(column_stats.alias("columns")).select(
            view_name, F.inline("columns")
        )

    return union_all(map(profile_view, views))


def get_report_builders(
    warehouse: Warehouse, as_of: date
) -> dict[str, Callable[[], DataFrame]]:
    """Map each report name to a zero-argument function that builds the report."""
    facts_df, customers_df, products_df = map(
        warehouse.read, (FACT_SALES, DIM_CUSTOMERS, DIM_PRODUCTS)
    )
    demographics_df = customers_df.select(*customers.DEMOGRAPHIC_COLUMNS)
    subcategories_df = products_df.select("product_key", "category_id")
    end_date = as_of - timedelta(days=1)
    return {
        "key_metrics": lambda: sales.key_metrics(facts_df),
        "sales_by_category_country_year": lambda: sales.sales_cube(facts_df),
        "monthly_sales_trend": lambda: sales.monthly_trend(facts_df),
        "shipping_performance": lambda: sales.shipping_performance(facts_df),
        "approx_order_value_quantiles": lambda: sales.order_value_quantiles(facts_df),
        "yearly_product_performance": lambda: products.yearly_performance(facts_df),
        "top_products_by_country": lambda: products.top_by_country(
            facts_df, products_df
        ),
        "product_abc_classes": lambda: products.abc_classes(facts_df, products_df),
        "products_bought_together": lambda: products.bought_together(facts_df),
        "frequent_category_sets": lambda: products.frequent_categories(
            with_dimensions(facts_df, products=subcategories_df)
        ),
        "customer_report": lambda: customers.customer_report(facts_df, customers_df),
        "customer_rfm_segments": lambda: customers.rfm_segments(facts_df, as_of),
        "sales_by_demographics": lambda: customers.sales_by_demographics(
            with_dimensions(facts_df, customers=demographics_df)
        ),
        "cohort_retention": lambda: customers.cohort_retention(facts_df),
        "customer_order_sequence": lambda: customers.order_sequence(facts_df),
        "rolling_active_customers": lambda: customers.rolling_active(
            facts_df, PERIOD_START, end_date
        ),
        "sales_margin_as_of": lambda: margins(
            *map(warehouse.read, (SILVER[SALES], SILVER[PRODUCTS]))
        ),
        "daily_order_backlog": lambda: backlog.daily_backlog(
            facts_df, PERIOD_START, end_date
        ),
        "yearly_revenue_bridge": lambda: products.revenue_bridge(
            facts_df, products_df, PERIOD_START.year, end_date.year
        ),
    }
