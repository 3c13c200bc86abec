"""Jobs that compute the business reports from a directory of raw extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cupel.conventions import AS_OF, PERIOD_END, PERIOD_START
from cupel.gold import derived
from cupel.plans.full_run import load_extracts
from cupel.reports import backlog, customers, products, sales, sketches, stored
from cupel.schemas import SALES
from cupel.sources.extracts import read_extract
from cupel.sources.scratch import materialize
from cupel.sources.warehouse import Warehouse

_MAX_CONCURRENT_REPORTS = 4


def key_metrics(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Compute yearly and overall KPIs and publish them as a catalog view for SQL users."""
    metrics_df = sales.key_metrics(derived.facts(spark, source))
    view = Warehouse.at(spark, root).publish_view("gold", "key_metrics", metrics_df)
    if root is None:
        # Callers cannot know a scratch warehouse's schema name, so expose a fixed view name.
        spark.sql(f"CREATE OR REPLACE VIEW key_metrics AS SELECT * FROM {view}")
    return spark.table(view)


def publish_report_views(
    spark: SparkSession, source: str, as_of: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Load a warehouse, publish its reports as views, and profile them from a new session."""
    warehouse = Warehouse.at(spark, root)
    load_extracts(warehouse, source, as_of)
    views = stored.publish_reports(warehouse, as_of, workers=_MAX_CONCURRENT_REPORTS)
    return stored.profile_views(spark.newSession(), views)


def daily_order_backlog(
    spark: SparkSession,
    source: str,
    first: date = PERIOD_START,
    last: date = PERIOD_END,
) -> DataFrame:
    """Compute the unshipped order backlog and its overdue portion by day and category."""
    return backlog.daily_backlog(
        derived.facts(spark, source, product=["category"]), first, last
    )


def yearly_revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Break down each category's yearly revenue change by volume, mix, price and product range."""
    facts_df = derived.facts(spark, source)
    products_df = derived.products(spark, source)
    return products.revenue_bridge(
        facts_df, products_df, PERIOD_START.year, PERIOD_END.year
    )


def sales_by_category_country_year(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales by product category, country and year, including all subtotals."""
    facts_df = derived.facts(
        spark, source, derived.countries(spark, source), ["category"]
    )
    pruned_df = facts_df.drop("product_key", "ship_date", "due_date", "price")
    return sales.sales_cube(materialize(pruned_df))


def monthly_sales_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compare monthly revenue per product line month over month and year over year."""
    return sales.monthly_trend(derived.facts(spark, source, product=["product_line"]))


def shipping_performance(spark: SparkSession, source: str) -> DataFrame:
    """Report shipping lead times and missed due dates per country and month."""
    facts_df = derived.facts(spark, source, derived.countries(spark, source))
    return sales.shipping_performance(facts_df)


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate order value quantiles per year."""
    return sales.order_value_quantiles(derived.facts(spark, source))


def yearly_product_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compare each product's yearly revenue with its previous year and its own average."""
    return products.yearly_performance(derived.facts(spark, source))


def top_products_by_country(
    spark: SparkSession, source: str, count: int = 10
) -> DataFrame:
    """Return the best-selling products per country and year."""
    facts_df = derived.facts(spark, source, derived.countries(spark, source))
    return products.top_by_country(facts_df, derived.products(spark, source), count)


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Assign ABC classes by revenue contribution to all products, including unsold ones."""
    return products.abc_classes(
        derived.facts(spark, source), derived.products(spark, source)
    )


def products_bought_together(
    spark: SparkSession, source: str, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that are ordered together and compute their lift."""
    return products.bought_together(derived.facts(spark, source), min_orders)


def frequent_category_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find frequent itemsets, of any size, of subcategories that are ordered together."""
    return products.frequent_categories(
        derived.facts(spark, source, product=["category_id"])
    )


def customer_report(spark: SparkSession, source: str) -> DataFrame:
    """Summarize purchase behaviour for each known customer, including those with no orders."""
    return customers.customer_report(
        derived.facts(spark, source), derived.customers(spark, source)
    )


def customer_rfm_segments(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Segment all buyers by recency, frequency and monetary value (RFM) quintiles."""
    return customers.rfm_segments(derived.facts(spark, source), as_of)


def sales_by_demographics(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales by age at purchase, gender, marital status and product category."""
    demographics_df = derived.customers(spark, source).select(
        *customers.DEMOGRAPHIC_COLUMNS
    )
    return customers.sales_by_demographics(
        derived.facts(spark, source, demographics_df, ["category"])
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute retention and spend for each monthly cohort of first-time buyers."""
    return customers.cohort_retention(derived.facts(spark, source))


def customer_order_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Sequence each customer's orders, with time since the previous order and cumulative spend."""
    return customers.order_sequence(derived.facts(spark, source))


def rolling_active_customers(
    spark: SparkSession,
    source: str,
    first: date = PERIOD_START,
    last: date = PERIOD_END,
) -> DataFrame:
    """Count customers who ordered on each day and in its trailing 30- and 365-day windows."""
    return customers.rolling_active(derived.facts(spark, source), first, last)


def approx_distinct_customers(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per country by month, year and overall from stored monthly sketches."""
    warehouse = Warehouse.at(spark, root)
    facts_df = derived.facts(spark, source, derived.countries(spark, source))
    warehouse.replace(sketches.BUYER_SKETCHES, sketches.build_buyer_sketches(facts_df))
    return sketches.estimate_distinct_buyers(warehouse.read(sketches.BUYER_SKETCHES))


def approx_heavy_keys(
    spark: SparkSession, source: str, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter customer and product keys in the sales feed, such as catch-all accounts."""
    raw_sales_df = read_extract(spark, source, SALES)
    return sketches.find_heavy_hitters(
        raw_sales_df, ["sls_cust_id", "sls_prd_key"], share
    )
