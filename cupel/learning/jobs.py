"""Jobs that train and evaluate models on a directory of raw extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.conventions import AS_OF, PERIOD_END, PERIOD_START
from cupel.gold import derived
from cupel.learning.anomalies import score_lines
from cupel.learning.forecast import forecast_revenue
from cupel.learning.product_lines import predict_product_lines
from cupel.learning.quality_rules import learn_and_evaluate_rules
from cupel.learning.recommendations import recommend
from cupel.learning.repurchase import repurchase_scores
from cupel.learning.segments import learn_segments
from cupel.operators.joins import lookup_join
from cupel.reports.customers import rfm_measures
from cupel.schemas import CHANGE_TABLES, MANUAL_SALES
from cupel.silver import jobs as silver
from cupel.silver.tables import clean_sales
from cupel.sources.extracts import read_extract, read_raw_tables

# By default, the end of the warehouse period is held out for model evaluation.
LAST_YEAR = date(PERIOD_END.year, 1, 1)
LAST_HALF_YEAR = date(PERIOD_END.year, 7, 1)


def learn_customer_segments(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster buyers into five behavioural segments by recency, frequency and spend."""
    return learn_segments(rfm_measures(derived.facts(spark, source), as_of))


def learn_repurchase_score(
    spark: SparkSession, source: str, cutoff: date = LAST_HALF_YEAR
) -> DataFrame:
    """Return each customer's six-month repurchase probability at the cutoff, with the outcome."""
    return repurchase_scores(derived.facts(spark, source), cutoff)


def learn_sales_forecast(
    spark: SparkSession, source: str, year: int = LAST_YEAR.year
) -> DataFrame:
    """Forecast a year of monthly revenue per category from prior years, alongside actuals."""
    facts = derived.facts(spark, source, product=["category"])
    return forecast_revenue(facts, PERIOD_START.year, year)


def learn_product_recommendations(
    spark: SparkSession, source: str, cutoff: date = LAST_YEAR, count: int = 10
) -> DataFrame:
    """Recommend new products to each customer based on purchases before the cutoff."""
    order_lines = derived.facts(spark, source).filter(F.col("order_date") < cutoff)
    product_keys = derived.products(spark, source).select("product_key")
    purchases = lookup_join(
        order_lines.dropna(subset="customer_id"),
        product_keys,
        ["product_key"],
        "left_semi",
    )
    return recommend(purchases, count)


def learn_product_line(spark: SparkSession, source: str) -> DataFrame:
    """Predict product lines from name, category and cost, to impute or validate the labels."""
    return predict_product_lines(derived.products(spark, source))


def learn_suspicious_sales(
    spark: SparkSession, source: str, threshold: float = 5.0
) -> DataFrame:
    """Score each valid order line for anomalies in price, quantity or timing."""
    sales = silver.silver_crm_sales_details(spark, source)
    return score_lines(sales, derived.product_versions(spark, source), threshold)


def manual_order_slips(
    spark: SparkSession, source: str, threshold: float = 5.0
) -> DataFrame:
    """Score valid, manually entered order lines against all sales to detect data entry errors."""
    manual_sales = clean_sales(read_extract(spark, source, MANUAL_SALES)).withColumn(
        "by_hand", F.lit(True)
    )
    sales = silver.silver_crm_sales_details(spark, source).unionByName(
        manual_sales, allowMissingColumns=True
    )
    scored_df = score_lines(sales, derived.product_versions(spark, source), threshold)
    return scored_df.filter("by_hand").drop("by_hand")


def learn_quality_rules(
    spark: SparkSession, source: str, min_support: float = 0.95
) -> DataFrame:
    """Learn data quality rules from the full extract and evaluate them on each later delivery."""
    deliveries = {
        table: read_extract(spark, source, name)
        for table, name in CHANGE_TABLES.items()
    }
    return learn_and_evaluate_rules(
        read_raw_tables(spark, source), deliveries, min_support
    )
