"""Forecast a year of monthly revenue per category as trend * category share * seasonality.

A single category's short history is too noisy to estimate trend or seasonality, so both are fitted
across all categories. Medians and trimmed means keep promotions and outages out of the projection.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cupel.functions.measures import sum_or_zero
from cupel.sources.scratch import materialize

# Candidate fractions of historical yearly growth to carry forward. Order matters: ties go to the
# first candidate.
DAMPING_FACTORS = (0.5, 0.25, 0.75, 0.0, 1.0)
# Weight of each year relative to the following year when computing a category's share.
_YEAR_DISCOUNT = 0.5


def forecast_revenue(facts: DataFrame, first_year: int, year: int) -> DataFrame:
    """Compute the `forecast` for each month of `year`, using `first_year` through `year - 1`.

    The result includes `actual` for evaluation and `year_before` as a baseline.
    """
    monthly_df = materialize(_monthly_revenue(facts, first_year, year))
    forecast = _damped_forecast(backtest_damping(monthly_df, year - 1)).alias(
        "forecast"
    )
    return _project_months(monthly_df, year).select(
        "category", "order_month", forecast, "actual", "year_before"
    )


def backtest_damping(monthly_df: DataFrame, year: int) -> float:
    """Return the damping factor with the lowest absolute error when backtested on `year`."""
    errors = (
        sum_or_zero(F.abs(_damped_forecast(damping) - F.col("actual")))
        for damping in DAMPING_FACTORS
    )
    total_errors = _project_months(monthly_df, year).agg(*errors).first()
    return DAMPING_FACTORS[total_errors.index(min(total_errors))]


def _damped_forecast(damping: float) -> Column:
    return F.greatest(F.col("steady") + damping * F.col("growth"), F.lit(0.0))


def _project_months(monthly_df: DataFrame, year: int) -> DataFrame:
    """Project each month of `year` from prior years as a baseline (`steady`) and trend `growth`."""
    year_col = F.col("year")

    def sum_revenue(target_year: int) -> Column:
        return sum_or_zero(F.when(year_col == target_year, F.col("revenue")))

    components_df = _with_seasonality_and_level(
        monthly_df.withColumn("past", F.when(year_col < year, F.col("revenue")))
    )
    year_offset = year_col - (year - 1)
    weight = F.pow(_YEAR_DISCOUNT, -year_offset)
    share = F.try_divide(
        F.sum(weight * F.col("level")), F.sum(weight * F.col("joint_level"))
    )
    level = F.coalesce(
        F.regr_intercept("joint_level", year_offset), F.avg("joint_level")
    )
    slope = F.coalesce(F.regr_slope("joint_level", year_offset), F.lit(0.0))
    order_month = F.make_date(F.lit(year), "month", F.lit(1)).alias("order_month")
    return components_df.groupBy("category", order_month).agg(
        (level * share * F.max("season")).alias("steady"),
        (slope * share * F.max("season")).alias("growth"),
        sum_revenue(year).alias("actual"),
        sum_revenue(year - 1).alias("year_before"),
    )


def _monthly_revenue(facts: DataFrame, first_year: int, year: int) -> DataFrame:
    """Return zero-filled monthly revenue for each category with sales before `year`."""
    group_keys = ["category", "year", "month"]
    revenue_df = (
        facts.withColumns(
            {"year": F.year("order_date"), "month": F.month("order_date")}
        )
        .groupBy(*group_keys)
        .agg(sum_or_zero("sales_amount").alias("revenue"))
        .filter(F.col("year").between(first_year, year))
    )
    by_month = F.map_from_entries(
        F.collect_list(F.struct(F.struct("year", "month"), "revenue"))
    )
    revenue = F.try_element_at("by_month", F.struct("year", "month"))
    return (
        revenue_df.groupBy("category")
        .agg(by_month.alias("by_month"), F.min("year").alias("since"))
        .filter(F.col("since") < year)
        .withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(year))))
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .select(*group_keys, F.coalesce(revenue, F.lit(0)).alias("revenue"))
    )


def _with_seasonality_and_level(monthly_df: DataFrame) -> DataFrame:
    """Add the seasonal index (`season`) and each year's monthly `level`, from `past` revenue."""

    def window_by(*keys: str) -> WindowSpec:
        return Window.partitionBy(*keys)

    past_revenue = F.when(F.col("past") < 0, 0).otherwise(F.col("past"))
    deseasonalized = F.coalesce(F.try_divide(past_revenue, "season"), past_revenue)
    year_window = window_by("category", "year")
    extremes = F.max(deseasonalized).over(year_window) + F.min(deseasonalized).over(
        year_window
    )
    return (
        monthly_df.withColumn(
            "joint", F.sum(past_revenue).over(window_by("year", "month"))
        )
        .withColumn(
            "ratio", F.try_divide("joint", F.median("joint").over(window_by("year")))
        )
        .withColumn(
            "season", F.coalesce(F.median("ratio").over(window_by("month")), F.lit(1.0))
        )
        .withColumn("level", (F.sum(deseasonalized).over(year_window) - extremes) / 10)
        .withColumn("joint_level", F.sum("level").over(window_by("year", "month")))
    )
