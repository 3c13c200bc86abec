"""Test that approximate reports stay within their documented error bounds."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from cupel.reports.sketches import build_buyer_sketches, estimate_distinct_buyers
from cupel.specs import load_specs
from tests.support import run_sql


@pytest.fixture(params=["sample", "odd", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def facts(source) -> list[dict]:
    return run_sql(source, load_specs()["fact_sales"]).to_pylist()


def test_sketch_has_bounded_size_and_ignores_duplicates_and_row_order(spark):
    sales_df = spark.range(0, 300_000, numPartitions=1).select(
        F.col("id").alias("customer_id"),
        F.lit(date(2024, 5, 5)).alias("order_date"),
        F.lit("NORWAY").alias("country"),
    )
    assert len(build_buyer_sketches(sales_df).first().buyers) < 17_000
    (estimate,) = {
        row.customers
        for input_df in (sales_df, sales_df.union(sales_df).repartition(5))
        for row in estimate_distinct_buyers(build_buyer_sketches(input_df)).collect()
    }
    assert estimate == pytest.approx(300_000, rel=0.03)
