"""Test that individual, repeated, out-of-order and resumed deliveries produce the same tables."""

from collections.abc import Callable
from typing import NamedTuple

import pytest

from cupel.incremental import customers, jobs, products, sales
from cupel.incremental.deliveries import get_applied_deliveries, quarantine_table_for
from cupel.schemas import CUSTOMERS, PRODUCTS, SALES, SALES_CHANGES
from cupel.silver.tables import clean_customers, clean_sales
from cupel.sources.extracts import read_extract
from cupel.sources.store import Store
from cupel.specs import load_specs
from tests.support import (
    assert_matches_sql,
    to_multiset,
    physical_plan,
    shuffle_subplans,
)

SPECS = load_specs()


class MergeCase(NamedTuple):
    table: str
    start: Callable
    apply: Callable
    result: Callable


MERGE_CASES = {
    "merge_customers": MergeCase(
        CUSTOMERS,
        lambda store, raw_tables: customers.store_customers(
            store, clean_customers(raw_tables[CUSTOMERS])
        ),
        customers.merge_customers,
        customers.customers_with_outcome,
    ),
    "merge_product_versions": MergeCase(
        PRODUCTS,
        lambda store, raw_tables: products.store_products(store, raw_tables[PRODUCTS]),
        products.merge_products,
        lambda store: store.read(products.CLEAN_HISTORY).drop("raw_key"),
    ),
    "merge_sales_orders": MergeCase(
        SALES,
        lambda store, raw_tables: sales.store_sales(
            store, clean_sales(raw_tables[SALES])
        ),
        sales.merge_sales,
        lambda store: store.read(sales.STORED_SALES),
    ),
    "refresh_monthly_totals": MergeCase(
        SALES,
        lambda store, raw_tables: sales.store_sales(
            store, clean_sales(raw_tables[SALES]), with_totals=True
        ),
        sales.merge_sales,
        lambda store: store.read(sales.MONTHLY_TOTALS),
    ),
    "resolve_late_customers": MergeCase(
        CUSTOMERS,
        lambda store, raw_tables: customers.hold_lines(
            store, clean_sales(raw_tables[SALES]), raw_tables[CUSTOMERS]
        ),
        customers.release_lines,
        customers.lines_with_status,
    ),
}


def test_rerunning_job_on_same_store_writes_nothing(spark, odd, tmp_path):
    results = [
        to_multiset(jobs.merge_sales_orders(spark, odd, str(tmp_path)))
        for _ in range(2)
    ]
    assert results[0] == results[1]
    assert Store(spark, str(tmp_path)).state().number == 2


def test_merge_requires_initial_load(spark, odd, store):
    with pytest.raises(ValueError, match="no starting tables"):
        sales.merge_sales(store, read_extract(spark, odd, SALES_CHANGES))


def test_monthly_totals_initialize_from_stored_sales(spark, odd, tmp_path):
    jobs.merge_sales_orders(spark, odd, str(tmp_path))
    totals_df = jobs.refresh_monthly_totals(spark, odd, str(tmp_path))
    assert_matches_sql(totals_df, odd, SPECS["refresh_monthly_totals"])
    with pytest.raises(ValueError, match="another kind of job"):
        jobs.merge_customers(spark, odd, str(tmp_path))


def test_reading_merged_orders_does_not_shuffle_bucketed_table(spark, odd, at_scale):
    merged_df = jobs.merge_sales_orders(spark, odd)
    assert "Bucketed: true" in physical_plan(merged_df)
    assert not any(
        "Bucketed: true" in subplan for subplan in shuffle_subplans(merged_df)
    )
