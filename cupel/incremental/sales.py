"""Merge sales deliveries, which contain complete orders, and maintain the monthly totals."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.dates import month_start
from cupel.functions.measures import sum_or_zero
from cupel.incremental import deliveries
from cupel.operators.joins import lookup_join
from cupel.schemas import CLEAN_SCHEMAS, SALES, SALES_CHANGES
from cupel.silver.tables import clean_sales
from cupel.sources.scratch import materialize
from cupel.sources.store import Batch, Store, StoredTable

_ORDER_KEY = "sls_ord_num"

STORED_SALES = StoredTable(
    SALES, {**CLEAN_SCHEMAS[SALES], "delivery_date": "date"}, (_ORDER_KEY,)
)
REJECTED_CHANGES = deliveries.quarantine_table_for(SALES_CHANGES)
MONTHLY_TOTALS = StoredTable(
    "monthly_totals",
    {
        "order_month": "date",
        "product_key": "string",
        "line_count": "bigint",
        "revenue": "bigint",
        "units": "bigint",
    },
    ("order_month", "product_key"),
)


def store_sales(store: Store, sales: DataFrame, with_totals: bool = False) -> None:
    """Initialize a store with clean order lines and, optionally, their monthly totals.

    If the store already has order lines but no totals, totals are computed from the stored lines.
    """
    deliveries.initialize_store(
        store, {STORED_SALES: deliveries.with_null_delivery_date(sales)}
    )
    if with_totals and not store.state().has(MONTHLY_TOTALS):
        with store.batch() as batch:
            batch.replace_in_buckets(
                MONTHLY_TOTALS, compute_monthly_totals(batch.read(STORED_SALES))
            )


def merge_sales(store: Store, changes: DataFrame) -> list[date]:
    """Upsert each delivered order, replacing all of its existing lines.

    Stored totals are updated in the same batch by adding delivered and subtracting replaced lines.
    """

    def merge(batch: Batch, pending: DataFrame) -> None:
        valid_changes = deliveries.quarantine_null_keys(
            batch, pending, _ORDER_KEY, REJECTED_CHANGES
        )
        snapshot = batch.snapshot()
        fresh_changes = deliveries.drop_stale_changes(
            snapshot, STORED_SALES, valid_changes
        )
        upserted = batch.upsert(STORED_SALES, get_latest_orders(fresh_changes))
        if batch.has(MONTHLY_TOTALS):
            replaced = _filter_by_orders(
                snapshot.read(STORED_SALES), upserted, "left_semi"
            )
            deltas = compute_monthly_totals(upserted).unionByName(
                compute_monthly_totals(replaced, sign=-1)
            )
            totals = materialize(
                batch.added_to_stored(MONTHLY_TOTALS, materialize(deltas))
            )
            is_empty = F.col("line_count") == 0
            batch.upsert(
                MONTHLY_TOTALS,
                totals.filter(~is_empty),
                removed=totals.filter(is_empty),
            )

    return deliveries.apply_deliveries(store, changes, merge)


def get_latest_orders(changes: DataFrame) -> DataFrame:
    """Return each order's cleaned lines from its latest delivery, skipping null order numbers."""
    latest_dates = changes.groupBy(_ORDER_KEY).agg(
        F.max("delivery_date").alias("delivery_date")
    )
    return clean_sales(
        lookup_join(changes, latest_dates, latest_dates.columns, "left_semi")
    )


def preview_sales_merge(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the clean order lines that `merge_sales` would produce, without storing anything."""
    latest_orders = get_latest_orders(changes).select(*sales.columns)
    return _filter_by_orders(sales, changes, "left_anti").unionByName(latest_orders)


def compute_monthly_totals(order_lines: DataFrame, sign: int = 1) -> DataFrame:
    """Aggregate line count, revenue and units by order month and product; `sign=-1` negates."""
    month = month_start("sls_order_dt").alias("order_month")
    return order_lines.groupBy(month, F.col("sls_prd_key").alias("product_key")).agg(
        (F.count("*") * sign).alias("line_count"),
        (sum_or_zero("sls_sales") * sign).alias("revenue"),
        (sum_or_zero("sls_quantity") * sign).alias("units"),
    )


def _filter_by_orders(order_lines: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        order_lines, orders.select(_ORDER_KEY).distinct(), [_ORDER_KEY], how
    )
