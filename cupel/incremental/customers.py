"""Upsert customer deliveries and release order lines held for late-arriving customers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.incremental import deliveries
from cupel.operators.joins import flag_unknown_keys, lookup_join
from cupel.operators.ranking import first_per_group
from cupel.schemas import CLEAN_SCHEMAS, CUSTOMER_CHANGES, CUSTOMERS, SALES
from cupel.silver.rules import customer_rules
from cupel.sources.store import Batch, Store, StoredTable

STORED_CUSTOMERS = StoredTable(
    CUSTOMERS, {**CLEAN_SCHEMAS[CUSTOMERS], "delivery_date": "date"}, ("cst_id",)
)
REJECTED_CHANGES = deliveries.quarantine_table_for(CUSTOMER_CHANGES)

_LINE_COLUMNS = {
    name: CLEAN_SCHEMAS[SALES][name]
    for name in (
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        "sls_sales",
    )
}
HELD_LINES = StoredTable("held_lines", _LINE_COLUMNS, ("sls_cust_id",))
RELEASED_LINES = StoredTable(
    "released_lines",
    {**_LINE_COLUMNS, "released_on": "date", "customer_number": "string"},
    ("sls_cust_id",),
)


def store_customers(store: Store, customers: DataFrame) -> None:
    """Write the initial snapshot of cleaned customers that deliveries will be merged into."""
    deliveries.initialize_store(
        store, {STORED_CUSTOMERS: deliveries.with_null_delivery_date(customers)}
    )


def merge_customers(store: Store, changes: DataFrame) -> list[date]:
    """Clean and upsert the latest change per customer, replacing the entire row on a match."""

    def merge(batch: Batch, pending: DataFrame) -> None:
        valid_changes = deliveries.quarantine_null_keys(
            batch, pending, "cst_id", REJECTED_CHANGES
        )
        current_changes = deliveries.drop_stale_changes(
            batch, STORED_CUSTOMERS, valid_changes
        )
        latest_changes = deliveries.get_latest_changes(current_changes, "cst_id")
        batch.upsert(STORED_CUSTOMERS, latest_changes.withColumns(customer_rules()))

    return deliveries.apply_deliveries(store, changes, merge)


def customers_with_outcome(store: Store) -> DataFrame:
    """Label each stored customer as inserted, updated or unchanged since the initial load.

    Reads the `INITIAL_BATCH` snapshot, so retention jobs must preserve it.
    """
    columns = list(CLEAN_SCHEMAS[CUSTOMERS])
    record = F.struct(*columns)
    current_snapshot = store.read(STORED_CUSTOMERS)
    initial_snapshot = store.state(deliveries.INITIAL_BATCH).read(STORED_CUSTOMERS)
    outcome = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") != record, "updated")
        .otherwise("unchanged")
    )
    upserted = (
        current_snapshot.dropna(subset="delivery_date")
        .join(
            initial_snapshot.select("cst_id", record.alias("before")), "cst_id", "left"
        )
        .select(*columns, outcome.alias("outcome"))
    )
    unchanged = current_snapshot.filter(F.isnull("delivery_date")).select(*columns)
    return upserted.unionByName(unchanged.withColumn("outcome", F.lit("unchanged")))


def hold_lines(store: Store, sales: DataFrame, customers: DataFrame) -> None:
    """Store cleaned order lines that reference a customer who has not been loaded yet."""
    customer_ids = customers.select(F.col("cst_id").alias("sls_cust_id"))
    unmatched_lines = flag_unknown_keys(sales, {"is_unknown": customer_ids}).filter(
        "is_unknown"
    )
    deliveries.initialize_store(store, {HELD_LINES: unmatched_lines})


def release_lines(store: Store, changes: DataFrame) -> list[date]:
    """Move order lines from `HELD_LINES` to `RELEASED_LINES` once their customer arrives.

    An out-of-order delivery corrects lines already released by a delivery with a later date.
    """

    def merge(batch: Batch, pending: DataFrame) -> None:
        valid_changes = deliveries.quarantine_null_keys(
            batch, pending, "cst_id", REJECTED_CHANGES
        )
        earliest_changes = first_per_group(
            valid_changes, ["cst_id"], ["delivery_date", "change_id"]
        ).select(
            F.col("cst_id").alias("sls_cust_id"),
            F.col("delivery_date").alias("released_on"),
            F.col("cst_key").alias("customer_number"),
        )
        to_release = lookup_join(
            batch.read(HELD_LINES), earliest_changes, ["sls_cust_id"], "inner"
        )
        if deliveries.is_out_of_order(batch, pending):
            already_released = batch.read(RELEASED_LINES).select(
                *_LINE_COLUMNS, F.col("released_on").alias("so_far")
            )
            backdated = lookup_join(
                already_released, earliest_changes, ["sls_cust_id"], "inner"
            ).filter("released_on < so_far")
            to_release = to_release.unionByName(backdated.drop("so_far"))
        released = batch.upsert(RELEASED_LINES, to_release)
        batch.remove(HELD_LINES, released.select("sls_cust_id").distinct())

    return deliveries.apply_deliveries(store, changes, merge)


def lines_with_status(store: Store) -> DataFrame:
    """Return every order line that was ever held, with a status of released or waiting."""
    state = store.state()
    released = state.read(RELEASED_LINES).withColumn("status", F.lit("released"))
    waiting = state.read(HELD_LINES).withColumn("status", F.lit("waiting"))
    lines = released.unionByName(waiting, allowMissingColumns=True)
    return lines.select(*_LINE_COLUMNS, "status", "released_on", "customer_number")
