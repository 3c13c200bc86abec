"""Merge changes and deletions into the clean customer, product version and order tables.

A deletion removes all rows for its key without cascading, and a later delivery may reinsert the
key. The result depends on delivery order, so out-of-order deliveries are rejected.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.errors import DataError
from cupel.incremental import deliveries, products
from cupel.incremental.customers import STORED_CUSTOMERS
from cupel.incremental.sales import STORED_SALES
from cupel.incremental.timeline import Timeline
from cupel.operators.bags import union_all
from cupel.schemas import CHANGE_TABLES, CUSTOMERS, DELETIONS, PRODUCTS, SALES
from cupel.session import map_concurrently
from cupel.silver.rules import customer_rules
from cupel.silver.tables import clean_sales
from cupel.sources.store import Batch, State, Store, StoredTable

# For each source table: the stored table that defines its merge key, and the one with clean rows.
KEYED_TABLES = {
    CUSTOMERS: STORED_CUSTOMERS,
    PRODUCTS: products.RAW_HISTORY,
    SALES: STORED_SALES,
}
CLEAN_TABLES = {**KEYED_TABLES, PRODUCTS: products.CLEAN_HISTORY}

REJECTED_DELETIONS = deliveries.quarantine_table_for(DELETIONS)
DELETION_LOG = StoredTable(
    "deletion_log",
    {
        "table_name": "string",
        "key_value": "string",
        "delivery_date": "date",
        "removed_rows": "boolean",
    },
)

# Runs in the same batch as the merge. Receives the pre-merge snapshot and each table's timeline.
PostMergeHook = Callable[[Batch, State, Mapping[str, Timeline]], None]


class OutOfOrderDeliveryError(DataError):
    """Raised when a delivery is older than one that has already been applied."""


def build_initial_tables(
    customers: DataFrame, raw_products: DataFrame, sales: DataFrame
) -> dict[StoredTable, DataFrame]:
    """Build a store's initial tables from clean customers, raw products and clean order lines."""
    return {
        STORED_CUSTOMERS: deliveries.with_null_delivery_date(customers),
        STORED_SALES: deliveries.with_null_delivery_date(sales),
        **products.build_history_tables(raw_products),
    }


def merge_with_deletions(
    store: Store,
    changes: Mapping[str, DataFrame],
    deletions: DataFrame,
    post_merge_hook: PostMergeHook | None = None,
) -> list[date]:
    """Apply all pending deliveries in a single batch and return their dates.

    `changes` maps each table to merge to its change feed. A delivery is committed atomically, so
    all of its feeds must have arrived. Records with a null key are quarantined.
    """

    def merge(batch: Batch, dates: list[date]) -> None:
        snapshot = batch.snapshot()
        is_pending = F.col("delivery_date").isin(dates)
        if later_dates := [
            day for day in deliveries.get_applied_deliveries(snapshot) if day > dates[0]
        ]:
            raise OutOfOrderDeliveryError(
                f"The delivery of {dates[0]} comes after that of {later_dates[0]}"
            )
        pending_deletions = deletions.filter(is_pending)
        keys = [F.col(table.keys[0]).cast("string") for table in KEYED_TABLES.values()]
        batch.append(
            REJECTED_DELETIONS, pending_deletions.filter(F.coalesce(*keys).isNull())
        )

        def merge_table(name: str) -> tuple[str, Timeline]:
            return name, _merge_table(
                batch, name, changes[name].filter(is_pending), pending_deletions
            )

        timelines = dict(
            map_concurrently(store.spark, merge_table, changes, len(changes))
        )
        log_entries = (
            timeline.deletions(snapshot.read(KEYED_TABLES[name])).withColumn(
                "table_name", F.lit(name)
            )
            for name, timeline in timelines.items()
        )
        batch.append(DELETION_LOG, union_all(log_entries))
        if post_merge_hook:
            post_merge_hook(batch, snapshot, timelines)

    return deliveries.apply_pending(store, [*changes.values(), deletions], merge)


def summarize_key_changes(store: Store) -> DataFrame:
    """Return each key's initial and current row counts and its last deletion that removed rows.

    Covers every key the store has seen. Product versions also include their latest `end_date`.
    Reads the state as of `INITIAL_BATCH`.
    """
    initial = store.state(deliveries.INITIAL_BATCH)
    current = store.state()

    def read_keys(state: State, name: str) -> DataFrame:
        (key,) = KEYED_TABLES[name].keys
        return (
            state.read(CLEAN_TABLES[name])
            .dropna(subset=key)
            .select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                F.lit(state is current).alias("is_final"),
                (F.col("prd_end_dt") if name == PRODUCTS else F.lit(None)).alias("end"),
            )
        )

    stored_keys = union_all(
        read_keys(state, name) for state in (initial, current) for name in CLEAN_TABLES
    )
    combined = stored_keys.unionByName(
        current.read(DELETION_LOG), allowMissingColumns=True
    )
    return combined.groupBy("table_name", "key_value").agg(
        F.count_if(~F.col("is_final")).alias("rows_before"),
        F.count_if("is_final").alias("rows_after"),
        F.max(F.when(F.col("removed_rows"), F.col("delivery_date"))).alias(
            "deleted_on"
        ),
        F.max(F.when(F.col("is_final"), F.col("end"))).alias("end_date"),
    )


def _merge_table(
    batch: Batch, name: str, changes: DataFrame, deletions: DataFrame
) -> Timeline:
    (key,), quarantine_table = KEYED_TABLES[name].keys, deliveries.quarantine_table_for(
        CHANGE_TABLES[name]
    )
    timeline = Timeline(
        deliveries.quarantine_null_keys(batch, changes, key, quarantine_table),
        deletions,
        key,
    )
    affected_keys = timeline.touched().select(key)
    is_current = F.isnull("until")
    if name == SALES:
        batch.upsert(
            STORED_SALES,
            clean_sales(timeline.delivered().filter(is_current)),
            affected_keys,
        )
    elif name == CUSTOMERS:
        latest_changes = timeline.last_of_each_delivery().filter(is_current)
        batch.upsert(
            STORED_CUSTOMERS,
            latest_changes.withColumns(customer_rules()),
            affected_keys,
        )
    else:
        products.replace_versions(
            batch, timeline.last_of_each_delivery().filter(is_current), affected_keys
        )
    return timeline
