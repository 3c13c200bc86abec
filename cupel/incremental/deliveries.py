"""Exactly-once processing of deliveries. A delivery is all changes that share a `delivery_date`."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.bags import union_all
from cupel.operators.joins import lookup_join
from cupel.operators.ranking import first_per_group
from cupel.schemas import EXTRACT_SCHEMAS
from cupel.session import map_concurrently
from cupel.sources.files import Location
from cupel.sources.store import Batch, State, Store, StoredTable

# Number of the batch that writes a store's initial tables.
INITIAL_BATCH = 1


def initialize_store(
    store: Store,
    tables: Mapping[StoredTable, DataFrame],
    in_buckets: bool = True,
    stored_at: Mapping[StoredTable, Location] | None = None,
) -> None:
    """Write the initial tables, unless the store is already initialized.

    If `in_buckets` is false, tables are written unbucketed, which avoids a shuffle. Tables listed
    in `stored_at` are referenced in place instead of rewritten, so those folders must be immutable.
    """
    state = store.state()
    if state.number >= INITIAL_BATCH:
        if store.state(INITIAL_BATCH).folders.keys() != {
            table.name for table in tables
        }:
            raise ValueError(
                f"The store at {state.root.path} was started by another kind of job"
            )
        return
    with store.batch() as batch:

        def write_table(table: StoredTable) -> None:
            if stored_at and table in stored_at:
                batch.adopt(table, stored_at[table])
            else:
                replace = batch.replace_in_buckets if in_buckets else batch.replace
                replace(table, tables[table])

        map_concurrently(store.spark, write_table, tables, len(tables))


def with_null_delivery_date(df: DataFrame) -> DataFrame:
    """Add a null `delivery_date`, which marks rows as coming from the full extract."""
    return df.withColumn("delivery_date", F.lit(None).cast("date"))


def get_applied_deliveries(state: State) -> list[date]:
    """Return the dates of the deliveries applied in `state`, oldest first."""
    return [date.fromisoformat(day) for day in state.progress.get("deliveries", [])]


def apply_deliveries(
    store: Store, changes: DataFrame, merge_fn: Callable[[Batch, DataFrame], None]
) -> list[date]:
    """Call `merge_fn` with the changes from all pending deliveries and return their dates."""

    def merge_pending(batch: Batch, dates: list[date]) -> None:
        merge_fn(batch, changes.filter(F.col("delivery_date").isin(dates)))

    return apply_pending(store, [changes], merge_pending)


def apply_pending(
    store: Store,
    feeds: Iterable[DataFrame],
    merge_fn: Callable[[Batch, list[date]], None],
) -> list[date]:
    """Call `merge_fn` with the delivery dates in `feeds` not yet applied, and return those dates.

    The dates are committed in the same batch as the data, so replays and restarts are idempotent.
    """
    state = store.state()
    if state.number < INITIAL_BATCH:
        raise ValueError(f"The store at {state.root.path} has no starting tables")
    applied = get_applied_deliveries(state)
    dates_df = union_all(feed.select("delivery_date") for feed in feeds)
    delivered = {day for (day,) in dates_df.distinct().collect()}
    pending = sorted(delivered.difference(applied))
    if pending:
        with store.batch() as batch:
            merge_fn(batch, pending)
            batch.progress["deliveries"] = [
                day.isoformat() for day in sorted(applied + pending)
            ]
    return pending


def quarantine_table_for(feed_name: str) -> StoredTable:
    """Return the quarantine table for a change feed's null-key rows."""
    return StoredTable(f"{feed_name}_rejected", EXTRACT_SCHEMAS[feed_name])


def quarantine_null_keys(
    batch: Batch, changes: DataFrame, key: str, quarantine_table: StoredTable
) -> DataFrame:
    """Quarantine changes with a null key and return the remaining rows."""
    batch.append(quarantine_table, changes.filter(F.isnull(key)))
    return changes.dropna(subset=key)


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change per key, by `delivery_date` and then `change_id`."""
    return first_per_group(
        changes, [key], [F.desc("delivery_date"), F.desc("change_id")]
    )


def is_out_of_order(state: State, changes: DataFrame) -> bool:
    """Return whether any change predates the latest applied delivery."""
    applied = get_applied_deliveries(state)
    return (
        bool(applied)
        and not changes.filter(F.col("delivery_date") < applied[-1]).isEmpty()
    )


def drop_stale_changes(
    state: State, table: StoredTable, changes: DataFrame
) -> DataFrame:
    """Drop out-of-order changes to keys that a later delivery has already written."""
    if not is_out_of_order(state, changes):
        return changes
    stored = state.read(table).dropna(subset="delivery_date")
    last_updated = stored.groupBy(*table.keys).agg(
        F.max("delivery_date").alias("set_on")
    )
    is_newer = F.isnull("set_on") | (F.col("delivery_date") > F.col("set_on"))
    return (
        lookup_join(changes, last_updated, table.keys).filter(is_newer).drop("set_on")
    )
