"""Merge product deliveries containing new, backdated and corrected versions.

A version's end date is derived from the next raw version, so the raw history is stored as well.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.incremental import deliveries
from cupel.operators.joins import lookup_join
from cupel.schemas import CLEAN_SCHEMAS, PRODUCT_CHANGES, PRODUCTS, RAW_SCHEMAS
from cupel.silver.rules import product_rules
from cupel.silver.tables import with_version_end
from cupel.sources.scratch import materialize
from cupel.sources.store import Batch, Store, StoredTable

RAW_HISTORY = StoredTable(
    "raw_history", {**RAW_SCHEMAS[PRODUCTS], "delivery_date": "date"}, ("prd_id",)
)
CLEAN_HISTORY = StoredTable(
    "clean_history", {**CLEAN_SCHEMAS[PRODUCTS], "raw_key": "string"}, ("raw_key",)
)
REJECTED_CHANGES = deliveries.quarantine_table_for(PRODUCT_CHANGES)


def build_history_tables(raw_df: DataFrame) -> dict[StoredTable, DataFrame]:
    """Build the raw and clean product history tables that deliveries are merged into."""
    return {
        RAW_HISTORY: deliveries.with_null_delivery_date(raw_df),
        CLEAN_HISTORY: _clean_history(raw_df),
    }


def store_products(store: Store, raw_df: DataFrame) -> None:
    """Initialize a store with the tables from `build_history_tables`."""
    deliveries.initialize_store(store, build_history_tables(raw_df))


def merge_products(store: Store, changes: DataFrame) -> list[date]:
    """Replace the raw rows of each `prd_id` with its latest change."""

    def merge(batch: Batch, pending: DataFrame) -> None:
        valid_changes = deliveries.quarantine_null_keys(
            batch, pending, "prd_id", REJECTED_CHANGES
        )
        fresh_changes = deliveries.drop_stale_changes(batch, RAW_HISTORY, valid_changes)
        latest_changes = deliveries.get_latest_changes(fresh_changes, "prd_id")
        replace_versions(
            batch, latest_changes, fresh_changes.select("prd_id").distinct()
        )

    return deliveries.apply_deliveries(store, changes, merge)


def replace_versions(batch: Batch, versions: DataFrame, ids: DataFrame) -> None:
    """Replace the raw rows matching `ids` with `versions` and update the clean history.

    Only the product keys that gain or lose a row are recomputed.
    """
    replaced = lookup_join(batch.read(RAW_HISTORY), ids, ["prd_id"], "left_semi")
    affected_keys = materialize(
        versions.select("prd_key").union(replaced.select("prd_key")).distinct()
    )
    batch.upsert(RAW_HISTORY, versions, removed=ids)
    merged = lookup_join(
        batch.read(RAW_HISTORY),
        affected_keys,
        ["prd_key"],
        "left_semi",
        match_nulls=True,
    )
    batch.upsert(
        CLEAN_HISTORY, _clean_history(merged), removed=affected_keys.toDF("raw_key")
    )


def _clean_history(raw_df: DataFrame) -> DataFrame:
    columns = {
        **product_rules(),
        "prd_end_dt": F.col("version_end"),
        "raw_key": F.col("prd_key"),
    }
    return with_version_end(raw_df).withColumns(columns)
