"""Streaming deduplication backed by Spark's state store.

Duplicates can arrive arbitrarily late, so neither stream has a watermark. Both use aggregations,
which, unlike `dropDuplicates`, combine the duplicates of a hot key before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.schemas import (
    CLEAN_SCHEMAS,
    CUSTOMER_DETAILS,
    CUSTOMERS,
    RAW_SCHEMAS,
    SALES,
    SALES_CHANGES,
)
from cupel.silver.rules import customer_rules
from cupel.silver.tables import clean_sales
from cupel.sources.store import Batch, Store, StoredTable
from cupel.streaming.runner import LandingZone, start_stream

UNIQUE_CUSTOMERS = StoredTable(
    "unique_customers",
    {**CLEAN_SCHEMAS[CUSTOMERS], "records_seen": "bigint"},
    ("cst_id",),
)
UNIQUE_LINES = StoredTable(
    "unique_lines", {**CLEAN_SCHEMAS[SALES], "first_delivery": "date"}
)


def stream_customer_dedup(store: Store, landing: LandingZone) -> StreamingQuery:
    """Clean and upsert each customer's earliest record, regardless of arrival order."""
    customers_df = (
        landing.read_table(store.spark, CUSTOMERS)
        .groupBy("cst_id")
        .agg(
            F.min(F.struct("cst_create_date", *CUSTOMER_DETAILS)).alias("earliest"),
            F.count("*").alias("records_seen"),
        )
        .select("cst_id", "earliest.*", "records_seen")
        .withColumns(customer_rules())
    )

    def write_batch(batch: Batch, updates_df: DataFrame) -> None:
        batch.upsert(UNIQUE_CUSTOMERS, updates_df)

    return start_stream(customers_df, landing, store, write_batch, "update")


def stream_sales_dedup(store: Store, landing: LandingZone) -> StreamingQuery:
    """Deduplicate raw order lines, then clean and append them with their first delivery date."""
    lines_df = (
        landing.read_table(store.spark, SALES_CHANGES)
        # This is the micro-batch timestamp, which Spark logs and reuses after a restart.
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*RAW_SCHEMAS[SALES])
        .agg(
            F.min("delivery_date").alias("first_delivery"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def write_batch(batch: Batch, updates_df: DataFrame) -> None:
        batch.append(UNIQUE_LINES, clean_sales(updates_df.filter("is_new")))

    return start_stream(lines_df, landing, store, write_batch, "update")
