"""Streaming ingestion of sales files from the landing zone into bronze and silver."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cupel.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS, SALES
from cupel.silver.tables import clean_sales
from cupel.sources.feeds import (
    REJECTED_LINES,
    validate_lines,
    number_lines,
    create_split_reader_session,
    with_source_position,
)
from cupel.sources.store import Batch, Store, StoredTable
from cupel.streaming.runner import LandingZone, cached, start_stream

BRONZE_SALES = StoredTable("bronze_sales", RAW_SCHEMAS[SALES])
SILVER_SALES = StoredTable("silver_sales", CLEAN_SCHEMAS[SALES])
REJECTED_SALES = StoredTable("rejected_sales", REJECTED_LINES)


def stream_sales_files(store: Store, landing: LandingZone) -> StreamingQuery:
    """Append valid lines from incoming CSV files to bronze and silver, and quarantine the rest."""

    def write_batch(batch: Batch, text_df: DataFrame) -> None:
        with cached(
            validate_lines(with_source_position(text_df), SALES)
        ) as validated_df:
            batch.append(
                REJECTED_SALES,
                number_lines(validated_df.filter("NOT accepted"), validated_df),
            )
            bronze_df = batch.append(BRONZE_SALES, validated_df.filter("accepted"))
        batch.append(SILVER_SALES, clean_sales(bronze_df))

    stream_df = landing.read_text(create_split_reader_session(store.spark)).select(
        "value", "_metadata"
    )
    return start_stream(stream_df, landing, store, write_batch)
