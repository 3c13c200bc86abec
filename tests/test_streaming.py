"""Tests that streaming jobs match their batch counterparts across failures and restarts."""

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from cupel.schemas import (
    CUSTOMERS,
    EXTRACT_SCHEMAS,
    FEED_LINES,
    RAW_SCHEMAS,
    SALES,
    SALES_CHANGES,
)
from cupel.silver import jobs as silver
from cupel.silver.tables import clean_sales
from cupel.sources.extracts import read_extract
from cupel.sources.feeds import validate_lines, read_lines
from cupel.sources.store import Store
from cupel.streaming import dedup, ingest, monitors
from cupel.streaming.runner import LandingZone
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    to_multiset,
    create_df,
    fail_before_commit,
    write_feed_files,
)

TABLES = generate_edge_case_tables()


class InterruptedStreamRun:
    """Run a stream over three batches of files, simulating failures before and after a commit."""

    def __init__(self, spark, folder: Path):
        self.folder = folder / "landing"
        self.folder.mkdir()
        self.commits = folder / "store/checkpoint/commits"
        self.store = Store(spark, str(folder / "store"))

    def of_files(
        self, start_stream: Callable, write_batch: Callable[[int], object]
    ) -> Store:
        def run_stream() -> None:
            start_stream(
                self.store, LandingZone(str(self.folder), partitions=2)
            ).awaitTermination()

        write_batch(0)
        run_stream()
        write_batch(1)
        with fail_before_commit(), pytest.raises(StreamingQueryException):
            run_stream()
        run_stream()
        # Delete Spark's commit log entry so it replays a batch the store has already committed.
        for commit_file in (self.commits / "1", *self.commits.glob("*1.crc*")):
            commit_file.unlink()
        write_batch(2)
        run_stream()
        return self.store

    def of_rows(
        self, start_stream: Callable, table: str, rows: Sequence[tuple]
    ) -> Store:
        def write_batch(batch_id: int) -> None:
            batch_rows = rows[
                len(rows) * batch_id // 3 : len(rows) * (batch_id + 1) // 3
            ]
            pq.write_table(
                create_arrow_table(batch_rows, EXTRACT_SCHEMAS[table]),
                self.folder / f"{batch_id}.parquet",
            )

        return self.of_files(start_stream, write_batch)


@pytest.fixture
def rough_run(spark, tmp_path) -> InterruptedStreamRun:
    return InterruptedStreamRun(spark, tmp_path)


def test_each_line_is_loaded_or_rejected_exactly_once(spark, rough_run):
    def write_batch(batch_id: int) -> None:
        lines = [
            line
            for line in TABLES[FEED_LINES]
            if line[1] == SALES and line[2] % 3 == batch_id
        ]
        write_feed_files(rough_run.folder, lines)

    store = rough_run.of_files(ingest.stream_sales_files, write_batch)
    lines_df = validate_lines(read_lines(spark, str(rough_run.folder)), SALES).dropna(
        subset="accepted"
    )
    raw_df = lines_df.filter("reason IS NULL").select(*RAW_SCHEMAS[SALES])
    assert not raw_df.isEmpty()
    assert to_multiset(store.read(ingest.BRONZE_SALES)) == to_multiset(raw_df)
    assert to_multiset(store.read(ingest.SILVER_SALES)) == to_multiset(
        clean_sales(raw_df)
    )
    rejected_df = store.read(ingest.REJECTED_SALES)
    assert to_multiset(rejected_df) == to_multiset(
        lines_df.dropna(subset="reason").select(*rejected_df.columns)
    )


def test_customer_dedup_keeps_earliest_record_regardless_of_arrival_order(
    spark, odd, rough_run
):
    store = rough_run.of_rows(dedup.stream_customer_dedup, CUSTOMERS, TABLES[CUSTOMERS])
    record_counts = Counter(record[0] for record in TABLES[CUSTOMERS])
    clean_rows = silver.silver_crm_cust_info(spark, odd).collect()
    assert to_multiset(store.read(dedup.UNIQUE_CUSTOMERS)) == to_multiset(
        (*row, record_counts[row.cst_id]) for row in clean_rows
    )


def test_sales_dedup_emits_duplicate_lines_once(spark, odd, rough_run):
    sorted_changes = sorted(TABLES[SALES_CHANGES], key=lambda change: change[1])
    store = rough_run.of_rows(dedup.stream_sales_dedup, SALES_CHANGES, sorted_changes)
    changes_df = read_extract(spark, odd, SALES_CHANGES)
    deduplicated_df = changes_df.groupBy(*RAW_SCHEMAS[SALES]).agg(
        F.min("delivery_date")
    )
    assert deduplicated_df.count() < len(sorted_changes)
    assert to_multiset(store.read(dedup.UNIQUE_LINES)) == to_multiset(
        clean_sales(deduplicated_df)
    )


def test_daily_sales_aggregates_late_lines_separately_and_quarantines_undated(
    spark, rough_run
):
    # Fields: delivery day in January, customer ID, order date, unit price.
    lines = [
        (16, 1, 20250101, 5),
        (15, 1, 20250101, 10),
        (15, 1, 20250101, 10),
        (15, 2, 20250101, None),
        (15, 1, 0, 99),
        (15, None, 20200101, 7),
    ]
    changes = [
        (
            n,
            date(2025, 1, day),
            "O1",
            "P1",
            customer_id,
            order_date,
            0,
            0,
            price,
            1,
            price,
        )
        for n, (day, customer_id, order_date, price) in enumerate(lines)
    ]
    customers_df = create_df(
        spark, [(1, "NORWAY")], "customer_id bigint, country string"
    )
    start_stream = partial(monitors.stream_daily_sales, customers=customers_df)
    store = rough_run.of_rows(start_stream, SALES_CHANGES, changes)
    assert to_multiset(store.read(monitors.DAILY_SALES)) == to_multiset(
        [
            (date(2025, 1, 1), "NORWAY", 2, 20, 1, 5),
            (date(2025, 1, 1), "n/a", 1, 0, 0, 0),
            (date(2020, 1, 1), "n/a", 0, 0, 1, 7),
        ]
    )
    untimely_df = store.read(monitors.UNTIMELY_LINES).select("change_id", "reason")
    assert to_multiset(untimely_df) == to_multiset(
        [(0, "late"), (4, "undated"), (5, "late")]
    )


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_rows(rough_run):
    store = rough_run.of_rows(dedup.stream_customer_dedup, CUSTOMERS, TABLES[CUSTOMERS])
    checkpoint_dir = rough_run.commits.parent
    checkpoint_dir.rename(checkpoint_dir.with_name("mislaid"))
    with pytest.raises(StreamingQueryException, match="but the store at 2"):
        dedup.stream_customer_dedup(
            store, LandingZone(str(rough_run.folder))
        ).awaitTermination()


def test_running_stream_ingests_new_files_and_preserves_session_conf(
    spark, store, tmp_path
):
    original_conf = spark.conf.getAll
    query = ingest.stream_sales_files(
        store, LandingZone(str(tmp_path), "1 second", partitions=1)
    )
    try:
        assert spark.conf.getAll == original_conf
        temp_file = tmp_path / ".draft"
        temp_file.write_text("header\nO1,P1,1,20240101,0,0,,2,10\n")
        temp_file.rename(tmp_path / "new.csv")
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert store.read(ingest.SILVER_SALES).first().sls_sales == 20
