"""Tests for the I/O, shuffle and per-task data volumes of large jobs."""

import json
import re
import uuid
from collections.abc import Callable
from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from cupel.incremental.jobs import merge_gold_dimensions, warehouse_incremental_run
from cupel.incremental.timeline import Timeline
from cupel.learning.anomalies import score_lines
from cupel.operators.bags import diff_bags
from cupel.operators.block_joins import joined_by_block
from cupel.operators.joins import filter_by_keys
from cupel.operators.skew import BROADCAST_ROWS
from cupel.quality.integrity import orphan_keys
from cupel.quality.jobs import sales_quality_gate
from cupel.quality.profile import column_profile, key_formats
from cupel.schemas import (
    CLEAN_SCHEMAS,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    DELETIONS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_CHANGES,
)
from cupel.session import overridden
from cupel.sources.warehouse import Table
from tests.support import (
    to_multiset,
    create_df,
    physical_plan,
    shuffle_subplans,
    write_extracts,
)


def get_compression_codecs(df: DataFrame) -> set[str]:
    footers = (pq.read_metadata(urlparse(file).path) for file in df.inputFiles())
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.fixture
def task_growth(spark, monkeypatch) -> Callable:
    """Return a function giving the ratio of a job's maximum tasks per stage at 4x vs. 1x input."""
    monkeypatch.setattr("cupel.operators.tasks.TASK_BYTES", 4096)
    sc = spark.sparkContext

    def get_max_stage_tasks(job: Callable, row_count: int) -> int:
        ids_df = spark.range(row_count, numPartitions=2)
        job_group = uuid.uuid4().hex
        tables = {
            table: ids_df.selectExpr(
                *(f"md5(string(id)) AS {name}" for name in columns)
            )
            for table, columns in CLEAN_SCHEMAS.items()
        }
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            job(tables).toArrow()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = (
            tracker.getStageInfo(stage_id)
            for info in job_infos
            for stage_id in info.stageIds
        )
        return max(stage.numCompletedTasks for stage in stages if stage)

    return lambda job, row_count: get_max_stage_tasks(
        job, 4 * row_count
    ) / get_max_stage_tasks(job, row_count)


@pytest.fixture
def task_metrics(spark, tmp_path_factory) -> Callable:
    """Return a function that runs a job and reads its task metrics from a dedicated event log."""
    scala_sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def collect_metrics(job: Callable) -> list[dict]:
        log_dir = tmp_path_factory.mktemp("events")
        conf = scala_sc.getConf()
        conf.set("spark.eventLog.compress", "false").set(
            "spark.eventLog.rolling.enabled", "false"
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        scala_sc.listenerBus().waitUntilEmpty()
        scala_sc.addSparkListener(listener)
        try:
            job()
        finally:
            scala_sc.listenerBus().waitUntilEmpty()
            scala_sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "job").read_text().splitlines())
        return [event["Task Metrics"] for event in events if "Task Metrics" in event]

    return collect_metrics


@pytest.fixture
def passes_over_lines(spark, task_metrics, tmp_path) -> Callable:
    """Return a function counting the records a job reads per order line (other tables are tiny)."""
    # The customers and orders are synthetic test data.
    line_count, delivery_date = 5000, date(2025, 1, 8)
    tables = {
        CUSTOMERS: [(1, "home", *[None] * 5)],
        PRODUCTS: [(1, "BI-RB-bike", *[None] * 5)],
        SALES: [(f"order {n}", "bike", 1, *[None] * 6) for n in range(line_count)],
        CUSTOMER_CHANGES: [(1, delivery_date, 1, "away", *[None] * 5)],
        SALES_CHANGES: [(1, delivery_date, "order 1", "bike", 1, *[None] * 6)],
        DELETIONS: [(1, delivery_date, None, None, "order 2")],
    }
    source = write_extracts(tmp_path, tables)

    def count_scans(job: Callable) -> int:
        tasks = task_metrics(lambda: job(spark, source).toArrow())
        return round(
            sum(task["Input Metrics"]["Records Read"] for task in tasks) / line_count
        )

    return count_scans


def test_tables_and_views_use_zstd_compression(spark, warehouse):
    table = Table("gold", "numbers", {"id": "bigint"})
    warehouse.replace(table, spark.range(100))
    view = warehouse.publish_view("gold", "shown_numbers", spark.range(100))
    assert (
        get_compression_codecs(warehouse.read(table))
        == get_compression_codecs(spark.table(view))
        == {"ZSTD"}
    )


def test_block_join_with_large_dimensions_does_not_shuffle_facts(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr("cupel.operators.block_joins._BLOCK_BITS", 2)
    lines = [(n % 7 or None, "abc"[n % 3], n // 2) for n in range(100)] * 2
    customer_names = {1: "one", 2: "two", 9: "nine"}
    product_types = {"a": 1, "b": 2}
    dimensions = {
        "buyer": create_df(
            spark, [*customer_names.items(), (None, "nobody")], "buyer int, name string"
        ),
        "good": create_df(spark, product_types.items(), "good string, kind int"),
    }
    facts_df = create_df(spark, lines, "buyer int, good string, amount int")
    with joined_by_block(facts_df, dimensions) as joined_df:
        assert not any("amount" in subplan for subplan in shuffle_subplans(joined_df))
        assert to_multiset(
            joined_df.select(*facts_df.columns, "name", "kind")
        ) == to_multiset(
            (*line, customer_names.get(line[0]), product_types.get(line[1]))
            for line in lines
        )


def test_customer_country_change_updates_facts_without_shuffling_them(spark, tmp_path):
    # The customers and orders are synthetic test data.
    customer_ids = range(1000)
    tables = {
        CUSTOMERS: [(customer_id, "home", *[None] * 5) for customer_id in customer_ids],
        LOCATIONS: [("home", "FRANCE"), ("away", "SPAIN")],
        SALES: [
            (f"order {customer_id}", None, customer_id, *[None] * 6)
            for customer_id in customer_ids
        ],
        CUSTOMER_CHANGES: [(1, date(2025, 1, 8), 7, "away", *[None] * 5)],
    }
    with overridden(
        spark, {BROADCAST_ROWS: "500", "spark.sql.autoBroadcastJoinThreshold": "1"}
    ):
        facts_df = warehouse_incremental_run(spark, write_extracts(tmp_path, tables))
        assert not any(
            "sales_amount" in subplan for subplan in shuffle_subplans(facts_df)
        )
    assert to_multiset(facts_df.select("customer_id", "country")) == to_multiset(
        (customer_id, "SPAIN" if customer_id == 7 else "FRANCE")
        for customer_id in customer_ids
    )


def test_incremental_run_avoids_redundant_sales_scans(passes_over_lines):
    # Scans: 5 to load, 1 for deletions, 2 for late-arriving links, 3 to verify, 1 for the result.
    assert passes_over_lines(warehouse_incremental_run) <= 12


def test_dimension_merge_reuses_line_counts_from_verification(passes_over_lines):
    # Scans: 5 to load, 3 to verify.
    assert passes_over_lines(merge_gold_dimensions) <= 8


def test_timeline_materializes_latest_changes_once(spark):
    day = date(2025, 1, 8)
    rows = [(1, day, 7), (2, day, 7), (2, day, 7), (3, day, None), (4, day, 8)]
    changes_df = create_df(spark, rows, "change_id int, delivery_date date, id int")
    timeline = Timeline(
        changes_df, create_df(spark, [(day, 8)], "delivery_date date, id int"), "id"
    )
    first_df = timeline.last_of_each_delivery()
    second_df = timeline.last_of_each_delivery()
    assert (
        "Window" not in physical_plan(second_df)
        and first_df.inputFiles() == second_df.inputFiles()
    )
    assert to_multiset(second_df) == to_multiset([(2, day, 7, None)])


def test_orphan_keys_task_count_scales_with_input(spark, task_growth):
    original_conf = spark.conf.getAll
    assert task_growth(orphan_keys, 500) > 3
    assert spark.conf.getAll == original_conf


def test_score_lines_excludes_baseline_columns_from_shuffle(spark, at_scale):
    dates = [date(2024, 1, 1)] * 3
    lines = [
        (f"order {n}", f"bike {n % 4}", n % 5, *dates, n, 1, n) for n in range(1, 17)
    ]
    products_df = create_df(spark, [(f"bike {n}",) for n in range(4)], "prd_key string")
    scored_df = score_lines(create_df(spark, lines, CLEAN_SCHEMAS[SALES]), products_df)
    projections = (subplan.splitlines()[1] for subplan in shuffle_subplans(scored_df))
    (shuffled_columns,) = (
        columns for columns in projections if "sls_ord_num" in columns
    )
    assert not re.search(r"_for_\w+#\d+[,\]]", shuffled_columns)
    assert to_multiset(scored_df.select(*CLEAN_SCHEMAS[SALES])) == to_multiset(lines)


@pytest.mark.parametrize(
    ("words", "match_nulls"), [(1, False), (1024, False), (1024, True)]
)
def test_filter_by_keys_is_exact_at_any_bloom_filter_saturation(
    spark, at_scale, monkeypatch, words, match_nulls
):
    monkeypatch.setattr("cupel.operators.joins._FILTER_WORDS", words)
    rows = [(key,) for key in (*range(500), *[0, 1, None] * 20)]
    keys = [(key,) for key in (*range(0, 600, 5), None)]
    facts_df = create_df(spark, rows, "key int")
    keys_df = create_df(spark, keys, "key int")
    matched = to_multiset(
        row for row in rows if row in keys and (match_nulls or row != (None,))
    )
    for how, expected in (
        ("left_semi", matched),
        ("left_anti", to_multiset(rows) - matched),
    ):
        assert (
            to_multiset(
                filter_by_keys(facts_df, keys_df, ["key"], how, match_nulls=match_nulls)
            )
            == expected
        )


@pytest.mark.parametrize("profile", [key_formats, column_profile])
def test_profiling_task_count_scales_with_input(task_growth, profile):
    assert task_growth(profile, 3000) > 3


def test_quality_gate_records_per_task_stay_bounded(
    spark, task_metrics, tmp_path, monkeypatch
):
    monkeypatch.setattr("cupel.operators.tasks.TASK_BYTES", 4096)

    def get_max_records_per_task(order_count: int) -> int:
        # The orders are synthetic test data. Each line appears twice, and one is all nulls.
        lines = [(f"order {n}", *[None] * 8) for n in range(order_count)] + [
            (None,) * 9
        ]
        source = write_extracts(tmp_path, {SALES: lines * 2})
        result_rows = []
        tasks = task_metrics(
            lambda: result_rows.extend(sales_quality_gate(spark, source).collect())
        )
        assert to_multiset(result_rows) == to_multiset(
            (*line, 2, "incomplete,measures", False) for line in lines
        )
        return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)

    assert get_max_records_per_task(20_000) < 1.5 * get_max_records_per_task(5000)


def test_diff_bags_task_count_scales_with_input(task_growth):
    def diff_sales(tables) -> DataFrame:
        return diff_bags(tables[SALES], tables[SALES].filter("sls_ord_num > '1'"))

    assert task_growth(diff_sales, 2500) > 3
