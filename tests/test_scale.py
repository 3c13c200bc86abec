"""Tests for physical plans and skew handling."""

from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.conventions import AS_OF
from cupel.jobs import JOBS
from cupel.operators.bags import replicate_rows
from cupel.operators.components import connected_components
from cupel.operators.joins import lookup_join
from cupel.operators.ordered import RunningTotal, scan_groups
from cupel.operators.skew import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    fits_broadcast,
    find_hot_keys,
)
from cupel.quality.checks import standard_checks
from cupel.quality.report import run_checks
from cupel.session import overridden
from cupel.silver.tables import clean_all
from cupel.sources.extracts import read_raw_tables
from cupel.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    release,
    create_scratch_folder,
    self_cleaning,
)
from tests.support import to_multiset, create_df, physical_plan

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark, at_scale):
    """Yield a DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    with overridden(spark, {HOT_KEY_ROWS: "500", "spark.sql.shuffle.partitions": "32"}):
        yield spark.range(0, ROW_COUNT, numPartitions=24).select(key)


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / ROW_COUNT


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("silver_crm_cust_info", 1),
        ("silver_crm_prd_info", 1),
        ("silver_crm_sales_details", 0),
        ("silver_erp_cust_az12", 0),
        ("silver_erp_loc_a101", 0),
        ("silver_erp_px_cat_g1v2", 0),
        ("dq_product_cost", 0),
        ("dq_order_conflicts", 1),
    ],
)
def test_number_of_shuffles(spark, sample, job, shuffles):
    plan = physical_plan(JOBS[job](spark, sample))
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan


def test_dedup_applies_window_group_limit_before_shuffle(spark, sample):
    before_shuffle = physical_plan(JOBS["silver_crm_cust_info"](spark, sample)).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in before_shuffle


def test_report_prunes_unused_columns(spark, sample):
    plan = physical_plan(JOBS["dq_daily_volume"](spark, sample))
    assert "ReadSchema: struct<sls_order_dt:int>" in plan


def test_find_hot_keys_returns_only_skewed_key(skewed):
    ((key, estimated_count),) = find_hot_keys(skewed, ["key"]).collect()
    assert key == (0,)
    assert estimated_count == pytest.approx(ROW_COUNT / 3, rel=0.1)


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    dimension_df = spark.range(ROW_COUNT).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )
    assert largest_task_share(skewed.join(dimension_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup_join(skewed, dimension_df, ["key"])) < 0.1


def test_scan_groups_spreads_hot_group_of_duplicates_across_partitions(skewed):
    df = skewed.withColumn("value", F.col("key") * 2)
    scanned_df = scan_groups(df, ["key"], ["value"], {"number": RunningTotal(F.lit(1))})
    assert largest_task_share(scanned_df) < 0.1


def test_replicate_rows_spreads_copies_across_partitions(spark, skewed):
    assert (
        largest_task_share(replicate_rows(spark.range(1), F.lit(ROW_COUNT), "copy"))
        < 0.1
    )


def test_fits_broadcast_respects_row_limit(spark):
    df = materialize(spark.range(0, 5000, numPartitions=1))
    for limit, expected in ((10**6, True), (5000, True), (4999, False), (10, False)):
        with overridden(spark, {BROADCAST_ROWS: str(limit)}):
            assert fits_broadcast(df) == expected


def test_lookup_join_prefilters_large_dimension_for_small_fact_table(spark):
    dimension_df = materialize(spark.range(50_000).withColumn("label", -F.col("id")))
    facts_df = create_df(spark, [(7,), (7,), (-1,), (None,)], "id bigint")
    with overridden(spark, {BROADCAST_ROWS: "100"}):
        joined_df = lookup_join(facts_df, dimension_df, ["id"])
    assert "LeftSemi" in physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(
        [(7, -7), (7, -7), (-1, None), (None, None)]
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(cluster_session)


def test_small_file_with_many_keys_is_not_broadcast(spark, tmp_path):
    path = str(tmp_path / "keys")
    spark.range(0, 3_000_000, numPartitions=1).write.option(
        "parquet.writer.version", "v2"
    ).parquet(path)
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 200_000
    assert not fits_broadcast(spark.read.parquet(path))
    assert (
        find_hot_keys(
            spark.read.parquet(path).selectExpr("id % 2 AS key"), ["key"]
        ).count()
        == 2
    )


def test_quality_report_scans_each_table_once(spark, sample):
    clean_tables = clean_all(read_raw_tables(spark, sample), AS_OF)
    plan = physical_plan(run_checks(standard_checks(AS_OF).values(), clean_tables))
    assert plan.count("FileScan") == 6
    assert plan.count("Exchange hashpartitioning(cst_id") == 1


def test_multi_step_jobs_clean_up_intermediate_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cupel.sources.scratch._shared_root", lambda _: str(tmp_path))
    components_df = connected_components(
        spark.range(8).selectExpr("id", "id + 1 AS next")
    )
    copied_df = self_cleaning(lambda df: materialize(materialize(df)))(components_df)
    assert len(list(tmp_path.iterdir())) == 2
    assert to_multiset(copied_df) == to_multiset((node, 0) for node in range(1, 9))
    release(copied_df, spark.read.parquet(*components_df.inputFiles()))
    assert len(list(tmp_path.iterdir())) == 1
