"""Test full-layer loads: reruns, failures, restarts and the load log."""

from datetime import datetime
from functools import partial
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from cupel.errors import DataError
from cupel.plans import jobs
from cupel.plans.runner import Step, WriteCounts, run_layer
from cupel.schemas import CUSTOMERS, FEED_LINES, SALES
from cupel.sources.warehouse import SILVER
from cupel.specs import load_specs
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    write_feed_files,
)

LOAD_TIME = datetime(2025, 1, 1)
SPECS = load_specs()


@pytest.fixture(scope="module")
def feeds(tmp_path_factory) -> str:
    return write_feed_files(
        tmp_path_factory.mktemp("feeds"), generate_edge_case_tables()[FEED_LINES]
    )


def get_log_statuses(log_df) -> list[str]:
    return [entry.status for entry in log_df.orderBy("attempt", "step").collect()]


def test_simulations_return_lenient_and_strict_load_logs(spark, odd):
    assert get_log_statuses(jobs.simulate_load_log(spark, odd)) == ["loaded"] * 7
    strict_statuses = get_log_statuses(jobs.simulate_failure_log(spark, odd))
    assert strict_statuses == ["failed", "loaded", "loaded", "failed", *["skipped"] * 3]


def test_resume_retries_only_incomplete_steps_then_starts_new_run(warehouse):
    write_attempts = []
    failures = [DataError("once"), DataError("twice")]

    def make_step(table_name: str) -> Step:
        def write() -> WriteCounts:
            write_attempts.append(table_name)
            if table_name == SALES and failures:
                raise failures.pop()
            return WriteCounts(0)

        return Step(SILVER[table_name], write)

    steps = [make_step(CUSTOMERS), make_step(SALES)]
    runs = [
        run_layer(warehouse, steps, LOAD_TIME, "report", resume=True)
        .agg(F.max("run"), F.max("attempt"))
        .first()
        for _ in range(4)
    ]
    assert runs == [(1, 1), (1, 2), (1, 3), (2, 1)]
    assert write_attempts == [CUSTOMERS, SALES, SALES, SALES, CUSTOMERS, SALES]


def test_parallel_steps_match_sequential_statuses_and_inherit_job_group(
    spark, warehouse
):
    start_barrier = Barrier(2, timeout=60)
    job_groups = []

    def write(should_fail: bool) -> WriteCounts:
        start_barrier.wait()
        job_groups.append(spark.sparkContext.getLocalProperty("spark.jobGroup.id"))
        if should_fail:
            raise DataError("bad rows")
        return WriteCounts(0)

    steps = [
        Step(SILVER[name], partial(write, name == CUSTOMERS))
        for name in (CUSTOMERS, SALES)
    ]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        log_df = run_layer(warehouse, steps, LOAD_TIME, "report", workers=2)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_log_statuses(log_df) == ["failed", "failed", "skipped"]
    assert job_groups == ["nightly", "nightly"]
