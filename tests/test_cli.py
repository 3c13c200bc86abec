"""End-to-end CLI tests, from CSV ingestion to reports."""

from datetime import date

import pytest

from cupel.cli import main
from cupel.jobs import JOBS
from cupel.schemas import FEED_LINES, SALES
from cupel.sources.extracts import read_raw_tables
from cupel.sources.store import Store
from cupel.streaming.ingest import SILVER_SALES
from tests.odd_rows import generate_edge_case_tables
from tests.support import to_multiset, unique_prefix, write_feed_files


def test_builds_queryable_warehouse_from_csv_files(spark, tmp_path, capsys):
    source = write_feed_files(
        tmp_path / "feeds", generate_edge_case_tables()[FEED_LINES]
    )
    root = str(tmp_path / "warehouse")
    prefix = unique_prefix()
    for command, *arguments in (
        ["init"],
        ["bronze", source],
        [
            "silver",
            "--keep",
            "latest",
            "--basis",
            "next_start",
            "--loaded-at",
            "2025-01-01",
        ],
        ["check", "--trailing"],
        ["gold"],
        ["report", "cohort_retention"],
        ["stream", "sales-files", f"{source}/{SALES}"],
        ["log"],
    ):
        assert main(["--prefix", prefix, command, root, *arguments]) == 0
    assert "cohort_month" in capsys.readouterr().out
    line_count = spark.table(f"{prefix}bronze.{SALES}").count()
    overall_metrics = (
        spark.table(f"{prefix}gold.key_metrics").filter("period = 'all'").first()
    )
    assert overall_metrics.line_count == line_count > 0
    assert (
        Store(spark, f"{root}/streams/sales-files").read(SILVER_SALES).count()
        == line_count
    )

    assert main(["--prefix", prefix, "run", root, source, "--allowance", "0"]) == 1
    assert "lines were rejected" in capsys.readouterr().err
    assert main(["--prefix", prefix, "init", root, "--reset"]) == 0
    assert not spark.catalog.tableExists(f"{prefix}gold.key_metrics")


def test_extracts_are_imported_into_bronze(spark, odd, tmp_path):
    prefix = unique_prefix()
    assert main(["--prefix", prefix, "import", str(tmp_path), odd]) == 0
    for name, raw_df in read_raw_tables(spark, odd).items():
        assert to_multiset(spark.table(f"{prefix}bronze.{name}")) == to_multiset(raw_df)


def test_job_accepts_options_and_writes_output(spark, odd, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "--output",
                output_dir,
                "job",
                "silver_erp_cust_az12",
                odd,
                "as_of=1950-01-01",
            ]
        )
        == 0
    )
    expected_df = JOBS["silver_erp_cust_az12"](spark, odd, date(1950, 1, 1))
    assert to_multiset(spark.read.parquet(output_dir)) == to_multiset(expected_df)


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["key_metrics", "colour=red"],
        ["dq_category_spaces", "trailing=maybe"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(odd, arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["job", arguments[0], odd, *arguments[1:]])


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(JOBS)


def test_key_metrics_view_is_visible_across_sessions(spark, odd):
    expected = to_multiset(JOBS["key_metrics"](spark, odd))
    assert to_multiset(spark.newSession().sql("SELECT * FROM key_metrics")) == expected
