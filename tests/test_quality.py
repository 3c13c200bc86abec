"""Test behaviour not covered by the SQL comparisons: options, ordering, stored tables, sampling."""

from collections import Counter

from pyspark.sql import functions as F

from cupel.conventions import AS_OF
from cupel.quality import gate, jobs
from cupel.quality.checks import standard_checks
from cupel.quality.report import run_checks, summarize_findings
from cupel.schemas import (
    CATEGORIES,
    CLEAN_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    PRODUCTS,
    SALES,
)
from cupel.silver.tables import clean_all
from cupel.sources.extracts import read_raw_tables
from tests.support import to_multiset, create_df, write_extracts


def test_trailing_spaces_are_reported_only_when_enabled(spark, tmp_path):
    rows = [
        ("1", " a", "b", None),
        ("2", "a", "b ", None),
        ("3", "a", None, " "),
        (" 4", "a", "", ""),
    ]
    source = write_extracts(tmp_path, {CATEGORIES: rows})
    assert to_multiset(jobs.dq_category_spaces(spark, source)) == to_multiset(rows[:1])
    assert to_multiset(
        jobs.dq_category_spaces(spark, source, trailing=True)
    ) == to_multiset(rows[:3])


def test_inconsistent_measures_are_sorted_nulls_first(spark, odd):
    violations = jobs.dq_sales_consistency(spark, odd).collect()
    assert violations == sorted(
        violations, key=lambda row: [(v is not None, v or 0) for v in row]
    )


def test_value_outside_allowed_set_fails_check(spark):
    checks = [standard_checks(AS_OF)["erp_gender_values"]]
    for gender, should_pass in (("n/a", True), ("male", False), (None, False)):
        demographics_df = create_df(
            spark,
            [("1", None, "Male"), ("2", None, gender)],
            CLEAN_SCHEMAS[DEMOGRAPHICS],
        )
        report_df = summarize_findings(
            checks, run_checks(checks, {DEMOGRAPHICS: demographics_df})
        )
        assert to_multiset(report_df) == to_multiset(
            [(14, DEMOGRAPHICS, "values", 2, should_pass)]
        )


def test_quality_gate_overwrites_accepted_and_quarantine_tables(spark, warehouse, odd):
    clean_tables = clean_all(read_raw_tables(spark, odd))
    output_tables = (gate.PUBLISHED_SALES.accepted, gate.PUBLISHED_SALES.quarantine)

    def publish(sales_df) -> list[list]:
        gate.publish_sales(
            warehouse, sales_df, clean_tables[CUSTOMERS], clean_tables[PRODUCTS]
        )
        return [
            warehouse.read(table).select(*CLEAN_SCHEMAS[SALES]).collect()
            for table in output_tables
        ]

    published, quarantined = publish(clean_tables[SALES])
    assert published and quarantined
    assert to_multiset(published + quarantined) == to_multiset(
        clean_tables[SALES].distinct()
    )
    assert publish(create_df(spark, published[:1] * 2, CLEAN_SCHEMAS[SALES])) == [
        published[:1],
        [],
    ]


def test_sampling_is_deterministic_per_seed_and_unbiased(spark):
    # These rows have the same value in different columns, so they would collide under a plain hash.
    measures = [(1, None, None), (None, 1, None), (None, None, 1)]
    rows = [
        (f"O{n}", *[None] * 5, *values, str(n))
        for n in range(600)
        for values in measures
    ]
    rejected_df = create_df(spark, rows, {**CLEAN_SCHEMAS[SALES], "reasons": "string"})
    sampled_rows = to_multiset(gate.sample_by_reasons(rejected_df, size=1, seed=5))
    assert sampled_rows == to_multiset(
        gate.sample_by_reasons(rejected_df.orderBy(F.rand(1)), size=1, seed=5)
    )
    assert sampled_rows != to_multiset(
        gate.sample_by_reasons(rejected_df, size=1, seed=6)
    )
    sample_counts = Counter(row[-3:] for row in sampled_rows)
    assert all(160 < sample_counts[values] < 240 for values in measures)
