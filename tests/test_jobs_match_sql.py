"""Test each deterministic job against its reference SQL query."""

import pytest

from cupel.jobs import JOBS
from cupel.silver import previews
from cupel.specs import load_specs
from tests.support import assert_matches_sql

SPECS = load_specs()

# Job name -> (SQL spec name, columns whose values the spec does not define)
JOB_SQL_SPECS = {
    **{name: (name, []) for name in JOBS if name in SPECS},
    "gold_dim_customers": ("dim_customers", ["customer_sk"]),
    "gold_dim_products": ("dim_products", ["product_sk"]),
    "gold_fact_sales": ("fact_sales", ["customer_sk", "product_sk"]),
    "rehearse_reset": ("layers_after_reset", []),
    "rehearse_refresh": ("refreshed_raw_sales", []),
    "rehearse_insert_by_name": ("stamped_customers", []),
    "rehearse_silver_reload": ("silver_after_reload", ["seconds"]),
    "rehearse_strict_reload": ("silver_after_strict_reload", ["message"]),
    "rehearse_resume": ("silver_after_resume", []),
}
COMPOSITE_JOBS = [
    name for name in JOB_SQL_SPECS if JOBS[name].__module__ != previews.__name__
]


def assert_job_matches_sql(spark, job_name: str, source: str) -> None:
    spec_name, ignored_columns = JOB_SQL_SPECS[job_name]
    assert_matches_sql(
        JOBS[job_name](spark, source), source, SPECS[spec_name], ignored_columns
    )


@pytest.mark.parametrize(
    ("name", "columns"), [("cleansing_impact", 17), ("column_profile", 32)]
)
def test_column_level_reports_include_columns_of_empty_tables(
    spark, empty, name, columns
):
    assert [row.row_count for row in JOBS[name](spark, empty).collect()] == [
        0
    ] * columns
