"""Run all standard checks and persist their findings and pass/fail status."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.bags import union_all
from cupel.quality.checks import VIOLATIONS, Check, standard_checks
from cupel.quality.finders import evaluate_rules
from cupel.sources.literals import create_literal_df
from cupel.sources.warehouse import AUDIT, Table, Warehouse

FINDINGS = Table(
    AUDIT,
    "quality_findings",
    {
        "check_no": "int",
        "check_name": "string",
        "is_fault": "boolean",
        "detail": "string",
    },
)
REPORT = Table(
    AUDIT,
    "quality_report",
    {
        "check_no": "int",
        "table_name": "string",
        "kind": "string",
        "row_count": "bigint",
        "passed": "boolean",
    },
)


def run_checks(
    checks: Collection[Check], clean_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the findings of all checks with details as JSON, scanning each silver table once."""
    findings_df = union_all(
        evaluate_rules(
            df, {check.number: check.finder for check in checks if check.table == table}
        )
        for table, df in clean_tables.items()
        if any(check.table == table for check in checks)
    )
    check_no = F.col("check_no")
    check_names = F.create_map(
        *(F.lit(item) for check in checks for item in (check.number, check.name))
    )
    is_violation = check_no.isin(
        [check.number for check in checks if check.kind == VIOLATIONS]
    )
    is_fault = is_violation | F.get_json_object("detail", "$.allowed").eqNullSafe(
        "false"
    )
    return findings_df.select(
        check_no,
        check_names[check_no].alias("check_name"),
        is_fault.alias("is_fault"),
        "detail",
    )


def summarize_findings(checks: Collection[Check], findings_df: DataFrame) -> DataFrame:
    """Return each check's finding count and status. A check passes if no finding is a fault."""
    checks_df = create_literal_df(
        findings_df.sparkSession,
        [
            (check.number, check.table, check.kind, check.has_verdict)
            for check in checks
        ],
        {
            "check_no": "int",
            "table_name": "string",
            "kind": "string",
            "has_verdict": "boolean",
        },
    )
    counts_df = findings_df.groupBy("check_no").agg(
        F.count("*").alias("row_count"), F.count_if("is_fault").alias("faults")
    )
    return (
        checks_df.join(counts_df, "check_no", "left")
        .fillna(0, ["row_count", "faults"])
        .withColumn("passed", F.when(F.col("has_verdict"), F.col("faults") == 0))
        .select(*REPORT.columns)
    )


def write_report(
    warehouse: Warehouse,
    clean_tables: Mapping[str, DataFrame],
    as_of: date,
    trailing: bool = False,
) -> DataFrame:
    """Check the silver tables, overwrite the findings and report tables, and return the report."""
    checks = standard_checks(as_of, trailing).values()
    warehouse.replace(FINDINGS, run_checks(checks, clean_tables))
    warehouse.replace(REPORT, summarize_findings(checks, warehouse.read(FINDINGS)))
    return warehouse.read(REPORT)
