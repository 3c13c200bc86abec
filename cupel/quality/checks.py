"""Standard data quality checks for the silver layer.

Cleansing does not repair every issue, so a correct load may still fail some checks.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column

from cupel.conventions import EARLIEST_BIRTHDATE, UNKNOWN
from cupel.quality import finders
from cupel.quality.finders import CheckRule
from cupel.schemas import (
    CATEGORIES,
    CLEAN_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_MEASURES,
)
from cupel.silver.rules import CRM_GENDERS, ERP_GENDERS, MARITAL_STATUSES, PRODUCT_LINES

# A check reports either the rows that violate a rule or the distinct values of a column.
VIOLATIONS, VALUES = "violations", "values"


@dataclass(frozen=True)
class Check:
    """A check on one silver table. If `has_verdict` is false, it is for manual review only."""

    number: int
    name: str
    table: str
    finder: CheckRule
    kind: str = VIOLATIONS
    has_verdict: bool = True


def standard_checks(as_of: date, trailing: bool = False) -> dict[str, Check]:
    """Return the 17 checks by name. With `trailing`, whitespace checks also flag trailing spaces."""

    def key_check(number: int, name: str, table: str, column: str) -> Check:
        return Check(number, name, table, finders.key_violations(column))

    def row_check(number: int, name: str, table: str, is_invalid: Column) -> Check:
        return Check(number, name, table, CheckRule(CLEAN_SCHEMAS[table], is_invalid))

    def whitespace_check(number: int, name: str, table: str, *columns: str) -> Check:
        return row_check(number, name, table, finders.is_untrimmed(columns, trailing))

    def date_order_check(
        number: int, name: str, table: str, start_column: str, *end_columns: str
    ) -> Check:
        return row_check(
            number, name, table, finders.is_out_of_order(start_column, end_columns)
        )

    def allowed_values_check(
        number: int, name: str, table: str, column: str, labels: Mapping[str, str]
    ) -> Check:
        rule = finders.code_values(column, [*labels.values(), UNKNOWN])
        return Check(number, name, table, rule, VALUES)

    def distinct_values_check(number: int, name: str, table: str, column: str) -> Check:
        return Check(
            number,
            name,
            table,
            finders.distinct_values(column),
            VALUES,
            has_verdict=False,
        )

    is_invalid_cost = finders.is_out_of_range("prd_cost", low=0, nulls=True)
    is_invalid_birthdate = finders.is_out_of_range("bdate", EARLIEST_BIRTHDATE, as_of)
    birthdate_rule = CheckRule(
        ["bdate"], is_invalid_birthdate, shown=["bdate", "row_count"]
    )
    checks = [
        key_check(1, "customer_key", CUSTOMERS, "cst_id"),
        whitespace_check(2, "firstname_spaces", CUSTOMERS, "cst_firstname"),
        whitespace_check(3, "lastname_spaces", CUSTOMERS, "cst_lastname"),
        allowed_values_check(4, "gender_values", CUSTOMERS, "cst_gndr", CRM_GENDERS),
        allowed_values_check(
            5, "marital_values", CUSTOMERS, "cst_marital_status", MARITAL_STATUSES
        ),
        key_check(6, "product_key", PRODUCTS, "prd_id"),
        whitespace_check(7, "product_name_spaces", PRODUCTS, "prd_nm"),
        Check(
            8,
            "product_cost",
            PRODUCTS,
            CheckRule(["prd_id", "prd_key", "prd_cost"], is_invalid_cost),
        ),
        allowed_values_check(
            9, "product_line_values", PRODUCTS, "prd_line", PRODUCT_LINES
        ),
        date_order_check(
            10, "product_date_order", PRODUCTS, "prd_start_dt", "prd_end_dt"
        ),
        date_order_check(
            11, "sales_date_order", SALES, "sls_order_dt", "sls_ship_dt", "sls_due_dt"
        ),
        Check(
            12,
            "sales_consistency",
            SALES,
            finders.inconsistent_measures(*SALES_MEASURES),
        ),
        Check(13, "birthdate_range", DEMOGRAPHICS, birthdate_rule),
        allowed_values_check(14, "erp_gender_values", DEMOGRAPHICS, "gen", ERP_GENDERS),
        distinct_values_check(15, "country_values", LOCATIONS, "cntry"),
        whitespace_check(
            16, "category_spaces", CATEGORIES, "cat", "subcat", "maintenance"
        ),
        distinct_values_check(17, "maintenance_values", CATEGORIES, "maintenance"),
    ]
    return {check.name: check for check in checks}
