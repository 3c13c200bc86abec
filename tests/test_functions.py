"""Test edge cases of the column expressions."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cupel.functions.dates import (
    age_in_years,
    int_to_date,
    null_if_future,
    timestamp_ntz_literal,
)
from cupel.functions.measures import INT_MAX, INT_MIN, is_inconsistent
from cupel.functions.text import has_leading_space, shape, strip_prefix
from cupel.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    RAW_SCHEMAS,
    SALES,
    SALES_MEASURES,
)
from cupel.session import overridden
from cupel.silver import rules
from tests.support import create_df

TODAY = date(2025, 1, 1)
RULES = {
    CUSTOMERS: rules.customer_rules,
    PRODUCTS: rules.product_rules,
    SALES: rules.sales_rules,
    DEMOGRAPHICS: lambda: rules.demographic_rules(TODAY),
    LOCATIONS: rules.location_rules,
}

# (table, raw column, clean column) -> {raw value: expected clean value}
CLEANING_CASES = {
    (CUSTOMERS, "cst_firstname", "cst_firstname"): {
        " Ana ": "Ana",
        "A B": "A B",
        "  ": "",
        "\tAna\u00a0": "\tAna\u00a0",
        None: None,
    },
    (CUSTOMERS, "cst_gndr", "cst_gndr"): {
        "M": "Male",
        " f ": "Female",
        **dict.fromkeys(["Male", "", None], "n/a"),
    },
    (CUSTOMERS, "cst_marital_status", "cst_marital_status"): {
        "s": "Single",
        " M": "Married",
        **dict.fromkeys(["D", None], "n/a"),
    },
    (PRODUCTS, "prd_key", "cat_id"): {
        "AB-CD-X": "AB_CD",
        " AB-CD": " AB_C",
        "A-B": "A_B",
        None: None,
    },
    (PRODUCTS, "prd_key", "prd_key"): {
        "AB-CD-X-1": "X-1",
        "AB-CD-X ": "X ",
        "AB" + " " * 9: "  ",
        "A-B": "",
        None: None,
    },
    (PRODUCTS, "prd_cost", "prd_cost"): {12: 12, -5: -5, None: 0},
    (PRODUCTS, "prd_line", "prd_line"): {
        "M": "Mountain",
        "r ": "Road",
        " S": "Other Sales",
        "T": "Touring",
        **dict.fromkeys(["Z", None], "n/a"),
    },
    (PRODUCTS, "prd_start_dt", "prd_start_dt"): {
        datetime(2021, 3, 4, 23, 59, 59): date(2021, 3, 4),
        None: None,
    },
    (SALES, "sls_due_dt", "sls_due_dt"): {
        20240229: date(2024, 2, 29),
        **dict.fromkeys(
            [0, -20240101, 5489, 2024011, 202401011, INT_MIN, INT_MAX, None]
        ),
    },
    (DEMOGRAPHICS, "cid", "cid"): {
        **dict.fromkeys(["NASCU1", "nasCU1", "CU1"], "CU1"),
        " NASCU1": " NASCU1",
        "NASNAS1": "NAS1",
        "NAS": "",
        None: None,
    },
    (DEMOGRAPHICS, "bdate", "bdate"): {
        TODAY: TODAY,
        date(1910, 1, 1): date(1910, 1, 1),
        date(2025, 1, 2): None,
        None: None,
    },
    (DEMOGRAPHICS, "gen", "gen"): {
        **dict.fromkeys(["m", " Male "], "Male"),
        **dict.fromkeys(["F", "female"], "Female"),
        **dict.fromkeys(["x", None], "n/a"),
    },
    (LOCATIONS, "cid", "cid"): {" CU-0-1 ": "CU01", "- CU1": " CU1", None: None},
    (LOCATIONS, "cntry", "cntry"): {
        "de": "Germany",
        " france ": "france",
        **dict.fromkeys(["US", " usa "], "United States"),
        **dict.fromkeys(["  ", None], "n/a"),
    },
}

# Raw (amount, quantity, price) -> (repaired amount, repaired price, still inconsistent)
SALES_REPAIR_CASES = {
    (20, 2, 10): (20, 10, False),
    (None, 2, 10): (20, 10, False),
    (0, 2, 10): (20, 10, False),
    (-20, 2, 10): (20, 10, False),
    (25, 2, 10): (20, 10, False),
    (20, 2, -10): (20, 10, False),
    (25, 2, -10): (20, 10, False),
    (20, 2, None): (20, 10, False),
    (25, 2, None): (25, 12, True),
    (20, 2, 0): (0, 0, True),
    (None, 2, None): (None, None, True),
    (20, 0, 10): (0, 10, True),
    (20, 0, None): (20, None, True),
    (20, None, 10): (20, 10, True),
    (-20, None, 10): (None, 10, True),
    (20, -2, 10): (-20, 10, True),
    (7, -2, None): (7, -3, True),
    (20, 2, INT_MAX): (None, INT_MAX, True),
    (20, -1, INT_MIN): (INT_MIN, None, True),
}


def evaluate_expression(
    spark, expression, values, column_name: str, data_type: str
) -> dict:
    df = create_df(spark, [(value,) for value in values], {column_name: data_type})
    return dict(df.select(column_name, expression).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_ansi_mode(spark, request):
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.parametrize(("table", "raw", "clean"), CLEANING_CASES)
def test_cleaning_rule(spark, table, raw, clean):
    expected = CLEANING_CASES[table, raw, clean]
    assert (
        evaluate_expression(
            spark, RULES[table]()[clean], expected, raw, RAW_SCHEMAS[table][raw]
        )
        == expected
    )


def test_amount_and_price_are_repaired_from_each_other(spark, any_ansi_mode):
    amount, price = (rules.sales_rules()[name] for name in ("sls_sales", "sls_price"))
    raw_df = create_df(spark, SALES_REPAIR_CASES, dict.fromkeys(SALES_MEASURES, "int"))
    repaired_df = raw_df.select(
        "*", amount, price, is_inconsistent(amount, F.col("sls_quantity"), price)
    )
    assert {row[:3]: row[3:] for row in repaired_df.collect()} == SALES_REPAIR_CASES


@pytest.mark.parametrize("measures", [(20, 2, INT_MAX), (20, -1, INT_MIN)])
def test_strict_repair_fails_on_overflow(spark, any_ansi_mode, measures):
    strict_rules = rules.sales_rules(strict=True)
    raw_df = create_df(spark, [measures], dict.fromkeys(SALES_MEASURES, "int"))
    with pytest.raises(PySparkException, match="does not fit 32 bits"):
        raw_df.select(strict_rules["sls_sales"], strict_rules["sls_price"]).collect()


def test_int_to_date_matches_gregorian_calendar(spark, any_ansi_mode):
    def parse_date(number: int) -> date | None:
        try:
            return date(number // 10000, number // 100 % 100, number % 100)
        except ValueError:
            return None

    years = (1000, 1582, 1900, 2000, 2023, 2024, 9999)
    expected = {
        n: parse_date(n)
        for year in years
        for n in range(year * 10000, year * 10000 + 1400)
    }
    assert (
        evaluate_expression(spark, int_to_date(F.col("n")), expected, "n", "int")
        == expected
    )


def test_strict_int_to_date_fails_only_on_invalid_eight_digit_dates(
    spark, any_ansi_mode
):
    strict_date = int_to_date(F.col("n"), strict=True)
    assert set(
        evaluate_expression(spark, strict_date, [None, 0, 5489], "n", "int").values()
    ) == {None}
    with pytest.raises(PySparkException, match="20230230 is not a real day"):
        evaluate_expression(spark, strict_date, [20230230], "n", "int")


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    age = age_in_years(F.lit(date(2000, 2, 29)), F.col("day"))
    expected = {date(2021, 2, 28): 20, date(2021, 3, 1): 21, date(2024, 2, 29): 24}
    assert evaluate_expression(spark, age, expected, "day", "date") == expected


def test_null_if_future_defaults_to_current_date(spark):
    expected = {date(2000, 1, 1): date(2000, 1, 1), date(9000, 1, 1): None}
    assert (
        evaluate_expression(
            spark, null_if_future(F.col("day")), expected, "day", "date"
        )
        == expected
    )


def test_timestamp_ntz_literal_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2021, 3, 14, 2, 30)
    with overridden(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = spark.range(1).select(timestamp_ntz_literal(dst_gap_time)).first()[0]
    assert actual == dst_gap_time


def test_strip_prefix_supports_case_sensitive_matching(spark):
    stripped = strip_prefix(F.col("key"), "NAS", ignore_case=False)
    expected = {"NAS1": "1", "nas1": "nas1"}
    assert evaluate_expression(spark, stripped, expected, "key", "string") == expected


def test_has_leading_space_requires_space_before_text(spark):
    expected = {" a": True, "a ": False, "  ": False, "\ta": False, None: None}
    assert (
        evaluate_expression(
            spark, has_leading_space(F.col("text")), expected, "text", "string"
        )
        == expected
    )


def test_shape_masks_only_ascii_letters_and_digits(spark):
    expected = {"Kd-30 É": "Aa-99 É", "": "", None: None}
    assert (
        evaluate_expression(spark, shape(F.col("text")), expected, "text", "string")
        == expected
    )
