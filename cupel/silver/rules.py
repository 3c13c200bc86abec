"""Column cleaning rules: expressions over raw columns, keyed by output column name."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.codes import decode, standardize
from cupel.functions.dates import int_to_date, null_if_future
from cupel.functions.measures import repair_amount, repair_price
from cupel.functions.text import key_prefix, key_suffix, strip_prefix, strip_separator
from cupel.schemas import SALES_DATES, SALES_MEASURES

Rules = dict[str, Column]

# Code-to-label mappings for the source systems, and the ERP prefix on customer numbers.
CRM_GENDERS = {"M": "Male", "F": "Female"}
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDERS = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}
ERP_ID_PREFIX = "NAS"


def customer_rules() -> Rules:
    """Return rules that trim names and decode marital status and gender."""
    return {
        "cst_firstname": F.trim("cst_firstname"),
        "cst_lastname": F.trim("cst_lastname"),
        "cst_marital_status": decode(F.col("cst_marital_status"), MARITAL_STATUSES),
        "cst_gndr": decode(F.col("cst_gndr"), CRM_GENDERS),
    }


def product_rules() -> Rules:
    """Return rules that split the product key, fill null costs and decode the product line."""
    return {
        "cat_id": key_prefix(F.col("prd_key")),
        "prd_key": key_suffix(F.col("prd_key")),
        "prd_cost": F.coalesce("prd_cost", F.lit(0)),
        "prd_line": decode(F.col("prd_line"), PRODUCT_LINES),
        "prd_start_dt": F.col("prd_start_dt").cast("date"),
    }


def sales_rules(strict: bool = False) -> Rules:
    """Return rules that parse integer dates, repair the amount and use it to repair the price."""
    amount, quantity, price = map(F.col, SALES_MEASURES)
    repaired_amount = repair_amount(amount, quantity, price, strict)
    return {
        **{name: int_to_date(F.col(name), strict) for name in SALES_DATES},
        "sls_sales": repaired_amount,
        "sls_price": repair_price(repaired_amount, quantity, price, strict),
    }


def demographic_rules(as_of: date | None = None) -> Rules:
    """Return rules that convert IDs to CRM format, null out future birthdates and decode gender."""
    return {
        "cid": strip_prefix(F.col("cid"), ERP_ID_PREFIX),
        "bdate": null_if_future(F.col("bdate"), as_of),
        "gen": decode(F.col("gen"), ERP_GENDERS),
    }


def location_rules() -> Rules:
    """Return rules that convert IDs to CRM format and map country codes to names."""
    return {
        "cid": strip_separator(F.col("cid")),
        "cntry": standardize(F.col("cntry"), COUNTRIES),
    }
