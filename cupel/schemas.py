"""Declared columns of the six source tables. Every column is nullable and no key is enforced."""

from collections.abc import Mapping

Columns = Mapping[str, str]

TEXT_WIDTH = 50
TEXT = f"varchar({TEXT_WIDTH})"

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

# The tables in load order, each with its columns in the order of the source files.
RAW: dict[str, Columns] = {
    CUSTOMERS: {
        "cst_id": "bigint",
        "cst_key": TEXT,
        "cst_firstname": TEXT,
        "cst_lastname": TEXT,
        "cst_marital_status": TEXT,
        "cst_gndr": TEXT,
        "cst_create_date": "date",
    },
    PRODUCTS: {
        "prd_id": "bigint",
        "prd_key": TEXT,
        "prd_nm": TEXT,
        "prd_cost": "int",
        "prd_line": TEXT,
        "prd_start_dt": "timestamp_ntz",
        "prd_end_dt": "timestamp_ntz",
    },
    SALES: {
        "sls_ord_num": TEXT,
        "sls_prd_key": TEXT,
        "sls_cust_id": "bigint",
        "sls_order_dt": "int",
        "sls_ship_dt": "int",
        "sls_due_dt": "int",
        "sls_sales": "int",
        "sls_quantity": "int",
        "sls_price": "int",
    },
    DEMOGRAPHICS: {"cid": TEXT, "bdate": "date", "gen": TEXT},
    LOCATIONS: {"cid": TEXT, "cntry": TEXT},
    CATEGORIES: {"id": TEXT, "cat": TEXT, "subcat": TEXT, "maintenance": TEXT},
}

CUSTOMER_DETAILS = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")

CLEAN: dict[str, Columns] = {
    **RAW,
    PRODUCTS: {
        "prd_id": "bigint",
        "cat_id": TEXT,
        "prd_key": TEXT,
        "prd_nm": TEXT,
        "prd_cost": "int",
        "prd_line": TEXT,
        "prd_start_dt": "date",
        "prd_end_dt": "date",
    },
    SALES: {**RAW[SALES], **dict.fromkeys(SALES_DATES, "date")},
}

# Every stored silver table ends with the time of the load that wrote it.
LOAD_STAMP = "dwh_create_date"

# Later CRM deliveries: the columns of their table, behind a change number and a delivery date.
DELIVERY: Columns = {"change_id": "bigint", "delivery_date": "date"}
CUSTOMER_CHANGES = "crm_cust_delta"
PRODUCT_CHANGES = "crm_prd_delta"
SALES_CHANGES = "crm_sales_delta"
CHANGES_OF = {
    CUSTOMERS: CUSTOMER_CHANGES,
    PRODUCTS: PRODUCT_CHANGES,
    SALES: SALES_CHANGES,
}

# What the CRM deleted, sent with the same deliveries. Usually one of the three keys is filled.
DELETIONS = "crm_deletions"

# Telephone orders, typed in by hand, which the full extract lacks.
MANUAL_SALES = "crm_sales_manual"

# An archive of delivered CSV files, one row per line.
FEED_LINES = "feed_lines"

EXTRACTS: dict[str, Columns] = {
    **RAW,
    **{changes: {**DELIVERY, **RAW[table]} for table, changes in CHANGES_OF.items()},
    DELETIONS: {
        **DELIVERY,
        "cst_id": "bigint",
        "prd_id": "bigint",
        "sls_ord_num": TEXT,
    },
    MANUAL_SALES: RAW[SALES],
    FEED_LINES: {
        "line_id": "bigint",
        "feed": "string",
        "file_id": "bigint",
        "line_no": "int",
        "line_text": "string",
    },
}


def frame_type(declared: str) -> str:
    """The type that a declared column has in a DataFrame, where text has no width."""
    return "string" if declared == TEXT else declared


def frame_schema(columns: Columns) -> str:
    """The schema string for reading files with these columns."""
    return ", ".join(
        f"{name} {frame_type(declared)}" for name, declared in columns.items()
    )
