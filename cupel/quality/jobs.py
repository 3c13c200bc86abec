"""Data quality checks, audits and profiles for a directory of raw extracts.

Jobs that persist tables write to the warehouse at `root`, or to scratch space if it is not set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.conventions import AS_OF, PERIOD_END, PERIOD_START
from cupel.gold.derived import product_versions
from cupel.operators.bags import union_all
from cupel.quality import audits, files, finders, gate, integrity, profile
from cupel.quality.checks import standard_checks
from cupel.quality.report import write_report
from cupel.schemas import CUSTOMERS, FEED_LINES, PRODUCTS, SALES, SALES_MEASURES
from cupel.silver import jobs as silver
from cupel.silver.tables import clean_all, get_cleaners
from cupel.sources.extracts import read_extract, read_raw_tables
from cupel.sources.warehouse import Warehouse


def quality_report(
    spark: SparkSession, source: str, as_of: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Run the 17 standard checks, persist the findings, and return a count and status per check."""
    clean_tables = clean_all(read_raw_tables(spark, source), as_of)
    return write_report(Warehouse.at(spark, root), clean_tables, as_of)


def dq_customer_key(spark: SparkSession, source: str) -> DataFrame:
    """Find null or duplicate IDs in silver customers."""
    return _run_check(spark, source, "customer_key")


def dq_product_key(spark: SparkSession, source: str) -> DataFrame:
    """Find null or duplicate IDs in silver product versions."""
    return _run_check(spark, source, "product_key")


def dq_key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find null or duplicate primary keys in both silver customers and product versions."""
    violations = {
        CUSTOMERS: dq_customer_key(spark, source),
        PRODUCTS: dq_product_key(spark, source),
    }
    return _union_with_label("table_name", **violations)


def dq_firstname_spaces(
    spark: SparkSession, source: str, trailing: bool = False
) -> DataFrame:
    """Find raw customer records with an untrimmed first name. Silver ones are always trimmed."""
    customers_df = read_extract(spark, source, CUSTOMERS)
    return customers_df.filter(finders.is_untrimmed(["cst_firstname"], trailing))


def dq_lastname_spaces(
    spark: SparkSession, source: str, trailing: bool = False
) -> DataFrame:
    """Find raw customer records with an untrimmed last name. Silver ones are always trimmed."""
    customers_df = read_extract(spark, source, CUSTOMERS)
    return customers_df.filter(finders.is_untrimmed(["cst_lastname"], trailing))


def dq_product_name_spaces(
    spark: SparkSession, source: str, trailing: bool = False
) -> DataFrame:
    """Find silver product versions with untrimmed names, which cleansing does not fix."""
    return _run_check(spark, source, "product_name_spaces", trailing=trailing)


def dq_name_spaces(spark: SparkSession, source: str) -> DataFrame:
    """Find untrimmed customer and product names in the bronze and silver layers."""

    def find_untrimmed_names(
        customers_df: DataFrame, products_df: DataFrame
    ) -> DataFrame:
        customer_names_df = finders.find_untrimmed_values(
            customers_df, "cst_id", ["cst_firstname", "cst_lastname"]
        )
        return customer_names_df.unionByName(
            finders.find_untrimmed_values(products_df, "prd_id", ["prd_nm"])
        )

    raw_dfs = (
        read_extract(spark, source, CUSTOMERS),
        read_extract(spark, source, PRODUCTS),
    )
    clean_dfs = (
        silver.silver_crm_cust_info(spark, source),
        product_versions(spark, source),
    )
    return _union_with_label(
        "layer",
        bronze=find_untrimmed_names(*raw_dfs),
        silver=find_untrimmed_names(*clean_dfs),
    )


def dq_category_spaces(
    spark: SparkSession, source: str, trailing: bool = False
) -> DataFrame:
    """Find category rows with an untrimmed value in any descriptive column."""
    return _run_check(spark, source, "category_spaces", trailing=trailing)


def dq_gender_values(spark: SparkSession, source: str) -> DataFrame:
    """Validate silver CRM customer genders against the allowed values."""
    return _run_check(spark, source, "gender_values")


def dq_marital_values(spark: SparkSession, source: str) -> DataFrame:
    """Validate silver customer marital statuses against the allowed values."""
    return _run_check(spark, source, "marital_values")


def dq_product_line_values(spark: SparkSession, source: str) -> DataFrame:
    """Validate silver product lines against the allowed values."""
    return _run_check(spark, source, "product_line_values")


def dq_erp_gender_values(spark: SparkSession, source: str) -> DataFrame:
    """Validate silver ERP customer genders against the allowed values."""
    return _run_check(spark, source, "erp_gender_values")


def dq_code_values(spark: SparkSession, source: str) -> DataFrame:
    """Validate all four decoded columns against their allowed values."""
    return _union_with_label(
        "column_name",
        cst_gndr=dq_gender_values(spark, source),
        cst_marital_status=dq_marital_values(spark, source),
        prd_line=dq_product_line_values(spark, source),
        gen=dq_erp_gender_values(spark, source),
    )


def dq_country_values(spark: SparkSession, source: str) -> DataFrame:
    """List the countries in the silver layer alphabetically for manual review."""
    return _run_check(spark, source, "country_values").orderBy(F.upper("shown_value"))


def dq_maintenance_values(spark: SparkSession, source: str) -> DataFrame:
    """List the maintenance flags in the category table for manual review."""
    return _run_check(spark, source, "maintenance_values")


def dq_open_value_lists(spark: SparkSession, source: str) -> DataFrame:
    """List countries and maintenance flags together, deduplicated case-insensitively."""
    return _union_with_label(
        "column_name",
        cntry=_run_check(spark, source, "country_values"),
        maintenance=_run_check(spark, source, "maintenance_values"),
    )


def dq_product_cost(spark: SparkSession, source: str) -> DataFrame:
    """Find silver product versions with a negative or null cost."""
    return _run_check(spark, source, "product_cost")


def dq_product_date_order(spark: SparkSession, source: str) -> DataFrame:
    """Find silver product versions whose end date is before their start date."""
    return _run_check(spark, source, "product_date_order")


def dq_sales_date_order(spark: SparkSession, source: str) -> DataFrame:
    """Find silver order lines whose order date is after their ship date or due date."""
    return _run_check(spark, source, "sales_date_order")


def dq_sales_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Return sorted amount, quantity and price combinations that remain invalid after repair."""
    return _run_check(spark, source, "sales_consistency").orderBy(*SALES_MEASURES)


def dq_birthdate_range(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Find out-of-range birthdates that remain in the silver layer."""
    return _run_check(spark, source, "birthdate_range", as_of)


def dq_orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find join keys that violate referential integrity between silver tables."""
    return integrity.orphan_keys(clean_all(read_raw_tables(spark, source), AS_OF))


def dq_product_version_overlaps(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Find products with overlapping validity ranges, gaps or multiple open-ended versions."""
    return integrity.find_version_overlaps(
        silver.silver_crm_prd_info(spark, source), as_of
    )


def dq_order_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find orders with conflicting customers or order dates, or with duplicate lines."""
    return integrity.find_order_conflicts(
        silver.silver_crm_sales_details(spark, source)
    )


def dq_gender_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find customers whose CRM and ERP genders conflict."""
    return integrity.find_gender_conflicts(
        silver.silver_crm_cust_info(spark, source),
        silver.silver_erp_cust_az12(spark, source),
    )


def dq_daily_volume(
    spark: SparkSession,
    source: str,
    first: date = PERIOD_START,
    last: date = PERIOD_END,
) -> DataFrame:
    """Compare daily order line counts with the previous four weeks to detect drops or spikes."""
    return integrity.check_daily_volume(
        silver.silver_crm_sales_details(spark, source), first, last
    )


def sales_repair_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of affected order lines and the revenue impact of each repair rule."""
    return audits.audit_sales_repairs(read_extract(spark, source, SALES))


def cleansing_impact(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile silver with the raw data, counting changed, lost and unknown values per column."""
    return audits.cleansing_impact(read_raw_tables(spark, source), as_of)


def customer_dedup_discards(spark: SparkSession, source: str) -> DataFrame:
    """Report the customer records dropped by deduplication and the resulting data loss."""
    return audits.find_discarded_duplicates(read_extract(spark, source, CUSTOMERS))


def sales_quality_gate(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish valid, deduplicated order lines and quarantine the rest with rejection reasons."""
    return gate.publish_sales(
        Warehouse.at(spark, root), *_load_gate_inputs(spark, source)
    )


def sample_rejected_sales(
    spark: SparkSession, source: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of rejected order lines, stratified by reason, for review."""
    return gate.sample_by_reasons(
        gate.find_rejected_sales(*_load_gate_inputs(spark, source)), size, seed
    )


def bronze_rejected_lines(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Quarantine archived CSV lines that violate their feed's schema, noting the invalid column."""
    warehouse = Warehouse.at(spark, root)
    rejected_df = files.find_rejected_lines(read_extract(spark, source, FEED_LINES))
    warehouse.replace(files.ARCHIVE_REJECTS, rejected_df)
    return warehouse.read(files.ARCHIVE_REJECTS)


def feed_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Validate the header and count the loadable lines of each archived CSV file."""
    return files.audit_files(read_extract(spark, source, FEED_LINES))


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each raw column: null and distinct counts, min/max values and padding."""
    return profile.column_profile(read_raw_tables(spark, source))


def key_format_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the format patterns of the source systems' string keys."""
    return profile.key_formats(read_raw_tables(spark, source))


def _run_check(
    spark: SparkSession,
    source: str,
    name: str,
    as_of: date = AS_OF,
    trailing: bool = False,
) -> DataFrame:
    check = standard_checks(as_of, trailing)[name]
    return check.finder.find(
        get_cleaners(as_of)[check.table](read_extract(spark, source, check.table))
    )


def _union_with_label(label_column: str, **dfs: DataFrame) -> DataFrame:
    return union_all(
        df.select(F.lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def _load_gate_inputs(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    # Deduplication preserves every ID, so raw customers can be used in place of silver ones.
    return (
        silver.silver_crm_sales_details(spark, source),
        read_extract(spark, source, CUSTOMERS),
        product_versions(spark, source),
    )
