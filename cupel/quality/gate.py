"""Quality gate that decides which silver order lines are published to downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.measures import is_inconsistent
from cupel.functions.text import join_true_condition_names
from cupel.operators.bags import count_duplicates
from cupel.operators.joins import flag_unknown_keys
from cupel.operators.ranking import top_n_per_group
from cupel.operators.tasks import use_small_tasks
from cupel.quality.finders import is_out_of_order
from cupel.schemas import CLEAN_SCHEMAS, SALES, SALES_MEASURES
from cupel.session import overridden
from cupel.silver.rules import Rules
from cupel.sources.scratch import materialize
from cupel.sources.warehouse import TableWithQuarantine, Warehouse

REJECT_REASONS = (
    "incomplete",
    "date_order",
    "measures",
    "unknown_customer",
    "unknown_product",
)

_COUNTED_LINE_COLUMNS = {**CLEAN_SCHEMAS[SALES], "copies": "bigint"}
PUBLISHED_SALES = TableWithQuarantine(
    "gold",
    "published_sales",
    _COUNTED_LINE_COLUMNS,
    {**_COUNTED_LINE_COLUMNS, "reasons": "string"},
)

# Each task writes both tables concurrently. Spark falls back to sorting at this many open files.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def line_validation_rules() -> Rules:
    """Return the row-level reject conditions for a clean order line, keyed by reason."""
    return {
        "incomplete": (
            F.isnull("sls_ord_num")
            | F.isnull("sls_prd_key")
            | F.isnull("sls_cust_id")
            | F.isnull("sls_order_dt")
        ),
        "date_order": is_out_of_order("sls_order_dt", ["sls_ship_dt", "sls_due_dt"]),
        "measures": is_inconsistent(*map(F.col, SALES_MEASURES)),
    }


def with_reject_reasons(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a `reasons` column listing each order line's reject reasons (empty string if valid)."""
    reference_keys = {
        "unknown_customer": customers.select(F.col("cst_id").alias("sls_cust_id")),
        "unknown_product": products.select(F.col("prd_key").alias("sls_prd_key")),
    }
    conditions = {
        **line_validation_rules(),
        **{reason: F.col(reason) for reason in reference_keys},
    }
    return flag_unknown_keys(sales, reference_keys).select(
        *sales.columns, join_true_condition_names(conditions).alias("reasons")
    )


def publish_sales(
    warehouse: Warehouse, sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Overwrite the published sales and quarantine tables, and return the rows of both.

    Each distinct line is stored once, with its occurrence count in `copies`.
    """
    flagged_df = count_duplicates(
        with_reject_reasons(sales.select(*CLEAN_SCHEMAS[SALES]), customers, products)
    )
    is_accepted = F.col("reasons") == ""
    with use_small_tasks(flagged_df), overridden(warehouse.spark, _UNSORTED_WRITE_CONF):
        warehouse.replace_screened(
            PUBLISHED_SALES, flagged_df.withColumn("accepted", is_accepted)
        )
    published_df = warehouse.read(PUBLISHED_SALES.accepted).withColumn(
        "reasons", F.lit("")
    )
    combined_df = published_df.unionByName(warehouse.read(PUBLISHED_SALES.quarantine))
    return combined_df.withColumn("accepted", is_accepted)


def find_rejected_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the distinct order lines that fail the quality gate, with their `reasons`."""
    flagged_df = with_reject_reasons(
        sales.select(*CLEAN_SCHEMAS[SALES]), customers, products
    )
    return materialize(flagged_df.filter(F.col("reasons") != "").distinct())


def sample_by_reasons(
    rejected_df: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `size` distinct lines for each value of `reasons`, without replacement.

    Lines are ranked by a seeded hash of their content, so the sample does not depend on the input
    order.
    """
    line_columns = list(CLEAN_SCHEMAS[SALES])
    # xxhash64 skips nulls, so hash the JSON to distinguish the same value in adjacent columns.
    row_hash = F.xxhash64(F.lit(seed), F.to_json(F.struct(*line_columns)))
    sample_df = top_n_per_group(
        rejected_df, ["reasons"], [row_hash, *line_columns], size, "draw_no"
    )
    stratum_counts_df = rejected_df.groupBy("reasons").agg(
        F.count("*").alias("stratum_rows")
    )
    return sample_df.join(stratum_counts_df, "reasons").select(
        "reasons", "draw_no", "stratum_rows", *line_columns
    )
