"""Streaming metrics for sales deliveries: daily revenue and failed checks per delivery.

Each micro-batch updates the running totals and appends the flagged order lines to a detail table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.measures import sum_or_zero
from cupel.gold.star import ORDER_LINE_COLUMNS, order_lines, with_dimensions
from cupel.quality.gate import REJECT_REASONS, with_reject_reasons
from cupel.schemas import CLEAN_SCHEMAS, DELIVERY_COLUMNS, SALES, SALES_CHANGES
from cupel.silver.tables import clean_sales
from cupel.sources.store import Batch, Store, StoredTable
from cupel.streaming.runner import LandingZone, cached, start_stream

DAILY_SALES = StoredTable(
    "daily_sales",
    {
        "order_date": "date",
        "country": "string",
        **dict.fromkeys(
            ("line_count", "revenue", "late_lines", "late_revenue"), "bigint"
        ),
    },
    ("order_date", "country"),
)
UNTIMELY_LINES = StoredTable(
    "untimely_lines", {**DELIVERY_COLUMNS, **ORDER_LINE_COLUMNS, "reason": "string"}
)

CHECK_COUNTS = StoredTable(
    "check_counts",
    {
        "delivery_date": "date",
        "check_name": "string",
        "line_count": "bigint",
        "failed_lines": "bigint",
    },
    ("delivery_date", "check_name"),
)
FAILING_LINES = StoredTable(
    "failing_lines", {**DELIVERY_COLUMNS, **CLEAN_SCHEMAS[SALES], "reasons": "string"}
)


def stream_daily_sales(
    store: Store, landing: LandingZone, customers: DataFrame, late_after_days: int = 14
) -> StreamingQuery:
    """Aggregate revenue by order date and customer country, totaling late lines separately.

    Lateness is based on each line's delivery date rather than a watermark, so no line is dropped
    and arrival order does not matter. Prefer passing the materialized dimension as `customers`.
    """
    countries_df = customers.select("customer_id", "country")
    is_late = F.datediff("delivery_date", "order_date") > late_after_days
    reason = F.when(F.isnull("order_date"), "undated").when(is_late, "late")

    def write_batch(batch: Batch, lines_df: DataFrame) -> None:
        batch.append(
            UNTIMELY_LINES,
            lines_df.withColumn("reason", reason).dropna(subset="reason"),
        )
        totals_df = (
            with_dimensions(lines_df.dropna(subset="order_date"), countries_df)
            .groupBy(*DAILY_SALES.keys)
            .agg(
                F.count_if(~is_late).alias("line_count"),
                sum_or_zero(F.when(~is_late, F.col("sales_amount"))).alias("revenue"),
                F.count_if(is_late).alias("late_lines"),
                sum_or_zero(F.when(is_late, F.col("sales_amount"))).alias(
                    "late_revenue"
                ),
            )
        )
        _accumulate(batch, DAILY_SALES, totals_df)

    stream_df = order_lines(clean_sales(landing.read_table(store.spark, SALES_CHANGES)))
    return start_stream(stream_df, landing, store, write_batch)


def stream_quality_monitor(
    store: Store, landing: LandingZone, customers: DataFrame, products: DataFrame
) -> StreamingQuery:
    """Count the lines that fail each check in the sales quality gate, per delivery."""

    def write_batch(batch: Batch, lines_df: DataFrame) -> None:
        with cached(with_reject_reasons(lines_df, customers, products)) as validated_df:
            batch.append(FAILING_LINES, validated_df.filter(F.col("reasons") != ""))
            check_failed = F.find_in_set("check_name", "reasons") > 0
            counts_df = (
                validated_df.groupBy("delivery_date", "reasons")
                .agg(F.count("*").alias("line_count"))
                .withColumn("check_name", F.explode(F.lit(list(REJECT_REASONS))))
                .withColumn(
                    "failed_lines",
                    F.when(check_failed, F.col("line_count")).otherwise(0),
                )
            )
            _accumulate(batch, CHECK_COUNTS, counts_df.drop("reasons"))

    stream_df = clean_sales(landing.read_table(store.spark, SALES_CHANGES))
    return start_stream(stream_df, landing, store, write_batch)


def get_check_results(store: Store, alert_percent: int = 1) -> DataFrame:
    """Return the check counts, with `alert` set where the failure rate exceeds `alert_percent`."""
    alert = F.col("failed_lines") * 100 > F.col("line_count") * alert_percent
    return store.read(CHECK_COUNTS).withColumn("alert", alert)


def _accumulate(batch: Batch, table: StoredTable, increments_df: DataFrame) -> None:
    """Add to running totals. A full rewrite is cheap: the table grows by date, not data volume."""
    sum_exprs = (
        F.sum(name).alias(name) for name in table.columns if name not in table.keys
    )
    batch.replace(
        table,
        increments_df.unionByName(batch.read(table))
        .groupBy(*table.keys)
        .agg(*sum_exprs),
    )
