"""Dry runs of warehouse operations on a directory of raw extracts.

Each job runs the real operation in a scratch warehouse and reports the resulting state. Use them
to see how a set of extracts behaves under a rerun, a strict load or a restart without touching
production.
"""

from contextlib import suppress
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.conventions import AS_OF
from cupel.functions.measures import sum_or_zero
from cupel.plans.bronze import import_bronze
from cupel.plans.inventory import collect_table_stats, with_table_stats
from cupel.plans.runner import Step, WriteCounts, run_layer
from cupel.plans.silver import load_silver, silver_steps
from cupel.schemas import CATEGORIES, CUSTOMERS, LOCATIONS, SALES
from cupel.silver import jobs as silver
from cupel.silver.tables import get_cleaners, with_load_timestamp
from cupel.sources.extracts import read_extract, read_raw_tables
from cupel.sources.warehouse import BRONZE, SILVER, Warehouse

FIRST_LOAD = datetime.combine(AS_OF, time())
SECOND_LOAD = FIRST_LOAD + timedelta(hours=6)


def simulate_setup(spark: SparkSession, source: str) -> DataFrame:
    """Initialize, load one table and reinitialize; return the catalog to show no data is lost."""
    warehouse = Warehouse.scratch(spark)
    warehouse.initialize()
    warehouse.replace(BRONZE[CATEGORIES], read_extract(spark, source, CATEGORIES))
    warehouse.initialize()
    return warehouse.list_columns()


def rehearse_reset(spark: SparkSession, source: str) -> DataFrame:
    """Load customers, reset, then load locations; return table and row counts per layer."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(BRONZE[CUSTOMERS], read_extract(spark, source, CUSTOMERS))
    warehouse.create_layers(reset=True)
    warehouse.replace(BRONZE[LOCATIONS], read_extract(spark, source, LOCATIONS))
    tables_df = warehouse.list_columns().filter(F.col("ordinal") == 1)
    return (
        warehouse.list_layers()
        .unionByName(tables_df, allowMissingColumns=True)
        .groupBy("layer")
        .agg(
            F.count("table_name").alias("table_count"),
            sum_or_zero("row_count").alias("row_count"),
        )
    )


def rehearse_bronze_tables(spark: SparkSession, source: str) -> DataFrame:
    """Load the extracts to verify they fit the bronze schemas; return the column catalog."""
    warehouse = Warehouse.scratch(spark)
    import_bronze(warehouse, read_raw_tables(spark, source))
    return warehouse.list_columns(["bronze"])


def rehearse_silver_tables(spark: SparkSession, source: str) -> DataFrame:
    """Load cleaned extracts to verify they fit the silver schemas; return the column catalog."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw_tables(spark, source)
    load_silver(warehouse, FIRST_LOAD, raw=raw, workers=len(raw))
    return warehouse.list_columns(["silver"])


def rehearse_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Refresh the bronze sales table twice; return its rows to show the refresh is idempotent."""
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        warehouse.replace(BRONZE[SALES], read_extract(spark, source, SALES))
    return warehouse.read(BRONZE[SALES])


def rehearse_insert_by_name(spark: SparkSession, source: str) -> DataFrame:
    """Write clean customers with reordered columns; return them in the table's column order."""
    warehouse = Warehouse.scratch(spark)
    customers = with_load_timestamp(
        silver.silver_crm_cust_info(spark, source), FIRST_LOAD
    )
    warehouse.replace(SILVER[CUSTOMERS], customers.select(*sorted(customers.columns)))
    return warehouse.read(SILVER[CUSTOMERS])


def simulate_load_log(spark: SparkSession, source: str) -> DataFrame:
    """Load silver once; return the log with table and layer durations in seconds."""
    return load_silver(
        Warehouse.scratch(spark), FIRST_LOAD, raw=read_raw_tables(spark, source)
    )


def simulate_failure_log(spark: SparkSession, source: str) -> DataFrame:
    """Load silver in strict mode; return the log with any error's class, SQLSTATE and message."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw_tables(spark, source)
    return load_silver(warehouse, FIRST_LOAD, raw=raw, strict=True, on_error="report")


def rehearse_silver_reload(spark: SparkSession, source: str) -> DataFrame:
    """Load silver twice; return the second run's input/output row counts and timing per table."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw_tables(spark, source)
    load_silver(warehouse, FIRST_LOAD, raw=raw, workers=len(raw))
    log_df = load_silver(warehouse, SECOND_LOAD, raw=raw, workers=len(raw))
    input_counts_df = collect_table_stats(raw).select(
        "table_name", F.col("row_count").alias("rows_in")
    )
    whole_seconds = F.floor("seconds").alias("seconds")
    count_columns = ("rows_in", "row_count", "null_values")
    return (
        _with_silver_stats(log_df, warehouse)
        .join(input_counts_df, "table_name")
        .select(
            "step", "table_name", "status", *count_columns, "loaded_at", whole_seconds
        )
    )


def rehearse_strict_reload(spark: SparkSession, source: str) -> DataFrame:
    """Reload a populated silver layer in strict mode; return each table's status and stats."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw_tables(spark, source)
    load_silver(warehouse, FIRST_LOAD, raw=raw, workers=len(raw))
    log_df = load_silver(
        warehouse, SECOND_LOAD, raw=raw, strict=True, on_error="report"
    )
    return _with_silver_stats(log_df, warehouse).select(
        "step", "table_name", "status", "row_count", "loaded_at", "message"
    )


def rehearse_resume(
    spark: SparkSession, source: str, stop_after: str = SALES
) -> DataFrame:
    """Crash a silver load before a write is logged, then resume; return each table's attempt."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw_tables(spark, source)
    steps = [
        _crash_after_write(step) if step.table.name == stop_after else step
        for step in silver_steps(warehouse, raw, get_cleaners(AS_OF), FIRST_LOAD)
    ]
    with suppress(_SimulatedCrash):
        run_layer(warehouse, steps, FIRST_LOAD)

    reopened_warehouse = Warehouse(spark, warehouse.root.path, warehouse.prefix)
    log_df = load_silver(reopened_warehouse, SECOND_LOAD, raw=raw, resume=True)
    return _with_silver_stats(log_df, reopened_warehouse).select(
        "step", "table_name", "attempt", "row_count", "loaded_at"
    )


class _SimulatedCrash(BaseException):
    """A simulated process crash, which loads neither catch nor log."""


def _crash_after_write(step: Step) -> Step:
    def write_then_crash() -> WriteCounts:
        step.write()
        raise _SimulatedCrash

    return Step(step.table, write_then_crash)


def _with_silver_stats(log_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    return with_table_stats(log_df, warehouse.read_all(SILVER.values()))
