"""Table statistics computed from the stored rows rather than taken from the load log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.bags import union_all
from cupel.schemas import LOAD_TIMESTAMP_COLUMN


def collect_table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `row_count`, `null_values` and the latest `loaded_at` for each `table_name`."""
    return union_all(
        _compute_table_stats(table_name, df) for table_name, df in tables.items()
    )


def with_table_stats(log_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join a load log's table entries to current table stats, replacing the logged row counts."""
    return log_df.drop("row_count").join(collect_table_stats(tables), "table_name")


def _compute_table_stats(table_name: str, df: DataFrame) -> DataFrame:
    loaded_at = (
        F.max(LOAD_TIMESTAMP_COLUMN)
        if LOAD_TIMESTAMP_COLUMN in df.columns
        else F.lit(None).cast("timestamp_ntz")
    )
    non_null_count = sum(F.count(column) for column in df.columns)
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        (F.count("*") * len(df.columns) - non_null_count).alias("null_values"),
        loaded_at.alias("loaded_at"),
    )
