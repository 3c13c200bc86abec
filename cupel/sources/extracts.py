"""Readers for typed, uncleaned source system extracts, each stored as a Parquet table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cupel.schemas import (
    CHANGE_TABLES,
    DELETIONS,
    EXTRACT_SCHEMAS,
    RAW_SCHEMAS,
    to_spark_schema,
)


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the file or folder `<source_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(to_spark_schema(EXTRACT_SCHEMAS[name])).parquet(
        f"{source_dir}/{name}.parquet"
    )


def read_raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Read the six raw tables and return them keyed by name, in load order."""
    return {name: read_extract(spark, source_dir, name) for name in RAW_SCHEMAS}


def read_deliveries(
    spark: SparkSession, source_dir: str, tables: Iterable[str] = tuple(CHANGE_TABLES)
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read the change records for each given table, along with the deletion records."""
    changes = {
        table: read_extract(spark, source_dir, CHANGE_TABLES[table]) for table in tables
    }
    return changes, read_extract(spark, source_dir, DELETIONS)
