"""Helpers that build small DataFrames from literal values without starting Python workers."""

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.schemas import Columns, to_spark_schema, to_spark_type


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    null_exprs = (
        f"CAST(NULL AS {to_spark_type(dtype)}) AS {name}"
        for name, dtype in columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from tuples of values in column order."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, columns)
    return spark.createDataFrame(
        pa.Table.from_pylist(records), to_spark_schema(columns)
    )


def create_date_range(
    spark: SparkSession, start: date, end: date, col_name: str
) -> DataFrame:
    """Create a DataFrame with one row per day from `start` to `end`, inclusive."""
    days_df = spark.range(0, (end - start).days + 1, numPartitions=1)
    return days_df.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(col_name)
    )
