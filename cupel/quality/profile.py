"""Data profiling of raw tables, used to develop and revise cleansing rules."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.measures import sum_or_zero
from cupel.functions.text import is_padded, shape
from cupel.operators.bags import union_all
from cupel.operators.tasks import materialize_in_small_tasks
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from cupel.sources.literals import create_literal_df

TEXT_KEYS = {
    CUSTOMERS: ["cst_key"],
    PRODUCTS: ["prd_key"],
    SALES: ["sls_ord_num", "sls_prd_key"],
    DEMOGRAPHICS: ["cid"],
    LOCATIONS: ["cid"],
    CATEGORIES: ["id"],
}

_COLUMN_ID_SCHEMA = {"table_name": "string", "column_name": "string"}


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: null count, exact distinct count, min/max, padding and max length."""
    columns_by_type = defaultdict(lambda: defaultdict(list))
    for table, df in tables.items():
        for name, dtype in df.dtypes:
            columns_by_type[dtype][table].append(name)
    profiles = (
        _profile_columns(tables, columns, dtype)
        for dtype, columns in columns_by_type.items()
    )
    return materialize_in_small_tasks(union_all(profiles))


def key_formats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and distinct counts and an example per string key and pattern (e.g. AA-999)."""
    return materialize_in_small_tasks(
        value_counts(tables, TEXT_KEYS)
        .groupBy(*_COLUMN_ID_SCHEMA, shape(F.col("value")).alias("shape"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").alias("example"),
        )
    )


def value_counts(
    tables: Mapping[str, DataFrame], columns: Mapping[str, list[str]]
) -> DataFrame:
    """Return the `count` of each `value` per table and column. Columns must share a data type."""
    unpivoted_df = union_all(
        tables[table]
        .unpivot([], names, "column_name", "value")
        .withColumn("table_name", F.lit(table))
        for table, names in columns.items()
    )
    return unpivoted_df.groupBy(*_COLUMN_ID_SCHEMA, "value").count()


def _profile_columns(
    tables: Mapping[str, DataFrame], columns: Mapping[str, list[str]], dtype: str
) -> DataFrame:
    counts_df = value_counts(tables, columns)
    # Add placeholder rows with null counts so columns of empty tables still appear in the result.
    column_ids = [(table, name) for table, names in columns.items() for name in names]
    placeholders_df = create_literal_df(
        counts_df.sparkSession, column_ids, _COLUMN_ID_SCHEMA
    )
    value = F.col("value")
    padded_count = F.lit(None).cast("bigint")
    max_length = F.lit(None).cast("int")
    if dtype == "string":
        padded_count = sum_or_zero(F.when(is_padded(value), F.col("count")))
        max_length = F.max(F.length(value))
    return (
        counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy(*_COLUMN_ID_SCHEMA)
        .agg(
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(F.when(value.isNull(), F.col("count"))).alias("null_count"),
            F.count(value).alias("distinct_count"),
            _as_text(F.min(value), dtype).alias("min_value"),
            _as_text(F.max(value), dtype).alias("max_value"),
            padded_count.alias("padded_count"),
            max_length.alias("max_length"),
        )
    )


def _as_text(value: Column, dtype: str) -> Column:
    text = value.cast("string")
    return F.substring_index(text, ".", 1) if dtype.startswith("timestamp") else text
