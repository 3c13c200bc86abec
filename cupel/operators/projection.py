"""Projections that avoid re-evaluating expensive column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that are evaluated once per row, regardless of downstream use.

    After `withColumns`, Spark inlines a column's expression into every filter that references it.
    That repeats the work and can make the generated code too large for the JVM to compile. Emitting
    the values through a generator prevents this predicate pushdown.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))
