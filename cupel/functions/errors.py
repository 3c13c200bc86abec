"""Raise errors from within column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def raise_value_error(value: Column, message: str) -> Column:
    """Build an expression that fails with the value and `message`, regardless of ANSI mode."""
    return F.raise_error(F.concat(value.cast("string"), F.lit(f" {message}")))
