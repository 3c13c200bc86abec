"""Column expressions for dates."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.errors import raise_value_error


def int_to_date(date_int: Column, strict: bool = False) -> Column:
    """Convert a yyyyMMdd integer to a date, returning null unless it has eight digits.

    Invalid eight-digit dates, like 20230230, also return null, or raise an error in strict mode.
    Extracting the date parts arithmetically is about twice as fast as string parsing.
    """
    year, month, day = (
        F.call_function("div", date_int, F.lit(divisor)) for divisor in (10_000, 100, 1)
    )
    midnight = [F.lit(0)] * 3
    parsed = F.try_make_timestamp_ntz(year, month % 100, day % 100, *midnight).cast(
        "date"
    )
    if strict:
        parsed = F.coalesce(parsed, raise_value_error(date_int, "is not a real day"))
    return F.when(date_int.between(10_000_000, 99_999_999), parsed)


def date_to_int(date_col: Column) -> Column:
    """Convert a date to a yyyyMMdd integer."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def null_if_future(date_col: Column, as_of: date | None = None) -> Column:
    """Replace dates after `as_of` (default: the current date) with null."""
    return F.when(date_col <= (F.lit(as_of) if as_of else F.current_date()), date_col)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def age_in_years(birthdate: Column, as_of: Column) -> Column:
    """Compute age in whole years. A 29 February birthday falls on 1 March in non-leap years."""
    return F.floor((date_to_int(as_of) - date_to_int(birthdate)) / 10000).cast("int")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal, independent of the session and system time zones."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
