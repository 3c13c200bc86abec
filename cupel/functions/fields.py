"""Strict conversion of CSV fields to their declared types."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.schemas import TEXT, TEXT_WIDTH, Columns

# Spark's casts accept padding, partial dates and trailing text, so validate the format first.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN}( {_TIME_PATTERN})?",
}

# Error reason reported when a field fails conversion, by declared type.
PARSE_ERROR_REASONS = {
    "int": "bad_integer",
    "bigint": "bad_integer",
    "date": "bad_date",
    "timestamp_ntz": "bad_date",
    TEXT: "too_long",
}


def convert_field(field: Column, data_type: str) -> Column:
    """Cast a field to `data_type`, returning null if it is empty or invalid for that type."""
    if data_type == TEXT:
        return F.when((field != "") & (F.length(field) <= TEXT_WIDTH), field)
    return F.when(
        field.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), field.try_cast(data_type)
    )


def convert_fields(fields: Column, schema: Columns) -> dict[str, Column]:
    """Convert an array of fields to typed columns, matching them to `schema` by position."""
    return {
        name: convert_field(F.get(fields, index), data_type)
        for index, (name, data_type) in enumerate(schema.items())
    }


def first_parse_error(
    fields: Column, schema: Columns, parsed_values: Mapping[str, Column]
) -> Column:
    """Return the leftmost parse error as a (`reason`, `bad_column`) struct, or null if none."""

    def build_error(reason: str, column: str | None = None) -> Column:
        bad_column = F.lit(column).cast("string")
        return F.struct(F.lit(reason).alias("reason"), bad_column.alias("bad_column"))

    field_errors = (
        F.when(
            parsed_values[name].isNull() & (F.get(fields, index) != ""),
            build_error(PARSE_ERROR_REASONS[data_type], name),
        )
        for index, (name, data_type) in enumerate(schema.items())
    )
    field_count_error = F.when(
        F.size(fields) != len(schema), build_error("field_count")
    )
    return field_count_error.otherwise(F.coalesce(*field_errors))
