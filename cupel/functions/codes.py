"""Column expressions that map source-system codes to readable labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.conventions import UNKNOWN
from cupel.functions.text import normalized


def decode(code: Column, labels: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces; use `default` if unmapped."""
    return F.coalesce(_lookup_label(code, labels), F.lit(default))


def standardize(
    value: Column, labels: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Like `decode`, but trim and keep unmapped values; use `default` for null or blank ones."""
    return F.coalesce(_lookup_label(value, labels), trim_or_default(value, default))


def trim_or_default(text: Column, default: str = UNKNOWN) -> Column:
    """Return the trimmed string, or `default` if it is null or blank."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed).otherwise(default)


def _lookup_label(code: Column, labels: Mapping[str, str]) -> Column:
    entries = [
        F.lit(item) for key, label in labels.items() for item in (key.upper(), label)
    ]
    return F.try_element_at(F.create_map(*entries), normalized(code))
