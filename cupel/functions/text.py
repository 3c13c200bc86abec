"""Column expressions for strings and string keys. Only U+0020 counts as a space."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(text: Column) -> Column:
    """Trim and uppercase a code for comparison."""
    return F.upper(F.trim(text))


def key_prefix(key: Column, width: int = 5) -> Column:
    """Return the first `width` characters of a composite key, replacing dashes with underscores."""
    return F.replace(F.substring(key, 1, width), F.lit("-"), F.lit("_"))


def key_suffix(key: Column, start: int = 7) -> Column:
    """Return the substring from position `start`, capped at the length of the right-trimmed key."""
    return key.substr(F.lit(start), F.length(F.rtrim(key)))


def strip_prefix(key: Column, prefix: str, ignore_case: bool = True) -> Column:
    """Remove one leading `prefix` from the key, if present."""
    head = F.substring(key, 1, len(prefix))
    has_prefix = F.upper(head) == prefix.upper() if ignore_case else head == prefix
    return F.when(has_prefix, key_suffix(key, len(prefix) + 1)).otherwise(key)


def strip_separator(key: Column, separator: str = "-") -> Column:
    """Trim the key and remove every occurrence of `separator`."""
    return F.replace(F.trim(key), F.lit(separator), F.lit(""))


def has_leading_space(text: Column) -> Column:
    """Check whether the string starts with a space and is not blank."""
    return text.startswith(" ") & (F.trim(text) != "")


def has_trailing_space(text: Column) -> Column:
    """Check whether the string ends with a space. Space-only strings also match."""
    return text.endswith(" ")


def is_padded(text: Column) -> Column:
    """Check whether the string starts or ends with a space."""
    return text.startswith(" ") | text.endswith(" ")


def shape(text: Column) -> Column:
    """Return the string's format mask: ASCII uppercase maps to A, lowercase to a, digits to 9."""
    return F.translate(
        text,
        string.ascii_uppercase + string.ascii_lowercase + string.digits,
        "A" * 26 + "a" * 26 + "9" * 10,
    )


def join_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
