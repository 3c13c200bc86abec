"""Exceptions caused by invalid data, as opposed to code or cluster failures."""


class DataError(Exception):
    """Raised when data violates a load constraint."""

    # Standard SQLSTATE code for a data exception.
    sql_state = "22000"


class TextTooLongError(DataError):
    """Raised when a string exceeds its column's declared length."""

    sql_state = "22001"


class VerificationError(DataError):
    """Raised when a stored gold table fails the data model's integrity checks."""
