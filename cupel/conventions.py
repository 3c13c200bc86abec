"""Business constants shared by every layer."""

from datetime import date

# Placeholder for missing or unrecognized values.
UNKNOWN = "n/a"

# Date range covered by the warehouse, and the default as-of date for reports.
PERIOD_START = date(2020, 1, 1)
PERIOD_END = date(2024, 12, 31)
AS_OF = date(2025, 1, 1)

# Earlier birthdates are treated as placeholders or data entry errors.
EARLIEST_BIRTHDATE = date(1924, 1, 1)

# Parquet codec for persistent tables. Produces smaller files than Spark's default.
COMPRESSION = "zstd"
