"""Readers for CSV feeds: unquoted, comma-separated files with a header line.

Files are read as text and parsed with Spark SQL functions. Spark's CSV reader is unsuitable because
it skips blank lines before the header, parses numbers and dates leniently, and cannot report which
column of a malformed line is invalid.

Files are scanned once, and large files remain split across tasks. Each task reads a single input
split and numbers its lines, which is enough to identify the header. File-level line numbers for
later splits are computed afterwards, and only where needed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.functions.fields import convert_fields, first_parse_error
from cupel.operators.joins import lookup_join
from cupel.operators.projection import with_columns_once
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    RAW_SCHEMAS,
    SALES,
    Columns,
)
from cupel.sources.files import Location

# Relative paths of the single-file table exports from the CRM and the ERP.
EXPORT_FILES = {
    CUSTOMERS: "source_crm/cust_info.csv",
    PRODUCTS: "source_crm/prd_info.csv",
    SALES: "source_crm/sales_details.csv",
    DEMOGRAPHICS: "source_erp/CUST_AZ12.csv",
    LOCATIONS: "source_erp/LOC_A101.csv",
    CATEGORIES: "source_erp/PX_CAT_G1V2.csv",
}

# Columns that identify the input split in which a line starts.
SPLIT_KEYS = ["file_path", "split_start"]

REJECTED_LINES: Columns = {
    "file_path": "string",
    "line_no": "bigint",
    "line_text": "string",
    "reason": "string",
    "bad_column": "string",
    "split_start": "bigint",
    "position": "bigint",
}


def read_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Read and validate a feed's export file in `source_dir`, falling back to its folder there."""
    export_file = Location(spark, source_dir) / EXPORT_FILES[feed]
    path = export_file.path if export_file.exists() else f"{source_dir}/{feed}"
    return validate_lines(read_lines(spark, path), feed)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, folder or glob, with their source file and position."""
    return with_source_position(
        create_split_reader_session(spark).read.text(path, recursiveFileLookup=True)
    )


def create_split_reader_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config, except that each task reads at most one split."""
    reader_session = spark.newSession()
    inherited_conf = reader_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value and spark.conf.isModifiable(key):
            reader_session.conf.set(key, value)
    # Spark packs splits into a task until their size plus open cost reaches the partition limit.
    max_partition_bytes = reader_session.conf.get("spark.sql.files.maxPartitionBytes")
    reader_session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    reader_session.conf.unset("spark.sql.files.maxPartitionNum")
    return reader_session


def with_source_position(text_df: DataFrame) -> DataFrame:
    """Return each `line_text` with its input split and its `position` within that split.

    The input must be read with a session from `create_split_reader_session`. `line_no` equals
    `position` in a file's first split and is null in later splits.
    """
    # The lower 33 bits of this ID hold the row index within the partition.
    position = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        position.alias("position"),
        F.col("value").alias("line_text"),
    ).withColumn("line_no", F.when(F.col("split_start") == 0, F.col("position")))


def number_lines(lines_df: DataFrame, non_header_df: DataFrame) -> DataFrame:
    """Fill in missing `line_no` values, given the split keys of every non-header line."""
    running_total = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    counts_df = non_header_df.groupBy(*SPLIT_KEYS).count()
    offsets_df = counts_df.select(
        *SPLIT_KEYS, (1 + running_total - F.col("count")).alias("_before")
    )
    line_no = F.coalesce("line_no", F.col("_before") + F.col("position"))
    return (
        lookup_join(lines_df, offsets_df, SPLIT_KEYS)
        .withColumn("line_no", line_no)
        .drop("_before")
    )


def follows_header() -> Column:
    return ~F.col("line_no").eqNullSafe(1)


def is_data_line() -> Column:
    """Return a predicate that matches non-blank lines after the header."""
    return follows_header() & (F.trim("line_text") != "")


def parse_lines(lines_df: DataFrame, feed: str) -> DataFrame:
    """Add the feed's typed columns, plus `reason` and `bad_column` for malformed lines."""
    columns = RAW_SCHEMAS[feed]
    fields = F.col("_fields")
    fields_df = lines_df.withColumn("_fields", F.split("line_text", ","))
    typed_df = with_columns_once(fields_df, convert_fields(fields, columns))
    error = first_parse_error(fields, columns, {name: F.col(name) for name in columns})
    return typed_df.withColumn("_fault", error).select(
        *lines_df.columns, *columns, "_fault.*"
    )


def validate_lines(lines_df: DataFrame, feed: str) -> DataFrame:
    """Parse non-header lines and add an `accepted` flag, which is null for blank lines."""
    parsed_df = parse_lines(lines_df.filter(follows_header()), feed)
    return parsed_df.withColumn("accepted", F.when(is_data_line(), F.isnull("reason")))
