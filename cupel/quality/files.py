"""Audits of source CSV files, based on an archive table with one row per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.fields import convert_fields, first_parse_error
from cupel.functions.text import normalized
from cupel.operators.projection import with_columns_once
from cupel.schemas import RAW_SCHEMAS
from cupel.sources.feeds import is_data_line
from cupel.sources.warehouse import AUDIT, Table

ARCHIVE_REJECTS = Table(
    AUDIT,
    "rejected_lines",
    {
        "feed": "string",
        "file_id": "bigint",
        "line_text": "string",
        "reason": "string",
        "bad_column": "string",
    },
)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def find_rejected_lines(archive_df: DataFrame) -> DataFrame:
    """Return the data lines a load would reject, with the reason and the first invalid column."""
    rejected_df = _with_parse_error(archive_df).filter(F.isnotnull("fault"))
    return rejected_df.select("*", "fault.*").select(*ARCHIVE_REJECTS.columns)


def audit_files(archive_df: DataFrame) -> DataFrame:
    """Validate each file's header against its schema and count its data and rejected lines."""
    header_fields = F.split(
        F.regexp_replace("line_text", rf"\A{_BYTE_ORDER_MARK}", ""), ","
    )
    feed_headers = F.lit(
        [[name.upper() for name in columns] for columns in RAW_SCHEMAS.values()]
    )
    expected_header = F.map_from_arrays(F.lit(list(RAW_SCHEMAS)), feed_headers)[
        F.col("feed")
    ]
    is_valid_header = (F.col("line_no") == 1) & (
        F.transform(header_fields, normalized) == expected_header
    )
    return (
        _with_parse_error(archive_df)
        .groupBy("feed", "file_id")
        .agg(
            (F.count_if(is_valid_header) > 0).alias("header_ok"),
            F.count_if(is_data_line()).alias("data_lines"),
            F.count("fault").alias("rejected_lines"),
            F.min(F.when(F.isnotnull("fault"), F.col("line_no"))).alias(
                "first_rejected"
            ),
        )
    )


def _with_parse_error(archive_df: DataFrame) -> DataFrame:
    """Validate the six feeds in a single scan, adding each data line's parse error as `fault`."""

    def get_parse_error(fields: Column) -> Column:
        return F.coalesce(
            *(
                F.when(
                    F.col("feed") == feed,
                    first_parse_error(fields, schema, convert_fields(fields, schema)),
                )
                for feed, schema in RAW_SCHEMAS.items()
            )
        )

    # Wrapping the checks in `transform` forces interpreted evaluation. With codegen, the generated
    # code is too large for the JVM to compile.
    parse_error = F.transform(F.array(F.split("line_text", ",")), get_parse_error)[0]
    lines_df = archive_df.filter(F.col("feed").isin(*RAW_SCHEMAS))
    return with_columns_once(lines_df, {"fault": F.when(is_data_line(), parse_error)})
