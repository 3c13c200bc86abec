"""Bucketed Parquet folders that can be joined on the bucket column without a shuffle.

Spark keeps bucketing metadata only in its catalog, so each folder is registered as a table just
long enough to write it or plan its scan. The table is external, so dropping it keeps the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.conventions import COMPRESSION
from cupel.sources.files import Location


def write_buckets(
    df: DataFrame, folder: Location, bucket_col: str, num_buckets: int
) -> None:
    """Write bucketed Parquet to a new folder. Each task writes one file per non-empty bucket."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = df.write.bucketBy(num_buckets, bucket_col).option(
            "path", folder.absolute().path
        )
        writer.saveAsTable(table_name, "parquet", compression=COMPRESSION)


def read_buckets(
    folder: Location, schema: StructType, bucket_col: str, num_buckets: int
) -> DataFrame:
    """Read a folder written by `write_buckets`. The bucket column and count must match."""
    with _temp_table_name(folder.spark) as table_name:
        schema_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        )
        folder.spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet CLUSTERED BY ({bucket_col}) "
            f"INTO {num_buckets} BUCKETS LOCATION {folder.absolute().sql_text}"
        )
        return folder.spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"cupel_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
