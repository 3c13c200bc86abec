"""Helpers shared by the tests."""

import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cupel.schemas import EXTRACT_SCHEMAS, Columns, to_spark_type
from cupel.sources.files import Location

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(rows: Iterable[Sequence], columns: Columns | str) -> pa.Table:
    """Build an Arrow table from rows. `columns` is a mapping or DDL like "id int, name string"."""
    if isinstance(columns, str):
        columns = dict(column.split() for column in columns.split(","))
    schema = pa.schema(
        {name: _ARROW_TYPES[to_spark_type(dtype)] for name, dtype in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns | str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, columns))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def write_extracts(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write each extract to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in EXTRACT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), columns),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_feed_files(folder: Path, feed_lines: Iterable[Sequence]) -> str:
    """Write archived feed lines as CSV files, one folder per feed. Missing lines are left blank."""
    lines_by_path = defaultdict(dict)
    for _, feed, file_id, line_no, text in feed_lines:
        lines_by_path[folder / feed / f"{file_id}.csv"][line_no] = text
    for path, lines in lines_by_path.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        ordered_lines = (
            lines.get(line_no) or "" for line_no in range(1, max(lines) + 1)
        )
        path.write_text("\n".join(ordered_lines), encoding="utf-8")
    return str(folder)


def unique_prefix() -> str:
    return f"test_{uuid.uuid4().hex}_"


def fail_before_commit() -> AbstractContextManager:
    """Make a batch fail after its rows are written but before it is committed."""
    return patch.object(
        Location, "add_json", side_effect=OSError("stopped for the test")
    )


def run_sql(source: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB over a folder of extracts."""
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    result_df: DataFrame, source: str, sql: str, ignored_columns: Collection[str] = ()
) -> None:
    """Assert that column names, types and rows match the DuckDB query result.

    Use `ignored_columns` to exclude result columns that have no fixed expected value.
    """
    actual = result_df.drop(*ignored_columns).toArrow()
    expected = run_sql(source, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = _to_rounded_multiset(actual)
    expected_rows = _to_rounded_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"extra: {extra[:5]}\nmissing: {missing[:5]}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_subplans(df: DataFrame) -> list[str]:
    """Return the physical subplan rooted at each topmost Exchange node."""
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    subplans = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            subplans.append(node.toString())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return subplans


def _to_rounded_multiset(table: pa.Table) -> Counter:
    columns = (
        [
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in values
        ]
        for values in table.to_pydict().values()
    )
    return Counter(zip(*columns, strict=True))
