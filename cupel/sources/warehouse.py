"""Parquet tables stored under one root folder and registered in the Spark catalog by layer.

New data is written to a staging folder and replaces the existing data only once the write succeeds.
A failed write therefore leaves the table unchanged, and new rows can be derived from the old ones.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from itertools import starmap
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.conventions import COMPRESSION
from cupel.errors import TextTooLongError
from cupel.operators.bags import union_all
from cupel.schemas import (
    CLEAN_SCHEMAS,
    LOAD_TIMESTAMP_COLUMN,
    RAW_SCHEMAS,
    TEXT,
    TEXT_WIDTH,
    Columns,
    to_spark_type,
)
from cupel.sources.feeds import REJECTED_LINES
from cupel.sources.files import Location
from cupel.sources.literals import create_empty_df
from cupel.sources.scratch import draft_folder, create_scratch_folder

LAYERS = ("bronze", "silver", "gold")

# Separate namespace for logs, quarantined rows and check results.
AUDIT = "audit"

# Called after staging completes, just before a table is replaced. The hook may block, or raise to
# abort the replacement.
BEFORE_REPLACE_HOOK: ContextVar[Callable[[], None]] = ContextVar("before_replacing")


@dataclass(frozen=True)
class Table:
    """A table definition. `folder` is relative to the root and defaults to `<layer>/<name>`."""

    layer: str
    name: str
    columns: Columns
    folder: str | None = None


@dataclass(frozen=True)
class TableWithQuarantine:
    """A table and its quarantine table, written together as two partitions of one folder."""

    layer: str
    name: str
    columns: Columns
    quarantine_columns: Columns

    @property
    def folder(self) -> str:
        return f"{self.layer}/{self.name}"

    @property
    def accepted(self) -> Table:
        return Table(
            self.layer, self.name, self.columns, f"{self.folder}/accepted=true"
        )

    @property
    def quarantine(self) -> Table:
        name = f"{self.name}_rejected"
        return Table(
            AUDIT, name, self.quarantine_columns, f"{self.folder}/accepted=false"
        )


FEEDS = {
    name: TableWithQuarantine("bronze", name, RAW_SCHEMAS[name], REJECTED_LINES)
    for name in RAW_SCHEMAS
}
BRONZE = {name: feed.accepted for name, feed in FEEDS.items()}
SILVER = {
    name: Table(
        "silver", name, {**CLEAN_SCHEMAS[name], LOAD_TIMESTAMP_COLUMN: "timestamp_ntz"}
    )
    for name in RAW_SCHEMAS
}


class Warehouse:
    """Manages the tables under `root`, in catalog namespaces named `<prefix><layer>`.

    Tables are registered on first use, so a new session can read data from an earlier one even
    with an in-memory catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"[a-z0-9_]*", prefix):
            raise ValueError(
                f"A prefix takes small letters, digits and underscores: {prefix!r}"
            )
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self.prefix = prefix
        self._resets = self.root / "resets"
        self._generation = len(self._resets.names())
        self._declared: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse whose files last until the application exits."""
        return cls(
            spark, create_scratch_folder(spark).path, f"scratch_{uuid.uuid4().hex}_"
        )

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Open the warehouse at `root`, or create a scratch warehouse if no root is given."""
        return cls(spark, root) if root else cls.scratch(spark)

    def initialize(self, reset: bool = False) -> None:
        """Create the layers and the bronze and silver tables. Keep existing data unless `reset`."""
        self.create_layers(reset)
        for table in (*BRONZE.values(), *SILVER.values()):
            self.declare(table)

    def create_layers(self, reset: bool = False) -> None:
        """Create the three layers, after dropping every table if `reset` is set.

        A reset switches to a new generation folder without deleting any files, so an accidental
        reset can be undone and the storage owner decides when to delete the old files.
        """
        if reset:
            for layer in (*LAYERS, AUDIT):
                self._drop_contents(self.namespace(layer))
            self._generation += 1
            self._resets.add_json(
                f"{self._generation}.json", {"generation": self._generation}
            )
            self._declared.clear()
        for layer in LAYERS:
            self.namespace(layer)

    def folder(self, path: str) -> Location:
        """Resolve `path` against the current generation's folder."""
        base_dir = (
            self.root / f"generation_{self._generation}"
            if self._generation
            else self.root
        )
        return base_dir / path

    def location(self, table: Table) -> Location:
        """Return a table's storage location."""
        return self.folder(table.folder or f"{table.layer}/{table.name}")

    def namespace(self, layer: str) -> str:
        """Create a layer's catalog namespace if needed and return its name."""
        name = self.prefix + layer
        if name not in self._declared:
            layer_dir = self.root / layer
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {layer_dir.sql_text}"
            )
            actual_path = unquote(self.spark.catalog.getDatabase(name).locationUri)
            if actual_path != layer_dir.path:
                raise ValueError(
                    f"{name} belongs to the warehouse at {actual_path}; use another prefix"
                )
            self._declared.add(name)
        return name

    def declare(self, table: Table) -> str:
        """Register a table in the catalog if needed and return its qualified name."""
        name = f"{self.namespace(table.layer)}.{table.name}"
        if name not in self._declared:
            location = self.location(table)
            location.make_folder()
            columns_ddl = ", ".join(starmap(_column_definition, table.columns.items()))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) "
                f"USING parquet LOCATION {location.sql_text}"
            )
            self._declared.add(name)
        return name

    def read(self, table: Table) -> DataFrame:
        """Read a table. The result is empty if the table has never been written."""
        return self.spark.table(self.declare(table))

    def read_all(self, tables: Iterable[Table]) -> dict[str, DataFrame]:
        """Read the given tables into a dict keyed by unqualified table name."""
        return {table.name: self.read(table) for table in tables}

    def is_unwritten(self, table: Table) -> bool:
        """Return whether a table has no files."""
        return not self.location(table).names()

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite a table and return the number of rows written.

        Columns are matched by name and the declared schema is enforced. The write fails if a value
        does not fit, including text that exceeds the length limit only by trailing spaces.
        """
        columns = table.columns.items()
        observation = Observation()
        typed_df = rows.selectExpr(
            *(f"CAST({name} AS {to_spark_type(dtype)})" for name, dtype in columns)
        )
        max_lengths = {
            name: F.max(F.length(name)).alias(name)
            for name, dtype in columns
            if dtype == TEXT
        }
        observed_df = typed_df.observe(
            observation, F.count("*").alias("_rows"), *max_lengths.values()
        )
        with self._replacing(self.location(table), table) as staging_dir:
            observed_df.write.parquet(staging_dir.path, compression=COMPRESSION)
            metrics = observation.get
            if too_long := [
                name for name in max_lengths if (metrics[name] or 0) > TEXT_WIDTH
            ]:
                raise TextTooLongError(
                    f"{too_long[0]} holds {metrics[too_long[0]]} characters, of {TEXT_WIDTH}"
                )
        return metrics["_rows"]

    def clear(self, table: Table) -> None:
        """Truncate a table."""
        empty_df = create_empty_df(self.spark, table.columns)
        empty_df.write.insertInto(self.declare(table), overwrite=True)

    def replace_screened(
        self,
        table: TableWithQuarantine,
        rows: DataFrame,
        trace_columns: Sequence[str] = (),
    ) -> tuple[int, int]:
        """Overwrite a table and its quarantine table, splitting rows on the `accepted` flag.

        Returns the accepted and rejected row counts. The quarantine columns in `trace_columns` are
        stored for every row, even if `accepted` is null, and can be read with `read_traces`.
        """
        observation = Observation()
        is_rejected = ~F.col("accepted")
        quarantine_exprs = (
            (
                name
                if name in trace_columns
                else F.when(is_rejected, F.col(name)).alias(name)
            )
            for name in table.quarantine_columns
            if name not in table.columns
        )
        observed_df = rows.select(
            *table.columns, *quarantine_exprs, "accepted"
        ).observe(
            observation,
            F.count_if("accepted").alias("good"),
            F.count_if(is_rejected).alias("bad"),
        )
        target_tables = table.accepted, table.quarantine
        with self._replacing(self.folder(table.folder), *target_tables) as staging_dir:
            observed_df.write.partitionBy("accepted").parquet(staging_dir.path)
        return observation.get["good"], observation.get["bad"]

    def read_traces(
        self, table: TableWithQuarantine, trace_columns: Sequence[str]
    ) -> DataFrame:
        """Read `trace_columns` for all rows written by the last `replace_screened` call."""
        schema = self.read(table.quarantine).select(*trace_columns).schema
        return self.spark.read.schema(schema).parquet(self.folder(table.folder).path)

    def publish_view(self, layer: str, name: str, rows: DataFrame) -> str:
        """Materialize rows, expose them as a catalog view and return its qualified name.

        The view references a path rather than a table, so no session caches a stale file listing.
        """
        folder = self.folder(f"{layer}/views/{name}")
        view = f"{self.namespace(layer)}.{name}"
        with self._replacing(folder) as staging_dir:
            rows.write.parquet(staging_dir.path, compression=COMPRESSION)
        path = folder.path.replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`"
        )
        return view

    def list_layers(self) -> DataFrame:
        """List the layers that exist in the catalog."""
        pattern = "|".join(self.prefix + layer for layer in LAYERS)
        databases_df = self.spark.sql(f"SHOW DATABASES LIKE '{pattern}'")
        return databases_df.select(
            F.substr("namespace", F.lit(len(self.prefix) + 1)).alias("layer")
        )

    def list_columns(self, layers: Iterable[str] = LAYERS) -> DataFrame:
        """Return one row per catalog column in the given layers, with its table's row count."""
        return union_all(
            self._describe(layer, entry.tableName)
            for layer in layers
            for entry in self.spark.sql(
                f"SHOW TABLES IN {self.namespace(layer)}"
            ).collect()
            if not entry.isTemporary
        )

    @contextmanager
    def _replacing(self, folder: Location, *tables: Table) -> Iterator[Location]:
        """Yield a staging folder whose files replace those in `folder` if the block succeeds."""
        with draft_folder(self.folder("drafts")) as staging_dir:
            yield staging_dir
            BEFORE_REPLACE_HOOK.get(lambda: None)()
            if folder.names():
                # An empty partitioned overwrite clears the folder without writing a data file.
                empty_df = create_empty_df(self.spark, {"part": "int", "value": "int"})
                writer = empty_df.write.partitionBy("part").option(
                    "partitionOverwriteMode", "static"
                )
                writer.mode("overwrite").parquet(folder.path)
            folder.make_folder()
            for name in staging_dir.names():
                (staging_dir / name).move_to(folder / name)
        for table in tables:
            self.location(table).make_folder()
            self.spark.catalog.refreshTable(self.declare(table))

    def _describe(self, layer: str, name: str) -> DataFrame:
        df = self.spark.table(f"{self.namespace(layer)}.{name}")
        names, types = (F.lit(list(values)) for values in zip(*df.dtypes, strict=True))
        return (
            df.agg(F.count("*").alias("row_count"))
            .select(F.posexplode(names).alias("position", "column_name"), "row_count")
            .select(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("table_name"),
                "column_name",
                (F.col("position") + 1).alias("ordinal"),
                F.get(types, "position").alias("data_type"),
                "row_count",
            )
        )

    def _drop_contents(self, namespace: str) -> None:
        # Skip managed tables: the warehouse does not own them, and dropping one deletes its files.
        object_types = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}
        for entry in self.spark.catalog.listTables(namespace):
            if entry.tableType in object_types:
                self.spark.sql(
                    f"DROP {object_types[entry.tableType]} {namespace}.{entry.name}"
                )


def _column_definition(name: str, kind: str) -> str:
    # Default the load timestamp to the current time for SQL inserts that omit it.
    return (
        f"{name} {kind} DEFAULT localtimestamp()"
        if name == LOAD_TIMESTAMP_COLUMN
        else f"{name} {kind}"
    )
