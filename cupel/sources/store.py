"""Merge-on-read Parquet tables with incremental upserts and atomic multi-table commits.

Parquet cannot be updated in place, and a late-arriving order may affect any part of a table. Each
batch of changes is therefore written to a new folder, and readers take each key's rows from the
latest folder containing that key. One commit log file per batch records the active folders and the
job's progress. A batch is invisible until that file exists, which makes restarts and replays safe.
A store supports only one writer at a time.

Large tables are bucketed by key, so neither merge-on-read nor compaction shuffles the base data.
Only rows with hot keys are stored outside the buckets, spread across many files. A table can also
be stored unbucketed to avoid the initial shuffle; readers then exclude the changed keys with
`filter_by_keys`.
"""

import math
import posixpath
import uuid
from bisect import bisect
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.conventions import COMPRESSION
from cupel.operators.bags import union_all
from cupel.operators.joins import lookup_join, filter_by_keys
from cupel.operators.skew import (
    fits_broadcast,
    group_key,
    estimate_source_bytes,
    split_hot,
)
from cupel.schemas import Columns, to_spark_schema
from cupel.sources.buckets import read_buckets, write_buckets
from cupel.sources.files import Location
from cupel.sources.literals import create_empty_df
from cupel.sources.scratch import create_scratch_folder, scratch_scope

# Change folders are merged into one when their count exceeds MAX_CHANGE_FOLDERS. If the base data
# is less than _WORTH_REWRITING times their size, the whole table is compacted instead.
MAX_CHANGE_FOLDERS, _WORTH_REWRITING = 32, 4

# Tiered compaction: this many appended folders in one tier are merged into one in the next tier.
APPENDS_PER_MERGE = 16

_MIN_BUCKET_BYTES = 1 << 20

# Folder and log file names start with the batch number, zero-padded to this many digits.
_SEQUENCE_DIGITS = 8
_FOLDER_KINDS = ("bucketed", "rows", "changes")
_CHANGE_METADATA_COLUMNS = {"_change_no": "int", "_removed": "boolean"}


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A table definition for a store. Upserts match on `keys`, which may be non-unique or null."""

    name: str
    columns: Columns
    keys: tuple[str, ...] = ()


class State:
    """A snapshot of a store's tables and job progress as of one batch."""

    def __init__(
        self, root: Location, number: int, progress: dict[str, Any], folders: dict
    ):
        self.root = root
        self.number = number
        self.progress = progress
        self.folders = folders

    def has(self, table: StoredTable) -> bool:
        """Return whether the table has ever been written."""
        return any(self._folders_of(table)[kind] for kind in _FOLDER_KINDS)

    def is_unchanged(self, table: StoredTable, previous_state: "State") -> bool:
        """Return whether the table has had no writes since `previous_state`."""
        current = self._folders_of(table)
        previous = previous_state._folders_of(table)
        return all(current[kind] == previous[kind] for kind in _FOLDER_KINDS)

    def read(self, table: StoredTable) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written."""
        return union_all(df for df in self._parts(table) if df is not None)

    def added_to_stored(
        self, table: StoredTable, increments_df: DataFrame
    ) -> DataFrame:
        """Return the stored sums plus `increments_df`, for the affected keys only."""
        keys_df = increments_df.select(*table.keys).distinct()
        stored_df = lookup_join(
            self.read(table), keys_df, table.keys, "left_semi", match_nulls=True
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in table.columns if name not in table.keys
        )
        return stored_df.unionByName(increments_df).groupBy(*table.keys).agg(*sum_exprs)

    def _parts(self, table: StoredTable) -> tuple[DataFrame | None, DataFrame]:
        """Return the current bucketed rows (None if there are no buckets) and unbucketed rows."""
        folders = self._folders_of(table)
        bucketed = (
            self._scan(folders["bucketed"], table.columns)
            if folders["bucketed"]
            else None
        )
        base_df = self._scan(folders["rows"], table.columns)
        if not folders["changes"]:
            return bucketed, base_df
        changed_keys_df, latest_changes_df = self._latest_changes(table)
        join_keys_df = changed_keys_df.select(group_key(table.keys).alias("_key"))
        if bucketed is not None and fits_broadcast(join_keys_df):
            is_changed = group_key(table.keys) == F.col("_key")
            bucketed = bucketed.join(F.broadcast(join_keys_df), is_changed, "left_anti")
        elif bucketed is not None:
            (folder,), count = folders["bucketed"], folders["buckets"]
            schema = _with_key(table, bucketed).schema
            keyed_df = read_buckets(self.root / folder, schema, "_key", count)
            copartitioned_keys_df = join_keys_df.repartition(count, "_key")
            bucketed = keyed_df.join(copartitioned_keys_df, "_key", "left_anti").drop(
                "_key"
            )
        unbucketed = latest_changes_df.filter(~F.col("_removed")).select(*table.columns)
        if folders["rows"]:
            unbucketed = unbucketed.union(
                filter_by_keys(
                    base_df, changed_keys_df, table.keys, "left_anti", match_nulls=True
                )
            )
        return bucketed, unbucketed

    def _latest_changes(self, table: StoredTable) -> tuple[DataFrame, DataFrame]:
        """Return the changed keys and the latest rows or tombstone for each key."""
        folders = self._folders_of(table)["changes"]
        changes_df = self._scan(folders, {**table.columns, **_CHANGE_METADATA_COLUMNS})
        changed_keys_df = changes_df.groupBy(*table.keys).agg(
            F.max("_change_no").alias("_newest")
        )
        if len(folders) == 1:
            return changed_keys_df, changes_df
        joined_df = lookup_join(
            changes_df, changed_keys_df, table.keys, "inner", match_nulls=True
        )
        return changed_keys_df, joined_df.filter(
            F.col("_change_no") == F.col("_newest")
        ).drop("_newest")

    def _folders_of(self, table: StoredTable) -> dict[str, Any]:
        folders = self.folders.setdefault(table.name, {})
        for kind in _FOLDER_KINDS:
            folders.setdefault(kind, [])
        return folders

    def _scan(self, folders: list[str], columns: Columns) -> DataFrame:
        spark = self.root.spark
        if not folders:
            return create_empty_df(spark, columns)
        paths = ((self.root / folder).path for folder in folders)
        return spark.read.schema(to_spark_schema(columns)).parquet(*paths)


class Batch(State):
    """An uncommitted state with read-your-writes semantics."""

    def snapshot(self) -> State:
        """Return a snapshot of the current state that is unaffected by later writes."""
        return State(
            self.root, self.number, deepcopy(self.progress), deepcopy(self.folders)
        )

    def append(self, table: StoredTable, rows: DataFrame) -> DataFrame:
        """Append rows to a table without keys and return them as read back from storage."""
        if table.keys:
            raise ValueError(f"{table.name} has keys; use upsert")
        folders = self._folders_of(table)
        folder = self._write(table, rows.select(*table.columns))
        folders["rows"].append(folder)
        # Tiered compaction keeps the folder count and write amplification logarithmic.
        folders["appends"] = tier_appends = folders.get("appends", 0) + 1
        while tier_appends % APPENDS_PER_MERGE == 0:
            tier_df = self._scan(folders["rows"][-APPENDS_PER_MERGE:], table.columns)
            folders["rows"][-APPENDS_PER_MERGE:] = [self._write(table, tier_df)]
            tier_appends //= APPENDS_PER_MERGE
        return self._scan([folder], table.columns)

    def replace(self, table: StoredTable, rows: DataFrame) -> None:
        """Overwrite a table without bucketing or repartitioning the rows."""
        self.folders[table.name] = {
            "rows": [self._write(table, rows.select(*table.columns))]
        }

    def adopt(self, table: StoredTable, folder: Location) -> None:
        """Register a Parquet folder on the store's file system as a table's data, without copying.

        Missing columns are read as null. The files must not change while the store is in use;
        the store never modifies them or lists them as unused.
        """
        relative_path = posixpath.relpath(
            folder.absolute().path, self.root.absolute().path
        )
        self.folders[table.name] = {"rows": [relative_path]}

    def replace_in_buckets(self, table: StoredTable, rows: DataFrame) -> None:
        """Overwrite a keyed table and bucket it for later upserts, at the cost of one shuffle."""
        self._fill_buckets(
            table, None, rows.select(*table.columns), _get_bucket_count(rows)
        )

    def upsert(
        self, table: StoredTable, rows: DataFrame, removed: DataFrame | None = None
    ) -> DataFrame:
        """Delete all rows matching a key in `rows` or `removed`, then insert and return `rows`."""
        changes_df = rows.select(*table.columns, F.lit(False).alias("_removed"))
        if removed is not None:
            tombstones_df = removed.select(*table.keys, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        folders = self._folders_of(table)["changes"]
        folder = self._write(
            table, changes_df.withColumn("_change_no", F.lit(len(folders)))
        )
        folders.append(folder)
        if len(folders) > MAX_CHANGE_FOLDERS:
            self._merge_changes(table)
        written_df = self._scan([folder], {**table.columns, **_CHANGE_METADATA_COLUMNS})
        return written_df.filter(~F.col("_removed")).select(*table.columns)

    def remove(self, table: StoredTable, keys_df: DataFrame) -> None:
        """Delete all rows matching the given keys."""
        self.upsert(
            table, create_empty_df(keys_df.sparkSession, table.columns), removed=keys_df
        )

    def compact(self, table: StoredTable) -> None:
        """Merge a table's changes into its base data so that reads do not require a join."""
        bucketed, unbucketed = self._parts(table)
        count = self._folders_of(table).get("buckets", 0)
        if _get_bucket_count(self._files(table, *_FOLDER_KINDS)) > 2 * count:
            self.replace_in_buckets(
                table, unbucketed if bucketed is None else bucketed.union(unbucketed)
            )
        else:
            self._fill_buckets(table, bucketed, unbucketed, count)

    def _merge_changes(self, table: StoredTable) -> None:
        base_df = self._files(table, "bucketed", "rows")
        changes_df = self._files(table, "changes")
        if estimate_source_bytes(base_df) < _WORTH_REWRITING * estimate_source_bytes(
            changes_df
        ):
            self.compact(table)
        else:
            merged_df = self._latest_changes(table)[1].withColumn(
                "_change_no", F.lit(0)
            )
            self._folders_of(table)["changes"] = [self._write(table, merged_df)]

    def _files(self, table: StoredTable, *kinds: str) -> DataFrame:
        folders = self._folders_of(table)
        return self._scan(
            [folder for kind in kinds for folder in folders[kind]], table.columns
        )

    def _fill_buckets(
        self,
        table: StoredTable,
        bucketed: DataFrame | None,
        unbucketed: DataFrame,
        count: int,
    ) -> None:
        """Rewrite a table into `count` buckets, repartitioning only the unbucketed rows."""
        regular_df, hot_df = split_hot(unbucketed, table.keys)
        rows = _with_key(table, regular_df).repartition(count, "_key")
        if bucketed is not None:
            rows = rows.union(_with_key(table, bucketed))
        folder = self._new_folder(table)
        write_buckets(rows, self.root / folder, "_key", count)
        hot_folders = [] if hot_df is None else [self._write(table, hot_df)]
        self.folders[table.name] = {
            "bucketed": [folder],
            "buckets": count,
            "rows": hot_folders,
        }

    def _write(self, table: StoredTable, rows: DataFrame) -> str:
        folder = self._new_folder(table)
        rows.write.parquet((self.root / folder).path, compression=COMPRESSION)
        return folder

    def _new_folder(self, table: StoredTable) -> str:
        return f"tables/{table.name}/{self.number:0{_SEQUENCE_DIGITS}}-{uuid.uuid4().hex[:8]}"


class Store:
    """A set of tables under `root`, maintained by a single incremental or streaming job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._log = self.root / "batches"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store that is deleted on application exit."""
        return cls(spark, create_scratch_folder(spark).path)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Store":
        """Open the store under `root`, or create a scratch store if no root is given."""
        return cls(spark, root) if root else cls.scratch(spark)

    def state(self, number: int | None = None) -> State:
        """Return the state after batch `number` (1-based, default latest). 0 is the empty state."""
        if number is None:
            number = self._last_number()
        if number == 0:
            return State(self.root, 0, {}, {})
        return State(self.root, number, **self._log.read_json(_log_name(number)))

    def read(self, table: StoredTable) -> DataFrame:
        """Read a table's latest snapshot. Later batches do not affect the returned DataFrame."""
        return self.state().read(table)

    @contextmanager
    def batch(self) -> Iterator[Batch]:
        """Commit all writes in the `with` block atomically. Nothing is committed on error.

        DataFrames materialized within the block are released on exit, so scratch data does not
        accumulate in a long-running stream.
        """
        last_state = self.state()
        batch = Batch(
            self.root, last_state.number + 1, last_state.progress, last_state.folders
        )
        with scratch_scope():
            yield batch
        log_entry = {"progress": batch.progress, "folders": batch.folders}
        self._log.add_json(_log_name(batch.number), log_entry)

    def unused_folders(self, keep: Iterable[int] = ()) -> list[str]:
        """List the folders a retention job can delete while leaving the states in `keep` readable.

        Folders of the current state, or of a batch that may still be running, are never listed.
        """
        current_state = self.state()
        referenced = {
            folder
            for state in (current_state, *map(self.state, keep))
            for folders in state.folders.values()
            for kind in _FOLDER_KINDS
            for folder in folders.get(kind, [])
        }
        tables_root = self.root / "tables"
        candidates = (
            f"tables/{table_name}/{folder_name}"
            for table_name in tables_root.names()
            for folder_name in (tables_root / table_name).names()
            if int(folder_name[:_SEQUENCE_DIGITS]) <= current_state.number
        )
        return [
            (self.root / folder).path
            for folder in candidates
            if folder not in referenced
        ]

    def _last_number(self) -> int:
        """Find the last committed batch number using exponential search.

        Batch numbers are contiguous, so there is no need to list the whole commit log.
        """

        def is_missing(number: int) -> bool:
            return not (self._log / _log_name(number)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect(range(1, upper_bound), False, upper_bound // 2, key=is_missing)


def _with_key(table: StoredTable, rows: DataFrame) -> DataFrame:
    return rows.withColumn("_key", group_key(table.keys))


def _get_bucket_count(rows: DataFrame) -> int:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        2,
        min(num_partitions, math.ceil(estimate_source_bytes(rows) / _MIN_BUCKET_BYTES)),
    )


def _log_name(number: int) -> str:
    return f"{number:0{_SEQUENCE_DIGITS}}.json"
