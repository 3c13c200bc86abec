"""Scratch storage for intermediate results, in the shared folder set by `spark.checkpoint.dir`."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.session import overridden
from cupel.sources.files import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each DataFrame returned by `materialize` to its folder. `release` deletes only these folders.
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_MATERIALIZED_IN_SCOPE: ContextVar[list[DataFrame]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty folder accessible to all executors. It is deleted on application exit."""
    folder = Location(spark, _shared_root(spark)) / f"cupel-{uuid.uuid4().hex}"
    fs, path = folder.resolve()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def draft_folder(parent: Location) -> Iterator[Location]:
    """Yield a unique staging location under `parent` and delete it recursively on exit."""
    staging_folder = parent / uuid.uuid4().hex
    try:
        yield staging_folder
    finally:
        _delete_folder(staging_folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the Parquet copy
    supports column pruning and gives the optimizer actual size statistics.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.parquet((folder / "rows").path)
    materialized_df = spark.read.schema(df.schema).parquet((folder / "rows").path)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    _MATERIALIZED_IN_SCOPE.get([]).append(materialized_df)
    return materialized_df


def materialize_with_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df`, counting all rows, or those matching `condition`, during the write."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized_df = materialize(df.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that are no longer needed. Others are ignored."""
    for df in dfs:
        if folder := _MATERIALIZED_FOLDERS.pop(df, None):
            _delete_folder(folder)


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Track the DataFrames materialized within the block and release them on exit."""
    tracked_dfs: list[DataFrame] = []
    token = _MATERIALIZED_IN_SCOPE.set(tracked_dfs)
    try:
        yield tracked_dfs
    finally:
        _MATERIALIZED_IN_SCOPE.reset(token)
        release(*tracked_dfs)


def self_cleaning(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a multi-step job to materialize its result and delete intermediate and shuffle files."""

    @functools.wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with overridden(
            df.sparkSession, {_SHUFFLE_CLEANUP: "true"}
        ), scratch_scope() as tracked_dfs:
            result_df = materialize(job(df, *args, **kwargs))
            tracked_dfs.pop()
        _MATERIALIZED_IN_SCOPE.get([]).append(result_df)
        return result_df

    return wrapper


def _delete_folder(temp_folder: Location) -> None:
    fs, path = temp_folder.resolve()
    fs.delete(path, True)


def _shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
    return spark.sparkContext.getCheckpointDir()
