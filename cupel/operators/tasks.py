"""Scale the task count with the input so that task size stays constant."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from cupel.operators.skew import estimate_source_bytes
from cupel.session import overridden
from cupel.sources.scratch import materialize

# Target stored bytes per task. Tasks grow beyond this once the task count reaches its cap.
TASK_BYTES, _MOST_TASKS = 8 << 20, 10_000


def materialize_in_small_tasks(df: DataFrame) -> DataFrame:
    """Materialize a small result that requires a high-cardinality aggregation."""
    with use_small_tasks(df):
        return materialize(df)


def use_small_tasks(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that limits task size while writing a high-cardinality aggregation.

    Spark sizes tasks by compressed bytes, but nearly unique values take dozens of times more space
    in a hash table or sort. Within the context, larger inputs get more tasks instead of larger
    ones, in both scans and post-shuffle stages. The session config is restored on exit.
    """
    spark = df.sparkSession
    size = estimate_source_bytes(df)
    task_size = max(TASK_BYTES, size // _MOST_TASKS)
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / task_size)
    )
    overrides = {
        "spark.sql.files.maxPartitionBytes": str(task_size),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES // 2),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(TASK_BYTES // 8),
    }
    return overridden(spark, overrides)
