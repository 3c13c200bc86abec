"""Run streaming queries from a landing zone into a store with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cupel.schemas import EXTRACT_SCHEMAS, to_spark_schema
from cupel.session import overridden
from cupel.sources.store import Batch, Store

# Unbounded state outgrows the heap, so use RocksDB unless the session configures a provider.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LandingZone:
    """A folder of incoming files, with the trigger and rate limit used to read them.

    `every` is a trigger interval like "5 minutes". If unset, the stream processes the available
    files and stops. `partitions` overrides the session's shuffle partition count, which is fixed
    when a stream first starts.
    """

    folder: str
    every: str | None = None
    bytes_per_batch: int = 64 * 2**30
    partitions: int | None = None

    def read_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Stream incoming Parquet files using the schema of the named extract."""
        return (
            self._reader(spark)
            .schema(to_spark_schema(EXTRACT_SCHEMAS[name]))
            .parquet(self.folder)
        )

    def read_text(self, spark: SparkSession) -> DataFrame:
        """Stream lines from incoming text files. A file is never split across micro-batches."""
        return self._reader(spark).text(self.folder)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=self.bytes_per_batch,
            maxFileAge="36500d",
        )


def start_stream(
    stream_df: DataFrame,
    landing: LandingZone,
    store: Store,
    write_batch: Callable[[Batch, DataFrame], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_batch` within a single store batch.

    Spark replays a micro-batch if the query stopped before committing it. The store commits the
    batch ID together with the writes, so a replay writes nothing.
    """

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.state().progress.get("micro_batch", -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"The checkpoint is at batch {batch_id}, but the store at {last_batch_id}"
            )
        if batch_id == last_batch_id:
            # A stateful operator commits its state only if its output is consumed.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with store.batch() as batch:
            write_batch(batch, batch_df)
            batch.progress["micro_batch"] = batch_id

    spark = stream_df.sparkSession
    settings = {
        name: spark.conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
    }
    if landing.partitions:
        settings["spark.sql.shuffle.partitions"] = str(landing.partitions)
    trigger = (
        {"processingTime": landing.every} if landing.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(write_idempotently)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    # The query copies the session config at startup, so a temporary override is enough.
    with overridden(spark, settings):
        return writer.option(
            "checkpointLocation", (store.root / "checkpoint").path
        ).start()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch while it is written to multiple tables, then unpersist it."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
