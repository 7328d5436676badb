"""Read tables as streams and start streaming queries with exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadquay import storage
from loadquay.session import temporary_defaults

# State has one entry per name or entry ID and never expires, so store it in RocksDB, off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming query.

    ``checkpoint`` is a folder on shared storage, exclusive to this job. With a trigger ``interval``
    such as ``"5 minutes"`` the job keeps running; otherwise it processes available data and stops.
    ``files_per_batch`` limits the number of files per micro-batch.
    """

    checkpoint: str
    interval: str | None = None
    files_per_batch: int | None = None


def read_stream(
    spark: SparkSession, path: str, schema: str, options: StreamOptions
) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    if storage.is_file(spark, path):
        # The file source requires a folder or a glob, so convert a single file's path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def start_stream(
    df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, str], object],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its batch name.

    After a restart, Spark may replay the last batch under the same name, so ``write_batch`` must be
    idempotent. Batch names are unique across checkpoints.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id}_{batch_id:09d}")

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A query copies the session configuration at startup.
    with temporary_defaults(df.sparkSession, _STATE_SETTINGS):
        return writer.option("checkpointLocation", options.checkpoint).start()
