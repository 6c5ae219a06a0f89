"""Helpers for running streaming queries with the settings shared by all jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.session import unless_configured

# State without a watermark outgrows the heap, so RocksDB keeps it on disk and checkpoints only changes.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, int], object]


def build_stream_writer(
    df: DataFrame, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    """Build a writer with trigger interval `every` (e.g. "1 minute"), or `availableNow` if unset."""
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    df: DataFrame, folder: str, batch_handler: BatchHandler, every: str | None = None
) -> StreamingQuery:
    """Start an update-mode query that calls `batch_handler` with each micro-batch and its ID."""
    writer = build_stream_writer(df, f"{folder}/checkpoint", every).outputMode("update")
    with unless_configured(df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return writer.foreachBatch(batch_handler).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
