"""Streaming ingestion of booking files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.filesystem import ensure_directory
from skyledger.operators.cleaning import LOAD_TIME
from skyledger.plans.maintenance import append_delivery
from skyledger.sources.archive import restore_delivery
from skyledger.sources.booking_feed import stream_booking_files
from skyledger.sources.tables import read_bookings, get_table_path
from skyledger.streaming.runner import start_foreach_batch
from skyledger.workspace import make_unique_path


def start_ingest(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append new rows from a stream of raw lines to the `bookings` table in `folder`.

    Corrupt lines go to `quarantine`. Each micro-batch is deduplicated against the partitions it
    touches, so the state store holds no copy of the table and there is no limit on how late a
    duplicate can arrive.
    """
    table_path = get_table_path(folder, "bookings")
    ensure_directory(lines.sparkSession, table_path)

    def load_batch(batch_df: DataFrame, _: int) -> None:
        append_delivery(batch_df, table_path, f"{folder}/quarantine")

    return start_foreach_batch(lines, folder, load_batch, every)


def stream_ingest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived booking files into a table and return it without the load timestamp.

    The final rows match a full load, but the table is up to date after every micro-batch.
    """
    folder = make_unique_path(spark, "stream-ingest")
    landing_dir = restore_delivery(spark, data_dir, "booking_lines", folder)
    start_ingest(stream_booking_files(spark, landing_dir), folder).awaitTermination()
    return read_bookings(spark, get_table_path(folder, "bookings")).drop(LOAD_TIME)
