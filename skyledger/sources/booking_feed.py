"""The raw booking feed: JSON Lines files with one nested event per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rtrim, when

from skyledger.operators.nested import parse_json_objects
from skyledger.schemas import BOOKING_MESSAGE, PASSENGERS, PRODUCTS
from skyledger.sources.tables import FILES_PER_BATCH


def read_booking_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or directory as `line_id`, `source_file` and `raw_line`.

    Raw files have no ingestion sequence numbers, so `line_id` is null.
    """
    return _to_raw_lines(spark.read.text(path, lineSep="\n"))


def stream_booking_files(
    spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream files as they arrive in `landing_dir`, with the same schema as `read_booking_files`."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _to_raw_lines(reader.text(landing_dir, lineSep="\n"))


def _to_raw_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        lit(None).cast("bigint").alias("line_id"),
        col("_metadata.file_path").alias("source_file"),
        rtrim("value", lit("\r")).alias("raw_line"),
    )


def parse_booking_lines(lines: DataFrame) -> DataFrame:
    """Parse each `raw_line` once, into `event_timestamp`, `passengers` and `products`.

    Corrupt lines get a `reason` instead. `raw_line` is retained only for those, so persisting the
    result for multiple sinks does not store a second copy of the feed.
    """
    parsed_df = parse_json_objects(lines, "raw_line", BOOKING_MESSAGE)
    travel_record = col("message.event.DataElement.travelrecord")
    return parsed_df.withColumns(
        {
            "raw_line": when(col("reason").isNotNull(), col("raw_line")),
            "event_timestamp": col("message.timestamp"),
            "passengers": travel_record["passengersList"].cast(PASSENGERS),
            "products": travel_record["productsList"].cast(PRODUCTS),
        }
    ).drop("message")
