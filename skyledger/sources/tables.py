"""Readers for stored Parquet tables.

A *data directory* stores each table as `<name>.parquet`, either a single file or a directory of
files that may be partitioned by `arrival_date`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.filesystem import is_file
from skyledger.parameters import DateWindow
from skyledger.session import unless_configured

TABLE_SCHEMAS = {
    "airport_lines": schemas.AIRPORT_LINES,
    "airports": schemas.AIRPORTS,
    "booking_events": schemas.BOOKING_EVENTS,
    "booking_lines": schemas.BOOKING_LINES,
    "bookings": schemas.BOOKINGS,
    "erasure_requests": schemas.ERASURE_REQUESTS,
    "flight_capacity": schemas.FLIGHT_CAPACITY,
    "repaired_lines": schemas.REPAIRED_LINES,
    "run_parameters": schemas.RUN_PARAMETERS,
}

FILES_PER_BATCH = 10_000


def read_parquet(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read one or more Parquet paths, partitioned or not. The result is empty if they have no files."""
    # By default, partition discovery launches one task per directory.
    parallelism = str(2 * spark.sparkContext.defaultParallelism)
    discovery_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    with unless_configured(spark, discovery_conf):
        return spark.read.schema(schema).load(path, format="parquet")


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Read the airports table."""
    return read_parquet(spark, path, schemas.AIRPORTS)


def read_bookings(
    spark: SparkSession, path: str, window: DateWindow | None = None
) -> DataFrame:
    """Read the bookings table, pruning `arrival_date` partitions to `window` if given."""
    bookings = read_parquet(spark, path, schemas.BOOKINGS)
    return (
        bookings if window is None else bookings.filter(window.contains("arrival_date"))
    )


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory."""
    return read_parquet(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    path = get_table_path(data_dir, name)
    if is_file(spark, path):
        # The streaming file source rejects a single file path but accepts a glob matching it.
        path = get_table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
