"""Writers for the bookings table, which is partitioned by arrival date.

A row is *mispartitioned* if its partition differs from the date in its `arrival_datetime`. Loads
never produce such rows, but an externally created table may contain them. The affected partitions
are listed in a small metadata file in the table, so deduplication can avoid a full table scan.
"""

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit, unix_date, when

from skyledger.filesystem import exists, read_text, write_text
from skyledger.functions.times import parse_date_prefix
from skyledger.schemas import BOOKINGS
from skyledger.sinks.parquet import write_partitioned, write_table
from skyledger.sinks.rewrite import JournaledRewriter
from skyledger.sources.tables import read_bookings

_MISPARTITIONED_DATES_FILE = "_misfiled_dates.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _collect_mispartitioned_days() -> Column:
    day = col("arrival_date")
    mispartitioned_day = when(
        ~day.eqNullSafe(parse_date_prefix("arrival_datetime")), unix_date(day)
    )
    return collect_set(mispartitioned_day).alias("days")


def write_bookings(rows: DataFrame, table: str) -> int:
    """Overwrite the table, record its mispartitioned dates and return the row count."""
    observation = Observation()
    observed_df = rows.observe(observation, _collect_mispartitioned_days())
    row_count = write_partitioned(observed_df, table, "arrival_date")
    # Spark prunes an empty stage from the plan, along with its observed metrics.
    days = list(observation.get["days"]) if row_count else []
    write_text(
        rows.sparkSession, f"{table}/{_MISPARTITIONED_DATES_FILE}", json.dumps(days)
    )
    return row_count


def get_mispartitioned_days(spark: SparkSession, table: str) -> list[int]:
    """Return the partition dates, as epoch days, that may contain mispartitioned rows.

    If the metadata file is missing, the table is scanned once to create it. Any other writer that
    adds mispartitioned rows must delete this file.
    """
    metadata_path = f"{table}/{_MISPARTITIONED_DATES_FILE}"
    if not exists(spark, metadata_path):
        (days,) = (
            read_bookings(spark, table).select(_collect_mispartitioned_days()).first()
        )
        write_text(spark, metadata_path, json.dumps(days))
    return json.loads(read_text(spark, metadata_path))


def create_partition_rewriter(spark: SparkSession, table: str) -> JournaledRewriter:
    """Create a rewriter that overwrites its input's partitions and truncates those in its metadata.

    The metadata lists partition dates as strings, with `None` for the null partition.
    """

    def publish(rows: DataFrame, dates_to_truncate: list[str | None]) -> None:
        write_partitioned(rows, table, "arrival_date", "replace_partitions")
        empty_df = rows.drop("arrival_date").filter(lit(False))
        for day in dates_to_truncate:
            write_table(empty_df, f"{table}/arrival_date={day or _NULL_PARTITION}")

    return JournaledRewriter(spark, f"{table}/_journal", BOOKINGS, publish)
