"""Full loads of the raw airport and booking feeds, and ingestion reconciliation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, count_if, lit

from skyledger.domain.events import (
    extract_booking_records,
    unpack_event_body,
    explode_passenger_products,
    with_arrival_date,
)
from skyledger.filesystem import exists, has_data
from skyledger.functions.basic import is_blank
from skyledger.functions.times import now
from skyledger.operators.cleaning import (
    LOAD_TIME,
    replace_with_null,
    add_load_timestamp,
)
from skyledger.schemas import AIRPORT_RECORD, BOOKING_RECORD
from skyledger.sinks.bookings import write_bookings
from skyledger.sinks.csv import read_quarantine, write_quarantine
from skyledger.sinks.parquet import write_table
from skyledger.sources.airport_feed import NULL_TOKEN, read_airport_files
from skyledger.sources.archive import restore_delivery
from skyledger.sources.booking_feed import parse_booking_lines, read_booking_files
from skyledger.sources.tables import read_bookings, read_parquet, read_table
from skyledger.workspace import cached, make_unique_path

log = logging.getLogger(__name__)


def _require_files(spark: SparkSession, source_path: str) -> None:
    """Raise if the source directory has no data files, so a late delivery cannot empty a table."""
    if exists(spark, source_path) and not has_data(spark, source_path):
        raise FileNotFoundError(f"there are no delivered files in {source_path}")


def clean_airports(raw_airports: DataFrame) -> DataFrame:
    """Drop exact duplicates, then replace the feed's null token with null."""
    return replace_with_null(raw_airports.distinct(), NULL_TOKEN)


def load_airports(spark: SparkSession, source_path: str, table_path: str) -> int:
    """Overwrite the airport table from CSV files and return the number of rows written."""
    _require_files(spark, source_path)
    airports = clean_airports(read_airport_files(spark, source_path))
    rows_written = write_table(add_load_timestamp(airports, now()), table_path)
    log.info("wrote %d airports to %s", rows_written, table_path)
    return rows_written


def booking_rows(parsed_lines: DataFrame) -> DataFrame:
    """Return deduplicated passenger-product rows with their arrival date partition column."""
    return with_arrival_date(extract_booking_records(parsed_lines).distinct())


def load_bookings(
    spark: SparkSession, source_path: str, table_path: str, quarantine_path: str
) -> int:
    """Overwrite the bookings table from JSON Lines files and return the number of rows written.

    The parsed lines are cached so the quarantine and table writes share one read and parse.
    """
    _require_files(spark, source_path)
    loaded_at = now()
    with cached(
        parse_booking_lines(read_booking_files(spark, source_path))
    ) as parsed_lines:
        write_quarantine(parsed_lines, quarantine_path, loaded_at)
        bookings = add_load_timestamp(booking_rows(parsed_lines), loaded_at)
        rows_written = write_bookings(bookings, table_path)
    log.info("wrote %d booking rows to %s", rows_written, table_path)
    return rows_written


def reconcile_lines(lines: DataFrame) -> DataFrame:
    """Count blank, corrupt, empty and loaded lines, and the flattened rows, per source file."""
    parsed_lines = parse_booking_lines(lines.withColumn("blank", is_blank("raw_line")))
    is_corrupt = col("reason").isNotNull()
    pair_count = array_size("passengers").cast("bigint") * array_size("products")
    flat_row_count = coalesce(pair_count, lit(0))
    return parsed_lines.groupBy("source_file").agg(
        count("*").alias("line_count"),
        count_if("blank").alias("blank_lines"),
        count_if(is_corrupt).alias("corrupt_lines"),
        count_if(~col("blank") & ~is_corrupt & (flat_row_count == 0)).alias(
            "empty_events"
        ),
        count_if(flat_row_count > 0).alias("loaded_events"),
        F.sum(flat_row_count).alias("flat_rows"),
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Explode events into one row per passenger-product pair, with event ID and array positions."""
    passenger_products = explode_passenger_products(unpack_event_body(events))
    return passenger_products.select(
        "event_id", "passenger_no", "product_no", *BOOKING_RECORD.names
    )


def ingest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived airport delivery and return the cleaned table without its load timestamp.

    Every report needs an airport's country and time zone, so a malformed field is discarded
    without dropping the record. Only exact duplicates are removed.
    """
    work_dir = make_unique_path(spark, "ingest-airports")
    source_path = restore_delivery(spark, data_dir, "airport_lines", work_dir)
    load_airports(spark, source_path, f"{work_dir}/airports")
    return read_parquet(spark, f"{work_dir}/airports", AIRPORT_RECORD)


def ingest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived booking delivery and return the flat table without its load timestamp.

    The grain is one row per distinct event, passenger and product, so resent lines are
    deduplicated. Partitioning by arrival date enables partition pruning in reports.
    """
    work_dir = make_unique_path(spark, "ingest-bookings")
    source_path = restore_delivery(spark, data_dir, "booking_lines", work_dir)
    load_bookings(spark, source_path, f"{work_dir}/bookings", f"{work_dir}/quarantine")
    return read_bookings(spark, f"{work_dir}/bookings").drop(LOAD_TIME)


def quarantine_booking_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine corrupt booking lines with their raw text and source, and return them.

    Each line can then be traced to its source file, repaired and redelivered.
    """
    quarantine_path = make_unique_path(spark, "quarantine")
    lines = read_table(spark, data_dir, "booking_lines")
    write_quarantine(parse_booking_lines(lines), quarantine_path, now())
    return read_quarantine(spark, quarantine_path).drop("quarantined_at")


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered booking line counts per source file.

    A load skips corrupt lines and events with no passengers or no products without failing. This
    report shows how many were skipped.
    """
    return reconcile_lines(read_table(spark, data_dir, "booking_lines"))


def flatten_booking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested booking events into rows that keep their source event ID.

    Rows are not deduplicated, so use this to trace the lineage of a suspect booking row.
    """
    return flatten_events(read_table(spark, data_dir, "booking_events"))
