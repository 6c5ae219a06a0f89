"""Idempotent table maintenance jobs: append, backfill, merge and compact."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from skyledger.domain.bookings import (
    current_state,
    departure_month,
    get_tie_breakers_through,
)
from skyledger.domain.events import extract_booking_records, with_arrival_date
from skyledger.filesystem import has_data
from skyledger.functions.basic import all_present
from skyledger.functions.times import (
    now,
    utc_timestamp_to_instant,
    instant_to_utc_timestamp,
    parse_date_prefix,
)
from skyledger.operators.cleaning import (
    LOAD_TIME,
    find_new_rows,
    replace_with_null,
    add_load_timestamp,
)
from skyledger.operators.date_ranges import filter_to_dates
from skyledger.operators.joins import is_broadcastable, null_safe_join, semi_join
from skyledger.operators.latest import latest_per_key
from skyledger.operators.ranking import top_per_group
from skyledger.operators.skew import aggregate_in_bounded_tasks
from skyledger.parameters import DateWindow
from skyledger.schemas import (
    AIRPORT_RECORD,
    AIRPORTS,
    BOOKING_RECORD,
    BOOKING_STATE,
    BOOKINGS,
    PASSENGER_FLIGHT_COLUMNS,
    TEXT,
    record,
)
from skyledger.sinks.bookings import (
    create_partition_rewriter,
    get_mispartitioned_days,
    write_bookings,
)
from skyledger.sinks.csv import write_quarantine
from skyledger.sinks.parquet import write_partitioned
from skyledger.sinks.quarantine import add_to_quarantine
from skyledger.sinks.versioned import VersionedTable
from skyledger.sources.airport_feed import NULL_TOKEN, parse_airport_lines
from skyledger.sources.booking_feed import parse_booking_lines
from skyledger.sources.tables import (
    read_bookings,
    read_parquet,
    read_table,
    read_tables,
    get_table_path,
)
from skyledger.workspace import ScratchSpace, cached, make_unique_path

log = logging.getLogger(__name__)

RELOAD_WINDOW = DateWindow.parse("2019-06-01", "2019-08-31")

COMPACTED_BOOKINGS_SCHEMA = record(BOOKINGS, copies=LongType())


@dataclass(frozen=True)
class LoadResult:
    """Load timestamp and row count of a write to the bookings table."""

    loaded_at: int
    rows: int

    def wrote_row(self) -> Column:
        return col(LOAD_TIME) == instant_to_utc_timestamp(lit(self.loaded_at))


def _find_duplicate_candidates(
    existing: DataFrame, records: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Filter existing rows to possible duplicates of `records`, without shuffling the table.

    Candidates share an event timestamp with an incoming record. Falls back to filtering by event
    date if there are too many timestamps to broadcast.
    """
    timestamp_hash = xxhash64("event_timestamp").alias("digest")
    incoming_hashes = scratch.store(records.select(timestamp_hash).distinct())
    if is_broadcastable(incoming_hashes):
        return semi_join(
            existing.select("*", timestamp_hash), "digest", incoming_hashes
        )
    return filter_to_dates(existing, parse_date_prefix("event_timestamp"), records)


def append_records(records: DataFrame, table_path: str) -> LoadResult:
    """Append the booking records that are not already in the table.

    Records are deduplicated against the table itself, so a repeated or partial load needs no
    cleanup. Only partitions that may contain duplicates are scanned: the incoming arrival dates,
    the null partition, and those with mispartitioned rows.
    """
    spark, loaded_at = records.sparkSession, now()
    records = records.select(BOOKING_RECORD.names)
    create_partition_rewriter(spark, table_path).finish()
    with ScratchSpace(spark) as scratch:
        if has_data(spark, table_path):
            dated_records = with_arrival_date(records)
            mispartitioned_days = get_mispartitioned_days(spark, table_path)
            existing = read_bookings(spark, table_path)
            existing = filter_to_dates(
                existing, col("arrival_date"), dated_records, mispartitioned_days
            )
            new_records = find_new_rows(
                records, _find_duplicate_candidates(existing, records, scratch)
            )
        else:
            new_records = records.distinct()
        output_df = add_load_timestamp(with_arrival_date(new_records), loaded_at)
        rows_written = write_partitioned(
            output_df, table_path, "arrival_date", "append"
        )
    log.info("added %d booking rows to %s", rows_written, table_path)
    return LoadResult(loaded_at, rows_written)


def append_delivery(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> LoadResult:
    """Parse raw booking lines, append the new records and quarantine corrupt lines."""
    with cached(parse_booking_lines(lines)) as parsed:
        add_to_quarantine(parsed, quarantine_path, now())
        return append_records(extract_booking_records(parsed), table_path)


def reload_dates(
    lines: DataFrame, table_path: str, quarantine_path: str, window: DateWindow
) -> LoadResult:
    """Overwrite only the arrival date partitions within `window` that have rows in the input."""
    loaded_at = now()
    create_partition_rewriter(lines.sparkSession, table_path).finish()
    with cached(parse_booking_lines(lines)) as parsed:
        add_to_quarantine(parsed, quarantine_path, loaded_at)
        incoming = with_arrival_date(extract_booking_records(parsed))
        output_df = add_load_timestamp(
            incoming.filter(window.contains("arrival_date")).distinct(), loaded_at
        )
        rows_written = write_partitioned(
            output_df, table_path, "arrival_date", "replace_partitions"
        )
    log.info("reloaded %d booking rows into %s", rows_written, table_path)
    return LoadResult(loaded_at, rows_written)


def state_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the passenger-flight state table, with each row's insert and last update versions."""
    schema = record(BOOKING_STATE, inserted_in=LongType(), changed_in=LongType())
    return VersionedTable(
        spark, path, schema, PASSENGER_FLIGHT_COLUMNS, departure_month()
    )


def merge_into_state(table: VersionedTable, records: DataFrame) -> int:
    """Upsert booking records into a state table and return the new version.

    Only changed passenger-flights are written. Stale or duplicate events never overwrite the
    existing row, so the state does not depend on how the input is ordered or batched.
    """
    version = table.version() + 1
    version_col = lit(version).cast("bigint")
    incoming = current_state(records, "arrival_datetime").withColumns(
        {"inserted_in": version_col, "changed_in": version_col}
    )
    if version == 0:
        return table.replace(
            incoming.withColumn("event_time", instant_to_utc_timestamp("event_at")),
            version,
        )
    with ScratchSpace(table.spark) as scratch:
        incoming = scratch.store(incoming)
        existing = table.read(among=incoming.select(PASSENGER_FLIGHT_COLUMNS))
        existing = existing.withColumn(
            "event_at", utc_timestamp_to_instant("event_time")
        ).drop("event_time")
        # The final tie-breaker prefers the existing row over an identical incoming row.
        latest_records = latest_per_key(
            existing.unionByName(incoming),
            PASSENGER_FLIGHT_COLUMNS,
            "event_at",
            [*get_tie_breakers_through("arrival_datetime"), "changed_in"],
            inserted_in=F.min("inserted_in"),
        )
        changed = latest_records.filter(col("changed_in") == version)
        return table.upsert(
            changed.withColumn("event_time", instant_to_utc_timestamp("event_at")),
            version,
        )


def read_state_since(table: VersionedTable, version: int) -> DataFrame:
    """Return the current state with each row's net `outcome` from the merges after `version`."""
    outcome = (
        when(col("inserted_in") > version, "inserted")
        .when(col("changed_in") > version, "updated")
        .otherwise("unchanged")
    )
    return table.read().select(*BOOKING_STATE.names, outcome.alias("outcome"))


def merge_airports(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming airports into the existing ones and label each row with its `outcome`.

    The last incoming line for an ID replaces all existing rows with that ID. Existing rows whose
    ID is null or absent from the batch are retained.
    """
    columns = AIRPORT_RECORD.names
    existing = existing.select(columns).distinct()
    valid_records = incoming.filter(all_present("airport_id"))
    latest_records = top_per_group(valid_records, ["airport_id"], "line_id", []).select(
        columns
    )
    latest_records = latest_records.withColumn(
        "airport_id", col("airport_id").cast("bigint")
    )
    existing_ids = existing.select("airport_id", lit(True).alias("known")).distinct()
    compared = null_safe_join(
        latest_records, existing.withColumn("same", lit(True)), columns, "left"
    )
    outcome = when(col("same"), "unchanged").when(col("known"), "updated")
    upserts = compared.join(existing_ids, "airport_id", "left").select(
        *columns, outcome.otherwise("inserted").alias("outcome")
    )
    unmatched_existing = existing.join(
        latest_records.select("airport_id"), "airport_id", "left_anti"
    )
    return upserts.unionByName(unmatched_existing.withColumn("outcome", lit("kept")))


def merged_airports_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the airports table, with one version per merged batch and each row's merge outcome."""
    return VersionedTable(spark, path, record(AIRPORTS, outcome=TEXT))


def merge_airport_delivery(
    existing: DataFrame, lines: DataFrame, table: VersionedTable, quarantine_path: str
) -> int:
    """Merge numbered raw lines into `existing` and write the result as the table's next version.

    Records without a parseable ID are quarantined. `existing` may be read from `table` itself.
    """
    loaded_at = now()
    records = replace_with_null(
        parse_airport_lines(lines), NULL_TOKEN, AIRPORT_RECORD.names
    )
    quarantine_columns = {
        "source_file": lit(None).cast("string"),
        "reason": when(col("airport_id").isNull(), "no readable airport id"),
    }
    with cached(records):
        write_quarantine(
            records.withColumns(quarantine_columns), quarantine_path, loaded_at
        )
        return table.replace(
            add_load_timestamp(merge_airports(existing, records), loaded_at)
        )


def deduplicate_bookings(bookings: DataFrame) -> DataFrame:
    """Deduplicate rows ignoring load time, keeping the earliest load time and a `copies` count.

    Existing `copies` counts are summed, so a compacted table can be compacted again.
    """
    copy_count = coalesce("copies", lit(1))
    keys = [*BOOKING_RECORD.names, "arrival_date"]
    aggregations = [
        F.min(LOAD_TIME).alias(LOAD_TIME),
        F.sum(copy_count).alias("copies"),
    ]
    return aggregate_in_bounded_tasks(
        bookings, keys, lambda df: df.groupBy(keys).agg(*aggregations)
    )


def compact(spark: SparkSession, source_path: str, target_path: str) -> VersionedTable:
    """Deduplicate the bookings at `source_path` into the next version of `target_path`.

    Writes one file per date partition unless it is very large. Input files are not modified, so
    the source may be the target's latest snapshot, and an interrupted run does not affect readers.
    """
    table = VersionedTable(
        spark, target_path, COMPACTED_BOOKINGS_SCHEMA, partition_by="arrival_date"
    )
    version = table.replace(
        deduplicate_bookings(
            read_parquet(spark, source_path, COMPACTED_BOOKINGS_SCHEMA)
        )
    )
    log.info("compacted the bookings into %s", table.folder(version))
    return table


def create_working_copy(spark: SparkSession, data_dir: str, work_dir: str) -> str:
    """Copy the bookings from `data_dir` to `work_dir` for a job to modify, and return the path."""
    table_path = f"{work_dir}/bookings"
    write_bookings(read_table(spark, data_dir, "bookings"), table_path)
    return table_path


def create_working_quarantine(spark: SparkSession, data_dir: str, work_dir: str) -> str:
    """Quarantine corrupt booking lines from `data_dir` under `work_dir`, and return the path."""
    quarantine_path = f"{work_dir}/quarantine"
    lines = read_table(spark, data_dir, "booking_lines")
    write_quarantine(parse_booking_lines(lines), quarantine_path, now())
    return quarantine_path


def append_new_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archived batch to a copy of the bookings and return the inserted rows.

    This is the daily incremental load: batches overlap, and existing rows must not be duplicated
    or rewritten.
    """
    work_dir = make_unique_path(spark, "append")
    table_path = create_working_copy(spark, data_dir, work_dir)
    lines = read_table(spark, data_dir, "booking_lines")
    load_result = append_delivery(lines, table_path, f"{work_dir}/quarantine")
    return (
        read_bookings(spark, table_path).filter(load_result.wrote_row()).drop(LOAD_TIME)
    )


def reload_arrival_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill summer 2019 in a copy of the bookings and return statistics per arrival date.

    A corrected batch overwrites only the partitions it has rows for, flagged by `replaced`.
    """
    work_dir = make_unique_path(spark, "reload")
    table_path = create_working_copy(spark, data_dir, work_dir)
    lines = read_table(spark, data_dir, "booking_lines")
    load_result = reload_dates(
        lines, table_path, f"{work_dir}/quarantine", RELOAD_WINDOW
    )
    return (
        read_bookings(spark, table_path)
        .groupBy("arrival_date")
        .agg(
            F.max(load_result.wrote_row()).alias("replaced"),
            count("*").alias("row_count"),
            count_distinct("passenger_uci").alias("passengers"),
        )
    )


def upsert_current_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the booking state table, upsert the archived batch and return the resulting state.

    Materializing the state saves readers from recomputing it from history. `outcome` marks each
    passenger-flight as inserted, updated or unchanged by the batch.
    """
    bookings, lines = read_tables(spark, data_dir, "bookings", "booking_lines")
    table = state_table(spark, make_unique_path(spark, "current-bookings"))
    base_version = merge_into_state(table, bookings)
    merge_into_state(table, extract_booking_records(parse_booking_lines(lines)))
    return read_state_since(table, base_version)


def upsert_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archived airport batch into the existing airports and return the new table.

    Unlike a full load, this retains airports absent from the batch, which old bookings reference.
    """
    work_dir = make_unique_path(spark, "upsert-airports")
    table = merged_airports_table(spark, f"{work_dir}/airports")
    existing, lines = read_tables(spark, data_dir, "airports", "airport_lines")
    merge_airport_delivery(existing, lines, table, f"{work_dir}/quarantine")
    return table.read().drop(LOAD_TIME)


def compact_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bookings, compact small files and return the new table.

    Each row keeps its earliest load time and records its occurrence count in `copies`.
    """
    table = compact(
        spark,
        get_table_path(data_dir, "bookings"),
        make_unique_path(spark, "compacted"),
    )
    return table.read().select(
        *BOOKING_RECORD.names, "arrival_date", LOAD_TIME, "copies"
    )
