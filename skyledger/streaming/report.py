"""The top destinations report, kept up to date as booking rows arrive.

Each batch's changes run through three tables, and nothing else is counted again:

- `legs`: the passenger-flights that are confirmed now. A changed one withdraws its earlier row.
- `visits`: each passenger's number of legs per country, season and weekday.
- `counts`: the passengers per country, season and weekday. A passenger enters the count with
  their first such leg and leaves it with their last.

A batch opens only the departure months of `legs`, and the seasons and weekdays of `visits`, that it
changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType

from skyledger.domain.bookings import (
    CONFIRMED,
    current_state,
    departure_month,
    has_status,
)
from skyledger.functions.basic import all_present, holds
from skyledger.parameters import HOME_MARKET, REPORT_WINDOW, DateWindow, Market
from skyledger.plans.destinations import (
    COUNTRY_SEASON_WEEKDAY_KEY,
    REPORT_SCHEMA,
    filter_to_market,
    leading_countries,
    localize_arrivals,
    publish_report,
)
from skyledger.schemas import (
    PASSENGER_FLIGHT_COLUMNS,
    PASSENGER_FLIGHT_KEY,
    TEXT,
    record,
)
from skyledger.sinks.versioned import DELETED_COLUMN, VersionedTable
from skyledger.sources.tables import read_table, stream_table
from skyledger.streaming.runner import start_foreach_batch
from skyledger.workspace import ScratchSpace, make_unique_path

_VISIT_KEY_COLUMNS = ["passenger_uci", *COUNTRY_SEASON_WEEKDAY_KEY]


def _get_legs_table(spark: SparkSession, folder: str) -> VersionedTable:
    schema = record(
        PASSENGER_FLIGHT_KEY, arrival_datetime=TEXT, arrival_date=DateType()
    )
    return VersionedTable(
        spark, f"{folder}/legs", schema, PASSENGER_FLIGHT_COLUMNS, departure_month()
    )


def _get_visits_table(spark: SparkSession, folder: str) -> VersionedTable:
    schema = record(
        **dict.fromkeys(_VISIT_KEY_COLUMNS, TEXT),
        legs=LongType(),
        legs_before=LongType(),
    )
    partition_key = xxhash64("season", "day_of_week")
    return VersionedTable(
        spark, f"{folder}/visits", schema, _VISIT_KEY_COLUMNS, partition_key
    )


def _get_counts_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/counts", record(REPORT_SCHEMA, legs=LongType())
    )


def _compute_leg_deltas(
    legs: VersionedTable, airports: DataFrame, batch_id: int
) -> DataFrame:
    """Return the batch's nonzero net change in `legs` for each visit key."""
    changes_df = legs.changes(batch_id)
    added_df = (
        changes_df.filter(~col(DELETED_COLUMN))
        .drop(DELETED_COLUMN)
        .withColumn("legs", lit(1))
    )
    retracted_df = legs.read(
        before=batch_id, among=changes_df.select(PASSENGER_FLIGHT_COLUMNS)
    )
    signed_df = added_df.unionByName(retracted_df.withColumn("legs", lit(-1)))
    deltas_df = (
        localize_arrivals(signed_df, airports)
        .groupBy(_VISIT_KEY_COLUMNS)
        .agg(F.sum("legs").alias("legs"))
    )
    return deltas_df.filter(col("legs") != 0)


def _update_visits(visits: VersionedTable, deltas_df: DataFrame, batch_id: int) -> None:
    existing_df = visits.read(
        before=batch_id, among=deltas_df.select(_VISIT_KEY_COLUMNS)
    )
    totals_df = (
        existing_df.withColumn("legs_before", col("legs"))
        .unionByName(deltas_df.withColumn("legs_before", lit(0)))
        .groupBy(_VISIT_KEY_COLUMNS)
        .agg(F.sum("legs").alias("legs"), F.sum("legs_before").alias("legs_before"))
    )
    visits.upsert(totals_df.withColumn(DELETED_COLUMN, col("legs") == 0), batch_id)


def _update_counts(
    counts: VersionedTable, changed_visits_df: DataFrame, batch_id: int
) -> None:
    legs = col("legs")
    legs_before = col("legs_before")
    passenger_delta = (legs > 0).cast("int") - (legs_before > 0).cast("int")
    deltas_df = changed_visits_df.select(
        *COUNTRY_SEASON_WEEKDAY_KEY,
        when(all_present("passenger_uci"), passenger_delta)
        .otherwise(0)
        .alias("no_of_passengers"),
        (legs - legs_before).alias("legs"),
    )
    totals_df = (
        counts.read(before=batch_id)
        .unionByName(deltas_df)
        .groupBy(COUNTRY_SEASON_WEEKDAY_KEY)
        .agg(
            F.sum("no_of_passengers").alias("no_of_passengers"),
            F.sum("legs").alias("legs"),
        )
    )
    counts.replace(totals_df.filter(legs > 0), batch_id)


def start_top_destinations(
    bookings: DataFrame,
    airports: DataFrame,
    folder: str,
    window: DateWindow = REPORT_WINDOW,
    market: Market = HOME_MARKET,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the report as CSV to `<folder>/report` after each batch of booking rows.

    `airports` must not change between batches or runs that use the same `folder`.
    """
    spark = bookings.sparkSession
    legs = _get_legs_table(spark, folder)
    visits = _get_visits_table(spark, folder)

    def refresh_report(changes_df: DataFrame, batch_id: int) -> None:
        legs.upsert(
            changes_df.withColumn(DELETED_COLUMN, ~holds(has_status(CONFIRMED))),
            batch_id,
        )
        with ScratchSpace(spark) as scratch:
            _update_visits(
                visits,
                scratch.store(_compute_leg_deltas(legs, airports, batch_id)),
                batch_id,
            )
        _update_counts(
            _get_counts_table(spark, folder), visits.changes(batch_id), batch_id
        )
        publish_report(read_current_report(spark, folder), f"{folder}/report")

    filtered_df = filter_to_market(
        bookings.filter(window.contains("arrival_date")), airports, market
    )
    return start_foreach_batch(
        current_state(filtered_df, "arrival_date"), folder, refresh_report, every
    )


def read_current_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report as of the last committed batch, even while the next is being published."""
    return leading_countries(_get_counts_table(spark, folder).read()).select(
        REPORT_SCHEMA.names
    )


def stream_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the default report from the bookings stream and return the final version.

    A later cancellation or schedule change retracts the leg's previous contribution to the counts.
    """
    folder = make_unique_path(spark, "stream-report")
    bookings = stream_table(spark, data_dir, "bookings")
    airports = read_table(spark, data_dir, "airports")
    start_top_destinations(bookings, airports, folder).awaitTermination()
    return read_current_report(spark, folder)
