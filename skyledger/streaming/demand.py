"""Streaming event-time aggregations. State is one row per hour and group, not per event."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampNTZType

from skyledger.domain.airports import with_destination_country
from skyledger.domain.bookings import (
    CANCELLED,
    filter_valid_event_times,
    with_event_instant,
)
from skyledger.domain.events import unpack_event_body
from skyledger.functions.basic import all_present, floor_div
from skyledger.functions.calendar import month_number
from skyledger.functions.times import (
    HOUR,
    utc_timestamp_to_instant,
    instant_to_utc_timestamp,
)
from skyledger.schemas import TEXT, record
from skyledger.sinks.versioned import DELETED_COLUMN, VersionedTable
from skyledger.sources.tables import read_table, stream_table
from skyledger.streaming.runner import (
    await_all,
    start_foreach_batch,
    build_stream_writer,
)
from skyledger.workspace import make_unique_path

LATENESS_THRESHOLD = 24 * HOUR

BURST_WINDOW_HOURS = 6
BURST_MIN_EVENTS = 3
BURST_MIN_PERCENT = 30


def _is_late() -> Column:
    return (
        utc_timestamp_to_instant("received_at") - col("event_at") > LATENESS_THRESHOLD
    )


def get_hourly_demand_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the aggregate table maintained by `start_hourly_demand` in `folder`."""
    key = record(
        hour_start=TimestampNTZType(), destination_country=TEXT, booking_status=TEXT
    )
    schema = record(key, on_time_products=LongType(), late_products=LongType())
    return VersionedTable(
        spark, f"{folder}/demand", schema, key.names, month_number("hour_start")
    )


def start_hourly_demand(
    events: DataFrame, airports: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count on-time and late products separately per UTC hour, destination country and status.

    Lateness is based on `received_at`, so it does not depend on processing time.
    """
    table = get_hourly_demand_table(events.sparkSession, folder)
    products_df = (
        filter_valid_event_times(unpack_event_body(events))
        .withColumn("product", explode("products"))
        .filter(all_present("product"))
        .select(
            instant_to_utc_timestamp(floor_div("event_at", HOUR) * HOUR).alias(
                "hour_start"
            ),
            col("product.flight.destinationairport").alias("destination_airport"),
            col("product.bookingstatus").alias("booking_status"),
            _is_late().alias("late"),
        )
    )
    counts_df = (
        with_destination_country(products_df, airports)
        .groupBy(*table.keys)
        .agg(
            count_if(~col("late")).alias("on_time_products"),
            count_if("late").alias("late_products"),
        )
    )
    return start_foreach_batch(counts_df, folder, table.upsert, every)


def start_dead_letter_stream(
    events: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append late events and events with unparseable timestamps to `set_aside`, with a reason."""
    reason = when(col("event_at").isNull(), "unreadable time").when(_is_late(), "late")
    flagged_df = with_event_instant(events).select(
        *events.columns, reason.alias("reason")
    )
    writer = build_stream_writer(
        flagged_df.filter(all_present("reason")),
        f"{folder}/set_aside_checkpoint",
        every,
    )
    return writer.start(f"{folder}/set_aside", format="parquet")


def get_burst_alerts_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of active alerts maintained by `start_burst_alerts` in `folder`."""
    key = record(operating_airline=TEXT, window_start=TimestampNTZType())
    schema = record(key, event_count=LongType(), cancelling_events=LongType())
    month = month_number("window_start")
    return VersionedTable(spark, f"{folder}/alerts", schema, key.names, month)


def start_burst_alerts(
    events: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain an alert for each carrier and sliding window that meets the cancellation thresholds.

    Windows start on every UTC hour. A late event can raise or retract an alert.
    """
    table = get_burst_alerts_table(events.sparkSession, folder)
    carriers = array_distinct(array_compact("products.flight.operatingairline"))
    cancelled = F.filter("products", lambda product: product.bookingstatus == CANCELLED)
    has_cancellation = array_contains(
        cancelled.flight.operatingairline, col("operating_airline")
    )
    hour = floor_div("event_at", HOUR)
    counts_df = (
        filter_valid_event_times(unpack_event_body(events))
        .withColumn("operating_airline", explode(carriers))
        .withColumn("cancels", has_cancellation)
        .withColumn(
            "first_hour", explode(sequence(hour - BURST_WINDOW_HOURS + 1, hour))
        )
        .groupBy(
            "operating_airline",
            instant_to_utc_timestamp(col("first_hour") * HOUR).alias("window_start"),
        )
        .agg(
            count("*").alias("event_count"),
            count_if("cancels").alias("cancelling_events"),
        )
    )
    # Counts only increase, so a window below the minimum count never had an alert to retract.
    candidates_df = counts_df.filter(col("cancelling_events") >= BURST_MIN_EVENTS)
    below_min_rate = (
        col("cancelling_events") * 100 < col("event_count") * BURST_MIN_PERCENT
    )
    return start_foreach_batch(
        candidates_df.withColumn(DELETED_COLUMN, below_min_rate),
        folder,
        table.upsert,
        every,
    )


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream booking events into hourly product counts, copying late events to a dead-letter table.

    An event is late if it was received more than 24 hours after its event time.
    """
    folder = make_unique_path(spark, "stream-demand")
    events = stream_table(spark, data_dir, "booking_events")
    airports = read_table(spark, data_dir, "airports")
    await_all(
        start_hourly_demand(events, airports, folder),
        start_dead_letter_stream(events, folder),
    )
    return get_hourly_demand_table(spark, folder).read()


def stream_cancellation_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booking events and return the six-hour windows with a high cancellation rate.

    Such a burst is an early sign of a strike, a storm or another disruption at that carrier.
    """
    folder = make_unique_path(spark, "stream-bursts")
    start_burst_alerts(
        stream_table(spark, data_dir, "booking_events"), folder
    ).awaitTermination()
    return get_burst_alerts_table(spark, folder).read()
