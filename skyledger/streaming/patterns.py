"""Detect status sequences per passenger-flight, regardless of event arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType

from skyledger.domain.bookings import (
    CANCELLED,
    CONFIRMED,
    REFUSED,
    REQUESTED,
    WAITLISTED,
    filter_valid_event_times,
    departure_month,
    has_status,
)
from skyledger.domain.events import extract_valid_passenger_flights
from skyledger.functions.basic import all_present, floor_div, holds
from skyledger.functions.times import HOUR, WEEK, instant_to_utc_timestamp
from skyledger.operators.sequences import match_previous
from skyledger.operators.timeline import Timeline, apply_over_timeline
from skyledger.schemas import (
    PASSENGER_FLIGHT_COLUMNS,
    PASSENGER_FLIGHT_KEY,
    TEXT,
    record,
)
from skyledger.sinks.versioned import DELETED_COLUMN, VersionedTable
from skyledger.sources.tables import stream_table
from skyledger.streaming.runner import await_all, start_foreach_batch
from skyledger.workspace import ScratchSpace, make_unique_path

QUICK_CANCELLATION_WINDOW = 24 * HOUR
RESPONSE_TIMEOUT = 72 * HOUR


def _get_decisions_table(spark: SparkSession, folder: str) -> VersionedTable:
    schema = record(PASSENGER_FLIGHT_KEY, event_at=LongType(), booking_status=TEXT)
    week = floor_div("event_at", WEEK)
    return VersionedTable(spark, f"{folder}/decisions", schema, schema.names, week)


def _get_matches_table(spark: SparkSession, folder: str) -> VersionedTable:
    key = record(PASSENGER_FLIGHT_KEY, event_at=LongType())
    schema = record(key, confirmed=LongType())
    week = floor_div("event_at", WEEK)
    return VersionedTable(spark, f"{folder}/matches", schema, key.names, week)


def _match_decisions(timeline: Timeline, decisions: DataFrame) -> DataFrame:
    matched_df = match_previous(
        timeline,
        probes=decisions.filter(has_status(CANCELLED)).distinct(),
        candidates=decisions.filter(has_status(CONFIRMED)),
        within=QUICK_CANCELLATION_WINDOW,
    )
    return matched_df.filter(all_present("match")).withColumn(
        "confirmed", col("match.event_at")
    )


def start_quick_cancellations(
    events: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Match each cancellation to the passenger-flight's latest confirmation in the prior 24 hours.

    A stream-stream join would pair every confirmation with every nearby cancellation. Instead,
    each batch's passenger-flights are reprocessed over its time range, padded by a day on each
    side. A match can only move to a later confirmation, never disappear, so no deletes are needed.
    """
    spark = events.sparkSession
    decisions = _get_decisions_table(spark, folder)
    matches = _get_matches_table(spark, folder)
    event_at = col("event_at")

    def update_matches(batch_df: DataFrame, batch_id: int) -> None:
        decisions.upsert(batch_df.distinct(), batch_id)
        new_df = decisions.changes(batch_id).drop(DELETED_COLUMN)
        ranges_df = new_df.groupBy(PASSENGER_FLIGHT_COLUMNS).agg(
            F.min(event_at).alias("low"), F.max(event_at).alias("high")
        )
        with ScratchSpace(spark) as scratch:
            time_bounds = array(F.min("low"), F.max("high"))
            affected_df, (min_time, max_time) = scratch.store_and_measure(
                ranges_df, time_bounds
            )
            if min_time is None:
                return
            start = min_time - QUICK_CANCELLATION_WINDOW
            end = max_time + QUICK_CANCELLATION_WINDOW
            week_partitions = range(start // WEEK, end // WEEK + 1)
            in_range_df = (
                decisions.read(
                    before=batch_id,
                    among=affected_df.select(PASSENGER_FLIGHT_COLUMNS),
                    parts=week_partitions,
                )
                .filter(event_at.between(start, end))
                .unionByName(new_df)
            )
            matched_df = apply_over_timeline(
                in_range_df,
                PASSENGER_FLIGHT_COLUMNS,
                "event_at",
                _match_decisions,
                scratch.store,
            )
            matches.upsert(matched_df.filter(event_at >= min_time), batch_id)

    decisions_df = extract_valid_passenger_flights(
        filter_valid_event_times(events)
    ).filter(has_status(CONFIRMED, CANCELLED))
    return start_foreach_batch(
        decisions_df.select(decisions.schema.names), folder, update_matches, every
    )


def read_quick_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current matches with their cancellation and confirmation timestamps in UTC."""
    matches_df = _get_matches_table(spark, folder).read()
    return matches_df.select(
        *PASSENGER_FLIGHT_COLUMNS,
        instant_to_utc_timestamp("event_at").alias("cancelled_at"),
        instant_to_utc_timestamp("confirmed").alias("confirmed_at"),
    )


def _get_requests_table(spark: SparkSession, folder: str) -> VersionedTable:
    key = record(PASSENGER_FLIGHT_KEY, slot=LongType())
    schema = record(key, asked=LongType(), answered=BooleanType())
    return VersionedTable(
        spark, f"{folder}/requests", schema, key.names, departure_month()
    )


def _get_watermark_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/clock/latest", record(event_at=LongType()))


def start_request_watch(
    events: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track whether requested or waitlisted seats receive a response within the timeout.

    Events are bucketed into tumbling windows (slots) of length `RESPONSE_TIMEOUT`. A request is
    answered if the last response in its slot does not precede it, or the first response in the
    next slot meets the deadline. The state is therefore three timestamps per slot instead of a
    passenger-flight's full event history.
    """
    event_at = col("event_at")
    event_slot = floor_div(event_at, RESPONSE_TIMEOUT)
    is_request = has_status(WAITLISTED, REQUESTED)
    is_response = has_status(CONFIRMED, CANCELLED, REFUSED)
    affected_slots = when(is_response, array(event_slot, event_slot - 1)).when(
        is_request, array(event_slot)
    )
    slots_df = (
        extract_valid_passenger_flights(filter_valid_event_times(events))
        .withColumn("slot", explode(affected_slots))
        .groupBy(*PASSENGER_FLIGHT_COLUMNS, "slot")
        .agg(
            F.min(when(is_request, event_at)).alias("asked"),
            F.max(when(is_response & (event_slot == col("slot")), event_at)).alias(
                "last_answer"
            ),
            F.min(when(event_slot > col("slot"), event_at)).alias("next_answer"),
        )
    )
    requested_at = col("asked")
    within_timeout = (col("last_answer") >= requested_at) | (
        col("next_answer") <= requested_at + RESPONSE_TIMEOUT
    )
    requests_df = slots_df.filter(requested_at.isNotNull()).withColumn(
        "answered", holds(within_timeout)
    )
    table = _get_requests_table(events.sparkSession, folder)
    return start_foreach_batch(requests_df, folder, table.upsert, every)


def start_event_clock(
    events: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track the feed's maximum event time, used as the watermark for request timeouts."""
    table = _get_watermark_table(events.sparkSession, folder)

    def advance_watermark(batch_df: DataFrame, batch_id: int) -> None:
        event_times_df = batch_df.union(table.read(before=batch_id))
        table.replace(
            event_times_df.select(F.max("event_at").alias("event_at")), batch_id
        )

    return start_foreach_batch(
        filter_valid_event_times(events).select("event_at"),
        f"{folder}/clock",
        advance_watermark,
        every,
    )


def read_unanswered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the passenger-flights whose first request timed out without a response."""
    first_request = F.min(struct("asked", "answered"))
    grouped_requests = (
        _get_requests_table(spark, folder).read().groupBy(PASSENGER_FLIGHT_COLUMNS)
    )
    watermark = _get_watermark_table(spark, folder).read().scalar()
    return (
        grouped_requests.agg(
            first_request["asked"].alias("asked"),
            first_request["answered"].alias("answered"),
        )
        .filter(~col("answered") & (col("asked") + RESPONSE_TIMEOUT < watermark))
        .select(
            *PASSENGER_FLIGHT_COLUMNS,
            instant_to_utc_timestamp("asked").alias("requested_at"),
        )
    )


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booking events and return the cancellations within a day of a confirmation.

    These indicate temporary seat holds, for example under a free cancellation policy.
    """
    folder = make_unique_path(spark, "stream-cancellations")
    events = stream_table(spark, data_dir, "booking_events")
    start_quick_cancellations(events, folder).awaitTermination()
    return read_quick_cancellations(spark, folder)


def stream_unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booking events and return the requests left unanswered for three days.

    Timeouts are evaluated against the feed's maximum event time. A late-arriving response clears
    the flag if its event time meets the deadline.
    """
    folder = make_unique_path(spark, "stream-requests")
    events = stream_table(spark, data_dir, "booking_events")
    await_all(start_request_watch(events, folder), start_event_clock(events, folder))
    return read_unanswered_requests(spark, folder)
