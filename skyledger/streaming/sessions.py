"""Sessionize booking activity per passenger.

Spark's session windows require a watermark, which would drop late events, and they process all of
a passenger's sessions in one task. Instead, each batch's new activities are merged with adjacent
stored sessions, using an operator that splits hot keys across tasks.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, current_timestamp, explode, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from skyledger.domain.bookings import filter_valid_event_times
from skyledger.domain.events import unpack_event_body
from skyledger.functions.basic import all_present, floor_div
from skyledger.functions.times import MINUTE, WEEK, instant_to_utc_timestamp
from skyledger.operators.sequences import merge_spans
from skyledger.operators.timeline import apply_over_timeline
from skyledger.schemas import TEXT, record
from skyledger.sinks.versioned import VersionedTable, compute_changeset
from skyledger.sources.tables import stream_table
from skyledger.streaming.runner import start_foreach_batch
from skyledger.workspace import ScratchSpace, make_unique_path

SESSION_GAP = 30 * MINUTE


def _get_sessions_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the sessions table, partitioned by end week since open sessions can be of any age."""
    time_fields = record(first_at=LongType(), last_at=LongType())
    schema = record(record(passenger_uci=TEXT), time_fields, activities=LongType())
    key = ["passenger_uci", "last_at"]
    return VersionedTable(
        spark, f"{folder}/sessions", schema, key, floor_div("last_at", WEEK)
    )


def _deduplicate_activities(events: DataFrame) -> DataFrame:
    """Emit each (`passenger_uci`, `event_at`) pair once, in the first batch that contains it.

    `dropDuplicates` would shuffle all duplicates to one task, whereas an aggregation combines them
    map-side first. In a stream, `current_timestamp` is the batch timestamp and is stable on replay.
    """
    return (
        filter_valid_event_times(unpack_event_body(events))
        .select(explode("passengers.uci").alias("passenger_uci"), "event_at")
        .filter(all_present("passenger_uci"))
        .withColumn("batch", current_timestamp())
        .groupBy("passenger_uci", "event_at")
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def start_sessions(
    events: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize each passenger's distinct event times. Late events may extend or merge sessions."""
    spark = events.sparkSession
    table = _get_sessions_table(spark, folder)
    event_at = col("event_at")
    merge_sessions = partial(
        merge_spans, end="last_at", weight="activities", gap=SESSION_GAP
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(spark) as scratch:
            time_bounds = array(
                F.min(event_at) - SESSION_GAP, F.max(event_at) + SESSION_GAP
            )
            new_df, (start, end) = scratch.store_and_measure(batch_df, time_bounds)
            if start is None:
                return
            passengers_df = scratch.store(new_df.select("passenger_uci").distinct())
            existing_df = table.read(
                before=batch_id,
                among=passengers_df,
                parts=range(start // WEEK, sys.maxsize),
            )
            in_range_df = existing_df.filter(
                (col("last_at") >= start) & (col("first_at") <= end)
            )
            spans_df = in_range_df.union(
                new_df.select("passenger_uci", event_at, event_at, lit(1))
            )
            merged_df = apply_over_timeline(
                spans_df, ["passenger_uci"], "first_at", merge_sessions, scratch.store
            )
            table.upsert(
                compute_changeset(in_range_df, merged_df, table.keys), batch_id
            )

    return start_foreach_batch(
        _deduplicate_activities(events), folder, update_sessions, every
    )


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored sessions with their start and end timestamps in UTC."""
    sessions_df = _get_sessions_table(spark, folder).read()
    return sessions_df.select(
        "passenger_uci",
        instant_to_utc_timestamp("first_at").alias("session_start"),
        instant_to_utc_timestamp("last_at").alias("session_end"),
        "activities",
    )


def stream_booking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booking events and return sessions with a 30-minute inactivity gap.

    A high activity count in one session suggests a passenger having trouble booking, or a bot.
    """
    folder = make_unique_path(spark, "stream-sessions")
    start_sessions(
        stream_table(spark, data_dir, "booking_events"), folder
    ).awaitTermination()
    return read_sessions(spark, folder)
