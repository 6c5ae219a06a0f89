"""Current state, status history and change feed for passenger-flights."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    greatest,
    lit,
    size,
    sort_array,
    when,
)

from skyledger.domain.bookings import (
    CANCELLED,
    CONFIRMED,
    WAITLISTED,
    current_state,
    get_status_periods,
    get_tie_breakers_through,
    with_event_instant,
)
from skyledger.functions.basic import all_present
from skyledger.functions.times import start_of_day_instant, instant_to_utc_timestamp
from skyledger.operators.cleaning import LOAD_TIME
from skyledger.operators.latest import (
    aggregate_per_key,
    latest_struct,
    latest_value_equals,
)
from skyledger.operators.skew import transform_by_key_size
from skyledger.schemas import BOOKING_STATE, FLIGHT_COLUMNS, PASSENGER_FLIGHT_COLUMNS
from skyledger.sinks.parquet import write_table
from skyledger.sources.tables import read_parquet, read_table
from skyledger.workspace import make_unique_path

BASELINE_LOAD_CUTOFF = date(2019, 7, 1)


def resolve_latest_state(bookings: DataFrame) -> DataFrame:
    """Return each passenger-flight's current status, arrival and number of distinct event times.

    `count_distinct` requires a second shuffle, so it is used only for hot keys.
    """
    resolve_state = partial(current_state, through="arrival_datetime")
    state = transform_by_key_size(
        bookings,
        PASSENGER_FLIGHT_COLUMNS,
        ordinary=partial(
            resolve_state, versions=size(collect_set("event_at")).cast("bigint")
        ),
        hot=partial(resolve_state, versions=count_distinct("event_at")),
    )
    timestamped_state = state.withColumn(
        "event_time", instant_to_utc_timestamp("event_at")
    )
    return timestamped_state.select(*BOOKING_STATE.names, "versions")


def status_history(bookings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 status history of each passenger-flight.

    Periods are contiguous, and the current one has a null `valid_to`.
    """
    return get_status_periods(bookings).select(
        *PASSENGER_FLIGHT_COLUMNS,
        col("period_no").alias("version_no"),
        "booking_status",
        instant_to_utc_timestamp("event_at").alias("valid_from"),
        instant_to_utc_timestamp("successor.event_at").alias("valid_to"),
    )


def get_changes_since(bookings: DataFrame, load_cutoff: int) -> DataFrame:
    """Return passenger-flights inserted or updated relative to the data loaded before `load_cutoff`.

    The old and new states are computed in one aggregation, so the table is shuffled only once.
    """
    tie_breakers = get_tie_breakers_through("arrival_datetime")
    is_before_cutoff = col(LOAD_TIME) < instant_to_utc_timestamp(lit(load_cutoff))
    states = aggregate_per_key(
        with_event_instant(bookings),
        PASSENGER_FLIGHT_COLUMNS,
        old=latest_struct("event_at", tie_breakers, is_before_cutoff),
        new=latest_struct("event_at", tie_breakers),
    )
    old_state, new_state = col("old"), col("new")
    has_changed = ~old_state.dropFields("event_at").eqNullSafe(
        new_state.dropFields("event_at")
    )
    return states.filter(has_changed).select(
        *PASSENGER_FLIGHT_COLUMNS,
        when(old_state.isNull(), "insert").otherwise("update").alias("change_type"),
        old_state["booking_status"].alias("old_status"),
        new_state["booking_status"].alias("new_status"),
        old_state["arrival_datetime"].alias("old_arrival"),
        new_state["arrival_datetime"].alias("new_arrival"),
    )


def build_flight_manifests(bookings: DataFrame) -> DataFrame:
    """Return each flight's seat counts by current status and its sorted confirmed passenger IDs.

    Events are first deduplicated to one row per passenger-flight, so the collected list holds only
    that flight's confirmed IDs.
    """
    statuses = {
        "confirmed": CONFIRMED,
        "waitlisted": WAITLISTED,
        "cancelled": CANCELLED,
    }
    status_flags = [
        latest_value_equals("event_at", "booking_status", status).alias(name)
        for name, status in statuses.items()
    ]
    events = with_event_instant(bookings.filter(all_present(*FLIGHT_COLUMNS)))
    passenger_flights = events.groupBy(PASSENGER_FLIGHT_COLUMNS).agg(*status_flags)
    confirmed_passenger_id = when(col("confirmed"), col("passenger_uci"))
    return passenger_flights.groupBy(FLIGHT_COLUMNS).agg(
        *(count_if(name).alias(name) for name in statuses),
        count_if(~greatest(*statuses)).alias("other_status"),
        sort_array(collect_list(confirmed_passenger_id)).alias("manifest"),
    )


def latest_booking_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status and arrival time of each passenger-flight.

    Cancelled bookings are included. `versions` is a booking's number of distinct event times.
    """
    return resolve_latest_state(read_table(spark, data_dir, "bookings"))


def booking_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the status history table for point-in-time queries.

    The status at time `t` is in the row where `valid_from <= t` and `valid_to` is either after `t`
    or null.
    """
    history = status_history(read_table(spark, data_dir, "bookings"))
    output_path = make_unique_path(spark, "status-history")
    write_table(history, output_path)
    return read_parquet(spark, output_path, history.schema)


def booking_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger-flights inserted or updated relative to the data loaded before July 2019.

    Each row has the old and new status and arrival, so a downstream copy can be upserted instead
    of fully reloaded.
    """
    return get_changes_since(
        read_table(spark, data_dir, "bookings"),
        start_of_day_instant(BASELINE_LOAD_CUTOFF),
    )


def flight_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's confirmed passengers and its counts by status.

    Check-in and catering use this list.
    """
    return build_flight_manifests(read_table(spark, data_dir, "bookings"))
