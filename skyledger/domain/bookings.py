"""Derive the current state of bookings from their event history.

A *passenger-flight* is keyed by passenger, carrier, origin, destination and departure time, using
null-safe equality on the stored strings. Each of its events is a row in the bookings table, and
the row with the latest event time is current. A *leg* is a passenger-flight that is currently
confirmed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from skyledger.functions.basic import all_present
from skyledger.functions.calendar import month_number
from skyledger.functions.times import HOUR, MINUTE, parse_instant, parse_date_prefix
from skyledger.operators.latest import latest_per_key, latest_value_equals
from skyledger.operators.sequences import build_validity_periods
from skyledger.operators.skew import aggregate_in_bounded_tasks
from skyledger.operators.timeline import Timeline, apply_over_timeline
from skyledger.schemas import PASSENGER_FLIGHT_COLUMNS, ROUTE_COLUMNS

# Booking statuses in the source feed.
CONFIRMED = "CONFIRMED"
CANCELLED = "CANCELLED"
WAITLISTED = "WAITLISTED"
REQUESTED = "REQUESTED"
REFUSED = "REFUSED"

# Passenger types in the source feed.
ADULT = "ADT"
CHILD = "CHD"
INFANT = "INF"

MAX_AGE = 120
MAX_LAYOVER = 24 * HOUR
MIN_CONNECTING_TIME = 45 * MINUTE

# Ties on event time are broken by the smallest values of these columns, in this order.
TIE_BREAK_COLUMNS = [
    "booking_status",
    "arrival_datetime",
    "arrival_date",
    "passenger_type",
    "passenger_age",
]


def get_tie_breakers_through(column: str) -> Sequence[str]:
    """Return the tie-break columns up to and including `column`.

    Later columns cannot affect these values, so they are not read.
    """
    return TIE_BREAK_COLUMNS[: TIE_BREAK_COLUMNS.index(column) + 1]


def has_status(*statuses: str) -> Column:
    """Return whether `booking_status` exactly matches one of `statuses`; null if it is null."""
    return col("booking_status").isin(*statuses)


def departure_month() -> Column:
    """Return the month index of the departure's date prefix, or 0 if it cannot be parsed.

    Events refer to flights in the coming months, so stored state is partitioned by this value.
    """
    return coalesce(month_number(parse_date_prefix("departure_datetime")), lit(0))


def with_event_instant(df: DataFrame) -> DataFrame:
    """Add `event_at` if absent by parsing `event_timestamp`; null if it cannot be parsed."""
    if "event_at" in df.columns:
        return df
    return df.withColumn("event_at", parse_instant("event_timestamp"))


def filter_valid_event_times(df: DataFrame) -> DataFrame:
    """Add `event_at` and keep only rows with a parseable event timestamp."""
    return with_instants(df, event_at="event_timestamp").filter(all_present("event_at"))


def with_instants(df: DataFrame, **source_cols: str) -> DataFrame:
    """Parse timestamp strings into columns that can be filtered without reparsing.

    `source_cols` maps each output column name to a string column. Predicate pushdown copies a
    regular column's expression into every filter on it, which using a generator prevents.
    """
    parsed = struct(
        *(
            parse_instant(source_col).alias(name)
            for name, source_col in source_cols.items()
        )
    )
    return df.select("*", inline(array(parsed)))


def current_state(
    bookings: DataFrame, through: str = "booking_status", **totals: Column
) -> DataFrame:
    """Return the latest record for each passenger-flight.

    Includes `event_at` and the tie-break columns up to `through`. Unparseable event times sort as
    oldest. `totals` are aggregates over all rows of the passenger-flight.
    """
    events = with_event_instant(bookings)
    return latest_per_key(
        events,
        PASSENGER_FLIGHT_COLUMNS,
        "event_at",
        get_tie_breakers_through(through),
        **totals
    )


def get_status_flags(bookings: DataFrame, status: str, **totals: Column) -> DataFrame:
    """Return one row per passenger-flight, with `in_status` true if it currently has `status`."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in totals.items()]
    status_flag = latest_value_equals("event_at", "booking_status", status).alias(
        "in_status"
    )
    return aggregate_in_bounded_tasks(
        with_event_instant(bookings),
        PASSENGER_FLIGHT_COLUMNS,
        lambda events: events.groupBy(PASSENGER_FLIGHT_COLUMNS).agg(
            status_flag, *agg_exprs
        ),
    )


def get_confirmed_legs(bookings: DataFrame, through: str | None = None) -> DataFrame:
    """Return currently confirmed passenger-flights, with columns up to `through` if given."""
    if through is None:
        return (
            get_status_flags(bookings, CONFIRMED).filter("in_status").drop("in_status")
        )
    return current_state(bookings, through).filter(has_status(CONFIRMED))


def dated_legs(bookings: DataFrame, through: str = "arrival_date") -> DataFrame:
    """Return legs whose latest record has a non-null `arrival_date`."""
    return get_confirmed_legs(bookings, through).filter(all_present("arrival_date"))


def with_flight_times(legs: DataFrame) -> DataFrame:
    """Add parsed `departs` and `arrives` times, keeping rows where departure precedes arrival."""
    parsed_df = with_instants(
        legs, departs="departure_datetime", arrives="arrival_datetime"
    )
    return parsed_df.filter(col("departs") < col("arrives"))


def timed_legs(
    bookings: DataFrame, required_cols: Sequence[str] = tuple(ROUTE_COLUMNS)
) -> DataFrame:
    """Return legs with non-null key columns `required_cols` and `departs` before `arrives`."""
    valid_df = bookings.filter(all_present(*required_cols))
    return with_flight_times(get_confirmed_legs(valid_df, "arrival_datetime"))


def get_status_with_lead_time(bookings: DataFrame, status: str) -> DataFrame:
    """Return `get_status_flags` plus `departs` and `lead` (time from first event to departure)."""
    status_df = get_status_flags(bookings, status, booked_at=F.min("event_at"))
    parsed_df = with_instants(status_df, departs="departure_datetime")
    return parsed_df.withColumn("lead", col("departs") - col("booked_at"))


def get_status_periods(bookings: DataFrame) -> DataFrame:
    """Return each passenger-flight's status periods, with their first `event_at` and `successor`.

    Consecutive events with the same status form one period.
    """

    def build_periods(timeline: Timeline, df: DataFrame) -> DataFrame:
        return build_validity_periods(
            timeline, filter_valid_event_times(df), "booking_status"
        )

    return apply_over_timeline(
        bookings, PASSENGER_FLIGHT_COLUMNS, "event_at", build_periods
    )
