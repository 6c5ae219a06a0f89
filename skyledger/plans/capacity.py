"""Flight capacity analysis: load factors and reseating of passengers on overbooked flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from skyledger.domain.bookings import CONFIRMED, get_status_flags, with_instants
from skyledger.functions.basic import all_present
from skyledger.functions.times import HOUR
from skyledger.operators.sequences import match_next
from skyledger.operators.timeline import (
    Timeline,
    max_before,
    running_sum,
    apply_over_timeline,
)
from skyledger.schemas import FLIGHT_COLUMNS, PASSENGER_FLIGHT_COLUMNS, ROUTE_COLUMNS
from skyledger.sources.tables import read_tables
from skyledger.workspace import materialize

_SERVICE_KEY = ["operating_airline", *ROUTE_COLUMNS]
_UNBOUNDED = 2**63 - 1


def _compute_flight_loads(status_flags: DataFrame, capacity: DataFrame) -> DataFrame:
    """Return each flight's `confirmed` passenger count and total `seats`, null if unknown."""
    seats = when(col("seats") >= 0, col("seats")).alias("seats")
    seat_blocks = capacity.filter(all_present(*FLIGHT_COLUMNS)).select(
        *FLIGHT_COLUMNS, seats
    )
    combined = status_flags.select(*FLIGHT_COLUMNS, "in_status").unionByName(
        seat_blocks, allowMissingColumns=True
    )
    confirmed = count_if("in_status").alias("confirmed")
    return combined.groupBy(FLIGHT_COLUMNS).agg(
        confirmed, F.sum("seats").alias("seats")
    )


def compute_load_factors(
    bookings: DataFrame, capacity: DataFrame, min_load_percent: int = 20
) -> DataFrame:
    """Compute the `load_factor` and a `finding` for every flight with bookings or capacity."""
    confirmed = col("confirmed")
    seats = col("seats")
    finding = (
        when(seats.isNull(), "unknown_seats")
        .when(confirmed > seats, "overbooked")
        .when(
            confirmed * 100 < seats.cast("decimal(20)") * min_load_percent,
            "nearly_empty",
        )
        .otherwise("ok")
    )
    loads = _compute_flight_loads(
        get_status_flags(bookings.filter(all_present(*FLIGHT_COLUMNS)), CONFIRMED),
        capacity,
    )
    return loads.withColumns(
        {"load_factor": try_divide(confirmed, seats), "finding": finding}
    )


def _compute_seat_offsets(timeline: Timeline, flights: DataFrame) -> DataFrame:
    """Number each service's free seats in departure order and compute each flight's seat offset.

    Bumped passengers are assigned seats in order. A flight's assignments start after all seats
    that have already departed or after those assigned to earlier flights' passengers, whichever
    is later. No iteration is needed: the unused seat count is the running maximum of cumulative
    free seats minus previously bumped passengers.
    """
    seat_balance = col("seats") - col("confirmed")
    free_seats = greatest(seat_balance, lit(0))
    bumped_count = greatest(-seat_balance, lit(0))
    # On ties, sort flights with free seats first: simultaneous departures are not eligible.
    flights = flights.withColumn("is_full", seat_balance < 0)
    tie_breakers = ["is_full", "departure_datetime"]
    running_totals = timeline.scan(
        flights,
        tie_breakers,
        last_seat=running_sum(free_seats),
        queued=running_sum(bumped_count),
    )
    previously_bumped = col("queued") - bumped_count
    surplus = col("last_seat") - previously_bumped
    with_unused_seats = timeline.scan(
        running_totals, tie_breakers, unused=max_before(surplus)
    )
    seat_offset = (previously_bumped + greatest("unused", surplus)).alias("seats_gone")
    return with_unused_seats.select(
        *FLIGHT_COLUMNS, "departs", "seats", "is_full", "last_seat", seat_offset
    )


def _assign_seat_numbers(timeline: Timeline, passengers: DataFrame) -> DataFrame:
    """Return the passengers over their flight's capacity, each with an assigned `seat` number."""
    flagged = passengers.withColumn("is_unnamed", col("passenger_uci").isNull())
    ranked = timeline.scan(
        flagged, ["is_unnamed", "passenger_uci"], rank=running_sum(lit(1))
    )
    overflow_rank = col("rank") - col("seats")
    seat = (col("seats_gone") + overflow_rank).alias("seat")
    return ranked.filter(overflow_rank > 0).select(
        *PASSENGER_FLIGHT_COLUMNS, "departs", "is_full", seat
    )


def _match_seats_to_flights(timeline: Timeline, rows: DataFrame) -> DataFrame:
    bumped_passengers = rows.filter("is_full")
    available_flights = rows.filter("NOT is_full")
    return match_next(
        timeline,
        bumped_passengers,
        available_flights,
        _UNBOUNDED,
        carry=["departure_datetime", "departs"],
    )


def reseat(bookings: DataFrame, capacity: DataFrame) -> DataFrame:
    """Move the last-booked passengers on overbooked flights to their service's next free seats.

    A service is a carrier on a route. Earlier flights take priority. `new_departure` and
    `delay_hours` are null if no later seat is available. Flights with unknown capacity or an
    unparseable departure time are excluded.
    """
    booked_at = coalesce(F.min("event_at"), lit(_UNBOUNDED))
    status_flags = get_status_flags(
        bookings.filter(all_present(*FLIGHT_COLUMNS)), CONFIRMED, booked_at=booked_at
    )
    confirmed_legs = materialize(status_flags.filter("in_status"))
    loads = with_instants(
        _compute_flight_loads(confirmed_legs, capacity), departs="departure_datetime"
    )
    unbalanced_flights = materialize(
        loads.filter("departs IS NOT NULL AND confirmed != seats")
    )
    flights = materialize(
        apply_over_timeline(
            unbalanced_flights, _SERVICE_KEY, "departs", _compute_seat_offsets
        )
    )

    overbooked_legs = materialize(
        confirmed_legs.join(flights.filter("is_full"), FLIGHT_COLUMNS)
    )
    bumped_passengers = apply_over_timeline(
        overbooked_legs, FLIGHT_COLUMNS, "booked_at", _assign_seat_numbers
    )
    last_seat = col("last_seat").alias("seat")
    available_flights = flights.filter("NOT is_full").select(
        *FLIGHT_COLUMNS, "departs", "is_full", last_seat
    )
    combined = materialize(
        bumped_passengers.unionByName(available_flights, allowMissingColumns=True)
    )
    return apply_over_timeline(
        combined, _SERVICE_KEY, "seat", _match_seats_to_flights
    ).select(
        *PASSENGER_FLIGHT_COLUMNS,
        col("match.departure_datetime").alias("new_departure"),
        ((col("match.departs") - col("departs")) / HOUR).alias("delay_hours"),
    )


def flight_load_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare confirmed passengers with capacity to find overbooked and nearly empty flights."""
    return compute_load_factors(
        *read_tables(spark, data_dir, "bookings", "flight_capacity")
    )


def reseat_overbooked_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passengers who would be bumped, with their replacement flight and delay.

    This indicates the cost of overbooking: a long delay or no available seat means compensation.
    """
    return reseat(*read_tables(spark, data_dir, "bookings", "flight_capacity"))
