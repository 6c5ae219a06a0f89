"""Booking lifecycle analysis: lead times, cancellations, rebookings and schedule changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    least,
    lit,
    product,
    struct,
    when,
)

from skyledger.domain.airports import with_destination_country
from skyledger.domain.bookings import (
    CANCELLED,
    CONFIRMED,
    REFUSED,
    filter_valid_event_times,
    has_status,
    get_status_with_lead_time,
    get_status_flags,
    get_status_periods,
    with_instants,
)
from skyledger.functions.basic import all_present, floor_div, holds
from skyledger.functions.calendar import month_start
from skyledger.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    utc_timestamp_to_instant,
    instant_to_utc_date,
    instant_to_utc_timestamp,
)
from skyledger.operators.cleaning import LOAD_TIME
from skyledger.operators.latest import latest_value_equals
from skyledger.operators.ranking import exact_percentiles
from skyledger.operators.sequences import match_next
from skyledger.operators.timeline import Timeline, apply_over_timeline
from skyledger.schemas import (
    FLIGHT_COLUMNS,
    PASSENGER_FLIGHT_COLUMNS,
    PASSENGER_ROUTE_COLUMNS,
)
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import materialize

LEAD_TIME_BANDS = (0, 7, 30, 90)
BOOKING_CURVE_DAYS = (180, 90, 60, 30, 14, 7, 3, 1, 0)


def cancellations_by_lead(
    bookings: DataFrame, bands: Sequence[int] = LEAD_TIME_BANDS
) -> DataFrame:
    """Compute the share of passenger-flights currently cancelled, by carrier and lead time band."""
    lead_band = array_max(
        array(*(when(col("lead") >= days * DAY, days) for days in bands))
    )
    return (
        get_status_with_lead_time(bookings, CANCELLED)
        .groupBy("operating_airline", lead_band.alias("lead_band"))
        .agg(
            count("*").alias("passenger_flights"),
            count_if("in_status").alias("cancelled"),
        )
        .withColumn("cancellation_rate", col("cancelled") / col("passenger_flights"))
    )


def survival_curves(bookings: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier booking survival curves per carrier, by whole days since booking.

    A passenger-flight is `at_risk` from its first event until its final cancellation, or until it
    is right-censored at departure or at the table's last load time. Recent bookings therefore
    count only for the days they were observed and do not bias the cancellation rate downward.
    The result has one row per carrier and day with a cancellation.

    Events repeat the full record, so the cancellation time is the start of the final status period.
    Bookings whose final status is refused never held a seat and are excluded.
    """

    def has_final_status(status: str) -> Column:
        return F.max(holds(col("successor").isNull() & has_status(status)))

    booking_states = (
        get_status_periods(bookings)
        .groupBy(PASSENGER_FLIGHT_COLUMNS)
        .agg(
            F.min("event_at").alias("first"),
            F.max("event_at").alias("last"),
            has_final_status(CANCELLED).alias("is_cancelled"),
            has_final_status(REFUSED).alias("is_refused"),
        )
        .filter(~col("is_refused"))
    )
    last_load_time = bookings.select(
        utc_timestamp_to_instant(F.max(LOAD_TIME))
    ).scalar()
    is_observed_cancellation = col("is_cancelled") & (col("last") <= col("seen_until"))
    duration = when(is_observed_cancellation, col("last")).otherwise(
        col("seen_until")
    ) - col("first")
    exit_counts = (
        with_instants(booking_states, departs="departure_datetime")
        .filter(all_present("departs"))
        .withColumn("seen_until", least("departs", last_load_time))
        .filter(duration >= 0)
        .groupBy("operating_airline", floor_div(duration, DAY).alias("days_held"))
        .agg(
            count("*").alias("exits"),
            count_if(is_observed_cancellation).alias("cancelled"),
        )
    )
    carrier_window = Window.partitionBy("operating_airline")
    at_risk = F.sum("exits").over(carrier_window.orderBy(desc("days_held")))
    conditional_survival = 1 - col("cancelled") / col("at_risk")
    return (
        exit_counts.select(
            "operating_airline", "days_held", at_risk.alias("at_risk"), "cancelled"
        )
        .filter(col("cancelled") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(carrier_window.orderBy("days_held")),
        )
    )


def transitions(bookings: DataFrame) -> DataFrame:
    """Compute the count, share and mean elapsed hours of each status transition per carrier."""
    periods = get_status_periods(bookings.filter(all_present("booking_status")))
    status_changes = periods.filter(all_present("successor")).select(
        "operating_airline",
        col("booking_status").alias("from_status"),
        col("successor.booking_status").alias("to_status"),
        ((col("successor.event_at") - col("event_at")) / HOUR).alias("hours"),
    )
    partition_cols = ["operating_airline", "from_status"]
    transition_stats = status_changes.groupBy(*partition_cols, "to_status").agg(
        count("*").alias("transitions"), avg("hours").alias("mean_hours")
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy(partition_cols)
    )
    return transition_stats.select(
        *partition_cols,
        "to_status",
        "transitions",
        share.alias("transition_share"),
        "mean_hours",
    )


def lead_time_percentiles(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of lead time in whole days, by destination country."""
    legs = get_status_with_lead_time(bookings, CONFIRMED).filter(
        col("in_status") & (col("lead") >= 0)
    )
    lead_times = with_destination_country(legs, airports).withColumn(
        "days", floor_div("lead", DAY)
    )
    percentiles = {"p10_days": 10, "p50_days": 50, "p90_days": 90}
    summary = exact_percentiles(
        lead_times, ["destination_country"], "days", percentiles
    )
    return summary.withColumnsRenamed({"count": "legs", "mean": "mean_days"})


def confirmed_before_departure(
    bookings: DataFrame, cutoff_days: Sequence[int] = BOOKING_CURVE_DAYS
) -> DataFrame:
    """Count seats confirmed as of each pre-departure cutoff, by carrier and departure month.

    All cutoffs are computed as columns of one aggregation and unpivoted only after being totalled.
    """
    events = with_instants(
        bookings, event_at="event_timestamp", departs="departure_datetime"
    )
    lead_time = col("departs") - col("event_at")
    cutoffs = {f"_{days}": days for days in cutoff_days}
    confirmed_flags = [
        latest_value_equals(
            "event_at", "booking_status", CONFIRMED, lead_time >= days * DAY
        ).alias(col_name)
        for col_name, days in cutoffs.items()
    ]
    booking_states = (
        events.filter(all_present("event_at", "departs"))
        .groupBy(
            *PASSENGER_FLIGHT_COLUMNS,
            month_start(instant_to_utc_date("departs")).alias("departure_month"),
        )
        .agg(*confirmed_flags)
    )
    curve_points = [
        struct(lit(days).alias("days_before"), count_if(col_name).alias("confirmed"))
        for col_name, days in cutoffs.items()
    ]
    group_cols = ["operating_airline", "departure_month"]
    return (
        booking_states.groupBy(group_cols)
        .agg(array(*curve_points).alias("curve"))
        .select(*group_cols, inline("curve"))
    )


def find_rebookings(bookings: DataFrame, within_days: int = 14) -> DataFrame:
    """Match each cancelled passenger-flight to the passenger's next confirmation on the same route.

    The confirmation must have a different departure time. It can be on any carrier and may since
    have been superseded.
    """

    def match_rebookings(timeline: Timeline, df: DataFrame) -> DataFrame:
        events = filter_valid_event_times(df)
        booking_states = get_status_flags(events, CANCELLED, event_at=F.max("event_at"))
        return match_next(
            timeline,
            probes=booking_states.filter("in_status").drop("in_status"),
            candidates=events.filter(has_status(CONFIRMED)),
            within=within_days * DAY,
            differing="departure_datetime",
        )

    valid_bookings = bookings.filter(
        all_present(*PASSENGER_ROUTE_COLUMNS, "departure_datetime")
    )
    cancellations = apply_over_timeline(
        valid_bookings, PASSENGER_ROUTE_COLUMNS, "event_at", match_rebookings
    )
    return cancellations.select(
        *PASSENGER_FLIGHT_COLUMNS,
        instant_to_utc_timestamp("event_at").alias("cancelled_at"),
        instant_to_utc_timestamp("match.event_at").alias("rebooked_at"),
        col("match.departure_datetime").alias("new_departure"),
    )


def _get_arrival_updates(bookings: DataFrame) -> DataFrame:
    """Return rows with a complete flight key and successfully parsed `arrives` and `event_at`."""
    flights = bookings.filter(all_present(*FLIGHT_COLUMNS))
    updates = with_instants(
        flights, event_at="event_timestamp", arrives="arrival_datetime"
    )
    return updates.filter(all_present("event_at", "arrives"))


def find_retimed_flights(bookings: DataFrame) -> DataFrame:
    """Find flights whose arrival time changed, with first and last arrival and passenger count.

    Retimed flights are identified first, so passengers are counted only for that small subset.
    """
    retimed_flights = materialize(
        _get_arrival_updates(bookings)
        .groupBy(*FLIGHT_COLUMNS, "arrives")
        .agg(
            F.min("event_at").alias("first_said"), F.max("event_at").alias("last_said")
        )
        .groupBy(FLIGHT_COLUMNS)
        .agg(
            count("*").alias("arrival_versions"),
            F.min(struct("first_said", "arrives"))["arrives"].alias("first"),
            F.max(struct("last_said", "arrives"))["arrives"].alias("last"),
        )
        .filter(col("arrival_versions") > 1)
    )
    bookings_by_flight = _get_arrival_updates(
        bookings.join(retimed_flights, FLIGHT_COLUMNS)
    ).groupBy(retimed_flights.columns)
    return bookings_by_flight.agg(
        count_distinct("passenger_uci").alias("passengers")
    ).select(
        *FLIGHT_COLUMNS,
        "arrival_versions",
        instant_to_utc_timestamp("first").alias("first_arrival"),
        instant_to_utc_timestamp("last").alias("last_arrival"),
        ((col("last") - col("first")) / MINUTE).alias("shift_minutes"),
        "passengers",
    )


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancellation rates by carrier and booking lead time.

    A booking that was cancelled and then reinstated does not count as cancelled.
    """
    return cancellations_by_lead(read_table(spark, data_dir, "bookings"))


def cancellation_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booking survival by carrier and days since booking, to inform overbooking."""
    return survival_curves(read_table(spark, data_dir, "bookings"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and timing of booking status transitions.

    For example, this shows what share of a carrier's waitlist clears and how quickly.
    """
    return transitions(read_table(spark, data_dir, "bookings"))


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of booking lead time in days, by destination country.

    These indicate how early a marketing campaign for each country needs to start.
    """
    return lead_time_percentiles(*read_tables(spark, data_dir, "bookings", "airports"))


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confirmed seats at fixed cutoffs before departure, by carrier and departure month.

    The curves are a baseline for months still on sale. Cancellations can make a curve decrease.
    """
    return confirmed_before_departure(read_table(spark, data_dir, "bookings"))


def rebookings_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each cancellation was followed by a same-route rebooking within 14 days.

    This distinguishes a change of plans from customer churn.
    """
    return find_rebookings(read_table(spark, data_dir, "bookings"))


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retimed flights with the arrival time shift and the number of affected passengers.

    The feed has no schedule change events, so they are inferred from differing arrival times for
    the same flight.
    """
    return find_retimed_flights(read_table(spark, data_dir, "bookings"))
