"""Passenger itinerary analysis: connections, journeys, return trips and overlapping flights."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    flatten,
    get,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from skyledger.domain.airports import build_airport_lookup, with_destination_country
from skyledger.domain.bookings import MAX_LAYOVER, MIN_CONNECTING_TIME, timed_legs
from skyledger.domain.events import unpack_event_body
from skyledger.functions.basic import all_present
from skyledger.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    utc_timestamp_to_instant,
    instant_to_utc_timestamp,
)
from skyledger.operators.joins import join_lookup
from skyledger.operators.sequences import count_overlaps, match_next
from skyledger.operators.timeline import (
    Timeline,
    lag_value,
    running_sum,
    apply_over_timeline,
)
from skyledger.parameters import HOME_MARKET
from skyledger.schemas import (
    PASSENGER_FLIGHT_COLUMNS,
    PASSENGER_ROUTE_COLUMNS,
    ROUTE_COLUMNS,
)
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import materialize

# Tie-breakers for legs with the same departure time. The last two only ensure a total order.
_LEG_ORDER = ["arrives", *ROUTE_COLUMNS, "operating_airline", "departure_datetime"]


def _apply_per_passenger(
    bookings: DataFrame,
    time_col: str,
    transform: Callable[[Timeline, DataFrame], DataFrame],
) -> DataFrame:
    return apply_over_timeline(
        bookings.filter(all_present("passenger_uci")),
        ["passenger_uci"],
        time_col,
        transform,
    )


def _with_layover(timeline: Timeline, bookings: DataFrame) -> DataFrame:
    """Return each leg with the passenger's `previous` leg and, for connections, the `layover`.

    A leg is a connection if it departs from the previous leg's destination within a day of
    arrival and does not return to that leg's origin.
    """
    leg = struct("departs", "arrives", *ROUTE_COLUMNS)
    layover = col("departs") - col("previous.arrives")
    is_connection = (
        (col("origin_airport") == col("previous.destination_airport"))
        & (col("destination_airport") != col("previous.origin_airport"))
        & layover.between(0, MAX_LAYOVER)
    )
    legs = timeline.scan(timed_legs(bookings), _LEG_ORDER, previous=lag_value(leg))
    return legs.withColumn("layover", when(is_connection, layover))


def summarize_transfers(bookings: DataFrame) -> DataFrame:
    """Aggregate connection counts and mean layover by origin, hub and onward destination."""
    legs = _apply_per_passenger(bookings, "departs", _with_layover)
    connections = legs.filter(all_present("layover")).select(
        col("previous.origin_airport"),
        col("origin_airport").alias("hub_airport"),
        "destination_airport",
        "layover",
    )
    return connections.groupBy(
        "origin_airport", "hub_airport", "destination_airport"
    ).agg(
        count("*").alias("connections"),
        count_if(col("layover") < MIN_CONNECTING_TIME).alias("tight_connections"),
        avg(col("layover") / MINUTE).alias("mean_layover_minutes"),
    )


def journeys(bookings: DataFrame) -> DataFrame:
    """Sessionize each passenger's connecting legs into journeys, numbered chronologically."""

    def sessionize_legs(timeline: Timeline, df: DataFrame) -> DataFrame:
        journey_number = running_sum(col("layover").isNull().cast("int"))
        legs = timeline.scan(
            _with_layover(timeline, df), _LEG_ORDER, journey_no=journey_number
        )
        return legs.groupBy("passenger_uci", "journey_no").agg(
            min_by("origin_airport", "departs").alias("origin_airport"),
            max_by("destination_airport", "departs").alias("destination_airport"),
            instant_to_utc_timestamp(F.min("departs")).alias("departs_at"),
            instant_to_utc_timestamp(F.max("arrives")).alias("arrives_at"),
            count("*").alias("legs"),
        )

    return _apply_per_passenger(bookings, "departs", sessionize_legs)


def find_markets_without_nonstop(bookings: DataFrame) -> DataFrame:
    """Find origin-destination pairs with connecting journeys but no nonstop bookings."""
    duration_hours = (
        utc_timestamp_to_instant("arrives_at") - utc_timestamp_to_instant("departs_at")
    ) / HOUR
    markets = (
        journeys(bookings)
        .filter(
            (col("legs") > 1) & (col("origin_airport") != col("destination_airport"))
        )
        .groupBy(ROUTE_COLUMNS)
        .agg(
            count("*").alias("journeys"),
            count_distinct("passenger_uci").alias("passengers"),
            avg("legs").alias("mean_legs"),
            avg(duration_hours).alias("mean_hours"),
        )
    )
    return markets.join(
        bookings.select(ROUTE_COLUMNS).distinct(), ROUTE_COLUMNS, "left_anti"
    )


def stays(
    bookings: DataFrame,
    airports: DataFrame,
    home_country: str = HOME_MARKET.origin_country,
    max_days: int = 60,
) -> DataFrame:
    """Aggregate legs from `home_country`, matched returns and mean stay by destination country."""
    home_airports = (
        build_airport_lookup(airports)
        .filter(col("country") == home_country)
        .select("iata")
    )

    def join_home_airports(df: DataFrame) -> DataFrame:
        df = join_lookup(df, "origin_airport", home_airports, "iata", leaves="iata")
        return join_lookup(
            df, "destination_airport", home_airports, "iata", returns="iata"
        )

    legs = join_home_airports(
        timed_legs(
            join_home_airports(bookings).filter(
                "leaves IS NOT NULL OR returns IS NOT NULL"
            )
        )
    )
    # Materialize because both directions are read once for regular keys and again for hot keys.
    legs = materialize(
        legs.select(*PASSENGER_ROUTE_COLUMNS, "departs", "arrives", "leaves", "returns")
    )

    def match_returns(timeline: Timeline, df: DataFrame) -> DataFrame:
        outbound = df.filter(all_present("leaves"))
        inbound = df.filter(all_present("returns"))
        return_legs = inbound.select(
            "passenger_uci", *reversed(ROUTE_COLUMNS), "departs"
        )
        return match_next(
            replace(timeline, keys=PASSENGER_ROUTE_COLUMNS),
            probes=outbound.select(
                *PASSENGER_ROUTE_COLUMNS, col("arrives").alias("at")
            ),
            candidates=return_legs.toDF(*PASSENGER_ROUTE_COLUMNS, "at"),
            within=max_days * DAY,
        )

    stay_hours = (col("match.at") - col("at")) / HOUR
    return (
        with_destination_country(
            _apply_per_passenger(legs, "at", match_returns), airports
        )
        .groupBy("destination_country")
        .agg(
            count("*").alias("outbound_legs"),
            count(stay_hours).alias("returned_legs"),
            avg(stay_hours).alias("mean_stay_hours"),
        )
    )


def find_overlapping_legs(bookings: DataFrame) -> DataFrame:
    """Return legs that overlap in time with the same passenger's other legs, with overlap counts."""

    def count_leg_overlaps(timeline: Timeline, df: DataFrame) -> DataFrame:
        return count_overlaps(
            timeline, timed_legs(df), PASSENGER_FLIGHT_COLUMNS, "departs", "arrives"
        )

    overlap_counts = _apply_per_passenger(bookings, "at", count_leg_overlaps)
    return overlap_counts.filter(col("overlaps") > 0).withColumnRenamed(
        "overlaps", "overlapping_legs"
    )


def classify_itineraries(events: DataFrame) -> DataFrame:
    """Derive each event's routing and trip type from its own products array, without a shuffle."""
    hops = arrays_zip(
        col("products.flight.originairport").alias("origin"),
        col("products.flight.destinationairport").alias("destination"),
    )
    valid_hops = F.filter(
        hops, lambda hop: hop.origin.isNotNull() & hop.destination.isNotNull()
    )
    # Subexpression elimination skips higher-order functions; explode evaluates the filter once.
    itineraries = unpack_event_body(events).select(
        "event_id", explode(array(valid_hops)).alias("hops")
    )
    stops = F.transform(
        "hops",
        lambda hop, index: when(
            hop.origin == get("hops", index - 1).destination, array(hop.destination)
        ).otherwise(array(hop.origin, hop.destination)),
    )
    routings = itineraries.filter(size("hops") > 0).select(
        "event_id", size("hops").alias("flights"), flatten(stops).alias("routing")
    )
    gap_count = size("routing") - col("flights") - 1
    trip_type = (
        when(gap_count > 0, "open_jaw")
        .when(element_at("routing", 1) == element_at("routing", -1), "round_trip")
        .otherwise("one_way")
    )
    return routings.select(
        "event_id",
        "flights",
        gap_count.alias("gaps"),
        "routing",
        trip_type.alias("shape"),
    )


def hub_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transfer counts and layover durations by origin, hub and onward destination.

    Connections under 45 minutes are also counted separately because they risk being missed.
    """
    return summarize_transfers(read_table(spark, data_dir, "bookings"))


def passenger_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group connecting legs into journeys to show true origins and final destinations."""
    return journeys(read_table(spark, data_dir, "bookings"))


def unserved_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report connecting demand in markets without a nonstop flight, for route planning."""
    return find_markets_without_nonstop(read_table(spark, data_dir, "bookings"))


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean length of stay by destination country for trips from the home country.

    Short stays suggest business travel and long stays suggest leisure. Return flights are matched
    within 60 days of arrival.
    """
    return stays(*read_tables(spark, data_dir, "bookings", "airports"))


def overlapping_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confirmed flights that overlap in time for the same passenger.

    The passenger cannot take all of them, so some of these seats could be resold.
    """
    return find_overlapping_legs(read_table(spark, data_dir, "bookings"))


def itinerary_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each booking event's routing as one way, round trip or open jaw.

    An open jaw has a flight whose origin differs from the previous flight's destination.
    """
    return classify_itineraries(read_table(spark, data_dir, "booking_events"))
