"""Passenger analyses: frequent flyers, retention, companions and destination association rules."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_min,
    array_size,
    arrays_overlap,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    year,
)

from skyledger.domain.airports import with_destination_country
from skyledger.domain.bookings import (
    ADULT,
    CHILD,
    INFANT,
    get_confirmed_legs,
    dated_legs,
)
from skyledger.domain.events import extract_valid_passenger_flights, unpack_event_body
from skyledger.functions.basic import all_present
from skyledger.functions.calendar import month_number, month_start
from skyledger.functions.times import parse_instant, instant_to_utc_date
from skyledger.operators.graph.components import connected_components
from skyledger.operators.itemsets import association_rules
from skyledger.operators.ranking import top_per_group
from skyledger.operators.skew import min_per_key
from skyledger.schemas import PASSENGER_FLIGHT_COLUMNS
from skyledger.sources.tables import read_table, read_tables

MIN_GROUP_SIZE = 10


def rank_flyers(bookings: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top passengers by legs per carrier and year, with distinct destination counts."""
    legs = dated_legs(
        bookings.filter(all_present("passenger_uci", "operating_airline"))
    )
    group_keys = ["operating_airline", "arrival_year"]
    flyers = (
        legs.withColumn("arrival_year", year("arrival_date"))
        .groupBy(*group_keys, "passenger_uci")
        .agg(
            count("*").alias("legs"),
            count_distinct("destination_airport").alias("destinations"),
        )
    )
    ranked = top_per_group(
        flyers, group_keys, "legs", ["passenger_uci"], top_n, "flyer_rank"
    )
    return ranked.select(
        *group_keys, "flyer_rank", "passenger_uci", "legs", "destinations"
    )


def compute_cohort_retention(bookings: DataFrame) -> DataFrame:
    """Compute monthly passenger retention, with cohorts defined by month of first flight."""
    legs = dated_legs(bookings.filter(all_present("passenger_uci")))
    # The collected set stays small: one entry per calendar month, regardless of leg count.
    active_months = legs.groupBy("passenger_uci").agg(
        collect_set(month_start("arrival_date")).alias("months")
    )
    months_later = month_number("month") - month_number("cohort_month")
    counts = (
        active_months.select(array_min("months").alias("cohort_month"), "months")
        .withColumn("month", explode("months"))
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(count("*").alias("active_passengers"))
    )
    cohort_size = F.max("active_passengers").over(Window.partitionBy("cohort_month"))
    cohort_stats = counts.withColumn("cohort_size", cohort_size)
    return cohort_stats.withColumn(
        "retention_rate", col("active_passengers") / col("cohort_size")
    )


def mine_country_association_rules(
    bookings: DataFrame,
    airports: DataFrame,
    min_support: Fraction = Fraction(1, 200),
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine association rules over countries visited, with antecedents of one or two countries."""
    legs = get_confirmed_legs(
        bookings.filter(all_present("passenger_uci", "destination_airport"))
    )
    visits = with_destination_country(legs, airports)
    return association_rules(
        visits, "passenger_uci", "destination_country", min_support, min_confidence
    )


def count_events_by_party_type(events: DataFrame) -> DataFrame:
    """Count distinct events by month and party type: group, family, solo or companions.

    Resent events are deduplicated on a SHA-256 content hash to avoid shuffling event bodies.
    """
    party_size = array_size(array_compact("passengers"))
    passenger_types = col("passengers.passengertype")
    is_family = array_contains(passenger_types, ADULT) & arrays_overlap(
        passenger_types, lit([CHILD, INFANT])
    )
    party_type = (
        when(party_size >= MIN_GROUP_SIZE, "group")
        .when(is_family, "family")
        .when(party_size == 1, "solo")
        .otherwise("companions")
    )
    event_json = to_json(struct("event_timestamp", "event_body"))
    parties = unpack_event_body(events).select(
        unhex(sha2(event_json, 256)).alias("digest"),
        month_start(instant_to_utc_date(parse_instant("event_timestamp"))).alias(
            "event_month"
        ),
        party_type.alias("party_kind"),
        party_size.alias("size"),
    )
    return (
        parties.filter(col("size") > 0)
        .distinct()
        .groupBy("event_month", "party_kind")
        .agg(
            count("*").alias("event_count"),
            F.sum("size").alias("travellers"),
            F.max("size").alias("largest_party"),
        )
    )


def find_companion_groups(events: DataFrame) -> DataFrame:
    """Find connected components of passengers linked by shared bookings.

    Each passenger links only to the party's minimum ID, so a party of n produces n edges.
    """
    passenger_ids = col("passengers.uci")
    parties = unpack_event_body(events).select(
        array_min(passenger_ids).alias("target"), passenger_ids.alias("ids")
    )
    edges = parties.select(explode("ids").alias("source"), "target").filter(
        all_present("source")
    )
    components = connected_components(edges.select("source").distinct(), edges)
    return components.toDF("passenger_uci", "group_id", "group_size")


def resolve_travel_records(events: DataFrame) -> DataFrame:
    """Find connected components of events linked by a shared passenger-flight.

    Each event links only to the minimum event ID of each of its passenger-flights.
    """
    passenger_flights = extract_valid_passenger_flights(events).select(
        *PASSENGER_FLIGHT_COLUMNS, "event_id"
    )
    edges = min_per_key(
        passenger_flights, PASSENGER_FLIGHT_COLUMNS, "event_id", "target"
    )
    components = connected_components(
        events.select("event_id"),
        edges.select(col("event_id").alias("source"), "target"),
    )
    return components.toDF("event_id", "record_id", "record_events")


def frequent_flyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent passengers per carrier and year.

    Shared IDs, such as an agency's, are not filtered out and usually rank highest.
    """
    return rank_flyers(read_table(spark, data_dir, "bookings"))


def passenger_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each month's first-time passengers who fly again in later months.

    Comparing cohorts shows whether new customers are becoming more or less loyal.
    """
    return compute_cohort_retention(read_table(spark, data_dir, "bookings"))


def destination_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules between destination countries, with support, confidence and lift.

    A lift above 1 means that visitors to the antecedent are more likely than average to visit the
    consequent, which suggests a cross-sell opportunity.
    """
    return mine_country_association_rules(
        *read_tables(spark, data_dir, "bookings", "airports")
    )


def party_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly breakdown of solo travellers, companions, families and groups.

    A family includes an adult and a child or infant. A group has ten or more passengers.
    """
    return count_events_by_party_type(read_table(spark, data_dir, "booking_events"))


def travel_companion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group passengers who are linked, directly or transitively, by shared bookings.

    Groups approximate households and teams. A shared ID, such as an agency's, merges all parties
    that use it into one group.
    """
    return find_companion_groups(read_table(spark, data_dir, "booking_events"))


def link_events_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to a travel record, since the feed provides no record ID.

    The record ID is the minimum event ID in the record. An unlinked event forms its own record.
    """
    return resolve_travel_records(read_table(spark, data_dir, "booking_events"))
