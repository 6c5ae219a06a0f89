"""How far the top destinations report can be trusted: what it leaves out, and what could tip it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    sqrt,
    when,
)

from skyledger.domain.airports import (
    build_airport_lookup,
    get_country_airport_codes,
    with_local_calendar,
)
from skyledger.domain.bookings import CONFIRMED, get_status_flags
from skyledger.functions.basic import all_present
from skyledger.operators.joins import semi_join, join_lookup
from skyledger.operators.proximity import find_nearest_within_radius
from skyledger.parameters import HOME_MARKET, REPORT_WINDOW, DateWindow, Market
from skyledger.plans.destinations import (
    SEASON_WEEKDAY_KEY,
    filter_to_market,
    leading_countries,
    count_market_passengers,
)
from skyledger.sources.tables import read_tables


def compute_leader_margins(
    bookings: DataFrame, airports: DataFrame, market: Market
) -> DataFrame:
    """Return each report row with its runner-up, the leader's `margin` and an `is_clear` flag.

    `is_clear` is true if the margin exceeds two standard deviations of the difference between two
    Poisson counts of that size. Without a runner-up, the margin is the leader's full count.
    """

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("dest_rank") == rank, col(column)))

    leader_count = value_at_rank(1, "no_of_passengers")
    runner_up_count = coalesce(value_at_rank(2, "no_of_passengers"), lit(0))
    top_countries = leading_countries(
        count_market_passengers(bookings, airports, market), places=2
    )
    return top_countries.groupBy(SEASON_WEEKDAY_KEY).agg(
        value_at_rank(1, "destination_country").alias("destination_country"),
        leader_count.alias("no_of_passengers"),
        value_at_rank(2, "destination_country").alias("runner_up"),
        (leader_count - runner_up_count).alias("margin"),
        (
            leader_count - runner_up_count > 2 * sqrt(leader_count + runner_up_count)
        ).alias("is_clear"),
    )


def reconcile_row_counts(
    bookings: DataFrame, airports: DataFrame, window: DateWindow, market: Market
) -> DataFrame:
    """Count the source rows dropped by each report step and those that remain (`counted`).

    A dropped row's `fate` is the first step that excludes it, so the counts sum to the table's row
    count. The steps, in order, are `no_arrival_date`, `outside_window`, `other_carrier`,
    `other_origin`, `superseded` (by a later event or a duplicate), `not_confirmed` and
    `no_passenger`.
    """
    origin_codes = get_country_airport_codes(airports, market.origin_country).distinct()
    filter_outcomes = join_lookup(
        bookings, "origin_airport", origin_codes, "iata", home_code="iata"
    ).select(
        when(col("arrival_date").isNull(), "no_arrival_date")
        .when(~window.contains("arrival_date"), "outside_window")
        .when(~col("operating_airline").eqNullSafe(market.carrier), "other_carrier")
        .when(col("home_code").isNull(), "other_origin")
        .alias("fate"),
        lit(1).alias("rows"),
    )

    in_scope = filter_to_market(
        bookings.filter(window.contains("arrival_date")), airports, market
    )
    latest_row_outcome = (
        when(~col("in_status"), "not_confirmed")
        .when(col("passenger_uci").isNull(), "no_passenger")
        .otherwise("counted")
    )
    outcome_counts = create_map(
        latest_row_outcome, lit(1), lit("superseded"), col("stored") - 1
    )
    state_outcomes = get_status_flags(in_scope, CONFIRMED, stored=count("*")).select(
        explode(outcome_counts)
    )

    outcomes = filter_outcomes.union(state_outcomes).filter(
        all_present("fate") & (col("rows") > 0)
    )
    return outcomes.groupBy("fate").agg(F.sum("rows").alias("row_count"))


def suggest_timezones(
    bookings: DataFrame, airports: DataFrame, radius_km: float = 500
) -> DataFrame:
    """Suggest the nearest airport's time zone for booked destinations with coordinates but no valid zone.

    The report uses the recorded date for these arrivals, which is usually UTC. `redated_rows`
    counts the booking rows whose date would change in the suggested zone. Airports beyond
    `radius_km` are too distant to be reliable, so they are never used for a suggestion.
    """
    geocoded = build_airport_lookup(airports).filter(all_present("position"))
    missing_zone = geocoded.filter(col("zone").isNull()).drop("zone")
    suggestions = find_nearest_within_radius(
        missing_zone, geocoded.filter(all_present("zone")), "zone", radius_km
    )
    arrivals = (
        semi_join(bookings, "destination_airport", missing_zone.select("iata"))
        .groupBy(
            col("destination_airport").alias("iata"), "arrival_datetime", "arrival_date"
        )
        .count()
    )
    is_date_changed = col("local_date") != col("arrival_date")
    return (
        with_local_calendar(arrivals.join(suggestions, "iata"))
        .groupBy("iata", "country", col("zone").alias("suggested_zone"), "distance_km")
        .agg(
            F.sum("count").alias("arrival_rows"),
            F.sum(when(is_date_changed, col("count")).otherwise(0)).alias(
                "redated_rows"
            ),
        )
    )


def top_destination_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top country's lead in the standard report and whether it is significant."""
    bookings, airports = read_tables(spark, data_dir, "bookings", "airports")
    in_window = bookings.filter(REPORT_WINDOW.contains("arrival_date"))
    return compute_leader_margins(in_window, airports, HOME_MARKET)


def report_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows included in the standard report and those dropped at each step."""
    bookings, airports = read_tables(spark, data_dir, "bookings", "airports")
    return reconcile_row_counts(bookings, airports, REPORT_WINDOW, HOME_MARKET)


def suggest_airport_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing destination time zones and count the arrivals whose date would change."""
    return suggest_timezones(*read_tables(spark, data_dir, "bookings", "airports"))
