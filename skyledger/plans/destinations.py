"""The top destinations report, its steps and its variants.

For each season and local weekday of arrival, the report names the country that received most
distinct passengers on one carrier's confirmed flights out of one country.

The date window is applied first, to the stored partition date, and the latest event is chosen
among what remains. `window_edge_effects` shows the bookings for which that order matters.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    struct,
    when,
)
from pyspark.sql.types import LongType

from skyledger.domain.airports import (
    get_country_airport_codes,
    get_airport_listings,
    with_airport_attributes,
    with_local_calendar,
    with_origin_country,
)
from skyledger.domain.bookings import (
    CONFIRMED,
    get_confirmed_legs,
    dated_legs,
    has_status,
    get_tie_breakers_through,
    with_event_instant,
)
from skyledger.domain.events import with_arrival_date
from skyledger.operators.date_ranges import BOUND_COLUMNS, validate_ranges, join_ranges
from skyledger.operators.joins import semi_join, join_lookup
from skyledger.operators.latest import latest_per_key
from skyledger.operators.ranking import top_per_group
from skyledger.parameters import HOME_MARKET, REPORT_WINDOW, DateWindow, Market
from skyledger.schemas import PASSENGER_FLIGHT_COLUMNS, ROUTE_COLUMNS, TEXT, record
from skyledger.sinks.csv import read_csv, write_csv
from skyledger.sinks.parquet import write_partitioned
from skyledger.sources.tables import (
    read_airports,
    read_bookings,
    read_tables,
    get_table_path,
)
from skyledger.workspace import make_unique_path

log = logging.getLogger(__name__)

SEASON_WEEKDAY_KEY = ["season", "day_of_week"]
COUNTRY_SEASON_WEEKDAY_KEY = ["destination_country", *SEASON_WEEKDAY_KEY]

REPORT_SCHEMA = record(
    destination_country=TEXT, season=TEXT, day_of_week=TEXT, no_of_passengers=LongType()
)
REPORT_PER_RUN_SCHEMA = record(record(run_id=LongType()), REPORT_SCHEMA)


def filter_to_market(
    bookings: DataFrame, airports: DataFrame, market: Market
) -> DataFrame:
    """Filter bookings to the market's carrier and origin country.

    Carrier and origin are part of the passenger-flight key, so this filter can run before selecting
    the latest event, which reduces the shuffle. A status filter must run afterwards.
    """
    carrier_rows = bookings.filter(col("operating_airline") == market.carrier)
    return semi_join(
        carrier_rows,
        "origin_airport",
        get_country_airport_codes(airports, market.origin_country),
    )


def localize_arrivals(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Join each leg to every listing of its destination, adding the country and local calendar."""
    fields = {"destination_country": "country", "zone": "zone"}
    enriched = join_lookup(
        legs, "destination_airport", get_airport_listings(airports), "iata", **fields
    )
    return with_local_calendar(enriched)


def count_passengers(arrivals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the exact count of distinct, non-null passengers per country, season and weekday."""
    passenger_count = count_distinct("passenger_uci").alias("no_of_passengers")
    return arrivals.groupBy(*group_cols, *COUNTRY_SEASON_WEEKDAY_KEY).agg(
        passenger_count
    )


def count_market_passengers(
    bookings: DataFrame, airports: DataFrame, market: Market
) -> DataFrame:
    """Count the market's confirmed passengers per destination country, season and local weekday."""
    legs = get_confirmed_legs(
        filter_to_market(bookings, airports, market), "arrival_date"
    )
    return count_passengers(localize_arrivals(legs, airports))


def leading_countries(
    counts: DataFrame, group_cols: Sequence[str] = (), places: int = 1
) -> DataFrame:
    """Return the top `places` countries per season and weekday, ranking null last in ties."""
    tie_breakers = ["destination_country"]
    return top_per_group(
        counts,
        [*group_cols, *SEASON_WEEKDAY_KEY],
        "no_of_passengers",
        tie_breakers,
        places,
        "dest_rank",
    )


def top_destinations(
    bookings: DataFrame, airports: DataFrame, market: Market = HOME_MARKET
) -> DataFrame:
    """Build the report from all given bookings, with at most one row per season and weekday."""
    return leading_countries(
        count_market_passengers(bookings, airports, market)
    ).select(REPORT_SCHEMA.names)


def publish_report(report: DataFrame, output: str) -> None:
    """Write the report (at most 28 rows) as one CSV file, sorted by descending passenger count."""
    write_csv(
        report.coalesce(1).sortWithinPartitions(
            desc("no_of_passengers"), *SEASON_WEEKDAY_KEY
        ),
        output,
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by `publish_report`."""
    return read_csv(spark, path, REPORT_SCHEMA)


def write_top_destinations(
    spark: SparkSession,
    bookings_table: str,
    airports_table: str,
    window: DateWindow,
    output: str,
    market: Market = HOME_MARKET,
) -> None:
    """Overwrite `output` with the report, reading only the booking partitions in `window`."""
    if window is None:
        raise ValueError("the report needs a start date and an end date")
    bookings = read_bookings(spark, bookings_table, window)
    publish_report(
        top_destinations(bookings, read_airports(spark, airports_table), market), output
    )
    log.info("wrote the report for %s to %s into %s", window.start, window.end, output)


def top_destinations_by_window(
    runs: DataFrame,
    bookings: DataFrame,
    airports: DataFrame,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Build the report for each valid run in one scan, computing duplicate windows only once."""
    windows = validate_ranges(runs).filter(col("reason").isNull())
    events = with_event_instant(filter_to_market(bookings, airports, market))
    in_window = join_ranges(events, "arrival_date", windows)
    keys = [*PASSENGER_FLIGHT_COLUMNS, *BOUND_COLUMNS]
    latest = latest_per_key(
        in_window, keys, "event_at", get_tie_breakers_through("arrival_date")
    )
    arrivals = localize_arrivals(latest.filter(has_status(CONFIRMED)), airports)
    top_countries = leading_countries(
        count_passengers(arrivals, BOUND_COLUMNS), BOUND_COLUMNS
    )
    return top_countries.join(windows, BOUND_COLUMNS).select(
        REPORT_PER_RUN_SCHEMA.names
    )


def write_reports_per_run(
    runs: DataFrame,
    bookings: DataFrame,
    airports: DataFrame,
    output: str,
    market: Market = HOME_MARKET,
) -> None:
    """Write each non-empty report to `reports/run_id=<id>` and the invalid runs to `refused`."""
    requested = runs.select("*", struct(*BOUND_COLUMNS).alias("asked"))
    invalid_runs = validate_ranges(requested).filter(col("reason").isNotNull())
    write_csv(invalid_runs.select("run_id", "asked.*", "reason"), f"{output}/refused")
    reports = top_destinations_by_window(runs, bookings, airports, market).repartition(
        "run_id"
    )
    sorted_reports = reports.sortWithinPartitions(
        "run_id", desc("no_of_passengers"), *SEASON_WEEKDAY_KEY
    )
    write_csv(sorted_reports, f"{output}/reports", partition_by="run_id")


def top_destinations_by_market(
    bookings: DataFrame, airports: DataFrame, places: int = 3
) -> DataFrame:
    """Return the top countries per carrier, origin country, season and local weekday."""
    market_cols = ["operating_airline", "origin_country"]
    legs = with_origin_country(dated_legs(bookings), airports)
    legs = with_airport_attributes(
        legs,
        "destination_airport",
        airports,
        destination_country="country",
        zone="zone",
    )
    counts = count_passengers(with_local_calendar(legs), market_cols)
    return leading_countries(counts, market_cols, places).select(
        *market_cols,
        *SEASON_WEEKDAY_KEY,
        "dest_rank",
        "destination_country",
        "no_of_passengers",
    )


def get_market_departures(
    bookings: DataFrame, airports: DataFrame, market: Market = HOME_MARKET
) -> DataFrame:
    """Return the market's currently confirmed passenger-flights."""
    legs = get_confirmed_legs(
        filter_to_market(bookings, airports, market), "arrival_datetime"
    )
    return legs.select(
        "passenger_uci", *ROUTE_COLUMNS, "departure_datetime", "arrival_datetime"
    )


def build_arrival_calendar(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the local time and calendar of each distinct arrival, one row per airport listing."""
    arrivals = bookings.select("destination_airport", "arrival_datetime").distinct()
    fields = {name: name for name in ("country", "timezone_tz", "zone")}
    enriched = join_lookup(
        arrivals,
        "destination_airport",
        get_airport_listings(airports),
        "iata",
        **fields,
    )
    return with_local_calendar(with_arrival_date(enriched)).drop("zone", "arrival_date")


def summarize_windows(runs: DataFrame, bookings: DataFrame) -> DataFrame:
    """Validate each run's window and count the rows, arrival dates and passengers in it."""
    validated_runs = validate_ranges(runs).withColumn(
        "is_valid", col("reason").isNull()
    )
    measures = {
        "row_count": count("*"),
        "arrival_days": count_distinct("arrival_date"),
        "passengers": count_distinct("passenger_uci"),
    }
    window_counts = (
        join_ranges(bookings, "arrival_date", validated_runs.filter("is_valid"))
        .groupBy(BOUND_COLUMNS)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return validated_runs.join(window_counts, BOUND_COLUMNS, "left").select(
        "run_id",
        "is_valid",
        *(
            when(col("is_valid"), coalesce(name, lit(0))).alias(name)
            for name in measures
        ),
    )


def top_destinations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard top destinations report as CSV and return it.

    For each season and weekday it names the country that the home carrier takes most passengers to
    from its home country, which guides scheduling and marketing.
    """
    output = make_unique_path(spark, "report")
    bookings_table = get_table_path(data_dir, "bookings")
    airports_table = get_table_path(data_dir, "airports")
    write_top_destinations(spark, bookings_table, airports_table, REPORT_WINDOW, output)
    return read_report(spark, output)


def top_destinations_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for every requested date window and return the combined results.

    All windows share one scan. A run with missing, invalid or reversed bounds is written to
    `refused` without failing the other runs.
    """
    output = make_unique_path(spark, "reports")
    tables = read_tables(spark, data_dir, "run_parameters", "bookings", "airports")
    write_reports_per_run(*tables, output)
    return read_csv(spark, f"{output}/reports", REPORT_PER_RUN_SCHEMA)


def top_destinations_all_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three destination countries for every carrier and origin country.

    Extends the report to all markets and dates so that carriers can be compared.
    """
    return top_destinations_by_market(
        *read_tables(spark, data_dir, "bookings", "airports")
    )


def confirmed_home_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home carrier's currently confirmed passenger-flights from the home country.

    These are the report's input bookings, without its date filter. Bookings that were confirmed and
    later cancelled are excluded.
    """
    return get_market_departures(*read_tables(spark, data_dir, "bookings", "airports"))


def local_arrival_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country, local time, season and weekday of each arrival.

    A night flight's local arrival date often differs from its UTC date. This shows which date the
    report uses.
    """
    return build_arrival_calendar(*read_tables(spark, data_dir, "bookings", "airports"))


def read_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bookings partitioned by arrival date and measure each requested window's input.

    Use this to validate a batch of requests before running them. Invalid requests have null counts.
    """
    runs, bookings = read_tables(spark, data_dir, "run_parameters", "bookings")
    table = make_unique_path(spark, "bookings")
    write_partitioned(bookings, table, "arrival_date")
    return summarize_windows(runs, read_bookings(spark, table))
