"""Analyst reports defined in Spark SQL files.

Each file contains one query over these views:

- `airports`: the full airports table.
- `bookings`: the booking records whose arrival date is in the date window.
- `current_bookings`: the latest of those per passenger-flight, with `event_time`,
  `departure_time` and `arrival_time` as UTC timestamps that are null if unparseable.
- `airport_listings`: the distinct `iata` and `country`, with a `zone` that is valid or null.
"""

import logging
from collections.abc import Mapping
from contextlib import ExitStack
from importlib import resources
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from skyledger.domain.airports import get_airport_listings
from skyledger.domain.bookings import TIE_BREAK_COLUMNS, current_state
from skyledger.filesystem import read_text
from skyledger.functions.times import parse_instant, instant_to_utc_timestamp
from skyledger.parameters import HOME_MARKET, REPORT_WINDOW, DateWindow
from skyledger.sinks.csv import read_csv, write_csv
from skyledger.sources.tables import read_airports, read_bookings, get_table_path
from skyledger.workspace import make_unique_path

log = logging.getLogger(__name__)

# Temp views are session-scoped, so concurrent reports must serialize access to them.
_TEMP_VIEW_LOCK = Lock()


def build_analyst_views(
    bookings: DataFrame, airports: DataFrame
) -> dict[str, DataFrame]:
    """Return the views keyed by name. They are evaluated lazily, so unused views cost nothing."""
    timestamp_cols = {
        "event_time": instant_to_utc_timestamp("event_at"),
        "departure_time": instant_to_utc_timestamp(parse_instant("departure_datetime")),
        "arrival_time": instant_to_utc_timestamp(parse_instant("arrival_datetime")),
    }
    current_bookings = (
        current_state(bookings, through=TIE_BREAK_COLUMNS[-1])
        .withColumns(timestamp_cols)
        .drop("event_at")
    )
    return {
        "airports": airports,
        "bookings": bookings,
        "current_bookings": current_bookings,
        "airport_listings": get_airport_listings(airports),
    }


def query_views(
    spark: SparkSession,
    query: str,
    views: Mapping[str, DataFrame],
    params: dict[str, object],
) -> DataFrame:
    """Resolve a query against named DataFrames, then restore the session's original temp views."""
    catalog = spark.catalog
    with _TEMP_VIEW_LOCK, ExitStack() as cleanup:
        for name, df in views.items():
            if catalog.tableExists(name) and catalog.getTable(name).isTemporary:
                cleanup.callback(spark.table(name).createOrReplaceTempView, name)
            cleanup.callback(catalog.dropTempView, name)
            df.createOrReplaceTempView(name)
        return spark.sql(query, args=params)


def write_sql_report(
    spark: SparkSession,
    sql_file: str,
    bookings_table: str,
    airports_table: str,
    window: DateWindow,
    output_path: str,
    extra_params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run the SQL file, overwrite `output_path` with the result as CSV and return the written data.

    The query may use `:start_date`, `:end_date` and any `extra_params` as named parameters.
    """
    query = read_text(spark, sql_file)
    params = {
        "start_date": window.start,
        "end_date": window.end,
        **(extra_params or {}),
    }
    bookings = read_bookings(spark, bookings_table, window)
    views = build_analyst_views(bookings, read_airports(spark, airports_table))
    result = query_views(spark, query, views, params)
    write_csv(result, output_path)
    log.info("wrote the result of %s to %s", sql_file, output_path)
    return read_csv(spark, output_path, result.schema)


def _run_bundled_report(
    spark: SparkSession, data_dir: str, name: str, **extra_params: object
) -> DataFrame:
    table_paths = get_table_path(data_dir, "bookings"), get_table_path(
        data_dir, "airports"
    )
    output_path = make_unique_path(spark, "sql-report")
    with resources.as_file(resources.files(__package__) / "reports" / name) as file:
        sql_file = f"file:{file.resolve()}"
        return write_sql_report(
            spark, sql_file, *table_paths, REPORT_WINDOW, output_path, extra_params
        )


def sql_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bundled SQL file that counts rows and passengers per country and status.

    This is an example of adding a report with just a SQL file and no code changes.
    """
    return _run_bundled_report(spark, data_dir, "status_by_country.sql")


def top_destinations_from_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard top destinations report from its bundled, parameterised SQL file.

    The result is that of `top_destinations_report`. Copy the file to try another definition.
    """
    return _run_bundled_report(
        spark, data_dir, "leading_countries.sql", **vars(HOME_MARKET)
    )
