"""Load airline booking feeds, maintain their tables and report on them.

Paths may lie on any file system that Spark can reach. A job that fails ends the process with an
error, so a scheduler never runs the next one on stale data.
"""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog import discover_queries, get_job_description
from skyledger.parameters import HOME_MARKET, DateWindow, Market
from skyledger.plans import (
    analyst,
    application,
    deliveries,
    destinations,
    erasure,
    ingest,
    maintenance,
    mart,
)
from skyledger.session import build_session, get_local_mode_settings
from skyledger.sources.booking_feed import read_booking_files, stream_booking_files
from skyledger.sources.tables import read_airports, read_bookings
from skyledger.streaming.ingest import start_ingest


def _get_session(options: Namespace) -> SparkSession:
    if options.local:
        return build_session(
            f"local[{options.local}]", get_local_mode_settings(options.local)
        )
    return build_session()


def _read_source_bookings(options: Namespace) -> DataFrame:
    return read_booking_files(_get_session(options), options.source)


def _run(options: Namespace) -> None:
    """Load the airports, load the bookings and write the top destinations report."""
    spark = _get_session(options)
    application.run_application(
        spark, options.parameters, options.airport_source, options.output
    )


def _load_airports(options: Namespace) -> None:
    """Replace the airport table by a headerless CSV delivery."""
    ingest.load_airports(_get_session(options), options.source, options.table)


def _load_bookings(options: Namespace) -> None:
    """Replace the bookings table by a delivery of JSON-lines files."""
    ingest.load_bookings(
        _get_session(options), options.source, options.table, options.quarantine
    )


def _append_bookings(options: Namespace) -> None:
    """Add the rows of a delivery that the bookings table does not hold yet."""
    maintenance.append_delivery(
        _read_source_bookings(options), options.table, options.quarantine
    )


def _reload_dates(options: Namespace) -> None:
    """Replace the arrival dates of a window by those of a corrected delivery."""
    maintenance.reload_dates(
        _read_source_bookings(options),
        options.table,
        options.quarantine,
        options.window,
    )


def _watch_bookings(options: Namespace) -> None:
    """Load booking files as they land, resuming where the last run stopped."""
    lines = stream_booking_files(_get_session(options), options.source)
    start_ingest(lines, options.output, options.every).awaitTermination()


def _compact(options: Namespace) -> None:
    """Publish the bookings table without the rows that loads have repeated."""
    maintenance.compact(_get_session(options), options.table, options.output)


def _erase(options: Namespace) -> None:
    """Remove the passengers of a table of requests from the bookings and the quarantine."""
    requests = _get_session(options).read.parquet(options.requests)
    erasure.erase(requests, options.table, options.quarantine)


def _check_loads(options: Namespace) -> None:
    """List the days up to today whose load was missing or of unusual size."""
    bookings = read_bookings(_get_session(options), options.table)
    days = deliveries.check_daily_volumes(bookings, options.through)
    for day in (
        days.filter("finding NOT IN ('ok', 'too_early')").orderBy("load_date").collect()
    ):
        print(
            f"{day.load_date} {day.finding}: {day.row_count} rows, usually {day.usual_rows:.0f}"
        )


def _build_mart(options: Namespace) -> None:
    """Publish the current bookings as a star schema."""
    spark = _get_session(options)
    tables = read_bookings(spark, options.bookings), read_airports(
        spark, options.airports
    )
    mart.write_mart(*tables, options.output)


def _report(options: Namespace) -> None:
    """Write the top destinations report from the stored tables."""
    tables = options.bookings, options.airports
    market = Market(options.carrier, options.origin_country)
    spark = _get_session(options)
    destinations.write_top_destinations(
        spark, *tables, options.window, options.output, market
    )


def _sql(options: Namespace) -> None:
    """Run a SQL file over the stored tables and write its result as CSV."""
    inputs = options.file, options.bookings, options.airports
    spark = _get_session(options)
    analyst.write_sql_report(
        spark, *inputs, options.window, options.output, dict(options.set)
    )


def _query(options: Namespace) -> None:
    """Run a named query on a data folder, and show its first rows or store them all."""
    result = discover_queries()[options.name](_get_session(options), options.data)
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show(truncate=40)


def _list(options: Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:<34}{get_job_description(query)}")


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not name or not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


_REQUIRED_OPTIONS = {
    "parameters": "JSON file with source_bookings_data_path, start_date and end_date",
    "airport-source": "file or folder of the airport delivery",
    "source": "file or folder of the delivery",
    "table": "folder of the Parquet table",
    "quarantine": "folder for the corrupt lines",
    "requests": "Parquet table with a column passenger_uci",
    "bookings": "stored bookings table",
    "airports": "stored airport table",
    "start": "first arrival date, as yyyy-MM-dd",
    "end": "last arrival date, as yyyy-MM-dd",
    "file": "file with one Spark SQL query",
    "data": "folder that holds each table as NAME.parquet",
    "output": "folder to write to",
}


def build_parser() -> ArgumentParser:
    """One subcommand per job, named and described by the function that runs it."""
    parser = ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable[[Namespace], None], *required: str) -> ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=get_job_description(job), description=get_job_description(job)
        )
        added.set_defaults(job=job)
        for option in required:
            added.add_argument(
                f"--{option}", required=True, help=_REQUIRED_OPTIONS[option]
            )
        return added

    command(_run, "parameters", "airport-source", "output")
    command(_load_airports, "source", "table")
    command(_load_bookings, "source", "table", "quarantine")
    command(_append_bookings, "source", "table", "quarantine")
    command(_reload_dates, "source", "table", "quarantine", "start", "end")
    command(_compact, "table", "output")
    command(_erase, "requests", "table", "quarantine")
    command(_build_mart, "bookings", "airports", "output")

    command(_check_loads, "table").add_argument(
        "--through",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="last day that should have a load, as yyyy-MM-dd",
    )

    watch = command(_watch_bookings, "source", "output")
    watch.add_argument(
        "--every", help='interval such as "1 minute"; else stop once caught up'
    )

    report = command(_report, "bookings", "airports", "start", "end", "output")
    report.add_argument("--carrier", default=HOME_MARKET.carrier)
    report.add_argument("--origin-country", default=HOME_MARKET.origin_country)

    sql = command(_sql, "file", "bookings", "airports", "start", "end", "output")
    sql.add_argument(
        "--set", type=_assignment, action="append", default=[], metavar="NAME=VALUE"
    )

    query = command(_query, "data")
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the command list"
    )
    query.add_argument("--save-to", help="new folder for the whole result, as Parquet")

    command(_list)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Bad options are refused before Spark starts."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    if "start" in options:
        try:
            options.window = DateWindow.parse(options.start, options.end)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    options.job(options)
