"""End-to-end pipeline: load the airports, load the bookings and write the report."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.filesystem import write_text
from skyledger.parameters import REPORT_WINDOW, RunParameters
from skyledger.plans.destinations import read_report, write_top_destinations
from skyledger.plans.ingest import load_airports, load_bookings
from skyledger.sources.archive import restore_delivery
from skyledger.sources.tables import get_table_path
from skyledger.workspace import make_unique_path


@dataclass(frozen=True)
class RunSummary:
    """The loaded row counts and report directory of a pipeline run."""

    airport_rows: int
    booking_rows: int
    report: str


def run_application(
    spark: SparkSession, parameter_file: str, airports_source: str, output_dir: str
) -> RunSummary:
    """Run the three jobs in order, raising on the first failure and skipping the remaining jobs.

    The report reads only the loaded tables, and every step overwrites its own output, so an
    interrupted run is safe to retry. On success, `output_dir` is a data directory containing the
    `airports` and `bookings` tables, plus `quarantine` and `report`.
    """
    parameters = RunParameters.from_file(spark, parameter_file)
    airports_path = get_table_path(output_dir, "airports")
    bookings_path = get_table_path(output_dir, "bookings")
    quarantine_path = f"{output_dir}/quarantine"
    report_path = f"{output_dir}/report"
    airport_rows = load_airports(spark, airports_source, airports_path)
    booking_rows = load_bookings(
        spark, parameters.bookings_source, bookings_path, quarantine_path
    )
    write_top_destinations(
        spark,
        bookings_path,
        airports_path,
        parameters.window,
        report_path,
        parameters.market,
    )
    return RunSummary(airport_rows, booking_rows, report_path)


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application on the archived source files and return the standard report.

    The tables already loaded in the data directory are not used, so this exercises the full
    pipeline from raw files to report.
    """
    run_dir = make_unique_path(spark, "run")
    airports_source = restore_delivery(spark, data_dir, "airport_lines", run_dir)
    parameters = {
        "source_bookings_data_path": restore_delivery(
            spark, data_dir, "booking_lines", run_dir
        ),
        "start_date": REPORT_WINDOW.start.isoformat(),
        "end_date": REPORT_WINDOW.end.isoformat(),
    }
    parameter_file = f"{run_dir}/parameters.json"
    write_text(spark, parameter_file, json.dumps(parameters))
    summary = run_application(
        spark, parameter_file, airports_source, f"{run_dir}/output"
    )
    return read_report(spark, summary.report)
