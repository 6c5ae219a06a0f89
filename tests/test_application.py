"""End-to-end tests of the three jobs, from raw files to report, on input small enough to check by hand."""

import csv
import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, ParseException

from skyledger.cli import main
from skyledger.parameters import REPORT_WINDOW, DateWindow
from skyledger.plans.analyst import write_sql_report
from skyledger.plans.application import run_application
from skyledger.plans.destinations import top_destinations, write_reports_per_run
from skyledger.plans.ingest import load_airports, load_bookings
from skyledger.sinks.csv import read_quarantine
from skyledger.sources.tables import read_bookings, read_table, get_table_path
from tests.builders import (
    airport,
    booking,
    make_feed_line,
    make_dataframe,
    message,
    passenger_of,
    product_of,
    write_lines,
)
from tests.compare import assert_rows_equal

# All airports, passengers and corrupt lines below are synthetic.
AIRPORT_LINES = [
    '1,"A","A","Netherlands","AMS",\\N,52.3,4.8,0,1,"E","Europe/Amsterdam","airport","test"',
    '2,"B","B","United Kingdom","LHR",\\N,51.5,-0.5,0,0,"E","Europe/London","airport","test"',
    '3,"C","C","United States","JFK",\\N,40.6,-73.8,0,-5,"A","America/New_York","airport","test"',
    '4,"D","D","日本, Japan","NRT",\\N,35.8,140.4,0,9,"U","Asia/Tokyo","airport","test"',
    '4,"D","D","日本, Japan","NRT",\\N,35.8,140.4,0,9,"U","Asia/Tokyo","airport","test"',
    '5,"E","E","Nowhere","XNT",\\N,0,0,0,\\N,\\N,\\N,"airport","test"',
    '6,"F","F","Atlantis",\\N,\\N,0,0,0,0,"E","Europe/London","airport","test"',
]

SUMMER_FLIGHTS = [
    product_of(
        booking(destination_airport="LHR", arrival_datetime="2019-07-01T10:00:00Z")
    ),
    product_of(
        booking(destination_airport="JFK", arrival_datetime="2019-07-02T03:00:00Z")
    ),
]
TWO_PASSENGERS = [passenger_of(booking(passenger_uci=name)) for name in ("P1", "P2")]
CORRUPT_LINES = ["not json", make_feed_line(passenger_uci="cut off")[:90]]
SUNDAY_NOON = "2019-03-17T13:35:00Z"
SUNDAY_NIGHT = "2019-03-17T23:35:00Z"

BOOKING_LINES = [
    make_feed_line(passenger_uci="A"),
    make_feed_line(passenger_uci="A"),
    make_feed_line(passenger_uci="I"),
    make_feed_line(
        passenger_uci="B", destination_airport="NRT", arrival_datetime=SUNDAY_NIGHT
    ),
    make_feed_line(
        passenger_uci="C", destination_airport="XNT", arrival_datetime=SUNDAY_NOON
    ),
    make_feed_line(
        passenger_uci="D", destination_airport="ZZZ", arrival_datetime=SUNDAY_NOON
    ),
    make_feed_line(passenger_uci="E", booking_status="CANCELLED"),
    make_feed_line(passenger_uci="E", event_timestamp="2019-02-01T00:00:00Z"),
    make_feed_line(passenger_uci="F", operating_airline="XX"),
    make_feed_line(passenger_uci="G", origin_airport="LHR"),
    make_feed_line(passenger_uci="H", arrival_datetime="2021-01-01T18:00:00Z"),
    json.dumps(message("2019-06-01T00:00:00Z", TWO_PASSENGERS, SUMMER_FLIGHTS)),
    json.dumps(message("2019-06-02T00:00:00Z", [], SUMMER_FLIGHTS)),
    "",
    *CORRUPT_LINES,
]

HEADER = ["destination_country", "season", "day_of_week", "no_of_passengers"]
EXPECTED_REPORT = [
    HEADER,
    ["United States", "Spring", "Sunday", "2"],
    ["United Kingdom", "Summer", "Monday", "2"],
    ["日本, Japan", "Spring", "Monday", "1"],
]


def read_csv_rows(folder: Path | str) -> list[list[str]]:
    (file,) = Path(folder).glob("*.csv")
    with file.open(encoding="utf-8", newline="") as lines:
        return list(csv.reader(lines))


def write_input_files(folder: Path, **overrides: str | None) -> tuple[str, str]:
    """Write the booking, parameter and airport files; return the parameter and airport paths."""
    write_lines(folder / "landing" / "events.json", BOOKING_LINES)
    parameters = {
        "source_bookings_data_path": str(folder / "landing"),
        "start_date": "2017-12-09",
        "end_date": "2020-03-10",
    }
    return (
        write_lines(folder / "parameters.json", [json.dumps(parameters | overrides)]),
        write_lines(folder / "airports.dat", AIRPORT_LINES),
    )


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("application")
    parameters_path, airports_path = write_input_files(folder)
    output = str(folder / "output")
    main(
        [
            "run",
            "--parameters",
            parameters_path,
            "--airport-source",
            airports_path,
            "--output",
            output,
        ]
    )
    return output


@pytest.fixture
def tables(output) -> tuple[str, str]:
    return get_table_path(output, "bookings"), get_table_path(output, "airports")


def test_report_is_single_csv_sorted_by_passenger_count_descending(output):
    assert read_csv_rows(f"{output}/report") == EXPECTED_REPORT


def test_bookings_have_one_file_per_arrival_date_partition(tables):
    partitions = [file.parent.name for file in Path(tables[0]).glob("*/*.parquet")]
    dates = ["2019-03-17", "2019-03-18", "2019-07-01", "2019-07-02", "2021-01-01"]
    assert sorted(partitions) == [f"arrival_date={day}" for day in dates]


@pytest.mark.parametrize("table", ["airports", "bookings"])
def test_all_rows_in_a_load_share_one_execution_timestamp(spark, output, table):
    timestamps = {
        row.execution_datetime for row in read_table(spark, output, table).collect()
    }
    assert len(timestamps) == 1 and None not in timestamps


def test_corrupt_lines_are_quarantined_with_source_file(spark, output):
    lines = read_quarantine(spark, f"{output}/quarantine").collect()
    assert sorted(line.raw_line for line in lines) == sorted(CORRUPT_LINES)
    assert all(
        line.source_file.endswith("/events.json") and line.quarantined_at
        for line in lines
    )


def test_rerun_overwrites_partial_output_of_interrupted_run(spark, tmp_path):
    output = tmp_path / "output"
    for stale_dir in [
        "bookings.parquet/arrival_date=2019-01-01",
        "report/_temporary/0",
        "report",
    ]:
        write_lines(output / stale_dir / "part-00000.csv", ["half a file"])
    summary = run_application(spark, *write_input_files(tmp_path), str(output))
    assert (summary.airport_rows, summary.booking_rows) == (6, 14)
    assert read_csv_rows(summary.report) == EXPECTED_REPORT


def test_report_is_not_written_when_load_fails(spark, tmp_path):
    input_paths = write_input_files(
        tmp_path, source_bookings_data_path=str(tmp_path / "missing")
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_application(spark, *input_paths, str(tmp_path / "output"))
    assert not (tmp_path / "output" / "report").exists()


@pytest.mark.parametrize("change", [{"end_date": None}, {"end_date": "2017-12-08"}])
def test_invalid_parameters_fail_before_writing_output(spark, tmp_path, change):
    with pytest.raises(ValueError, match="end_date"):
        run_application(
            spark, *write_input_files(tmp_path, **change), str(tmp_path / "output")
        )
    assert not (tmp_path / "output").exists()


def test_source_with_only_corrupt_lines_produces_empty_table(spark, tmp_path):
    source = write_lines(tmp_path / "events.json", CORRUPT_LINES)
    table = str(tmp_path / "bookings")
    quarantine = str(tmp_path / "quarantine")
    assert load_bookings(spark, source, table, quarantine) == 0
    assert read_bookings(spark, table, REPORT_WINDOW).count() == 0
    assert read_quarantine(spark, quarantine).count() == len(CORRUPT_LINES)


def test_empty_landing_directory_fails_without_overwriting_tables(spark, tmp_path):
    landing = tmp_path / "landing"
    table = tmp_path / "table"
    landing.mkdir()
    existing_file = Path(
        write_lines(table / "part-00000.parquet", ["stands for yesterday's rows"])
    )
    with pytest.raises(FileNotFoundError, match="landing"):
        load_bookings(spark, str(landing), str(table), str(tmp_path / "quarantine"))
    with pytest.raises(FileNotFoundError, match="landing"):
        load_airports(spark, str(landing), str(table))
    assert existing_file.exists()


def test_null_country_can_rank_first_but_sorts_last_in_ties(spark):
    airports = [airport("AMS", "Netherlands", None), airport("JFK", "Zembla", None)]
    bookings = [
        booking(),
        booking(destination_airport="ZZZ"),
        booking(
            destination_airport="YYY", arrival_datetime=SUNDAY_NOON, passenger_uci=None
        ),
    ]
    tables = make_dataframe(spark, "bookings", bookings), make_dataframe(
        spark, "airports", airports
    )
    expected = [("Zembla", "Spring", "Monday", 1), (None, "Spring", "Sunday", 0)]
    assert_rows_equal(top_destinations(*tables), expected)


def test_report_command_accepts_custom_carrier_and_date_window(tables, tmp_path):
    options = [
        "--bookings",
        tables[0],
        "--airports",
        tables[1],
        "--output",
        str(tmp_path),
    ]
    main(
        [
            "report",
            *options,
            "--start",
            "2019-03-18",
            "--end",
            "2019-03-18",
            "--carrier",
            "XX",
        ]
    )
    assert read_csv_rows(tmp_path) == [
        HEADER,
        ["United States", "Spring", "Sunday", "1"],
    ]


def test_writes_reports_per_run_and_rejection_reasons_for_invalid_runs(
    spark, output, tmp_path
):
    runs = [
        {"run_id": 1, "start_date": "2017-12-09", "end_date": "2020-03-10"},
        {"run_id": 2, "start_date": "2010-01-01", "end_date": "2010-12-31"},
        {"run_id": 3, "start_date": "2019-02-30", "end_date": "2019-12-31"},
    ]
    input_tables = (
        read_table(spark, output, name) for name in ("bookings", "airports")
    )
    write_reports_per_run(
        make_dataframe(spark, "run_parameters", runs), *input_tables, str(tmp_path)
    )
    assert [folder.name for folder in tmp_path.glob("reports/run_id=*")] == ["run_id=1"]
    assert read_csv_rows(tmp_path / "reports" / "run_id=1") == EXPECTED_REPORT
    assert read_csv_rows(tmp_path / "refused")[1:] == [
        ["3", "2019-02-30", "2019-12-31", "start_date is not a real yyyy-MM-dd date"]
    ]


def test_sql_command_applies_date_window_and_binds_parameters(tables, tmp_path):
    query = [
        "-- Rows leaving a hub.",
        "SELECT count(*) AS seats, :end_date AS until FROM bookings WHERE origin_airport = :hub;",
    ]
    file = write_lines(tmp_path / "seats.sql", query)
    options = [
        "--bookings",
        tables[0],
        "--airports",
        tables[1],
        "--file",
        file,
        "--set",
        "hub=AMS",
    ]
    window = ["--start", "2019-07-01", "--end", "2019-07-31"]
    main(["sql", *options, *window, "--output", str(tmp_path / "seats")])
    assert read_csv_rows(tmp_path / "seats") == [
        ["seats", "until"],
        ["4", "2019-07-31"],
    ]


@pytest.mark.parametrize(
    ("query", "error"),
    [
        (None, FileNotFoundError),
        ("SELEKT 1", ParseException),
        ("TABLE absent", AnalysisException),
    ],
)
def test_invalid_sql_file_fails_and_preserves_existing_temp_views(
    spark, tables, tmp_path, query, error
):
    file = tmp_path / "report.sql"
    if query:
        file.write_text(query)
    spark.range(3).createOrReplaceTempView("bookings")
    with pytest.raises(error):
        write_sql_report(
            spark, str(file), *tables, REPORT_WINDOW, str(tmp_path / "result")
        )
    assert spark.table("bookings").count() == 3
    assert spark.catalog.dropTempView("bookings") and not spark.catalog.tableExists(
        "airports"
    )


def test_concurrent_sql_reports_have_isolated_date_windows(spark, tables, tmp_path):
    file = write_lines(
        tmp_path / "days.sql", ["SELECT DISTINCT arrival_date FROM bookings"]
    )

    def query_arrival_dates(day: str) -> list[str]:
        window = DateWindow.parse(day, day)
        output = str(tmp_path / day)
        result = write_sql_report(spark, file, *tables, window, output)
        return [str(row.arrival_date) for row in result.collect()]

    days = ["2019-03-17", "2019-03-18", "2019-07-01", "2019-07-02", "2021-01-01"]
    with ThreadPoolExecutor() as pool:
        assert list(pool.map(query_arrival_dates, days)) == [[day] for day in days]


def test_window_includes_both_bounds(spark, tables):
    bookings = read_bookings(
        spark, tables[0], DateWindow.parse("2019-07-01", "2019-07-02")
    )
    assert bookings.count() == 4
