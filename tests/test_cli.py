"""Tests for CLI commands not covered by the application tests."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from skyledger.catalog import discover_queries
from skyledger.cli import main
from skyledger.plans.state_sql import LATEST_STATE
from skyledger.sinks.csv import read_quarantine
from skyledger.sources.tables import read_airports, read_bookings, read_table
from tests.builders import booking, make_feed_line, write_lines, write_tables
from tests.compare import assert_matches_sql, assert_rows_equal

REPORT_COMMAND = "report --bookings b --airports a --output o"


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert "top destinations" in descriptions["top_destinations_report"]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (f"{REPORT_COMMAND} --start 2019-01-01", "--end"),
        (f"{REPORT_COMMAND} --start 2019-02-01 --end 2019-01-01", "after"),
        ("query no_such_query --data d", "invalid choice"),
        ("sql --set carrier", "NAME=VALUE"),
    ],
)
def test_invalid_options_are_rejected(capsys, arguments, complaint):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err


def test_query_saves_full_result_and_fails_if_output_exists(
    spark, awkward_dir, tmp_path
):
    output_path = str(tmp_path / "state")
    arguments = [
        "query",
        "latest_booking_state",
        "--data",
        awkward_dir,
        "--save-to",
        output_path,
    ]
    main(arguments)
    assert_matches_sql(spark.read.parquet(output_path), LATEST_STATE, awkward_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(arguments)


def test_airports_are_loaded(spark, tmp_path):
    source = write_lines(tmp_path / "airports.dat", ['7,"Field","Town",\\N,"FLD"'])
    main(["load-airports", "--source", source, "--table", str(tmp_path / "airports")])
    airports = read_airports(spark, str(tmp_path / "airports"))
    assert_rows_equal(
        airports.select("airport_id", "country", "iata"), [(7, None, "FLD")]
    )


def test_load_append_backfill_and_compact_table(spark, tmp_path):
    table = str(tmp_path / "bookings")
    compacted = tmp_path / "compacted"

    def run_load_command(command: str, lines: list[str], *extra_args: str) -> None:
        source = write_lines(tmp_path / f"{command}.json", lines)
        quarantine = str(tmp_path / "quarantine")
        main(
            [
                command,
                "--source",
                source,
                "--table",
                table,
                "--quarantine",
                quarantine,
                *extra_args,
            ]
        )

    july = {"arrival_datetime": "2019-07-01T10:00:00Z"}
    run_load_command(
        "load-bookings",
        [make_feed_line(passenger_uci="A"), make_feed_line(passenger_uci="B", **july)],
    )
    run_load_command(
        "append-bookings",
        [make_feed_line(passenger_uci="A"), make_feed_line(passenger_uci="C")],
    )
    window = ["--start", "2019-07-01", "--end", "2019-07-31"]
    run_load_command(
        "reload-dates", [make_feed_line(passenger_uci="D", **july)], *window
    )
    main(["compact", "--table", table, "--output", str(compacted)])

    (snapshot,) = compacted.iterdir()
    passengers = read_bookings(spark, str(snapshot)).select("passenger_uci")
    assert_rows_equal(passengers, [("A",), ("C",), ("D",)])


def test_watch_bookings_ingests_new_files_on_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "live")
    for name in "AB":
        write_lines(
            landing / f"{name}.json",
            [make_feed_line(), make_feed_line(passenger_uci=name)],
        )
        main(["watch-bookings", "--source", str(landing), "--output", output])
    assert_rows_equal(
        read_table(spark, output, "bookings").select("passenger_uci"), [("A",), ("B",)]
    )


def test_erased_passenger_is_absent_from_quarantine_and_mart(
    spark, awkward_dir, tmp_path
):
    storage_args = [
        "--table",
        f"{tmp_path}/bookings",
        "--quarantine",
        f"{tmp_path}/quarantine",
    ]
    lines = [
        make_feed_line(),
        make_feed_line(passenger_uci="B"),
        "made-up damage of B",
        "made-up damage",
    ]
    main(
        [
            "load-bookings",
            "--source",
            write_lines(tmp_path / "feed.json", lines),
            *storage_args,
        ]
    )
    main(
        [
            "erase",
            "--requests",
            f"{awkward_dir}/erasure_requests.parquet",
            *storage_args,
        ]
    )
    assert_rows_equal(
        read_quarantine(spark, storage_args[3]).select("raw_line"),
        [("made-up damage",)],
    )

    table_args = [
        "--bookings",
        storage_args[1],
        "--airports",
        f"{awkward_dir}/airports.parquet",
    ]
    main(["build-mart", *table_args, "--output", f"{tmp_path}/mart"])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/mart/passengers"), [(1, "A")])


def test_check_loads_lists_missing_days_through_given_date(spark, tmp_path, capsys):
    rows = [
        booking(execution_datetime=datetime(2019, 1, day)) for day in range(1, 32)
    ] * 20
    write_tables(tmp_path, bookings=rows)
    main(
        [
            "check-loads",
            "--table",
            f"{tmp_path}/bookings.parquet",
            "--through",
            "2019-02-01",
        ]
    )
    assert capsys.readouterr().out == "2019-02-01 missing: 0 rows, usually 20\n"
