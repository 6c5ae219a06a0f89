"""Tests that table maintenance jobs are idempotent and leave unrelated data untouched."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skyledger.domain.events import extract_booking_records
from skyledger.operators.joins import BROADCAST_BYTES_SETTING
from skyledger.parameters import DateWindow
from skyledger.plans import maintenance, maintenance_sql
from skyledger.schemas import AIRPORT_RECORD
from skyledger.sinks.bookings import write_bookings
from skyledger.sinks.csv import read_quarantine
from skyledger.sinks.parquet import write_partitioned
from skyledger.sources.booking_feed import parse_booking_lines
from skyledger.sources.tables import read_bookings, read_tables
from tests.builders import (
    LOAD_TIME,
    booking,
    configured,
    make_feed_line,
    make_dataframe,
    make_line_rows,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows

JULY_ARRIVAL = {"arrival_datetime": "2019-07-01T10:00:00Z"}
JULY_WINDOW = DateWindow.parse("2019-07-01", "2019-07-31")
INVALID_DATE_FIELDS = {"arrival_datetime": "TBD", "event_timestamp": None}

STORED_BOOKINGS = [
    booking(),
    booking(execution_datetime=datetime(2019, 6, 2)),
    booking(passenger_uci="july", **JULY_ARRIVAL),
    booking(passenger_uci="undated", **INVALID_DATE_FIELDS),
    booking(passenger_uci="misfiled", arrival_date=date(2019, 7, 2)),
]
STORED_IDS = [(row["passenger_uci"],) for row in STORED_BOOKINGS]


@pytest.fixture
def table(spark, tmp_path) -> str:
    write_partitioned(
        make_dataframe(spark, "bookings", STORED_BOOKINGS),
        str(tmp_path / "bookings"),
        "arrival_date",
    )
    return str(tmp_path / "bookings")


@pytest.fixture
def quarantine(tmp_path) -> str:
    return str(tmp_path / "quarantine")


def delivery(spark, *lines: str) -> DataFrame:
    return make_dataframe(spark, "booking_lines", make_line_rows(lines))


def list_files_with_mtime(table_path: str) -> set[tuple[Path, int]]:
    return {
        (file, file.stat().st_mtime_ns) for file in Path(table_path).glob("*/*.parquet")
    }


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_append_inserts_only_new_rows_and_is_idempotent(
    spark, table, quarantine, broadcast_bytes
):
    existing_lines = [make_feed_line(), make_feed_line(passenger_uci="misfiled")]
    existing_lines.append(
        make_feed_line(passenger_uci="undated", **INVALID_DATE_FIELDS)
    )
    lines = delivery(
        spark,
        *existing_lines,
        *[make_feed_line(passenger_uci="a")] * 2,
        "made-up damage",
    )
    files_before = list_files_with_mtime(table)

    with configured(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        assert maintenance.append_delivery(lines, table, quarantine).rows == 1
        assert maintenance.append_delivery(lines, table, quarantine).rows == 0
    assert_rows_equal(
        read_bookings(spark, table).select("passenger_uci"), [*STORED_IDS, ("a",)]
    )
    assert files_before < list_files_with_mtime(table)
    assert_rows_equal(
        read_quarantine(spark, quarantine).select("raw_line"), [("made-up damage",)]
    )


@pytest.mark.parametrize("noted_on", ["write", "first append"])
def test_append_prunes_partitions_that_cannot_contain_duplicates(
    spark, table, quarantine, noted_on
):
    if noted_on == "write":
        write_bookings(make_dataframe(spark, "bookings", STORED_BOOKINGS), table)
    else:
        maintenance.append_delivery(
            delivery(spark, make_feed_line()), table, quarantine
        )
    (july_file,) = Path(table).glob("arrival_date=2019-07-01/*.parquet")
    july_file.write_text("no longer Parquet")
    lines = [make_feed_line(passenger_uci=name) for name in ("A", "misfiled", "new")]
    assert (
        maintenance.append_delivery(delivery(spark, *lines), table, quarantine).rows
        == 1
    )


def test_quarantine_retains_each_delivery_exactly_once(spark, table, quarantine):
    first_batch = delivery(spark, "made-up 1", "made-up 1")
    second_batch = delivery(spark, "made-up 2")
    backfill = delivery(spark, "made-up 3").withColumn(
        "source_file", lit("backfill.json")
    )
    for lines in (
        first_batch,
        second_batch,
        delivery(spark, make_feed_line()),
        first_batch.union(backfill),
    ):
        maintenance.append_delivery(lines, table, quarantine)
    maintenance.reload_dates(backfill, table, quarantine, JULY_WINDOW)
    expected = [(f"made-up {number}",) for number in (1, 1, 2, 3)]
    assert_rows_equal(read_quarantine(spark, quarantine).select("raw_line"), expected)


def test_append_does_not_commit_temporary_files_from_killed_job(
    spark, table, quarantine
):
    stale_task_dir = f"{table}/_temporary/0/task_0_m_000000"
    write_partitioned(
        make_dataframe(spark, "bookings", [booking(**JULY_ARRIVAL)]),
        stale_task_dir,
        "arrival_date",
    )
    maintenance.append_delivery(
        delivery(spark, make_feed_line(**JULY_ARRIVAL)), table, quarantine
    )
    assert read_bookings(spark, table).count() == len(STORED_BOOKINGS) + 1


def test_reload_overwrites_only_delivered_partitions_in_window(
    spark, table, quarantine
):
    lines = delivery(
        spark,
        make_feed_line(passenger_uci="new", **JULY_ARRIVAL),
        make_feed_line(passenger_uci="M"),
    )
    unaffected_files = {
        entry
        for entry in list_files_with_mtime(table)
        if "2019-07-01" not in entry[0].parent.name
    }
    for _ in range(2):
        maintenance.reload_dates(lines, table, quarantine, JULY_WINDOW)
    expected = [("new",) if row == ("july",) else row for row in STORED_IDS]
    assert_rows_equal(read_bookings(spark, table).select("passenger_uci"), expected)
    assert unaffected_files < list_files_with_mtime(table)


def test_reload_with_empty_delivery_leaves_table_unchanged(spark, table, quarantine):
    files_before = list_files_with_mtime(table)
    result = maintenance.reload_dates(
        delivery(spark, ""), table, quarantine, JULY_WINDOW
    )
    assert result.rows == 0 and list_files_with_mtime(table) == files_before


def test_merged_state_is_unaffected_by_batching_and_replay(
    spark, awkward_dir, tmp_path
):
    bookings, lines = read_tables(spark, awkward_dir, "bookings", "booking_lines")
    state = maintenance.state_table(spark, str(tmp_path))
    start_version = maintenance.merge_into_state(state, bookings)
    for batch in (lines.filter("line_id > 300"), lines.filter("line_id <= 300"), lines):
        last_version = maintenance.merge_into_state(
            state, extract_booking_records(parse_booking_lines(batch))
        )
    assert state.changes(last_version).count() == 0
    merged = maintenance.read_state_since(state, start_version)
    assert_matches_sql(merged, maintenance_sql.STATE_AFTER_MERGE, awkward_dir)


def test_merge_reads_only_departure_months_in_delivery(spark, tmp_path):
    state = replace(maintenance.state_table(spark, str(tmp_path)), snapshot_every=1)
    past_booking = booking(departure_datetime="2018-01-01T10:00:00Z")
    maintenance.merge_into_state(
        state, make_dataframe(spark, "bookings", [past_booking, booking()])
    )
    min(tmp_path.glob("*/*/*.parquet")).write_text("no longer Parquet")
    cancelled = booking(
        booking_status="CANCELLED", event_timestamp="2019-03-02T00:00:00Z"
    )
    version = maintenance.merge_into_state(
        state, make_dataframe(spark, "bookings", [cancelled])
    )
    snapshot = spark.read.parquet(state.folder(version))
    assert_rows_equal(
        snapshot.select("booking_status", "inserted_in"), [("CANCELLED", 0)]
    )


def test_airport_merge_is_idempotent(spark, awkward_dir, tmp_path, quarantine):
    existing_airports, lines = read_tables(
        spark, awkward_dir, "airports", "airport_lines"
    )
    merged = maintenance.merged_airports_table(spark, str(tmp_path / "airports"))
    maintenance.merge_airport_delivery(existing_airports, lines, merged, quarantine)
    first_result = merged.read()
    maintenance.merge_airport_delivery(first_result, lines, merged, quarantine)

    assert_rows_equal(
        merged.read()[AIRPORT_RECORD.names],
        collect_rows(first_result[AIRPORT_RECORD.names]),
    )
    assert_rows_equal(
        merged.read().select("outcome").distinct(), [("kept",), ("unchanged",)]
    )
    assert_rows_equal(
        read_quarantine(spark, quarantine).select("line_id"), [(9,), (10,)]
    )


def test_repeated_compaction_preserves_copy_counts_and_one_file_per_partition(
    spark, table, tmp_path
):
    files_before = list_files_with_mtime(table)
    target_path = str(tmp_path / "compacted")
    compacted = maintenance.compact(spark, table, target_path)
    recompacted = maintenance.compact(spark, compacted.folder(0), target_path)

    expected = [
        ("A", LOAD_TIME, 2),
        *((name, LOAD_TIME, 1) for (name,) in STORED_IDS[2:]),
    ]
    assert_rows_equal(
        recompacted.read().select("passenger_uci", "execution_datetime", "copies"),
        expected,
    )
    assert (
        len(list_files_with_mtime(recompacted.folder(1))) == 4
        and list_files_with_mtime(table) == files_before
    )
