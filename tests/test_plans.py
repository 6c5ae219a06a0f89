"""Query plan tests for the main jobs' scans and shuffles, which result comparisons cannot cover."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skyledger.operators.date_ranges import filter_to_dates
from skyledger.operators.joins import BROADCAST_BYTES_SETTING, join_lookup
from skyledger.parameters import DateWindow
from skyledger.plans import (
    demand,
    destinations,
    ingest,
    journeys,
    lifecycle,
    quality,
    state,
)
from skyledger.sinks.parquet import write_partitioned
from skyledger.sources.booking_feed import parse_booking_lines
from skyledger.sources.tables import read_bookings, read_table
from tests.builders import booking, configured, make_dataframe

MARCH_WINDOW = DateWindow.parse("2019-03-01", "2019-03-31")


def get_query_plan(df: DataFrame) -> str:
    settings = {"spark.sql.maxMetadataStringLength": "10000"}
    with configured(df.sparkSession, settings), redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def find_table_scan(plan: str, table: str) -> str:
    (line,) = re.findall(rf"FileScan .*/{table}\b.*", plan)
    return line


@pytest.fixture
def broken_in_july(spark, tmp_path) -> str:
    """Return the path of a bookings table whose corrupt July partition fails any job that reads it."""
    rows = [booking(), booking(arrival_datetime="2019-07-01T10:00:00Z")]
    write_partitioned(
        make_dataframe(spark, "bookings", rows),
        str(tmp_path / "bookings"),
        "arrival_date",
    )
    (file,) = tmp_path.glob("bookings/arrival_date=2019-07-01/*.parquet")
    file.write_text("no longer Parquet")
    return str(tmp_path / "bookings")


def test_partitions_outside_date_window_are_pruned(spark, sample_dir, broken_in_july):
    airports_df = read_table(spark, sample_dir, "airports")
    destinations.top_destinations(
        read_bookings(spark, broken_in_july, MARCH_WINDOW), airports_df
    ).collect()

    run = {
        "run_id": 1,
        "start_date": str(MARCH_WINDOW.start),
        "end_date": str(MARCH_WINDOW.end),
    }
    runs_df = make_dataframe(spark, "run_parameters", [run])
    bookings_df = read_bookings(spark, broken_in_july)
    assert destinations.summarize_windows(runs_df, bookings_df).first().passengers == 1
    incoming_df = make_dataframe(spark, "bookings", [booking()])
    assert (
        len(filter_to_dates(bookings_df, col("arrival_date"), incoming_df).collect())
        == 1
    )


def test_report_filters_before_first_shuffle_and_broadcasts_airports(spark, sample_dir):
    input_dfs = (
        read_table(spark, sample_dir, name) for name in ("bookings", "airports")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(destinations.top_destinations(*input_dfs))
    scan = find_table_scan(plan, "bookings")
    assert "EqualTo(operating_airline,KL)" in scan and "passenger_age" not in scan
    assert plan.count("BroadcastHashJoin") == plan.count("Join") == 2
    assert plan.index("partial_min(struct") < plan.index("LeftSemi")


def test_json_is_parsed_once_regardless_of_downstream_filters(spark, sample_dir):
    parsed_df = parse_booking_lines(read_table(spark, sample_dir, "booking_lines"))
    assert (
        get_query_plan(parsed_df.filter("reason IS NOT NULL")).count("from_json") == 1
    )
    assert get_query_plan(ingest.booking_rows(parsed_df)).count("from_json") == 1


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (ingest.flatten_booking_events, 0),
        (journeys.itinerary_shapes, 0),
        (destinations.confirmed_home_departures, 1),
        (state.latest_booking_state, 1),
        (state.booking_change_feed, 1),
        (quality.window_edge_effects, 1),
        (quality.conflicting_booking_events, 1),
        (quality.load_lateness, 1),
        (lifecycle.status_transitions, 1),
        (lifecycle.booking_curve, 1),
        (journeys.passenger_journeys, 2),
        (journeys.overlapping_bookings, 2),
        (demand.destination_subtotals, 3),
    ],
)
def test_query_scans_bookings_once_with_expected_shuffle_count(
    spark, sample_dir, query, shuffles
):
    plan = get_query_plan(query(spark, sample_dir))
    assert find_table_scan(plan, r"booking\w+")
    assert (
        len(re.findall(r"Exchange \w+partitioning\(.*passenger_uci", plan)) == shuffles
    )
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_lookup_uses_skew_join_when_too_large_to_broadcast(spark):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    df = spark.range(50_000).select("id", skewed_key.alias("code"))
    lookup_df = spark.range(1000).groupBy(col("id").alias("key")).count()
    settings = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, settings):
        joined_df = join_lookup(df, "code", lookup_df, "key", listings="count")
        assert len(joined_df.collect()) == 50_000 and "skew=true" in get_query_plan(
            joined_df
        )
