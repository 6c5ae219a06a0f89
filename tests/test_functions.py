"""Tests for column expressions, using Python's datetime as the reference."""

import math
from datetime import UTC, date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column

from skyledger.functions.basic import floor_div, is_blank
from skyledger.functions.calendar import month_start, season, weekday_name
from skyledger.functions.geo import EARTH_RADIUS_KM, great_circle_km
from skyledger.functions.times import (
    exact_date,
    parse_instant,
    local_time,
    utc_timestamp_to_instant,
    instant_to_utc_date,
    instant_to_utc_timestamp,
    parse_date_prefix,
)
from skyledger.functions.zones import valid_zone
from tests.builders import configured

VALID_TIMESTAMPS = {
    "2019-03-17T13:35:00Z": datetime(2019, 3, 17, 13, 35),
    "2019-03-17T13:35:00": datetime(2019, 3, 17, 13, 35),
    "2019-03-17T13:35:00.5": datetime(2019, 3, 17, 13, 35, 0, 500_000),
    "2019-03-17T13:35:00.005Z": datetime(2019, 3, 17, 13, 35, 0, 5_000),
    "2019-03-17T13:35:00.123456+05:30": datetime(2019, 3, 17, 8, 5, 0, 123_456),
    "2019-03-17T13:35:00-00:30": datetime(2019, 3, 17, 14, 5),
    "2019-03-17T13:35:00+18:00": datetime(2019, 3, 16, 19, 35),
    "2019-03-10T02:30:00": datetime(2019, 3, 10, 2, 30),
    "2020-02-29T23:59:59Z": datetime(2020, 2, 29, 23, 59, 59),
    "1969-12-31T23:59:59.999999Z": datetime(1969, 12, 31, 23, 59, 59, 999_999),
}

INVALID_TIMESTAMPS = [
    None,
    "",
    "TBD",
    "now",
    "2019",
    "2019-03-17",
    "2019-03-17T13:35Z",
    "2019-03-17 13:35:00",
    "2019-3-17T13:35:00Z",
    "2019-02-29T10:00:00Z",
    "2019-13-01T10:00:00Z",
    "2019-03-17T24:00:00Z",
    "2019-03-17T13:60:00Z",
    "2019-03-17T13:35:60Z",
    "2019-03-17T13:35:0 Z",
    "2019-03-17T13:35:00z",
    "2019-03-17T13:35:00.Z",
    "2019-03-17T13:35:00.1234567Z",
    "2019-03-17T13:35:00+18:01",
    "2019-03-17T13:35:00+01:60",
    "2019-03-17T13:35:00+0100",
    "2019-03-17T13:35:00UTC",
    " 2019-03-17T13:35:00Z",
    "2019-03-17T13:35:00Z\n",
    "٢٠١٩-03-17T13:35:00Z",
]


def evaluate(
    spark, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate the expression with `values` as column `x` and return the results in order."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.fixture(params=[("UTC", "false"), ("America/Los_Angeles", "true")], ids=str)
def any_session(spark, request):
    keys = ["spark.sql.session.timeZone", "spark.sql.ansi.enabled"]
    with configured(spark, dict(zip(keys, request.param))):
        yield spark


def test_parse_instant_parses_valid_timestamps(any_session):
    assert evaluate(
        any_session,
        instant_to_utc_timestamp(parse_instant("x")),
        list(VALID_TIMESTAMPS),
    ) == list(VALID_TIMESTAMPS.values())


def test_parse_instant_returns_null_for_invalid_timestamps(any_session):
    parsed = dict(
        zip(
            INVALID_TIMESTAMPS,
            evaluate(any_session, parse_instant("x"), INVALID_TIMESTAMPS),
        )
    )
    assert parsed == dict.fromkeys(INVALID_TIMESTAMPS)


UTC_OFFSET_STRATEGY = st.integers(-18 * 60, 18 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
DATETIME_STRATEGY = st.datetimes(
    datetime(2, 1, 1), datetime(9998, 1, 1), timezones=UTC_OFFSET_STRATEGY
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(DATETIME_STRATEGY, min_size=50, max_size=100))
def test_datetimes_round_trip_through_string_and_utc_timestamp(spark, datetimes):
    iso_strings = [dt.isoformat() for dt in datetimes]
    in_utc = [dt.astimezone(UTC).replace(tzinfo=None) for dt in datetimes]
    assert (
        evaluate(
            spark,
            instant_to_utc_timestamp(
                utc_timestamp_to_instant(instant_to_utc_timestamp(parse_instant("x")))
            ),
            iso_strings,
        )
        == in_utc
    )
    assert evaluate(spark, instant_to_utc_date(parse_instant("x")), iso_strings) == [
        dt.date() for dt in in_utc
    ]


def test_parse_date_prefix_ignores_suffix_and_exact_date_rejects_it(any_session):
    day = date(2019, 3, 17)
    values = ["2019-03-17", "2019-03-17T23:35:00-08:00", "2019-03-17T27", "2019-03-17 "]
    invalid_values = [
        None,
        "",
        "2019-03",
        "2019-3-17T",
        "2019-02-30",
        " 2019-03-17",
        "0000-01-01",
    ]
    assert (
        evaluate(any_session, parse_date_prefix("x"), values + invalid_values)
        == [day] * 4 + [None] * 7
    )
    assert (
        evaluate(any_session, exact_date("x"), values + invalid_values)
        == [day] + [None] * 10
    )


@pytest.mark.parametrize("text", ["2019-10-27T00:30:00Z", "2019-10-27T01:30:00Z"])
def test_local_time_uses_per_row_zone_across_dst_transition(any_session, text):
    zones = [
        "Europe/Amsterdam",
        "America/New_York",
        "Asia/Kathmandu",
        "Etc/GMT+5",
        "EST",
        "UTC",
    ]
    dt = datetime.fromisoformat(text)
    expected = [dt.astimezone(ZoneInfo(zone)).replace(tzinfo=None) for zone in zones]
    df = any_session.createDataFrame(
        [(text, zone) for zone in zones], "text string, zone string"
    )
    local_times = df.select(local_time(parse_instant("text"), valid_zone("zone")))
    assert [row[0] for row in local_times.collect()] == expected


def test_valid_zone_requires_exact_iana_id(spark):
    invalid_zones = [
        None,
        "",
        "europe/amsterdam",
        "Europe/Amsterdam ",
        "+02:00",
        "PST",
        "SystemV/EST5",
    ]
    assert evaluate(spark, valid_zone("x"), invalid_zones) == [None] * len(
        invalid_zones
    )


def test_calendar_buckets(spark):
    days = [date(2019, month, 15) for month in range(1, 13)]
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"]
    )
    assert evaluate(spark, season("x"), [*days, None], "date") == [*seasons, None]
    weekdays = [day.strftime("%A") for day in days]
    assert evaluate(spark, weekday_name("x"), [*days, None], "date") == [
        *weekdays,
        None,
    ]
    assert evaluate(spark, month_start("x"), days, "date") == [
        day.replace(day=1) for day in days
    ]


def test_floor_div_is_exact_for_positive_and_negative_values(spark):
    values = [-8, -7, -1, 0, 6, 7, 2**62 + 1, -(2**62) - 1]
    assert evaluate(spark, floor_div("x", 7), values, "bigint") == [
        value // 7 for value in values
    ]


def test_is_blank_matches_only_empty_or_all_space_strings(spark):
    values = ["", "   ", "\t", "\u00a0", " a ", None]
    assert evaluate(spark, is_blank("x"), values) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_great_circle_km_handles_antimeridian_and_antipodes(spark):
    coordinate_pairs = [
        ((0.0, 179.5), (0.0, -179.5)),
        ((10.0, 20.0), (-10.0, -160.0)),
        ((52.3, 4.8), (52.3, 4.8)),
        ((52.3, 4.8), None),
    ]
    data_type = (
        "struct<a struct<lat double, lon double>, b struct<lat double, lon double>>"
    )
    distances = evaluate(
        spark, great_circle_km("x.a", "x.b"), coordinate_pairs, data_type
    )
    half_circumference = math.pi * EARTH_RADIUS_KM
    assert distances == [
        pytest.approx(half_circumference / 180),
        pytest.approx(half_circumference),
        0,
        None,
    ]
