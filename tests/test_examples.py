"""Small, hand-checkable examples for jobs whose intent cannot be verified by SQL comparison alone."""

from datetime import date, datetime, timedelta

from pyspark.sql.functions import col, crc32, when

from skyledger.domain.airports import build_airport_lookup
from skyledger.plans.deliveries import check_daily_volumes, count_duplicates_per_file
from skyledger.plans.journeys import find_markets_without_nonstop
from skyledger.plans.lifecycle import survival_curves
from skyledger.plans.quality import write_validated
from skyledger.plans.report_checks import suggest_timezones
from skyledger.plans.traffic import find_service_periods
from skyledger.sources.tables import read_tables
from tests.builders import airport, booking, make_dataframe, make_line_rows
from tests.compare import assert_rows_equal


def test_volume_check_flags_missing_high_and_low_days(spark):
    start = datetime(2019, 1, 1, 2)
    row_counts = {3: 0, 30: 0, 31: 70, 33: 5}
    load_times = [
        start + timedelta(days=day)
        for day in range(40)
        for _ in range(row_counts.get(day, 20))
    ]
    volumes = check_daily_volumes(
        make_dataframe(
            spark, "bookings", [booking(execution_datetime=ts) for ts in load_times]
        )
    )
    expected = [
        (date(2019, 1, 31), 0, 20.0, "missing"),
        (date(2019, 2, 1), 70, 20.0, "high"),
        (date(2019, 2, 3), 5, 20.0, "low"),
    ]
    assert_rows_equal(volumes.filter("finding NOT IN ('ok', 'too_early')"), expected)


def test_volume_check_flags_every_day_of_past_and_ongoing_outages(spark):
    start = datetime(2019, 1, 1, 2)
    load_times = [
        start + timedelta(days=day)
        for day in [*range(30), *range(65, 70)]
        for _ in range(20)
    ]
    bookings = make_dataframe(
        spark, "bookings", [booking(execution_datetime=ts) for ts in load_times]
    )
    volumes = check_daily_volumes(bookings, through=start.date() + timedelta(days=109))
    outage_days = [
        start.date() + timedelta(days=day) for day in [*range(30, 65), *range(70, 110)]
    ]
    expected = [(day, 0, 20.0, "missing") for day in outage_days]
    assert_rows_equal(volumes.filter("finding NOT IN ('ok', 'too_early')"), expected)


def test_redelivered_file_contains_only_duplicates(spark):
    original = make_line_rows(["a", "b", "b", " "])
    redelivery = {"source_file": "copy.json", "received_at": datetime(2019, 7, 1)}
    lines = make_dataframe(
        spark, "booking_lines", original + [line | redelivery for line in original]
    )
    assert_rows_equal(
        count_duplicates_per_file(lines),
        [("feed.json", 2, 0, 1), ("copy.json", 0, 2, 1)],
    )


def test_timezone_suggestions_recover_most_masked_values(spark, sample_dir):
    bookings, airports = read_tables(spark, sample_dir, "bookings", "airports")
    masked_timezone = when(crc32("iata") % 5 > 0, col("timezone_tz"))
    suggestions = suggest_timezones(
        bookings, airports.withColumn("timezone_tz", masked_timezone)
    )
    joined_rows = suggestions.join(
        build_airport_lookup(airports).dropna(subset="zone"), "iata"
    ).collect()
    assert len(joined_rows) > 20
    assert sum(row.suggested_zone == row.zone for row in joined_rows) > 0.8 * len(
        joined_rows
    )


def test_survival_curve_censors_bookings_at_departure(spark):
    def make_cancellation(passenger: str, day: int) -> dict:
        ts = f"2019-03-{day:02d}T12:00:00Z"
        return booking(
            passenger_uci=passenger, booking_status="CANCELLED", event_timestamp=ts
        )

    rows = [booking(passenger_uci=name) for name in "ABC"] + [
        make_cancellation("A", 2),
        make_cancellation("B", 9),
    ]
    rows.append(booking(passenger_uci="D", departure_datetime="2019-03-05T00:00:00Z"))
    expected = [("KL", 1, 4, 1, 3 / 4), ("KL", 8, 2, 1, 3 / 4 * 1 / 2)]
    assert_rows_equal(
        survival_curves(make_dataframe(spark, "bookings", rows)), expected
    )


def test_survival_curve_ignores_repeated_cancellations_and_refused_bookings(spark):
    def make_event(passenger: str, status: str, day: int) -> dict:
        ts = f"2019-03-{day:02d}T12:00:00Z"
        return booking(
            passenger_uci=passenger, booking_status=status, event_timestamp=ts
        )

    rows = [booking(), *(make_event("A", "CANCELLED", day) for day in (2, 12, 25))]
    rows += [make_event("B", "REQUESTED", 1), make_event("B", "REFUSED", 4)]
    assert_rows_equal(
        survival_curves(make_dataframe(spark, "bookings", rows)), [("KL", 1, 1, 1, 0.0)]
    )


def test_gap_over_eight_weeks_starts_new_service_period(spark):
    days = [date(2019, 1, 1) + timedelta(days=offset) for offset in (0, 56, 113)]
    rows = [booking(departure_datetime=f"{day}T10:00:00Z") for day in days]
    periods = find_service_periods(make_dataframe(spark, "bookings", rows))[
        "first_day", "last_day", "legs"
    ]
    assert_rows_equal(periods, [(days[0], days[1], 2), (days[2], days[2], 1)])


def test_market_is_unserved_until_a_direct_flight_is_booked(spark):
    feeder = booking(
        origin_airport="LHR",
        destination_airport="AMS",
        departure_datetime="2019-03-17T15:30:00Z",
        arrival_datetime="2019-03-17T17:00:00Z",
    )
    markets = find_markets_without_nonstop(
        make_dataframe(spark, "bookings", [feeder, booking()])
    )
    assert_rows_equal(markets, [("LHR", "JFK", 1, 1, 2.0, 12.0)])
    direct = booking(passenger_uci="B", origin_airport="LHR")
    assert_rows_equal(
        find_markets_without_nonstop(
            make_dataframe(spark, "bookings", [feeder, booking(), direct])
        ),
        [],
    )


def test_validation_writes_each_row_once_with_its_rule_violations(spark, tmp_path):
    airports = make_dataframe(
        spark, "airports", [airport(code, None, None) for code in ["AMS", "JFK"] * 2]
    )
    rows = [
        booking(),
        booking(passenger_uci=" ", passenger_age=121, destination_airport="AMS"),
    ]
    write_validated(make_dataframe(spark, "bookings", rows), airports, str(tmp_path))

    def read_partition(verdict: str):
        return spark.read.parquet(f"{tmp_path}/verdict={verdict}")[
            "passenger_uci", "broken_rules"
        ]

    assert_rows_equal(read_partition("clean"), [("A", [])])
    assert_rows_equal(
        read_partition("quarantine"),
        [(" ", ["no_passenger", "bad_age", "same_airport"])],
    )
