"""Test seat reassignment against a reference implementation that handles one passenger at a time."""

from collections import defaultdict
from datetime import timedelta

from skyledger.plans.capacity import reseat, reseat_overbooked_passengers
from skyledger.plans.capacity_sql import FLIGHTS_WITH_BOARDING_ORDER
from tests.builders import booking, make_dataframe
from tests.compare import assert_rows_equal, fetch_sql_rows


def reference_seat_reassignments(data_dir: str) -> list[tuple]:
    flights_by_service = defaultdict(list)
    reassignments = []
    for flight in fetch_sql_rows(FLIGHTS_WITH_BOARDING_ORDER, data_dir):
        flights_by_service[flight[:3]].append(flight[3:])
    for service, flights in flights_by_service.items():
        free_seats = [
            (text, ts)
            for text, ts, capacity, booked in flights
            for _ in range(capacity - len(booked))
        ]
        for departure_text, departure_ts, capacity, passengers in flights:
            for passenger in passengers[capacity:]:
                assignment = None, None
                if seat := next(
                    (seat for seat in free_seats if seat[1] > departure_ts), None
                ):
                    free_seats.remove(seat)
                    assignment = seat[0], (seat[1] - departure_ts) / timedelta(hours=1)
                reassignments.append((passenger, *service, departure_text, *assignment))
    assert {row[-1] is None for row in reassignments} == {True, False}
    return reassignments


def test_reseating_matches_sequential_reference(spark, data_dir):
    assert_rows_equal(
        reseat_overbooked_passengers(spark, data_dir),
        reference_seat_reassignments(data_dir),
    )


def test_reseating_matches_reference_when_hot_keys_are_split(
    spark, awkward_dir, hot_keys
):
    assert_rows_equal(
        reseat_overbooked_passengers(spark, awkward_dir),
        reference_seat_reassignments(awkward_dir),
    )


def test_reseating_assigns_strictly_later_flights_in_booking_order(spark):
    noon = "2019-03-17T12:00:00Z"
    same_instant = "2019-03-17T13:00:00+01:00"
    seats = {
        "2019-03-17T08:00:00Z": 9,
        noon: 1,
        same_instant: 9,
        "2019-03-17T13:30:00Z": 1,
    }
    capacity_rows = [
        booking(departure_datetime=ts) | {"seats": count} for ts, count in seats.items()
    ]
    booking_times = {
        "first": "2019-03-01T00:00:00Z",
        "bumped": "2019-03-02T00:00:00Z",
        "a late": "TBD",
    }
    rows = [
        booking(passenger_uci=name, event_timestamp=ts, departure_datetime=noon)
        for name, ts in booking_times.items()
    ]
    reassignments = reseat(
        make_dataframe(spark, "bookings", rows),
        make_dataframe(spark, "flight_capacity", capacity_rows),
    )
    expected = [("bumped", "2019-03-17T13:30:00Z", 1.5), ("a late", None, None)]
    assert_rows_equal(
        reassignments.select("passenger_uci", "new_departure", "delay_hours"), expected
    )
