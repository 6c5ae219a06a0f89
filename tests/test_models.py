"""Tests that evaluate models on held-out data against simple baselines."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from skyledger.functions.times import start_of_day_instant
from skyledger.models import targets_sql
from skyledger.models.anomalies import score_passengers, unusual_booking_scores
from skyledger.models.cancellation import (
    cancellation_risk_model,
    predict_cancellation_risk,
)
from skyledger.models.flight_times import estimate_durations
from skyledger.models.forecast import destination_demand_forecast, forecast_arrivals
from skyledger.models.recommendations import (
    NUM_HUBS,
    next_destination_recommendations,
    recommend_destinations,
)
from skyledger.models.segments import FEATURES, passenger_segments, segment_passengers
from tests.builders import airport, booking, make_dataframe
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
)

JULY_START = start_of_day_instant(date(2019, 7, 1))


def compute_roc_auc(labels: list[bool], scores: list[float]) -> float:
    is_positive = np.array(labels)
    ranks = pd.Series(scores).rank()
    num_pos = is_positive.sum()
    return (ranks[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * (~is_positive).sum()
    )


def test_risk_beats_lead_time_baseline_and_is_calibrated(spark, large_dir):
    risks = cancellation_risk_model(spark, large_dir)
    outcomes = fetch_sql_rows(targets_sql.OUTCOMES_FROM_JULY_2019, large_dir)
    assert_rows_equal(risks.drop("risk"), [row[:-1] for row in outcomes])
    labels, scores = zip(*collect_rows(risks.select("cancelled", "risk")))
    baseline_auc = compute_roc_auc(*zip(*(row[-2:] for row in outcomes)))
    assert compute_roc_auc(labels, scores) > baseline_auc
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.05)


def test_risk_does_not_depend_on_later_events(spark, tmp_path):
    later_event = {"event_timestamp": "2019-03-02T00:00:00Z", "passenger_type": "CHD"}
    august_flight = {"departure_datetime": "2019-08-01T10:00:00Z"}
    rows = [
        booking(passenger_uci=name, **flight)
        for name in "ABCD"
        for flight in ({}, august_flight)
    ]
    rows += [
        booking(booking_status="CANCELLED", **later_event, **flight)
        for flight in ({}, august_flight)
    ]
    risks = predict_cancellation_risk(
        make_dataframe(spark, "bookings", rows), JULY_START, str(tmp_path / "m")
    ).collect()
    assert sorted(row.cancelled for row in risks) == [False, False, False, True]
    (risk,) = {row.risk for row in risks}
    assert 0 < risk < 1


def test_risk_defaults_to_half_without_training_data(spark, tmp_path):
    bookings = make_dataframe(
        spark, "bookings", [booking(departure_datetime="2019-07-01T00:00:00Z")]
    )
    assert_rows_equal(
        predict_cancellation_risk(bookings, JULY_START, str(tmp_path / "m")).select(
            "risk"
        ),
        [(0.5,)],
    )


def test_forecast_beats_prior_year_mean_baseline(spark, large_dir):
    forecast = destination_demand_forecast(spark, large_dir)
    weeks = fetch_sql_rows(targets_sql.WEEKLY_ARRIVALS_AND_YEARLY_MEAN, large_dir)
    assert_rows_equal(forecast.drop("forecast_legs"), [week[:-1] for week in weeks])
    model_error, baseline_error = (
        sum(abs(a - b) for *_, a, b in rows) for rows in (collect_rows(forecast), weeks)
    )
    assert model_error < baseline_error


def test_forecast_extrapolates_constant_demand_regardless_of_actuals(spark):
    first_week = date(2019, 12, 2)
    weekly_demand = [
        (first_week + timedelta(weeks=week), 2 if week < 0 else 9)
        for week in range(-60, 1)
    ]
    rows = [
        booking(passenger_uci=f"{day} seat {seat}", arrival_datetime=f"{day}T12:00:00Z")
        for day, seats in weekly_demand
        for seat in range(seats)
    ]
    airports = make_dataframe(spark, "airports", [airport("JFK", "Zembla", None)])
    forecast = forecast_arrivals(
        make_dataframe(spark, "bookings", rows), airports, first_week, horizon=2
    )
    assert_rows_equal(
        forecast,
        [("Zembla", first_week, 9, 2.0), ("Zembla", date(2019, 12, 9), 0, 2.0)],
    )


def test_forecast_uses_older_history_but_ignores_outlier_date(spark):
    first_week = date(2019, 12, 2)
    airports = make_dataframe(spark, "airports", [airport("JFK", "Zembla", None)])

    def run_forecast(*extra_lags: int) -> float:
        days = [
            first_week - timedelta(weeks=lag) for lag in [*range(1, 200), *extra_lags]
        ]
        rows = [
            booking(passenger_uci=str(n), arrival_date=day)
            for n, day in enumerate(days)
        ]
        forecast = forecast_arrivals(
            make_dataframe(spark, "bookings", rows), airports, first_week, 1
        )
        return forecast.first().forecast_legs

    assert run_forecast(100_000) == pytest.approx(1)
    assert run_forecast(*[156] * 100) != pytest.approx(1, abs=0.01)


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    segments = passenger_segments(spark, sample_dir)
    assert_matches_sql(segments.drop("segment"), targets_sql.TRAVEL_HABITS, sample_dir)
    labeled_points = np.array(collect_rows(segments.select(*FEATURES, "segment")))
    points, labels = labeled_points[:, :-1], labeled_points[:, -1].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2


def test_passengers_with_identical_features_share_a_segment(spark):
    bookings = make_dataframe(
        spark, "bookings", [booking(passenger_uci=name) for name in "ABC"]
    )
    assert_rows_equal(segment_passengers(bookings).select("segment"), [(0,)] * 3)


def test_recommendations_are_unvisited_and_beat_popularity_baseline(spark, large_dir):
    past_visits = defaultdict(set)
    future_visits = defaultdict(set)
    for passenger, code, is_past in fetch_sql_rows(
        targets_sql.VISITS_AROUND_JULY_2019, large_dir
    ):
        (past_visits if is_past else future_visits)[passenger].add(code)
    visitor_counts = Counter(code for codes in past_visits.values() for code in codes)
    popular_codes = sorted(
        visitor_counts, key=lambda code: (-visitor_counts[code], code)
    )[NUM_HUBS:]
    candidates = set(popular_codes)

    recommendations = defaultdict(dict)
    for passenger, rank, code in next_destination_recommendations(
        spark, large_dir
    ).collect():
        recommendations[passenger][rank] = code
    assert recommendations.keys() == {
        passenger for passenger, codes in past_visits.items() if codes & candidates
    }

    hits = baseline_hits = 0
    for passenger, code_by_rank in recommendations.items():
        codes = (set(code_by_rank.values()) & candidates) - past_visits[passenger]
        assert sorted(code_by_rank) == [1, 2, 3, 4, 5] and len(codes) == 5
        hits += len(codes & future_visits[passenger])
        unvisited = (
            code for code in popular_codes if code not in past_visits[passenger]
        )
        baseline_hits += len(
            future_visits[passenger].intersection(islice(unvisited, 5))
        )
    assert hits > baseline_hits


def test_recommendations_are_limited_to_available_candidates(spark):
    visits = [(name, f"H{number}") for name in "ABC" for number in range(NUM_HUBS)]
    visits += [("A", "X"), ("B", "X"), ("B", "Y")]
    rows = [
        booking(passenger_uci=name, destination_airport=code) for name, code in visits
    ]
    assert_rows_equal(
        recommend_destinations(make_dataframe(spark, "bookings", rows), JULY_START),
        [("A", 1, "Y")],
    )


@pytest.mark.parametrize(("hours", "expected"), [([], None), ([20, 22], 120.0)])
def test_duration_estimate_is_null_without_training_data_and_mean_for_single_distance(
    spark, hours, expected
):
    airports = [
        airport(code, None, None, lat=0, lon=lon)
        for code, lon in [("AMS", 0), ("JFK", 9)]
    ]
    arrivals = ["TBD", None, *(f"2019-03-17T{hour}:00:00Z" for hour in hours)]
    bookings = make_dataframe(
        spark, "bookings", [booking(arrival_datetime=arrival) for arrival in arrivals]
    )
    estimates = estimate_durations(
        bookings, make_dataframe(spark, "airports", airports)
    )
    assert_rows_equal(
        estimates["distance_km", "estimated_minutes"], [(6371 * math.pi / 20, expected)]
    )


def make_weekly_trips(
    passenger: str, *status_histories: list[str], apart=timedelta(weeks=1)
) -> list[dict]:
    """Build booking events for one two-hour flight per status history."""
    return [
        booking(
            passenger_uci=passenger,
            booking_status=status,
            event_timestamp=f"2019-01-0{day}T00:00:00Z",
            departure_datetime=(datetime(2019, 4, 1) + trip * apart).isoformat(),
            arrival_datetime=(datetime(2019, 4, 1, 2) + trip * apart).isoformat(),
        )
        for trip, history in enumerate(status_histories)
        for day, status in enumerate(history, 1)
    ]


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    confirmed = ["CONFIRMED"]
    cancelled = ["CONFIRMED", "CANCELLED"]
    rows = make_weekly_trips("canceller", *[cancelled] * 10)
    rows += make_weekly_trips("churner", *[cancelled + confirmed] * 10)
    rows += make_weekly_trips("hoarder", *[confirmed] * 10, apart=timedelta(minutes=5))
    for number in range(60):
        status_histories = [confirmed] * (1 + number % 12) + [cancelled] * (number % 2)
        rows += make_weekly_trips(f"usual {number}", *status_histories)
    scores = (
        score_passengers(make_dataframe(spark, "bookings", rows))
        .orderBy("score")
        .collect()
    )
    assert {row.passenger_uci: row.main_reason for row in scores[-3:]} == {
        "canceller": "cancelling",
        "churner": "churning",
        "hoarder": "hoarding",
    }
    assert scores[-3].score > 2 * scores[-4].score


def test_anomaly_scores_are_finite_and_counts_match_sql(spark, data_dir):
    scores = unusual_booking_scores(spark, data_dir)
    assert_matches_sql(
        scores.drop("score", "main_reason"), targets_sql.BOOKING_HABITS, data_dir
    )
    assert all(0 <= row.score < math.inf for row in scores.collect())
