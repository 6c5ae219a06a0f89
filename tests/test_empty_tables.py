"""Jobs that iterate, fit models or collect statistics before planning must handle empty input."""

import pytest

from skyledger.catalog import discover_queries
from skyledger.plans.quality import bookings_column_profile
from tests.builders import write_tables
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name",
    [
        "run_all_jobs",
        "top_destinations_per_run",
        "append_new_bookings",
        "upsert_current_bookings",
        "erase_passengers",
        "replay_repaired_lines",
        "build_booking_mart",
        "reseat_overbooked_passengers",
        "next_destination_recommendations",
        "destination_association_rules",
        "travel_companion_groups",
        "airport_importance",
        "airport_communities",
        "shortest_routes_from_home",
        "stream_booking_sessions",
        "stream_quick_cancellations",
        "cancellation_risk_model",
        "destination_demand_forecast",
        "passenger_segments",
        "unusual_booking_scores",
    ],
)
def test_result_is_empty(spark, empty_dir, name):
    assert discover_queries()[name](spark, empty_dir).collect() == []


def test_profile_of_empty_table_lists_every_string_column(spark, empty_dir):
    profile = bookings_column_profile(spark, empty_dir)
    assert_rows_equal(profile.drop("column_name"), [(0, 0, 0, None, None, 0)] * 9)
