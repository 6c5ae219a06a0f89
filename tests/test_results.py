"""Compare every query that can be expressed in plain SQL against its reference SQL."""

import pytest

from skyledger.models import flight_times, targets_sql
from skyledger.plans import (
    analyst,
    analyst_sql,
    application,
    application_sql,
    capacity,
    capacity_sql,
    deliveries,
    deliveries_sql,
    demand,
    demand_sql,
    destinations,
    destinations_sql,
    erasure,
    erasure_sql,
    feed_repair,
    feed_repair_sql,
    ingest,
    ingest_sql,
    journeys,
    journeys_sql,
    lifecycle,
    lifecycle_sql,
    maintenance,
    maintenance_sql,
    mart,
    mart_sql,
    passengers,
    passengers_sql,
    quality,
    quality_sql,
    report_checks,
    report_checks_sql,
    state,
    state_sql,
    traffic,
    traffic_sql,
)
from tests.compare import assert_matches_sql

# These queries use a separate code path for hot keys.
SPLITTING_QUERY_SQL = {
    state.latest_booking_state: state_sql.LATEST_STATE,
    state.booking_status_history: state_sql.STATUS_HISTORY,
    quality.conflicting_booking_events: quality_sql.STATUS_CONFLICTS,
    quality.load_lateness: quality_sql.LATENESS_HISTOGRAM,
    lifecycle.status_transitions: lifecycle_sql.TRANSITIONS,
    lifecycle.rebookings_after_cancellation: lifecycle_sql.REBOOKINGS,
    lifecycle.cancellation_survival: lifecycle_sql.SURVIVAL_CURVES,
    traffic.peak_passengers_airborne: traffic_sql.AIRBORNE_PEAKS,
    journeys.hub_connections: journeys_sql.TRANSFERS,
    journeys.passenger_journeys: journeys_sql.JOURNEYS,
    journeys.length_of_stay: journeys_sql.STAYS,
    journeys.overlapping_bookings: journeys_sql.OVERLAPPING_LEGS,
}

REFERENCE_SQL_BY_QUERY = SPLITTING_QUERY_SQL | {
    ingest.ingest_airports: ingest_sql.CLEAN_AIRPORTS,
    ingest.ingest_bookings: ingest_sql.DELIVERED_BOOKINGS,
    ingest.ingest_reconciliation: ingest_sql.LINES_PER_FILE,
    ingest.flatten_booking_events: ingest_sql.FLAT_EVENTS,
    feed_repair.discover_booking_schema: feed_repair_sql.FEED_JSON_PROFILE,
    application.run_all_jobs: application_sql.REPORT_FROM_DELIVERIES,
    analyst.sql_file_report: analyst_sql.STATUS_BY_COUNTRY,
    analyst.top_destinations_from_sql: destinations_sql.TOP_DESTINATIONS,
    destinations.top_destinations_report: destinations_sql.TOP_DESTINATIONS,
    destinations.top_destinations_per_run: destinations_sql.TOP_DESTINATIONS_PER_RUN,
    destinations.top_destinations_all_markets: destinations_sql.TOP_DESTINATIONS_BY_MARKET,
    destinations.confirmed_home_departures: destinations_sql.HOME_MARKET_DEPARTURES,
    destinations.local_arrival_calendar: destinations_sql.ARRIVAL_CALENDAR,
    destinations.read_arrival_windows: destinations_sql.WINDOW_SIZES,
    maintenance.append_new_bookings: maintenance_sql.ADDED_BOOKINGS,
    maintenance.reload_arrival_dates: maintenance_sql.DATES_AFTER_RELOAD,
    maintenance.upsert_current_bookings: maintenance_sql.STATE_AFTER_MERGE,
    maintenance.upsert_airports: maintenance_sql.AIRPORTS_AFTER_MERGE,
    maintenance.compact_bookings: maintenance_sql.COMPACTED_BOOKINGS,
    state.booking_change_feed: state_sql.CHANGES_SINCE_JULY_2019,
    state.flight_manifests: state_sql.FLIGHT_MANIFESTS,
    quality.bookings_column_profile: quality_sql.COLUMN_PROFILE,
    quality.validate_bookings: quality_sql.FAILURES_PER_LOAD,
    quality.airport_code_audit: quality_sql.AIRPORT_CODE_AUDIT,
    quality.window_edge_effects: quality_sql.SUPERSEDED_IN_WINDOW,
    demand.destination_demographics: demand_sql.DEMOGRAPHICS,
    demand.destination_subtotals: demand_sql.SUBTOTALS,
    demand.rolling_destination_passengers: demand_sql.ROLLING_VISITORS,
    demand.demand_spikes: demand_sql.DEMAND_SPIKES,
    traffic.route_monthly_growth: traffic_sql.MONTHLY_YOY_GROWTH,
    traffic.carrier_market_share: traffic_sql.MARKET_SHARES,
    traffic.passenger_kilometres: traffic_sql.DISTANCE_FLOWN,
    traffic.airport_hourly_movements: traffic_sql.HOURLY_MOVEMENTS,
    traffic.airport_catchment_demand: traffic_sql.CATCHMENT_DEMAND,
    lifecycle.cancellation_rates: lifecycle_sql.CANCELLATIONS_BY_LEAD,
    lifecycle.booking_lead_times: lifecycle_sql.LEAD_TIME_PERCENTILES,
    lifecycle.booking_curve: lifecycle_sql.CONFIRMED_BEFORE_DEPARTURE,
    lifecycle.schedule_changes: lifecycle_sql.RETIMED_FLIGHTS,
    journeys.itinerary_shapes: journeys_sql.ITINERARY_SHAPES,
    passengers.frequent_flyers: passengers_sql.FLYER_RANKING,
    passengers.passenger_cohort_retention: passengers_sql.COHORT_RETENTION,
    passengers.destination_association_rules: passengers_sql.COUNTRY_ASSOCIATION_RULES,
    passengers.party_composition: passengers_sql.EVENTS_BY_PARTY_TYPE,
    report_checks.top_destination_margins: report_checks_sql.LEADER_MARGINS,
    report_checks.report_funnel: report_checks_sql.ROW_COUNT_RECONCILIATION,
    report_checks.suggest_airport_zones: report_checks_sql.TIMEZONE_SUGGESTIONS,
    deliveries.load_volume_checks: deliveries_sql.DAILY_VOLUMES,
    deliveries.resent_booking_lines: deliveries_sql.DUPLICATES_PER_FILE,
    traffic.route_service_periods: traffic_sql.SERVICE_PERIODS,
    journeys.unserved_markets: journeys_sql.MARKETS_WITHOUT_NONSTOP,
    erasure.erase_passengers: erasure_sql.ERASED_AND_LEFT,
    feed_repair.replay_repaired_lines: feed_repair_sql.REPLAY_OUTCOMES,
    mart.build_booking_mart: mart_sql.FACTS_WITH_DIMENSIONS,
    capacity.flight_load_factors: capacity_sql.LOAD_FACTORS,
    flight_times.estimate_missing_flight_times: targets_sql.ESTIMATED_FLIGHT_TIMES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_result_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("query", SPLITTING_QUERY_SQL)
def test_result_matches_sql_when_hot_keys_are_split(
    spark, awkward_dir, hot_keys, query
):
    assert_matches_sql(
        query(spark, awkward_dir), SPLITTING_QUERY_SQL[query], awkward_dir
    )


def test_quarantine_preserves_corrupt_lines_and_records_reason(spark, data_dir):
    quarantined_df = ingest.quarantine_booking_lines(spark, data_dir)
    assert_matches_sql(
        quarantined_df.drop("reason"), ingest_sql.CORRUPT_LINES, data_dir
    )
    assert all(row.reason for row in quarantined_df.collect())
