"""The top destinations report and its variants, stated in DuckDB SQL."""

from skyledger.domain.rules_sql import (
    IN_REPORT_WINDOW,
    PASSENGER_FLIGHT_KEY,
    AIRPORT_LOOKUP_CTES,
    STATE_CTES,
    WINDOWS_CTE,
    ZONES_CTE,
    latest_records_sql,
    local_time,
    season,
    with_timestamps_sql,
    parse_date_prefix_sql,
)

_LOCAL_DATE = f"coalesce({local_time('arrives', 'zone')}::DATE, arrival_date)"


def ranked_countries_sql(run_bookings: str, airports: str) -> str:
    """Build SQL ranking countries by passenger count per `run_id`. Requires the `zones` CTE."""
    return f"""
    SELECT run_id, listed.country AS destination_country, {season(_LOCAL_DATE)} AS season,
        dayname({_LOCAL_DATE}) AS day_of_week, count(DISTINCT passenger_uci) AS no_of_passengers,
        row_number() OVER (
            PARTITION BY run_id, season, day_of_week
            ORDER BY no_of_passengers DESC, destination_country NULLS LAST) AS place
    FROM ({latest_records_sql(f"({with_timestamps_sql(run_bookings)})", f"run_id, {PASSENGER_FLIGHT_KEY}")})
    SEMI JOIN {airports} AS home ON home.iata = origin_airport AND home.country = 'Netherlands'
    LEFT JOIN {airports} AS listed ON listed.iata = destination_airport
    LEFT JOIN zones ON zone = listed.timezone_tz
    WHERE operating_airline = 'KL' AND booking_status = 'CONFIRMED'
    GROUP BY 1, 2, 3, 4"""


def standard_window_sql(bookings: str) -> str:
    return f"(SELECT 0 AS run_id, * FROM {bookings} WHERE {IN_REPORT_WINDOW})"


def standard_report_sql(bookings: str, airports: str) -> str:
    ranked = ranked_countries_sql(standard_window_sql(bookings), airports)
    return f"SELECT * EXCLUDE (run_id, place) FROM ({ranked}) WHERE place = 1"


TOP_DESTINATIONS = f"WITH {ZONES_CTE} {standard_report_sql('bookings', 'airports')}"

TOP_DESTINATIONS_PER_RUN = f"""
WITH {ZONES_CTE}, {WINDOWS_CTE},
seen AS (SELECT * FROM windows JOIN bookings ON arrival_date BETWEEN first_day AND last_day)
SELECT * EXCLUDE (place) FROM ({ranked_countries_sql("seen", "airports")}) WHERE place = 1
"""

TOP_DESTINATIONS_BY_MARKET = f"""
WITH {STATE_CTES}, {AIRPORT_LOOKUP_CTES},
arrivals AS (
    SELECT operating_airline, origin_country, country, passenger_uci, {_LOCAL_DATE} AS day
    FROM dated_legs
    LEFT JOIN places ON iata = destination_airport
    LEFT JOIN (SELECT iata AS code, country AS origin_country FROM places) ON code = origin_airport
),
counts AS (
    SELECT operating_airline, origin_country, {season("day")} AS season,
        dayname(day) AS day_of_week, country AS destination_country,
        count(DISTINCT passenger_uci) AS no_of_passengers
    FROM arrivals GROUP BY ALL
)
SELECT operating_airline, origin_country, season, day_of_week,
    row_number() OVER (
        PARTITION BY operating_airline, origin_country, season, day_of_week
        ORDER BY no_of_passengers DESC, destination_country NULLS LAST)::INT AS dest_rank,
    destination_country, no_of_passengers
FROM counts QUALIFY dest_rank <= 3
"""

HOME_MARKET_DEPARTURES = f"""
WITH {STATE_CTES}
SELECT passenger_uci, origin_airport, destination_airport, departure_datetime, arrival_datetime
FROM legs SEMI JOIN airports ON iata = origin_airport AND country = 'Netherlands'
WHERE operating_airline = 'KL'
"""

ARRIVAL_CALENDAR = f"""
WITH {STATE_CTES}, {ZONES_CTE}
SELECT DISTINCT destination_airport, arrival_datetime, country, timezone_tz,
    {local_time("arrives", "zone")} AS local_time,
    coalesce(local_time::DATE, {parse_date_prefix_sql("arrival_datetime")}) AS local_date,
    {season("local_date")} AS season, dayname(local_date) AS day_of_week
FROM history LEFT JOIN airports ON iata = destination_airport LEFT JOIN zones ON zone = timezone_tz
"""

WINDOW_SIZES = f"""
WITH {WINDOWS_CTE},
sizes AS (
    SELECT run_id, count(arrival_date) AS row_count, count(DISTINCT arrival_date) AS arrival_days,
        count(DISTINCT passenger_uci) AS passengers
    FROM windows LEFT JOIN bookings ON arrival_date BETWEEN first_day AND last_day
    GROUP BY run_id
)
SELECT run_id, row_count IS NOT NULL AS is_valid, row_count, arrival_days, passengers
FROM run_parameters LEFT JOIN sizes USING (run_id)
"""
