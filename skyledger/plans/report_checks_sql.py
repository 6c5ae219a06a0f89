"""The checks on the top destinations report, stated in DuckDB SQL."""

from skyledger.domain.rules_sql import (
    IN_REPORT_WINDOW,
    PASSENGER_FLIGHT_KEY,
    AIRPORT_LOOKUP_CTES,
    STATE_CTES,
    ZONES_CTE,
    distance_km,
    local_time,
)
from skyledger.plans.destinations_sql import standard_window_sql, ranked_countries_sql

LEADER_MARGINS = f"""
WITH {ZONES_CTE}, ranked AS ({ranked_countries_sql(standard_window_sql("bookings"), "airports")})
SELECT season, day_of_week, destination_country, no_of_passengers,
    lead(destination_country) OVER places AS runner_up,
    no_of_passengers - lead(no_of_passengers, 1, 0) OVER places AS margin,
    margin * margin > 4 * (2 * no_of_passengers - margin) AS is_clear
FROM ranked
WINDOW places AS (PARTITION BY season, day_of_week ORDER BY place)
QUALIFY place = 1
"""

ROW_COUNT_RECONCILIATION = f"""
WITH {STATE_CTES},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY {PASSENGER_FLIGHT_KEY}, {IN_REPORT_WINDOW}
        ORDER BY event_time DESC NULLS LAST, booking_status NULLS LAST) AS age
    FROM history
)
SELECT
    CASE WHEN arrival_date IS NULL THEN 'no_arrival_date'
        WHEN NOT {IN_REPORT_WINDOW} THEN 'outside_window'
        WHEN operating_airline IS DISTINCT FROM 'KL' THEN 'other_carrier'
        WHEN NOT EXISTS (FROM airports WHERE iata = origin_airport AND country = 'Netherlands')
            THEN 'other_origin'
        WHEN age > 1 THEN 'superseded'
        WHEN booking_status IS DISTINCT FROM 'CONFIRMED' THEN 'not_confirmed'
        WHEN passenger_uci IS NULL THEN 'no_passenger'
        ELSE 'counted' END AS fate,
    count(*) AS row_count
FROM numbered GROUP BY 1
"""

TIMEZONE_SUGGESTIONS = f"""
WITH {STATE_CTES}, {AIRPORT_LOOKUP_CTES},
located AS (SELECT * FROM places JOIN positions USING (iata)),
suggested AS (
    SELECT a.iata, a.country, b.zone AS suggested_zone, {distance_km("a", "b")} AS distance_km
    FROM (SELECT * FROM located WHERE zone IS NULL) AS a
    LEFT JOIN located AS b ON b.zone IS NOT NULL AND {distance_km("a", "b")} <= 500
    QUALIFY row_number() OVER (PARTITION BY a.iata ORDER BY distance_km, b.zone) = 1
)
SELECT suggested.*, count(*) AS arrival_rows,
    count(*) FILTER ({local_time("arrives", "suggested_zone")}::DATE <> arrival_date)
        AS redated_rows
FROM suggested JOIN history ON destination_airport = iata GROUP BY ALL
"""
