"""DuckDB reference SQL for the flight capacity analysis."""

from skyledger.domain.rules_sql import (
    FLIGHT_KEY,
    PASSENGER_FLIGHT_KEY,
    STATE_CTES,
    parse_timestamp_sql,
    latest_records_sql,
)

_FLIGHT_LOADS_CTE = f"""{STATE_CTES},
booked AS (
    SELECT {FLIGHT_KEY}, count(*) FILTER (booking_status = 'CONFIRMED') AS confirmed
    FROM state GROUP BY ALL
),
offered AS (
    SELECT {FLIGHT_KEY}, sum(seats) FILTER (seats >= 0)::BIGINT AS seats
    FROM flight_capacity GROUP BY ALL
),
loads AS (
    SELECT {FLIGHT_KEY}, coalesce(confirmed, 0) AS confirmed, seats
    FROM booked FULL JOIN offered USING ({FLIGHT_KEY}) WHERE list_count([{FLIGHT_KEY}]) = 4
)"""

LOAD_FACTORS = f"""
WITH {_FLIGHT_LOADS_CTE}
SELECT *, confirmed / nullif(seats, 0) AS load_factor,
    CASE WHEN seats IS NULL THEN 'unknown_seats' WHEN confirmed > seats THEN 'overbooked'
        WHEN confirmed * 5 < seats THEN 'nearly_empty' ELSE 'ok' END AS finding
FROM loads
"""

# Input for the tests, which simulate reseating one passenger at a time.
FLIGHTS_WITH_BOARDING_ORDER = f"""
WITH {_FLIGHT_LOADS_CTE},
since AS (
    SELECT *, min(event_time) OVER (PARTITION BY {PASSENGER_FLIGHT_KEY}) AS booked_at FROM history
),
queues AS (
    SELECT {FLIGHT_KEY},
        list(passenger_uci ORDER BY booked_at NULLS LAST, passenger_uci NULLS LAST) AS passengers
    FROM ({latest_records_sql("since")}) WHERE booking_status = 'CONFIRMED' GROUP BY ALL
)
SELECT {FLIGHT_KEY}, {parse_timestamp_sql("departure_datetime")} AS departs, seats, coalesce(passengers, [])
FROM loads LEFT JOIN queues USING ({FLIGHT_KEY})
WHERE seats IS NOT NULL AND departs IS NOT NULL
ORDER BY departs, departure_datetime
"""
