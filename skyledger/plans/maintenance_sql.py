"""DuckDB reference queries for the results of the table maintenance jobs."""

from skyledger.domain.rules_sql import (
    AIRPORT_DELIVERY_CTES,
    AIRPORT_FIELDS,
    BOOKING_DELIVERY_CTES,
    PASSENGER_FLIGHT_KEY,
    BOOKING_FIELDS,
    STATE_CTES,
    NULL_NORMALIZED_FIELDS,
    latest_records_sql,
    same,
    with_timestamps_sql,
)

ADDED_BOOKINGS = f"""
WITH {BOOKING_DELIVERY_CTES}
SELECT * FROM delivered ANTI JOIN bookings ON {same(BOOKING_FIELDS, "delivered", "bookings")}
"""

DATES_AFTER_RELOAD = f"""
WITH {BOOKING_DELIVERY_CTES},
reloaded AS (
    SELECT * FROM delivered WHERE arrival_date BETWEEN DATE '2019-06-01' AND DATE '2019-08-31'
),
target AS (
    SELECT arrival_date, true AS replaced, passenger_uci FROM reloaded
    UNION ALL
    SELECT arrival_date, false, passenger_uci FROM bookings ANTI JOIN reloaded USING (arrival_date)
)
SELECT arrival_date, replaced, count(*) AS row_count, count(DISTINCT passenger_uci) AS passengers
FROM target GROUP BY ALL
"""

_STATE_VALUE_COLUMNS = "event_time, booking_status, arrival_datetime"

STATE_AFTER_MERGE = f"""
WITH {BOOKING_DELIVERY_CTES}, {STATE_CTES},
together AS (SELECT * FROM history UNION ALL BY NAME {with_timestamps_sql("delivered")}),
merged AS (SELECT {PASSENGER_FLIGHT_KEY}, {_STATE_VALUE_COLUMNS} FROM ({latest_records_sql("together")}))
SELECT merged.*,
    CASE WHEN state.execution_datetime IS NULL THEN 'inserted'
        WHEN {same(_STATE_VALUE_COLUMNS, "merged", "state")} THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM merged LEFT JOIN state ON {same(PASSENGER_FLIGHT_KEY, "merged", "state")}
"""

AIRPORTS_AFTER_MERGE = f"""
WITH {AIRPORT_DELIVERY_CTES},
winners AS (
    SELECT {NULL_NORMALIZED_FIELDS} FROM airport_records WHERE airport_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY airport_id)
)
SELECT DISTINCT {AIRPORT_FIELDS}, 'kept' AS outcome
FROM airports ANTI JOIN winners USING (airport_id)
UNION ALL
SELECT *,
    CASE WHEN EXISTS (FROM airports WHERE {same(AIRPORT_FIELDS, "airports", "winners")})
            THEN 'unchanged'
        WHEN airport_id IN (SELECT airport_id FROM airports) THEN 'updated'
        ELSE 'inserted' END
FROM winners
"""

COMPACTED_BOOKINGS = f"""
SELECT {BOOKING_FIELDS}, arrival_date, min(execution_datetime) AS execution_datetime, count(*) AS copies
FROM bookings GROUP BY ALL
"""
