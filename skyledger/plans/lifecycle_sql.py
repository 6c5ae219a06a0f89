"""DuckDB SQL for the booking lifecycle reports."""

from skyledger.domain.rules_sql import (
    FLIGHT_KEY,
    PASSENGER_FLIGHT_KEY,
    AIRPORT_LOOKUP_CTES,
    STATE_CTES,
    parse_timestamp_sql,
    latest_records_sql,
    diff_micros_sql,
)
from skyledger.plans.state_sql import build_status_periods_sql

_FIRST_EVENT = f"min(event_time) OVER (PARTITION BY {PASSENGER_FLIGHT_KEY})"

LEADS = f"""{STATE_CTES},
led AS (SELECT *, {diff_micros_sql("departs", _FIRST_EVENT)} / 86400e6 AS lead_days FROM history),
leads AS ({latest_records_sql("led")})"""

CANCELLATIONS_BY_LEAD = f"""
WITH {LEADS}
SELECT operating_airline,
    CASE WHEN lead_days >= 90 THEN 90 WHEN lead_days >= 30 THEN 30
        WHEN lead_days >= 7 THEN 7 WHEN lead_days >= 0 THEN 0 END AS lead_band,
    count(*) AS passenger_flights, count(*) FILTER (booking_status = 'CANCELLED') AS cancelled,
    cancelled / passenger_flights AS cancellation_rate
FROM leads GROUP BY 1, 2
"""

SURVIVAL_CURVES = f"""
WITH {STATE_CTES},
observed AS (
    SELECT *, min(valid_from) OVER (PARTITION BY {PASSENGER_FLIGHT_KEY}) AS booked_at,
        {parse_timestamp_sql("departure_datetime")} AS departs,
        least(departs, (SELECT max(execution_datetime) FROM bookings)) AS seen_until
    FROM ({build_status_periods_sql("true")})
),
spells AS (
    SELECT operating_airline, booking_status = 'CANCELLED' AND valid_from <= seen_until AS lost,
        {diff_micros_sql("CASE WHEN lost THEN valid_from ELSE seen_until END", "booked_at")} // 86400000000
            AS days_held
    FROM observed
    WHERE valid_to IS NULL AND departs IS NOT NULL AND booked_at <= seen_until
        AND booking_status IS DISTINCT FROM 'REFUSED'
),
losses AS (
    SELECT operating_airline, days_held, count(*) AS cancelled FROM spells WHERE lost GROUP BY ALL
),
risks AS (
    SELECT operating_airline, days_held, (
        SELECT count(*) FROM spells
        WHERE spells.operating_airline IS NOT DISTINCT FROM losses.operating_airline
            AND spells.days_held >= losses.days_held) AS at_risk, cancelled
    FROM losses
)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY operating_airline ORDER BY days_held)
    AS survival
FROM risks
"""

TRANSITIONS = f"""
WITH {STATE_CTES},
moves AS (
    SELECT *,
        lead(booking_status) OVER (PARTITION BY {PASSENGER_FLIGHT_KEY} ORDER BY valid_from) AS next
    FROM ({build_status_periods_sql("booking_status IS NOT NULL")})
)
SELECT operating_airline, booking_status AS from_status, next AS to_status, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY operating_airline, booking_status)
        AS transition_share,
    avg({diff_micros_sql("valid_to", "valid_from")} / 3600e6) AS mean_hours
FROM moves WHERE next IS NOT NULL GROUP BY 1, 2, 3
"""

LEAD_TIME_PERCENTILES = f"""
WITH {LEADS}, {AIRPORT_LOOKUP_CTES},
sorted AS (
    SELECT country AS destination_country, count(*) AS legs,
        list_sort(list(floor(lead_days)::BIGINT)) AS days
    FROM leads LEFT JOIN places ON iata = destination_airport
    WHERE booking_status = 'CONFIRMED' AND lead_days >= 0 GROUP BY ALL
)
SELECT destination_country, legs, list_avg(days) AS mean_days,
    days[(legs * 10 + 99) // 100] AS p10_days,
    days[(legs * 50 + 99) // 100] AS p50_days,
    days[(legs * 90 + 99) // 100] AS p90_days
FROM sorted
"""

CONFIRMED_BEFORE_DEPARTURE = f"""
WITH {STATE_CTES},
points AS (
    SELECT *, date_trunc('month', departs)::DATE AS departure_month,
        unnest([180, 90, 60, 30, 14, 7, 3, 1, 0]) AS days_before
    FROM history WHERE event_time IS NOT NULL AND departs IS NOT NULL
),
states AS (
    SELECT {PASSENGER_FLIGHT_KEY}, departure_month, days_before,
        first(booking_status ORDER BY event_time DESC, booking_status NULLS LAST)
            FILTER (event_time <= departs - to_days(days_before)) AS status
    FROM points GROUP BY {PASSENGER_FLIGHT_KEY}, departure_month, days_before
)
SELECT operating_airline, departure_month, days_before,
    count(*) FILTER (status = 'CONFIRMED') AS confirmed
FROM states GROUP BY ALL
"""

REBOOKINGS = f"""
WITH {STATE_CTES},
usable AS (
    SELECT * FROM history
    WHERE event_time IS NOT NULL
        AND list_count([passenger_uci, origin_airport, destination_airport, departure_datetime]) = 4
),
cancelled AS (
    SELECT {PASSENGER_FLIGHT_KEY}, event_time AS cancelled_at
    FROM ({latest_records_sql("usable")}) WHERE booking_status = 'CANCELLED'
)
SELECT cancelled.*, min(again.event_time) AS rebooked_at,
    first(again.departure_datetime ORDER BY again.event_time, again.departure_datetime)
        AS new_departure
FROM cancelled
LEFT JOIN usable AS again ON again.booking_status = 'CONFIRMED'
    AND again.passenger_uci = cancelled.passenger_uci
    AND again.origin_airport = cancelled.origin_airport
    AND again.destination_airport = cancelled.destination_airport
    AND again.departure_datetime <> cancelled.departure_datetime
    AND again.event_time BETWEEN cancelled_at AND cancelled_at + INTERVAL 14 DAY
GROUP BY ALL
"""

RETIMED_FLIGHTS = f"""
WITH {STATE_CTES}
SELECT {FLIGHT_KEY}, count(DISTINCT arrives) AS arrival_versions,
    first(arrives ORDER BY event_time, arrives) AS first_arrival,
    last(arrives ORDER BY event_time, arrives) AS last_arrival,
    {diff_micros_sql("last_arrival", "first_arrival")} / 60e6 AS shift_minutes,
    count(DISTINCT passenger_uci) AS passengers
FROM history WHERE event_time IS NOT NULL AND arrives IS NOT NULL AND list_count([{FLIGHT_KEY}]) = 4
GROUP BY {FLIGHT_KEY} HAVING arrival_versions > 1
"""
