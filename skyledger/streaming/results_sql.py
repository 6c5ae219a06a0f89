"""DuckDB reference queries for the streaming jobs' results after all events are processed."""

from skyledger.domain.rules_sql import (
    EVENTS_CTES,
    PASSENGER_FLIGHT_KEY,
    AIRPORT_LOOKUP_CTES,
)

CURRENT_BOOKINGS = f"""
WITH {EVENTS_CTES}
SELECT {PASSENGER_FLIGHT_KEY}, event_time, booking_status, arrival_datetime FROM pairs
QUALIFY row_number() OVER (
    PARTITION BY {PASSENGER_FLIGHT_KEY}
    ORDER BY event_time DESC NULLS LAST, booking_status NULLS LAST, arrival_datetime NULLS LAST) = 1
"""

_PRODUCTS_CTE = f"""{EVENTS_CTES},
booked AS (
    SELECT event_id, event_time, received_at, unnest(products) AS product
    FROM opened WHERE event_time IS NOT NULL
)"""

HOURLY_DEMAND = f"""
WITH {_PRODUCTS_CTE}, {AIRPORT_LOOKUP_CTES}
SELECT date_trunc('hour', event_time) AS hour_start, country AS destination_country,
    product.bookingstatus AS booking_status,
    count(*) FILTER (received_at <= event_time + INTERVAL 24 HOUR) AS on_time_products,
    count(*) FILTER (received_at > event_time + INTERVAL 24 HOUR) AS late_products
FROM booked LEFT JOIN places ON iata = product.flight.destinationairport
WHERE product IS NOT NULL GROUP BY ALL
"""

DEAD_LETTER_EVENTS = f"""
WITH {EVENTS_CTES}
SELECT event_id, CASE WHEN event_time IS NULL THEN 'unreadable time' ELSE 'late' END AS reason
FROM opened WHERE event_time IS NULL OR received_at > event_time + INTERVAL 24 HOUR
"""

BOOKING_SESSIONS = f"""
WITH {EVENTS_CTES},
activities AS (
    SELECT DISTINCT passenger.uci AS passenger_uci, event_time
    FROM (SELECT event_time, unnest(passengers) AS passenger FROM opened)
    WHERE passenger.uci IS NOT NULL AND event_time IS NOT NULL
),
gaps AS (
    SELECT *, lag(event_time) OVER (PARTITION BY passenger_uci ORDER BY event_time) AS previous
    FROM activities
),
numbered AS (
    SELECT *, count(*) FILTER (event_time > previous + INTERVAL 30 MINUTE)
        OVER (PARTITION BY passenger_uci ORDER BY event_time) AS session_no
    FROM gaps
)
SELECT passenger_uci, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS activities
FROM numbered GROUP BY passenger_uci, session_no
"""

CANCELLATION_BURSTS = f"""
WITH {_PRODUCTS_CTE},
windowed AS (
    SELECT *, date_trunc('hour', event_time) - to_hours(unnest(range(6))) AS window_start
    FROM booked
)
SELECT product.flight.operatingairline AS operating_airline, window_start,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT event_id) FILTER (product.bookingstatus = 'CANCELLED') AS cancelling_events
FROM windowed WHERE operating_airline IS NOT NULL
GROUP BY 1, 2 HAVING cancelling_events >= 3 AND cancelling_events * 10 >= event_count * 3
"""

_KEYED_EVENTS_CTE = f"""{EVENTS_CTES},
named AS (
    SELECT * FROM pairs WHERE event_time IS NOT NULL AND list_count([{PASSENGER_FLIGHT_KEY}]) = 5
)"""

QUICK_CANCELLATIONS = f"""
WITH {_KEYED_EVENTS_CTE}
SELECT {PASSENGER_FLIGHT_KEY}, a.event_time AS cancelled_at, max(b.event_time) AS confirmed_at
FROM named AS a JOIN named AS b USING ({PASSENGER_FLIGHT_KEY})
WHERE a.booking_status = 'CANCELLED' AND b.booking_status = 'CONFIRMED'
    AND b.event_time < a.event_time AND a.event_time <= b.event_time + INTERVAL 24 HOUR
GROUP BY ALL
"""

UNANSWERED_REQUESTS = f"""
WITH {_KEYED_EVENTS_CTE},
requests AS (
    SELECT {PASSENGER_FLIGHT_KEY}, min(event_time) AS requested_at FROM named
    WHERE booking_status IN ('WAITLISTED', 'REQUESTED') GROUP BY ALL
)
SELECT {PASSENGER_FLIGHT_KEY}, requested_at FROM requests JOIN named USING ({PASSENGER_FLIGHT_KEY})
WHERE requested_at + INTERVAL 72 HOUR < (SELECT max(event_time) FROM opened)
GROUP BY ALL
HAVING count(*) FILTER (booking_status IN ('CONFIRMED', 'CANCELLED', 'REFUSED')
    AND event_time BETWEEN requested_at AND requested_at + INTERVAL 72 HOUR) = 0
"""
