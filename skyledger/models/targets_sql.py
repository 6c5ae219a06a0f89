"""DuckDB SQL definitions of the models' training data and evaluation targets."""

from skyledger.domain.rules_sql import (
    FLIGHT_KEY,
    PASSENGER_FLIGHT_KEY,
    AIRPORT_LOOKUP_CTES,
    STATE_CTES,
    distance_km,
    diff_micros_sql,
)
from skyledger.plans.demand_sql import ARRIVALS
from skyledger.plans.lifecycle_sql import LEADS

OUTCOMES_FROM_JULY_2019 = f"""
WITH {LEADS}
SELECT {PASSENGER_FLIGHT_KEY}, booking_status IS NOT DISTINCT FROM 'CANCELLED' AS cancelled, lead_days
FROM leads WHERE event_time IS NOT NULL AND departs >= TIMESTAMP '2019-07-01'
"""

WEEKLY_ARRIVALS_AND_YEARLY_MEAN = f"""
WITH {ARRIVALS},
countries AS (
    SELECT destination_country,
        count(*) FILTER (arrival_date >= DATE '2019-12-02' - 364) / 52 AS yearly_mean
    FROM arrivals WHERE destination_country IS NOT NULL AND arrival_date < DATE '2019-12-02'
    GROUP BY ALL
),
weeks AS (SELECT *, DATE '2019-12-02' + 7 * unnest(range(12))::INT AS week_start FROM countries)
SELECT weeks.destination_country, week_start, count(arrival_date) AS actual_legs, yearly_mean
FROM weeks LEFT JOIN arrivals ON arrivals.destination_country = weeks.destination_country
    AND arrival_date BETWEEN week_start AND week_start + 6
GROUP BY ALL
"""

TRAVEL_HABITS = f"""
WITH {LEADS}
SELECT passenger_uci, ln(count(*)) AS log_legs, avg(ln(1 + lead_days)) AS mean_log_lead,
    avg((isodow(departs) > 5)::INT) AS weekend_share
FROM leads WHERE booking_status = 'CONFIRMED' AND passenger_uci IS NOT NULL AND lead_days >= 0
GROUP BY ALL
"""

VISITS_AROUND_JULY_2019 = f"""
WITH {STATE_CTES}
SELECT DISTINCT passenger_uci, destination_airport, departs < TIMESTAMP '2019-07-01' AS is_past
FROM legs
WHERE passenger_uci IS NOT NULL AND destination_airport IS NOT NULL AND departs IS NOT NULL
"""

ESTIMATED_FLIGHT_TIMES = f"""
WITH {STATE_CTES}, {AIRPORT_LOOKUP_CTES},
flights AS (
    SELECT DISTINCT {FLIGHT_KEY}, arrival_datetime, {distance_km("a", "b")} AS distance_km,
        {diff_micros_sql("arrives", "departs")} / 60e6 AS minutes
    FROM history
    JOIN positions AS a ON a.iata = origin_airport
    JOIN positions AS b ON b.iata = destination_airport
    WHERE departs IS NOT NULL AND origin_airport <> destination_airport
),
line AS (
    SELECT avg(minutes) AS mean_minutes, avg(distance_km) AS mean_km,
        CASE WHEN max(distance_km) - min(distance_km) > 1e-6
            THEN regr_slope(minutes, distance_km) ELSE 0 END AS slope
    FROM flights WHERE minutes > 0
)
SELECT *, (SELECT mean_minutes + slope * (distance_km - mean_km) FROM line) AS estimated_minutes
FROM (SELECT DISTINCT {FLIGHT_KEY}, distance_km FROM flights WHERE minutes IS NULL)
"""

BOOKING_HABITS = f"""
WITH {STATE_CTES},
named AS (SELECT * FROM state WHERE list_count([{PASSENGER_FLIGHT_KEY}]) = 5),
flown AS (SELECT * FROM named WHERE booking_status = 'CONFIRMED' AND departs < arrives),
dropped AS (
    SELECT DISTINCT {PASSENGER_FLIGHT_KEY}, true AS was_cancelled FROM history
    WHERE booking_status = 'CANCELLED'
),
clashing AS (
    SELECT {PASSENGER_FLIGHT_KEY}, (
        SELECT count(*) > 1 FROM flown AS other
        WHERE other.passenger_uci = own.passenger_uci
            AND other.departs < own.arrives AND own.departs < other.arrives) AS clashes
    FROM flown AS own
)
SELECT passenger_uci, count(*) AS passenger_flights,
    count(*) FILTER (booking_status = 'CANCELLED') AS cancelled,
    count(*) FILTER (booking_status = 'CONFIRMED' AND was_cancelled) AS reinstated,
    count(*) FILTER (clashes) AS overlapping
FROM named
LEFT JOIN dropped USING ({PASSENGER_FLIGHT_KEY}) LEFT JOIN clashing USING ({PASSENGER_FLIGHT_KEY})
GROUP BY passenger_uci
"""
