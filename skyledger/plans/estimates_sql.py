"""DuckDB reference queries for the exact values that the sketches estimate."""

from skyledger.domain.rules_sql import EVENTS_CTES, WINDOWS_CTE, diff_micros_sql
from skyledger.plans.demand_sql import ARRIVALS

EXACT_VISITORS = f"""
WITH {ARRIVALS}
SELECT destination_country, season, day_of_week, count(*) AS legs,
    count(DISTINCT passenger_uci) AS passengers
FROM arrivals WHERE passenger_uci IS NOT NULL GROUP BY ALL
"""

EXACT_PASSENGERS_PER_WINDOW = f"""
WITH {WINDOWS_CTE}
SELECT run_id, destination_airport, count(*) AS row_count,
    count(DISTINCT passenger_uci) AS passengers
FROM windows JOIN bookings ON arrival_date BETWEEN first_day AND last_day
WHERE passenger_uci IS NOT NULL AND destination_airport IS NOT NULL GROUP BY ALL
"""

SORTED_DELAYS_PER_MONTH = f"""
WITH {EVENTS_CTES}
SELECT date_trunc('month', received_at)::DATE AS received_month,
    list_sort(list({diff_micros_sql("received_at", "event_time")} / 1e6)) AS delays
FROM opened WHERE event_time IS NOT NULL GROUP BY ALL
"""

EXACT_KEY_COUNTS = """
SELECT column_name, key_value, count(*) AS row_count,
    sum(count(*)) OVER (PARTITION BY column_name) AS total_rows
FROM bookings
UNPIVOT (key_value FOR column_name IN (
    passenger_uci, operating_airline, origin_airport, destination_airport))
GROUP BY 1, 2
"""

EXACT_SHARED_CUSTOMERS = """
WITH carriers AS (
    SELECT operating_airline AS airline, list(DISTINCT passenger_uci) AS customers FROM bookings
    WHERE passenger_uci IS NOT NULL GROUP BY ALL
)
SELECT a.airline AS airline_a, b.airline AS airline_b,
    list_unique(a.customers || b.customers) AS in_either,
    len(a.customers) + len(b.customers) - in_either AS in_both
FROM carriers AS a JOIN carriers AS b ON a.airline < b.airline
"""
