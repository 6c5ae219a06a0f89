"""DuckDB reference query for the star schema's fact table joined to its dimensions."""

from skyledger.domain.rules_sql import (
    FLIGHT_KEY,
    PASSENGER_FLIGHT_KEY,
    AIRPORT_LOOKUP_CTES,
    STATE_CTES,
    latest_records_sql,
)

FACTS_WITH_DIMENSIONS = f"""
WITH {STATE_CTES}, {AIRPORT_LOOKUP_CTES},
loaded AS (
    SELECT *, min(execution_datetime) OVER (PARTITION BY passenger_uci) AS passenger_since,
        min(execution_datetime) OVER (PARTITION BY {FLIGHT_KEY}) AS flight_since
    FROM history
)
SELECT dense_rank() OVER (ORDER BY passenger_since, passenger_uci) AS passenger_key,
    dense_rank() OVER (ORDER BY flight_since, {FLIGHT_KEY}) AS flight_key,
    booking_status, {PASSENGER_FLIGHT_KEY},
    origin.country AS origin_country, destination.country AS destination_country
FROM ({latest_records_sql("loaded")})
LEFT JOIN places AS origin ON origin.iata = origin_airport
LEFT JOIN places AS destination ON destination.iata = destination_airport
"""
