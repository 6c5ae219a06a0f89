"""DuckDB reference queries for the inputs to the network analyses."""

from skyledger.domain.rules_sql import STATE_CTES

PASSENGER_FLOWS = f"""
WITH {STATE_CTES}
SELECT origin_airport, destination_airport, count(*) AS legs
FROM legs WHERE origin_airport <> destination_airport GROUP BY ALL
"""

TIMETABLE = f"""
WITH {STATE_CTES}
SELECT DISTINCT origin_airport, destination_airport, departs, arrives FROM timed_legs
ORDER BY departs
"""

HOME_CODES = "SELECT DISTINCT iata FROM airports WHERE country = 'Netherlands' AND iata IS NOT NULL"
