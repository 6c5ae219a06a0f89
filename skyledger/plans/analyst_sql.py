"""DuckDB reference SQL for the bundled status report, run against the full tables."""

from skyledger.domain.rules_sql import IN_REPORT_WINDOW

STATUS_BY_COUNTRY = f"""
SELECT country AS destination_country, booking_status, count(*) AS row_count,
    count(DISTINCT passenger_uci) AS passengers
FROM bookings LEFT JOIN airports ON iata = destination_airport
WHERE {IN_REPORT_WINDOW} GROUP BY ALL
"""
