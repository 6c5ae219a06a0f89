"""DuckDB reference query for the deleted and remaining row counts after an erasure."""

from skyledger.domain.rules_sql import BOOKING_DELIVERY_CTES

ERASED_AND_LEFT = f"""
WITH {BOOKING_DELIVERY_CTES},
listed AS (SELECT passenger_uci AS id FROM erasure_requests WHERE trim(passenger_uci, ' ') <> '')
SELECT 'bookings' AS store, arrival_date, NULL::VARCHAR AS source_file,
    count(*) FILTER (gone) AS rows_removed, count(*) FILTER (NOT gone) AS rows_left,
    count(DISTINCT passenger_uci) FILTER (NOT gone) AS passengers_left
FROM (SELECT *, EXISTS (FROM listed WHERE id = passenger_uci) AS gone FROM bookings)
GROUP BY arrival_date
UNION ALL
SELECT 'quarantine', NULL, source_file, count(*) FILTER (gone), count(*) FILTER (NOT gone), NULL
FROM (SELECT *, EXISTS (FROM listed WHERE contains(raw_line, id)) AS gone FROM lines WHERE corrupt)
GROUP BY source_file
"""
