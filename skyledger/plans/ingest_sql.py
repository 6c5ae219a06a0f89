"""DuckDB SQL for the results of the full loads."""

from skyledger.domain.rules_sql import (
    AIRPORT_DELIVERY_CTES,
    BOOKING_DELIVERY_CTES,
    EVENTS_CTES,
)

CLEAN_AIRPORTS = f"WITH {AIRPORT_DELIVERY_CTES} SELECT * FROM clean_airports"

DELIVERED_BOOKINGS = f"WITH {BOOKING_DELIVERY_CTES} SELECT * FROM delivered"

CORRUPT_LINES = f"WITH {BOOKING_DELIVERY_CTES} SELECT line_id, source_file, raw_line FROM lines WHERE corrupt"

LINES_PER_FILE = f"""
WITH {BOOKING_DELIVERY_CTES},
sized AS (
    SELECT *, CASE WHEN NOT blank AND NOT corrupt THEN len(passengers) * len(products) END AS pairs
    FROM lines
)
SELECT source_file, count(*) AS line_count,
    count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (corrupt) AS corrupt_lines,
    count(*) FILTER (pairs = 0) AS empty_events,
    count(*) FILTER (pairs > 0) AS loaded_events,
    coalesce(sum(pairs), 0)::BIGINT AS flat_rows
FROM sized GROUP BY source_file
"""

FLAT_EVENTS = f"WITH {EVENTS_CTES} SELECT * EXCLUDE (event_time) FROM pairs"
