"""DuckDB SQL equivalents of the passenger-flight state and history queries."""

from skyledger.domain.rules_sql import (
    FLIGHT_KEY,
    PASSENGER_FLIGHT_KEY,
    STATE_CTES,
    latest_records_sql,
    same,
)

LATEST_STATE = f"""
WITH {STATE_CTES},
counted AS (
    SELECT *, count(DISTINCT event_time) OVER (PARTITION BY {PASSENGER_FLIGHT_KEY}) AS versions
    FROM history
)
SELECT {PASSENGER_FLIGHT_KEY}, event_time, booking_status, arrival_datetime, versions
FROM ({latest_records_sql("counted")})
"""


def build_status_periods_sql(condition: str) -> str:
    """Build SQL for the status periods of `history` rows that have an event time and match `condition`."""
    return f"""
    SELECT {PASSENGER_FLIGHT_KEY}, row_number() OVER in_order AS version_no, booking_status,
        event_time AS valid_from, lead(event_time) OVER in_order AS valid_to
    FROM (
        SELECT * FROM (
            SELECT {PASSENGER_FLIGHT_KEY}, event_time, min(booking_status) AS booking_status
            FROM history WHERE event_time IS NOT NULL AND {condition} GROUP BY ALL
        )
        QUALIFY [booking_status] IS DISTINCT FROM
            lag([booking_status]) OVER (PARTITION BY {PASSENGER_FLIGHT_KEY} ORDER BY event_time)
    )
    WINDOW in_order AS (PARTITION BY {PASSENGER_FLIGHT_KEY} ORDER BY event_time)"""


STATUS_HISTORY = f"WITH {STATE_CTES} {build_status_periods_sql('true')}"

CHANGES_SINCE_JULY_2019 = f"""
WITH {STATE_CTES},
earlier AS ({latest_records_sql("history WHERE execution_datetime < TIMESTAMP '2019-07-01'")}),
later AS (SELECT {PASSENGER_FLIGHT_KEY}, booking_status, arrival_datetime FROM state)
SELECT later.* EXCLUDE (booking_status, arrival_datetime),
    CASE WHEN earlier.execution_datetime IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    earlier.booking_status AS old_status, later.booking_status AS new_status,
    earlier.arrival_datetime AS old_arrival, later.arrival_datetime AS new_arrival
FROM later LEFT JOIN earlier ON {same(PASSENGER_FLIGHT_KEY, "later", "earlier")}
WHERE change_type = 'insert' OR NOT ({same("booking_status, arrival_datetime", "later", "earlier")})
"""

FLIGHT_MANIFESTS = f"""
WITH {STATE_CTES}
SELECT {FLIGHT_KEY},
    count(*) FILTER (booking_status = 'CONFIRMED') AS confirmed,
    count(*) FILTER (booking_status = 'WAITLISTED') AS waitlisted,
    count(*) FILTER (booking_status = 'CANCELLED') AS cancelled,
    count(*) - confirmed - waitlisted - cancelled AS other_status,
    coalesce(list(passenger_uci ORDER BY passenger_uci)
        FILTER (booking_status = 'CONFIRMED' AND passenger_uci IS NOT NULL), []) AS manifest
FROM state WHERE list_count([{FLIGHT_KEY}]) = 4 GROUP BY {FLIGHT_KEY}
"""
