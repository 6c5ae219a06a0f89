"""DuckDB SQL equivalents of the data quality checks."""

from skyledger.domain.rules_sql import (
    IN_REPORT_WINDOW,
    PASSENGER_FLIGHT_KEY,
    STATE_CTES,
    ZONES_CTE,
    latest_records_sql,
    diff_micros_sql,
    same,
)
from skyledger.schemas import BOOKINGS, TEXT

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{field.name}' AS column_name,
        coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count,
        coalesce(sum(n) FILTER (trim(text, ' ') = ''), 0)::BIGINT AS blank_count,
        count(text) AS distinct_count, max(length(text))::INT AS max_length,
        first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
        coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count
    FROM (SELECT {field.name} AS text, count(*) AS n FROM bookings GROUP BY ALL)"""
    for field in BOOKINGS
    if field.dataType == TEXT
)

FAILURES_PER_LOAD = f"""
WITH {STATE_CTES},
checked AS (
    SELECT execution_datetime,
        coalesce(trim(passenger_uci, ' '), '') = '' AS nameless,
        passenger_age < 0 OR passenger_age > 120 AS ageless,
        event_time IS NULL OR departs IS NULL OR arrives IS NULL AS timeless,
        arrives <= departs AS backwards,
        NOT EXISTS (FROM airports WHERE iata = origin_airport)
            OR NOT EXISTS (FROM airports WHERE iata = destination_airport) AS unlisted,
        origin_airport = destination_airport AS circular
    FROM history
)
SELECT execution_datetime, count(*) AS row_count,
    count(*) FILTER (nameless) AS no_passenger, count(*) FILTER (ageless) AS bad_age,
    count(*) FILTER (timeless) AS bad_time, count(*) FILTER (backwards) AS bad_duration,
    count(*) FILTER (unlisted) AS unknown_airport, count(*) FILTER (circular) AS same_airport,
    count(*) FILTER (nameless OR ageless OR timeless OR backwards OR unlisted OR circular)
        AS failed_rows
FROM checked GROUP BY ALL
"""

AIRPORT_CODE_AUDIT = f"""
WITH {ZONES_CTE},
counted AS (
    SELECT code,
        (SELECT count(*) FROM bookings WHERE origin_airport = code) AS origin_rows,
        (SELECT count(*) FROM bookings WHERE destination_airport = code) AS destination_rows,
        count(iata) AS listed_rows, count(DISTINCT country) AS countries,
        count(DISTINCT zone) AS zones
    FROM (
        SELECT origin_airport AS code FROM bookings UNION SELECT destination_airport FROM bookings
    )
    LEFT JOIN airports ON iata = code LEFT JOIN zones ON zone = timezone_tz
    WHERE code IS NOT NULL GROUP BY code
)
SELECT *,
    CASE WHEN listed_rows = 0 THEN 'unlisted' WHEN countries > 1 OR zones > 1 THEN 'conflicting'
        WHEN listed_rows > 1 THEN 'repeated' WHEN countries = 0 THEN 'no_country'
        WHEN zones = 0 THEN 'no_zone' ELSE 'ok' END AS finding
FROM counted
"""

STATUS_CONFLICTS = f"""
WITH {STATE_CTES},
instants AS (
    SELECT {PASSENGER_FLIGHT_KEY}, event_time,
        list_sort(list_distinct(list(booking_status))) AS statuses
    FROM history WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT *, event_time = max(event_time) OVER (PARTITION BY {PASSENGER_FLIGHT_KEY}) AS is_latest
FROM instants QUALIFY len(statuses) > 1
"""

SUPERSEDED_IN_WINDOW = f"""
WITH {STATE_CTES},
seen AS (
    SELECT {PASSENGER_FLIGHT_KEY}, booking_status AS seen_status, arrival_date AS seen_arrival_date
    FROM ({latest_records_sql(f"history WHERE {IN_REPORT_WINDOW}")})
)
SELECT seen.*, booking_status AS true_status, arrival_date AS true_arrival_date
FROM seen JOIN state ON {same(PASSENGER_FLIGHT_KEY, "seen", "state")}
WHERE ({IN_REPORT_WINDOW}) IS NOT TRUE
"""

LATENESS_HISTOGRAM = f"""
WITH {STATE_CTES}
SELECT floor({diff_micros_sql("execution_datetime", "event_time")} / 86400e6)::BIGINT AS lag_days,
    count(*) AS row_count,
    count(*) FILTER (EXISTS (
        FROM history AS other
        WHERE {same(PASSENGER_FLIGHT_KEY, "other", "own")}
            AND other.execution_datetime < own.execution_datetime
            AND other.event_time > own.event_time)) AS overtaken_rows
FROM history AS own GROUP BY 1
"""
