"""DuckDB reference SQL for the ingestion monitoring checks."""

DAILY_VOLUMES = """
WITH loaded AS (SELECT execution_datetime::DATE AS day FROM bookings),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS load_date
    FROM loaded
),
daily AS (
    SELECT load_date, count(day) AS row_count
    FROM calendar LEFT JOIN loaded ON day = load_date GROUP BY ALL
),
compared AS (
    SELECT *, list_median(list_concat((
        SELECT list(row_count ORDER BY load_date DESC) FROM daily AS earlier
        WHERE row_count > 0 AND earlier.load_date < daily.load_date
            AND (daily.load_date - earlier.load_date) % 7 = 0
    ), [0, 0, 0, 0])[:4])::DOUBLE AS usual_rows
    FROM daily
)
SELECT *,
    CASE WHEN load_date < (SELECT min(day) + 28 FROM loaded) THEN 'too_early'
        WHEN abs(row_count - usual_rows) < 10 THEN 'ok'
        WHEN row_count = 0 THEN 'missing'
        WHEN row_count * 3 < usual_rows THEN 'low'
        WHEN row_count > usual_rows * 3 THEN 'high' ELSE 'ok' END AS finding
FROM compared
"""

DUPLICATES_PER_FILE = """
WITH numbered AS (
    SELECT source_file,
        row_number() OVER (PARTITION BY raw_line ORDER BY received_at, source_file, line_id)
            AS overall,
        row_number() OVER (PARTITION BY raw_line, source_file ORDER BY received_at, line_id)
            AS in_file
    FROM booking_lines WHERE trim(raw_line, ' ') <> ''
)
SELECT source_file, count(*) FILTER (overall = 1) AS new_lines,
    count(*) FILTER (overall > 1 AND in_file = 1) AS known_from_other_files,
    count(*) FILTER (in_file > 1) AS repeated_within_file
FROM numbered GROUP BY ALL
"""
