"""DuckDB SQL for the raw feed's JSON field profile and the outcomes of replaying repaired lines."""

from skyledger.domain.rules_sql import (
    BOOKING_DELIVERY_CTES,
    BOOKING_FIELDS,
    delivery,
    same,
)

FEED_JSON_PROFILE = """
WITH RECURSIVE members AS (
    SELECT line_id, received_at, NULL::VARCHAR AS path, try_cast(raw_line AS JSON) AS content
    FROM booking_lines WHERE json_type(try_cast(raw_line AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT line_id, received_at,
        CASE json_type(content) WHEN 'ARRAY' THEN members.path || '[]'
            ELSE concat_ws('.', members.path, child.key) END,
        coalesce(child.value, 'null'::JSON)
    FROM members, json_each(content) AS child
    WHERE json_type(content) IN ('OBJECT', 'ARRAY')
)
SELECT path,
    CASE WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(content) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type(content)) END AS json_type,
    count(*) AS occurrences, count(DISTINCT line_id) AS line_count,
    min(received_at) AS first_received
FROM members WHERE path IS NOT NULL GROUP BY ALL
"""

REPLAY_OUTCOMES = f"""
WITH quarantined AS (WITH {BOOKING_DELIVERY_CTES} SELECT line_id FROM lines WHERE corrupt),
corrections AS (
    WITH {delivery("repaired_lines")}
    SELECT line_id, arg_min(raw_line, repair_id) AS raw_line
    FROM lines SEMI JOIN quarantined USING (line_id) WHERE NOT blank AND NOT corrupt GROUP BY ALL
),
added AS (
    WITH {delivery("corrections")}
    SELECT min(line_id) AS line_id, 'added' AS outcome, {BOOKING_FIELDS}, arrival_date
    FROM line_rows ANTI JOIN bookings ON {same(BOOKING_FIELDS, "line_rows", "bookings")} GROUP BY ALL
)
SELECT * FROM added
UNION ALL BY NAME
SELECT line_id,
    CASE WHEN line_id IN (SELECT line_id FROM corrections) THEN 'nothing_new'
        ELSE 'quarantined' END AS outcome
FROM quarantined ANTI JOIN added USING (line_id)
"""
