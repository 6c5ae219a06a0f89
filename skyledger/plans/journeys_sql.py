"""DuckDB SQL for the passenger itinerary reports."""

from skyledger.domain.rules_sql import (
    EVENTS_CTES,
    PASSENGER_FLIGHT_KEY,
    AIRPORT_LOOKUP_CTES,
    STATE_CTES,
    diff_micros_sql,
)

_FLOWN_LEGS_CTE = (
    f"{STATE_CTES}, flown AS (SELECT * FROM timed_legs WHERE passenger_uci IS NOT NULL)"
)

_LINKED_LEGS_CTE = f"""{_FLOWN_LEGS_CTE},
linked AS (
    SELECT *, row_number() OVER in_order AS leg_no, lag(origin_airport) OVER in_order AS came_from,
        {diff_micros_sql("departs", "lag(arrives) OVER in_order")} / 60e6 AS layover,
        coalesce(origin_airport = lag(destination_airport) OVER in_order
            AND destination_airport <> came_from AND layover BETWEEN 0 AND 1440, false) AS connects
    FROM flown
    WINDOW in_order AS (
        PARTITION BY passenger_uci ORDER BY departs, arrives, origin_airport, destination_airport)
)"""

TRANSFERS = f"""
WITH {_LINKED_LEGS_CTE}
SELECT came_from AS origin_airport, linked.origin_airport AS hub_airport, destination_airport,
    count(*) AS connections, count(*) FILTER (layover < 45) AS tight_connections,
    avg(layover) AS mean_layover_minutes
FROM linked WHERE connects GROUP BY 1, 2, 3
"""

JOURNEYS = f"""
WITH {_LINKED_LEGS_CTE},
numbered AS (
    SELECT *, count(*) FILTER (NOT connects) OVER (PARTITION BY passenger_uci ORDER BY leg_no)
        AS journey_no
    FROM linked
)
SELECT passenger_uci, journey_no, arg_min(origin_airport, leg_no) AS origin_airport,
    arg_max(destination_airport, leg_no) AS destination_airport,
    arg_min(departs, leg_no) AS departs_at, arg_max(arrives, leg_no) AS arrives_at, count(*) AS legs
FROM numbered GROUP BY 1, 2
"""

MARKETS_WITHOUT_NONSTOP = f"""
SELECT origin_airport, destination_airport, count(*) AS journeys,
    count(DISTINCT passenger_uci) AS passengers, avg(legs) AS mean_legs,
    avg({diff_micros_sql("arrives_at", "departs_at")} / 3600e6) AS mean_hours
FROM ({JOURNEYS}) ANTI JOIN bookings USING (origin_airport, destination_airport)
WHERE origin_airport <> destination_airport GROUP BY ALL
"""

STAYS = f"""
WITH {_FLOWN_LEGS_CTE}, {AIRPORT_LOOKUP_CTES},
outbound AS (
    SELECT destination_airport, (
        SELECT min({diff_micros_sql("back.departs", "away.arrives")}) / 3600e6 FROM flown AS back
        WHERE back.passenger_uci = away.passenger_uci
            AND back.origin_airport = away.destination_airport
            AND back.destination_airport = away.origin_airport
            AND back.departs BETWEEN away.arrives AND away.arrives + INTERVAL 60 DAY) AS hours
    FROM flown AS away JOIN places ON iata = origin_airport AND country = 'Netherlands'
)
SELECT country AS destination_country, count(*) AS outbound_legs, count(hours) AS returned_legs,
    avg(hours) AS mean_stay_hours
FROM outbound LEFT JOIN places ON iata = destination_airport GROUP BY ALL
"""

OVERLAPPING_LEGS = f"""
WITH {_FLOWN_LEGS_CTE},
counted AS (
    SELECT {PASSENGER_FLIGHT_KEY}, (
        SELECT count(*) - 1 FROM flown AS other
        WHERE other.passenger_uci = own.passenger_uci
            AND other.departs < own.arrives AND own.departs < other.arrives) AS overlapping_legs
    FROM flown AS own
)
SELECT * FROM counted WHERE overlapping_legs > 0
"""

ITINERARY_SHAPES = f"""
WITH {EVENTS_CTES},
hops AS (
    SELECT event_id, position, product.flight.originairport AS origin,
        product.flight.destinationairport AS destination,
        lag(destination) OVER (PARTITION BY event_id ORDER BY position) AS landed
    FROM (
        SELECT event_id, unnest(products) AS product, generate_subscripts(products, 1) AS position
        FROM opened
    )
    WHERE origin IS NOT NULL AND destination IS NOT NULL
)
SELECT event_id, count(*)::INT AS flights, count(*) FILTER (landed <> origin)::INT AS gaps,
    flatten(list(CASE WHEN landed = origin THEN [destination] ELSE [origin, destination] END
        ORDER BY position)) AS routing,
    CASE WHEN gaps > 0 THEN 'open_jaw'
        WHEN arg_min(origin, position) = arg_max(destination, position) THEN 'round_trip'
        ELSE 'one_way' END AS shape
FROM hops GROUP BY event_id
"""
