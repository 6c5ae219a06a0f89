"""DuckDB SQL equivalents of the route, carrier and airport traffic metrics."""

from skyledger.domain.rules_sql import (
    AIRPORT_LOOKUP_CTES,
    STATE_CTES,
    distance_km,
    local_time,
)

MONTHLY_YOY_GROWTH = f"""
WITH {STATE_CTES},
monthly AS (
    SELECT origin_airport, destination_airport,
        date_trunc('month', arrival_date)::DATE AS arrival_month, count(*) AS legs
    FROM dated_legs WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
    GROUP BY ALL
)
SELECT own.*, coalesce(earlier.legs, 0) AS legs_year_before,
    own.legs / earlier.legs AS growth_factor
FROM monthly AS own
LEFT JOIN monthly AS earlier ON earlier.origin_airport = own.origin_airport
    AND earlier.destination_airport = own.destination_airport
    AND earlier.arrival_month + INTERVAL 12 MONTH = own.arrival_month
"""

SERVICE_PERIODS = f"""
WITH {STATE_CTES},
days AS (
    SELECT operating_airline, origin_airport, destination_airport, departs::DATE AS day,
        count(*) AS legs
    FROM legs
    WHERE list_count([operating_airline, origin_airport, destination_airport]) = 3
        AND departs IS NOT NULL
    GROUP BY ALL
),
openings AS (
    SELECT * EXCLUDE (legs), day AS first_day FROM days
    QUALIFY (day - lag(day) OVER (
        PARTITION BY operating_airline, origin_airport, destination_airport ORDER BY day) <= 56)
        IS NOT TRUE
)
SELECT operating_airline, origin_airport, destination_airport, first_day,
    max(days.day) AS last_day, sum(legs)::BIGINT AS legs
FROM days ASOF JOIN openings USING (operating_airline, origin_airport, destination_airport, day)
GROUP BY ALL
"""

MARKET_SHARES = f"""
WITH {STATE_CTES}, {AIRPORT_LOOKUP_CTES},
shares AS (
    SELECT a.country AS origin_country, b.country AS destination_country,
        year(arrival_date)::INT AS arrival_year, operating_airline, count(*) AS legs,
        count(*) / sum(count(*)) OVER (PARTITION BY a.country, b.country, arrival_year)
            AS market_share
    FROM dated_legs
    LEFT JOIN places AS a ON a.iata = origin_airport
    LEFT JOIN places AS b ON b.iata = destination_airport
    WHERE operating_airline IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT *, rank() OVER (market ORDER BY legs DESC)::INT AS carrier_rank,
    sum(market_share * market_share) OVER market AS concentration
FROM shares WINDOW market AS (PARTITION BY origin_country, destination_country, arrival_year)
"""

DISTANCE_FLOWN = f"""
WITH {STATE_CTES}, {AIRPORT_LOOKUP_CTES}
SELECT operating_airline, date_trunc('month', arrival_date)::DATE AS arrival_month,
    count(*) AS legs, count(a.lat + b.lat) AS measured_legs,
    coalesce(sum({distance_km("a", "b")}), 0) AS passenger_km
FROM dated_legs
LEFT JOIN positions AS a ON a.iata = origin_airport
LEFT JOIN positions AS b ON b.iata = destination_airport
GROUP BY ALL
"""

HOURLY_MOVEMENTS = f"""
WITH {STATE_CTES}, {AIRPORT_LOOKUP_CTES},
movements AS (
    SELECT origin_airport AS airport, departs AS moment, true AS leaving FROM legs
    UNION ALL
    SELECT destination_airport, arrives, false FROM legs
),
zoned AS (
    SELECT *, {local_time("moment", "coalesce(zone, 'UTC')")} AS wall_time
    FROM movements LEFT JOIN places ON iata = airport
    WHERE airport IS NOT NULL AND moment IS NOT NULL
)
SELECT airport, dayname(wall_time) AS day_of_week, hour(wall_time)::INT AS local_hour,
    count(*) FILTER (leaving) AS departing, count(*) FILTER (NOT leaving) AS arriving
FROM zoned GROUP BY ALL
"""

CATCHMENT_DEMAND = f"""
WITH {STATE_CTES}, {AIRPORT_LOOKUP_CTES},
demand AS (
    SELECT iata, lat, lon, count(destination_airport) AS legs
    FROM positions LEFT JOIN legs ON destination_airport = iata GROUP BY ALL
)
SELECT a.iata, count(*) - 1 AS neighbours, a.legs AS own_legs, sum(b.legs)::BIGINT AS catchment_legs
FROM demand AS a JOIN demand AS b ON b.lat BETWEEN a.lat - 2 AND a.lat + 2
WHERE {distance_km("a", "b")} <= 150
GROUP BY a.iata, a.legs
"""

AIRBORNE_PEAKS = f"""
WITH {STATE_CTES},
flying AS (
    SELECT operating_airline, departs, arrives, count(*) AS seats FROM legs
    WHERE operating_airline IS NOT NULL AND departs < arrives GROUP BY ALL
),
moments AS (SELECT DISTINCT operating_airline, departs AS moment FROM flying)
SELECT operating_airline, moment::DATE AS flight_day, sum(seats)::BIGINT AS peak_legs,
    moment AS peak_at
FROM moments JOIN flying USING (operating_airline)
WHERE departs <= moment AND moment < arrives
GROUP BY operating_airline, moment
QUALIFY row_number() OVER (
    PARTITION BY operating_airline, flight_day ORDER BY peak_legs DESC, moment) = 1
"""
