"""DuckDB reference queries for the passenger analyses."""

from skyledger.domain.rules_sql import (
    EVENTS_CTES,
    PASSENGER_FLIGHT_KEY,
    AIRPORT_LOOKUP_CTES,
    STATE_CTES,
)

FLYER_RANKING = f"""
WITH {STATE_CTES}
SELECT operating_airline, year(arrival_date)::INT AS arrival_year,
    row_number() OVER (
        PARTITION BY operating_airline, arrival_year ORDER BY count(*) DESC, passenger_uci
    )::INT AS flyer_rank,
    passenger_uci, count(*) AS legs, count(DISTINCT destination_airport) AS destinations
FROM dated_legs WHERE passenger_uci IS NOT NULL AND operating_airline IS NOT NULL
GROUP BY 1, 2, 4 QUALIFY flyer_rank <= 100
"""

COHORT_RETENTION = f"""
WITH {STATE_CTES},
active AS (
    SELECT passenger_uci, date_trunc('month', arrival_date)::DATE AS month,
        min(month) OVER (PARTITION BY passenger_uci) AS cohort_month
    FROM dated_legs WHERE passenger_uci IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT passenger_uci) AS cohort_size FROM active GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_later,
    count(DISTINCT passenger_uci) AS active_passengers, cohort_size,
    active_passengers / cohort_size AS retention_rate
FROM active JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 4
"""

COUNTRY_ASSOCIATION_RULES = f"""
WITH {STATE_CTES}, {AIRPORT_LOOKUP_CTES},
visits AS (
    SELECT DISTINCT passenger_uci, country FROM legs JOIN places ON iata = destination_airport
    WHERE passenger_uci IS NOT NULL AND country IS NOT NULL
),
everyone AS (SELECT count(DISTINCT passenger_uci) FROM visits),
held AS (
    SELECT passenger_uci, list_sort(list_distinct([a.country, b.country])) AS antecedent
    FROM visits AS a JOIN visits AS b USING (passenger_uci) WHERE a.country <= b.country
),
rules AS (
    SELECT antecedent, country AS consequent, count(*) AS baskets
    FROM held JOIN visits USING (passenger_uci)
    WHERE NOT list_contains(antecedent, country) GROUP BY ALL
),
holders AS (SELECT antecedent AS countries, count(*) AS n FROM held GROUP BY ALL)
SELECT rules.*, baskets / a.n AS confidence, confidence * (FROM everyone) / c.n AS lift
FROM rules
JOIN holders AS a ON a.countries = antecedent JOIN holders AS c ON c.countries = [consequent]
WHERE baskets >= 2 AND baskets * 200 >= (FROM everyone) AND baskets * 4 >= a.n
"""

EVENTS_BY_PARTY_TYPE = f"""
WITH {EVENTS_CTES},
parties AS (
    SELECT DISTINCT event_timestamp, event_body, event_time, list_count(passengers) AS size,
        [passenger.passengertype FOR passenger IN passengers] AS types
    FROM opened
)
SELECT date_trunc('month', event_time)::DATE AS event_month,
    CASE WHEN size >= 10 THEN 'group'
        WHEN list_contains(types, 'ADT') AND list_has_any(types, ['CHD', 'INF']) THEN 'family'
        WHEN size = 1 THEN 'solo' ELSE 'companions' END AS party_kind,
    count(*) AS event_count, sum(size)::BIGINT AS travellers, max(size)::INT AS largest_party
FROM parties WHERE size > 0 GROUP BY ALL
"""

PARTIES = f"""
WITH {EVENTS_CTES}
SELECT [passenger.uci FOR passenger IN passengers IF passenger.uci IS NOT NULL] AS members
FROM opened WHERE passengers IS NOT NULL
"""

LINKED_EVENTS = f"""
WITH {EVENTS_CTES}
SELECT list(event_id) AS members FROM pairs
WHERE list_count([{PASSENGER_FLIGHT_KEY}]) = 5 GROUP BY {PASSENGER_FLIGHT_KEY}
UNION ALL
SELECT [event_id] FROM opened
"""
