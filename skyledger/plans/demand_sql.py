"""DuckDB reference queries for demand per destination country."""

from skyledger.domain.rules_sql import AIRPORT_LOOKUP_CTES, STATE_CTES, season

ARRIVALS = f"""{STATE_CTES}, {AIRPORT_LOOKUP_CTES},
arrivals AS (
    SELECT dated_legs.*, country AS destination_country, {season("arrival_date")} AS season,
        dayname(arrival_date) AS day_of_week
    FROM dated_legs LEFT JOIN places ON iata = destination_airport
)"""

DEMOGRAPHICS = f"""
WITH {ARRIVALS}
SELECT destination_country, season, count(*) AS legs, count(DISTINCT passenger_uci) AS passengers,
    count(*) FILTER (passenger_type = 'ADT') AS adult_legs,
    count(*) FILTER (passenger_type = 'CHD') AS child_legs,
    count(*) FILTER (passenger_type = 'INF') AS infant_legs,
    avg(passenger_age) FILTER (passenger_age BETWEEN 0 AND 120) AS mean_age
FROM arrivals GROUP BY ALL
"""

SUBTOTALS = f"""
WITH {ARRIVALS}
SELECT grouping(destination_country, season, day_of_week)::INT AS total_level,
    destination_country, season, day_of_week,
    count(*) AS legs, count(DISTINCT passenger_uci) AS passengers
FROM arrivals GROUP BY CUBE (destination_country, season, day_of_week) HAVING count(*) > 0
"""

ROLLING_VISITORS = f"""
WITH {ARRIVALS},
visits AS (SELECT * FROM arrivals WHERE passenger_uci IS NOT NULL),
days AS (SELECT DISTINCT destination_country, arrival_date FROM visits)
SELECT days.destination_country, days.arrival_date,
    count(DISTINCT passenger_uci) FILTER (visits.arrival_date = days.arrival_date) AS passengers,
    count(DISTINCT passenger_uci) AS passengers_28d
FROM days JOIN visits ON visits.destination_country IS NOT DISTINCT FROM days.destination_country
    AND days.arrival_date - visits.arrival_date BETWEEN 0 AND 27
GROUP BY 1, 2
"""

DEMAND_SPIKES = f"""
WITH {ARRIVALS},
daily AS (SELECT destination_country, arrival_date, count(*) AS legs FROM arrivals GROUP BY ALL),
compared AS (SELECT *, arrival_date - 7 * unnest(range(1, 9))::INT AS earlier_date FROM daily)
SELECT own.destination_country, own.arrival_date, own.legs,
    median(coalesce(earlier.legs, 0))::DOUBLE AS usual_legs
FROM compared AS own
LEFT JOIN daily AS earlier ON earlier.arrival_date = own.earlier_date
    AND earlier.destination_country IS NOT DISTINCT FROM own.destination_country
WHERE own.arrival_date >= (SELECT min(arrival_date) + 56 FROM daily)
GROUP BY 1, 2, 3 HAVING own.legs >= 5 AND own.legs > 3 * usual_legs
"""
