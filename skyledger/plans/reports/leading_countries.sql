-- The top destinations report in SQL, as a starting point for variants.
-- Parameters: :carrier and :origin_country.
WITH arrivals AS (
    SELECT
        leg.passenger_uci,
        listing.country,
        coalesce(
            CAST(convert_timezone('UTC', listing.zone, leg.arrival_time) AS DATE),
            leg.arrival_date
        ) AS local_date
    FROM current_bookings AS leg
    LEFT SEMI JOIN airports AS home
        ON home.iata = leg.origin_airport AND home.country = :origin_country
    LEFT JOIN airport_listings AS listing ON listing.iata = leg.destination_airport
    WHERE leg.operating_airline = :carrier AND leg.booking_status = 'CONFIRMED'
),

visitors AS (
    SELECT
        country,
        array('Winter', 'Spring', 'Summer', 'Autumn')[month(local_date) % 12 DIV 3] AS season,
        date_format(local_date, 'EEEE') AS day_of_week,
        count(DISTINCT passenger_uci) AS passengers
    FROM arrivals
    GROUP BY ALL
)

SELECT
    min_by(country, struct(-passengers, country IS NULL, country)) AS destination_country,
    season,
    day_of_week,
    max(passengers) AS no_of_passengers
FROM visitors
GROUP BY season, day_of_week
ORDER BY no_of_passengers DESC, season, day_of_week
