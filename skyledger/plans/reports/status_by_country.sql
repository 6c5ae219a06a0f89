-- Booking rows and distinct passengers per destination country and status.
-- Superseded and repeated rows count too, so this describes the feed and not who will fly.
SELECT
    airports.country AS destination_country,
    bookings.booking_status,
    count(*) AS row_count,
    count(DISTINCT bookings.passenger_uci) AS passengers
FROM bookings
LEFT JOIN airports ON airports.iata = bookings.destination_airport
GROUP BY ALL
