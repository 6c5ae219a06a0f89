"""Shared business rules as DuckDB SQL expressions and CTEs."""

FLIGHT_KEY = (
    "operating_airline, origin_airport, destination_airport, departure_datetime"
)
PASSENGER_FLIGHT_KEY = f"passenger_uci, {FLIGHT_KEY}"
BOOKING_FIELDS = f"""event_timestamp, passenger_uci, passenger_age, passenger_type, booking_status,
    {FLIGHT_KEY}, arrival_datetime"""
AIRPORT_FIELDS = """airport_id, airport_name, city, country, iata, icao, lat, lon, alt, utc_offset,
    dst, timezone_tz, airport_type, data_source"""
IN_REPORT_WINDOW = "arrival_date BETWEEN DATE '2017-12-09' AND DATE '2020-03-10'"

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
)


def parse_timestamp_sql(text: str) -> str:
    """Return SQL that parses a string as a UTC timestamp, yielding null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') AND {text} NOT LIKE '0000%'
        THEN try_cast(regexp_extract({text}, '^.{{19}}(\.\d+)?') AS TIMESTAMP) - to_minutes(
            CASE {text}[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
            * coalesce(try_cast({text}[-5:-4] AS INT) * 60 + try_cast({text}[-2:] AS INT), 0))
        END"""


def parse_date_prefix_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_matches({text}, '^\d{{4}}-\d\d-\d\d') AND {text} NOT LIKE '0000%'
        THEN try_cast({text}[:10] AS DATE) END"""


def local_time(utc_timestamp: str, zone: str) -> str:
    return f"timezone({zone}, timezone('UTC', {utc_timestamp}))"


def diff_micros_sql(end: str, start: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start}))"


def season(day: str) -> str:
    return f"""CASE WHEN month({day}) BETWEEN 3 AND 5 THEN 'Spring'
        WHEN month({day}) BETWEEN 6 AND 8 THEN 'Summer'
        WHEN month({day}) BETWEEN 9 AND 11 THEN 'Autumn'
        WHEN {day} IS NOT NULL THEN 'Winter' END"""


def distance_km(left: str, right: str) -> str:
    """Return SQL for the great-circle distance between two rows with `lat` and `lon`."""
    haversine = f"""(sin(radians({right}.lat - {left}.lat) / 2) ** 2
        + cos(radians({left}.lat)) * cos(radians({right}.lat))
        * sin(radians({right}.lon - {left}.lon) / 2) ** 2)"""
    return f"2 * 6371 * atan2(sqrt({haversine}), sqrt(abs(1 - {haversine})))"


def same(columns: str, left: str, right: str) -> str:
    """Return a null-safe equality condition on `columns` for two table aliases."""
    names = [name.strip() for name in columns.split(",")]
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names
    )


def latest_records_sql(table: str, keys: str = PASSENGER_FLIGHT_KEY) -> str:
    """Return SQL for the latest record per key in `table`, which must have `event_time`."""
    return f"""SELECT * FROM {table}
    QUALIFY row_number() OVER (
        PARTITION BY {keys}
        ORDER BY event_time DESC NULLS LAST, booking_status NULLS LAST, arrival_datetime NULLS LAST,
            arrival_date NULLS LAST, passenger_type NULLS LAST, passenger_age NULLS LAST) = 1"""


def with_timestamps_sql(table: str) -> str:
    """Return SQL that adds `event_time`, `departs` and `arrives` timestamps to booking rows."""
    return f"""SELECT *, {parse_timestamp_sql("event_timestamp")} AS event_time,
        {parse_timestamp_sql("departure_datetime")} AS departs, {parse_timestamp_sql("arrival_datetime")} AS arrives
    FROM {table}"""


STATE_CTES = f"""
history AS ({with_timestamps_sql("bookings")}),
state AS ({latest_records_sql("history")}),
legs AS (SELECT * FROM state WHERE booking_status = 'CONFIRMED'),
dated_legs AS (SELECT * FROM legs WHERE arrival_date IS NOT NULL),
timed_legs AS (
    SELECT * FROM legs
    WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND departs < arrives
)"""

# DuckDB also accepts abbreviations such as PST, so allow only the short names defined by IANA.
ZONES_CTE = """
zones AS (
    SELECT name AS zone FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND (length(name) > 3 OR name IN (
        'CET', 'EET', 'EST', 'GB', 'GMT', 'HST', 'MET', 'MST', 'NZ', 'PRC', 'ROK',
        'UCT', 'UTC', 'WET'))
)"""

AIRPORT_LOOKUP_CTES = f"""{ZONES_CTE},
places AS (
    SELECT iata, min(country) AS country, min(zone) AS zone
    FROM airports LEFT JOIN zones ON zone = timezone_tz
    GROUP BY iata
),
positions AS (
    SELECT iata, lat::DOUBLE AS lat, lon::DOUBLE AS lon FROM airports
    WHERE iata IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY lat, lon) = 1
)"""

WINDOWS_CTE = f"""
windows AS (
    SELECT run_id, {parse_date_prefix_sql("start_date")} AS first_day, {parse_date_prefix_sql("end_date")} AS last_day
    FROM run_parameters
    WHERE length(start_date) = 10 AND length(end_date) = 10 AND first_day <= last_day
)"""

EVENTS_CTES = f"""
opened AS (
    SELECT *, {parse_timestamp_sql("event_timestamp")} AS event_time,
        event_body.dataelement.travelrecord.passengerslist AS passengers,
        event_body.dataelement.travelrecord.productslist AS products
    FROM booking_events
),
pairs AS (
    SELECT event_id, passenger_no::INT AS passenger_no, product_no::INT AS product_no,
        event_timestamp, passenger.uci AS passenger_uci, passenger.age AS passenger_age,
        passenger.passengertype AS passenger_type, product.bookingstatus AS booking_status,
        product.flight.operatingairline AS operating_airline,
        product.flight.originairport AS origin_airport,
        product.flight.destinationairport AS destination_airport,
        product.flight.departuredate AS departure_datetime,
        product.flight.arrivaldate AS arrival_datetime, event_time
    FROM (
        SELECT event_id, event_timestamp, event_time, unnest(passengers) AS passenger,
            generate_subscripts(passengers, 1) AS passenger_no
        FROM opened
    ) JOIN (
        SELECT event_id, unnest(products) AS product, generate_subscripts(products, 1) AS product_no
        FROM opened
    ) USING (event_id)
)"""

_RECORD_PATH = "$.event.DataElement.travelrecord"


def _json_type_check_sql(path: str, expected_type: str) -> str:
    return (
        f"coalesce(json_type(message, '{path}'), 'NULL') IN ('NULL', '{expected_type}')"
    )


def _json_element_types_check_sql(path: str, *allowed_types: str) -> str:
    return f"list_has_all({['NULL', *allowed_types]}, json_type(message, '{_RECORD_PATH}.{path}'))"


def delivery(table: str) -> str:
    """Return CTEs that parse a table of raw booking lines.

    `lines` flags blank and corrupt input, `line_rows` flattens valid lines and `delivered`
    deduplicates the result.
    """
    return f"""
lines AS (
    SELECT *, trim(raw_line, ' ') = '' AS blank,
        NOT blank AND NOT coalesce(
            json_type(message) = 'OBJECT' AND {_json_type_check_sql("$.event", "OBJECT")}
            AND {_json_type_check_sql("$.event.DataElement", "OBJECT")} AND {_json_type_check_sql(_RECORD_PATH, "OBJECT")}
            AND {_json_type_check_sql(_RECORD_PATH + ".passengersList", "ARRAY")}
            AND {_json_type_check_sql(_RECORD_PATH + ".productsList", "ARRAY")}
            AND {_json_element_types_check_sql("passengersList[*]", "OBJECT")}
            AND {_json_element_types_check_sql("passengersList[*].age", "BIGINT", "UBIGINT")}
            AND {_json_element_types_check_sql("productsList[*]", "OBJECT")}
            AND {_json_element_types_check_sql("productsList[*].flight", "OBJECT")}, false) AS corrupt,
        json_extract(message, '{_RECORD_PATH}.passengersList[*]') AS passengers,
        json_extract(message, '{_RECORD_PATH}.productsList[*]') AS products
    FROM (SELECT *, try_cast(raw_line AS JSON) AS message FROM {table})
),
line_rows AS (
    SELECT line_id, message ->> 'timestamp' AS event_timestamp,
        passenger ->> 'uci' AS passenger_uci,
        try_cast(passenger ->> 'age' AS BIGINT) AS passenger_age,
        passenger ->> 'passengerType' AS passenger_type,
        product ->> 'bookingStatus' AS booking_status,
        product ->> '$.flight.operatingAirline' AS operating_airline,
        product ->> '$.flight.originAirport' AS origin_airport,
        product ->> '$.flight.destinationAirport' AS destination_airport,
        product ->> '$.flight.departureDate' AS departure_datetime,
        product ->> '$.flight.arrivalDate' AS arrival_datetime,
        {parse_date_prefix_sql("arrival_datetime")} AS arrival_date
    FROM (SELECT line_id, message, unnest(passengers) AS passenger FROM lines WHERE NOT corrupt)
    JOIN (SELECT line_id, unnest(products) AS product FROM lines) USING (line_id)
),
delivered AS (SELECT DISTINCT * EXCLUDE (line_id) FROM line_rows)"""


BOOKING_DELIVERY_CTES = delivery("booking_lines")

_NUMBER_TYPES = {
    "airport_id": "INT",
    "lat": "FLOAT",
    "lon": "FLOAT",
    "alt": "INT",
    "utc_offset": "FLOAT",
}
_AIRPORT_COLUMN_NAMES = AIRPORT_FIELDS.replace(",", " ").split()
_AIRPORT_CAST_EXPRS = ", ".join(
    f"try_cast(cells[{position}] AS {_NUMBER_TYPES.get(name, 'VARCHAR')}) AS {name}"
    for position, name in enumerate(_AIRPORT_COLUMN_NAMES, 1)
)

NULL_NORMALIZED_FIELDS = ", ".join(
    name if name in _NUMBER_TYPES else rf"nullif({name}, '\N') AS {name}"
    for name in _AIRPORT_COLUMN_NAMES
)

AIRPORT_DELIVERY_CTES = rf"""
airport_records AS (
    SELECT line_id, {_AIRPORT_CAST_EXPRS}
    FROM (
        SELECT line_id, [
            nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '\"', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(raw_line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
        ] AS cells
        FROM airport_lines WHERE trim(raw_line, ' ') <> ''
    )
),
clean_airports AS (
    SELECT {NULL_NORMALIZED_FIELDS} FROM (SELECT DISTINCT {AIRPORT_FIELDS} FROM airport_records)
)"""
