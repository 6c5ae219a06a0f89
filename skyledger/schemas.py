"""Schemas for the feeds and stored tables. Explicit schemas avoid an extra scan for inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct of nullable fields from `bases`, adding or overriding with `fields`."""
    inherited = {field.name: field.dataType for base in bases for field in base}
    return StructType(
        [StructField(name, dtype) for name, dtype in (inherited | fields).items()]
    )


# One line of the raw booking feed, using the producer's field names.
BOOKING_MESSAGE = record(
    timestamp=TEXT,
    event=record(
        DataElement=record(
            travelrecord=record(
                passengersList=ArrayType(
                    record(uci=TEXT, age=LongType(), passengerType=TEXT)
                ),
                productsList=ArrayType(
                    record(
                        bookingStatus=TEXT,
                        flight=record(
                            operatingAirline=TEXT,
                            originAirport=TEXT,
                            destinationAirport=TEXT,
                            departureDate=TEXT,
                            arrivalDate=TEXT,
                        ),
                    )
                ),
            )
        )
    ),
)

PASSENGERS = ArrayType(record(uci=TEXT, age=LongType(), passengertype=TEXT))

PRODUCTS = ArrayType(
    record(
        bookingstatus=TEXT,
        flight=record(
            operatingairline=TEXT,
            originairport=TEXT,
            destinationairport=TEXT,
            departuredate=TEXT,
            arrivaldate=TEXT,
        ),
    )
)

BOOKING_EVENTS = record(
    event_id=LongType(),
    received_at=TimestampNTZType(),
    event_timestamp=TEXT,
    event_body=record(
        dataelement=record(
            travelrecord=record(passengerslist=PASSENGERS, productslist=PRODUCTS)
        )
    ),
)

BOOKING_LINES = record(
    line_id=LongType(), received_at=TimestampNTZType(), source_file=TEXT, raw_line=TEXT
)

# Flattened booking: one row per event, passenger and product.
BOOKING_RECORD = record(
    event_timestamp=TEXT,
    passenger_uci=TEXT,
    passenger_age=LongType(),
    passenger_type=TEXT,
    booking_status=TEXT,
    operating_airline=TEXT,
    origin_airport=TEXT,
    destination_airport=TEXT,
    departure_datetime=TEXT,
    arrival_datetime=TEXT,
)

BOOKINGS = record(
    BOOKING_RECORD, execution_datetime=TimestampNTZType(), arrival_date=DateType()
)

# Columns of the headerless airport CSV, in file order.
AIRPORT_RECORD = record(
    airport_id=IntegerType(),
    airport_name=TEXT,
    city=TEXT,
    country=TEXT,
    iata=TEXT,
    icao=TEXT,
    lat=FloatType(),
    lon=FloatType(),
    alt=IntegerType(),
    utc_offset=FloatType(),
    dst=TEXT,
    timezone_tz=TEXT,
    airport_type=TEXT,
    data_source=TEXT,
)

AIRPORTS = record(
    AIRPORT_RECORD, airport_id=LongType(), execution_datetime=TimestampNTZType()
)

AIRPORT_LINES = record(line_id=LongType(), raw_line=TEXT)

RUN_PARAMETERS = record(run_id=LongType(), start_date=TEXT, end_date=TEXT)

ERASURE_REQUESTS = record(
    request_id=LongType(), requested_at=TimestampNTZType(), passenger_uci=TEXT
)

REPAIRED_LINES = record(repair_id=LongType(), line_id=LongType(), raw_line=TEXT)

QUARANTINE = record(
    line_id=LongType(),
    source_file=TEXT,
    raw_line=TEXT,
    reason=TEXT,
    quarantined_at=TimestampNTZType(),
)

FLIGHT_COLUMNS = [
    "operating_airline",
    "origin_airport",
    "destination_airport",
    "departure_datetime",
]
PASSENGER_FLIGHT_COLUMNS = ["passenger_uci", *FLIGHT_COLUMNS]
ROUTE_COLUMNS = ["origin_airport", "destination_airport"]
PASSENGER_ROUTE_COLUMNS = ["passenger_uci", *ROUTE_COLUMNS]

FLIGHT_CAPACITY = record(
    block_id=LongType(), **dict.fromkeys(FLIGHT_COLUMNS, TEXT), seats=LongType()
)

PASSENGER_FLIGHT_KEY = record(**dict.fromkeys(PASSENGER_FLIGHT_COLUMNS, TEXT))

BOOKING_STATE = record(
    PASSENGER_FLIGHT_KEY,
    event_time=TimestampNTZType(),
    booking_status=TEXT,
    arrival_datetime=TEXT,
)
