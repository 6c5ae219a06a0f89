"""Flatten nested booking events. Each event is a full snapshot of a travel record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.basic import all_present
from skyledger.functions.times import parse_date_prefix
from skyledger.operators.nested import explode_lists
from skyledger.schemas import BOOKING_RECORD, PASSENGER_FLIGHT_COLUMNS

# Maps each flattened column to its nested passenger or product field.
_FIELD_PATHS = {
    "passenger_uci": "passenger.uci",
    "passenger_age": "passenger.age",
    "passenger_type": "passenger.passengertype",
    "booking_status": "product.bookingstatus",
    "operating_airline": "product.flight.operatingairline",
    "origin_airport": "product.flight.originairport",
    "destination_airport": "product.flight.destinationairport",
    "departure_datetime": "product.flight.departuredate",
    "arrival_datetime": "product.flight.arrivaldate",
}


def unpack_event_body(events: DataFrame) -> DataFrame:
    """Extract `passengers` and `products` arrays from `event_body` to match parsed feed lines."""
    travel_record = col("event_body.dataelement.travelrecord")
    return events.withColumns(
        {
            "passengers": travel_record["passengerslist"],
            "products": travel_record["productslist"],
        }
    )


def explode_passenger_products(events: DataFrame) -> DataFrame:
    """Flatten events to one row per passenger-product pair.

    Every product in an event applies to all of its passengers.
    """
    exploded_df = explode_lists(events, passenger="passengers", product="products")
    flattened_cols = {name: col(path) for name, path in _FIELD_PATHS.items()}
    return exploded_df.withColumns(flattened_cols).drop("passenger", "product")


def extract_valid_passenger_flights(events: DataFrame) -> DataFrame:
    """Flatten stored events, dropping rows with a null in any passenger-flight key column."""
    return explode_passenger_products(unpack_event_body(events)).filter(
        all_present(*PASSENGER_FLIGHT_COLUMNS)
    )


def extract_booking_records(events: DataFrame) -> DataFrame:
    """Select the `BOOKING_RECORD` columns for each passenger-product pair, keeping duplicates."""
    return explode_passenger_products(events).select(BOOKING_RECORD.names)


def with_arrival_date(df: DataFrame) -> DataFrame:
    """Add the `arrival_date` partition column from the arrival, without time zone conversion."""
    return df.withColumn("arrival_date", parse_date_prefix("arrival_datetime"))
