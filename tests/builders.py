"""Builders for synthetic test rows, feed lines and tables."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.sources.tables import TABLE_SCHEMAS, get_table_path

LOAD_TIME = datetime(2019, 6, 1)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def parse_date_prefix(text: str | None) -> date | None:
    try:
        return datetime.strptime((text or "")[:10], "%Y-%m-%d").date()
    except ValueError:
        return None


def booking(**changes: object) -> dict:
    """Build a bookings row, defaulting to a confirmed home-carrier flight to New York."""
    row = {
        "event_timestamp": "2019-03-01T00:00:00Z",
        "passenger_uci": "A",
        "passenger_age": 40,
        "passenger_type": "ADT",
        "booking_status": "CONFIRMED",
        "operating_airline": "KL",
        "origin_airport": "AMS",
        "destination_airport": "JFK",
        "departure_datetime": "2019-03-17T19:00:00Z",
        "arrival_datetime": "2019-03-18T03:30:00Z",
        "execution_datetime": LOAD_TIME,
    } | changes
    return {"arrival_date": parse_date_prefix(row["arrival_datetime"])} | row


def airport(
    iata: str | None, country: str | None, timezone: str | None, **extra_fields: object
) -> dict:
    row = {
        "iata": iata,
        "country": country,
        "timezone_tz": timezone,
        "execution_datetime": LOAD_TIME,
    }
    return row | extra_fields


def passenger_of(row: Mapping) -> dict:
    return {
        "uci": row["passenger_uci"],
        "age": row["passenger_age"],
        "passengerType": row["passenger_type"],
    }


def product_of(row: Mapping) -> dict:
    flight = {
        "operatingAirline": row["operating_airline"],
        "originAirport": row["origin_airport"],
        "destinationAirport": row["destination_airport"],
        "departureDate": row["departure_datetime"],
        "arrivalDate": row["arrival_datetime"],
    }
    return {"bookingStatus": row["booking_status"], "flight": flight}


def message(timestamp: object, passengers: object, products: object) -> dict:
    travel_record = {"passengersList": passengers, "productsList": products}
    return {
        "timestamp": timestamp,
        "event": {"DataElement": {"travelrecord": travel_record}},
    }


def make_feed_line(**changes: object) -> str:
    """Build the raw feed line that parses to exactly `booking(**changes)`."""
    row = booking(**changes)
    return json.dumps(
        message(row["event_timestamp"], [passenger_of(row)], [product_of(row)])
    )


def _lowercase_keys(value: object) -> object:
    if isinstance(value, dict):
        return {key.lower(): _lowercase_keys(item) for key, item in value.items()}
    return (
        [_lowercase_keys(item) for item in value] if isinstance(value, list) else value
    )


def make_event_row(
    event_id: int, payload: dict, received_at: datetime = LOAD_TIME
) -> dict:
    """Convert a message to a row of the nested events table."""
    return {
        "event_id": event_id,
        "received_at": received_at,
        "event_timestamp": payload["timestamp"],
        "event_body": _lowercase_keys(payload["event"]),
    }


def event_about(**changes: object) -> dict:
    """Build the nested event row that flattens to exactly `booking(**changes)`."""
    return make_event_row(1, json.loads(make_feed_line(**changes)))


def make_line_rows(lines: Iterable[str]) -> list[dict]:
    return [
        {
            "line_id": line_id,
            "received_at": LOAD_TIME,
            "source_file": "feed.json",
            "raw_line": line,
        }
        for line_id, line in enumerate(lines, 1)
    ]


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables as Parquet to `data_dir` and return its path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def list_input_files(df: DataFrame) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)
