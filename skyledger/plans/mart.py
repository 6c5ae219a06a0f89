"""A star schema of the current bookings, for reporting tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skyledger.domain.airports import with_destination_country, with_origin_country
from skyledger.domain.bookings import current_state
from skyledger.operators.cleaning import LOAD_TIME
from skyledger.operators.joins import null_safe_join
from skyledger.operators.sequences import number_rows
from skyledger.schemas import FLIGHT_COLUMNS, TEXT, record
from skyledger.sinks.parquet import write_table
from skyledger.sources.tables import read_parquet, read_tables
from skyledger.workspace import ScratchSpace, make_unique_path

MART_TABLE_SCHEMAS = {
    "passengers": record(passenger_key=LongType(), passenger_uci=TEXT),
    "flights": record(
        flight_key=LongType(),
        **dict.fromkeys(
            [*FLIGHT_COLUMNS, "origin_country", "destination_country"], TEXT
        ),
    ),
    "facts": record(
        passenger_key=LongType(), flight_key=LongType(), booking_status=TEXT
    ),
}


def read_mart_table(spark: SparkSession, mart_dir: str, table_name: str) -> DataFrame:
    """Read a table in `MART_TABLE_SCHEMAS` that `write_mart` wrote to `mart_dir`."""
    return read_parquet(
        spark, f"{mart_dir}/{table_name}", MART_TABLE_SCHEMAS[table_name]
    )


def write_mart(bookings: DataFrame, airports: DataFrame, mart_dir: str) -> None:
    """Overwrite the `passengers` and `flights` dimensions, then the `facts` that reference them.

    Surrogate keys start at 1 and are assigned in order of first load time. They stay stable when
    the mart is rebuilt after further loads, so keys stored in downstream reports remain valid.
    """
    spark = bookings.sparkSession
    first_load_time = F.min(LOAD_TIME).alias(LOAD_TIME)

    def write_and_read_back(table_name: str, df: DataFrame) -> DataFrame:
        write_table(
            df.select(MART_TABLE_SCHEMAS[table_name].names), f"{mart_dir}/{table_name}"
        )
        return read_mart_table(spark, mart_dir, table_name)

    with ScratchSpace(spark) as scratch:
        state = scratch.store(
            current_state(bookings, **{LOAD_TIME: first_load_time}).drop("event_at")
        )

        def build_dimension(
            natural_key: Sequence[str], surrogate_key: str
        ) -> DataFrame:
            distinct_keys = state.groupBy(*natural_key).agg(first_load_time)
            return number_rows(
                distinct_keys, [LOAD_TIME, *natural_key], surrogate_key, scratch.store
            )

        passengers = write_and_read_back(
            "passengers", build_dimension(["passenger_uci"], "passenger_key")
        )
        flights = with_origin_country(
            build_dimension(FLIGHT_COLUMNS, "flight_key"), airports
        )
        flights = write_and_read_back(
            "flights", with_destination_country(flights, airports)
        )
        state_with_flight_key = null_safe_join(state, flights, FLIGHT_COLUMNS, "inner")
        write_and_read_back(
            "facts",
            null_safe_join(
                state_with_flight_key, passengers, ["passenger_uci"], "inner"
            ),
        )


def build_booking_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current bookings as a star schema and return the facts joined to the dimensions."""
    mart_dir = make_unique_path(spark, "mart")
    write_mart(*read_tables(spark, data_dir, "bookings", "airports"), mart_dir)
    passengers, flights, facts = (
        read_mart_table(spark, mart_dir, name) for name in MART_TABLE_SCHEMAS
    )
    joined = facts.join(passengers, "passenger_key").join(flights, "flight_key")
    return joined.select(*facts.columns, *passengers.columns[1:], *flights.columns[1:])
