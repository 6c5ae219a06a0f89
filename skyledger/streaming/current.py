"""The current state of every passenger-flight, kept up to date from the live event feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.domain.bookings import current_state, departure_month
from skyledger.domain.events import unpack_event_body, explode_passenger_products
from skyledger.functions.times import instant_to_utc_timestamp
from skyledger.schemas import BOOKING_STATE, PASSENGER_FLIGHT_COLUMNS
from skyledger.sinks.versioned import VersionedTable
from skyledger.sources.tables import stream_table
from skyledger.streaming.runner import start_foreach_batch
from skyledger.workspace import make_unique_path


def get_current_bookings_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the state table maintained by `start_current_bookings` in `folder`."""
    path = f"{folder}/state"
    return VersionedTable(
        spark, path, BOOKING_STATE, PASSENGER_FLIGHT_COLUMNS, departure_month()
    )


def start_current_bookings(
    events: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest status and arrival time for each passenger-flight.

    An out-of-order event never overwrites newer state.
    """
    state_df = current_state(
        explode_passenger_products(unpack_event_body(events)), "arrival_datetime"
    )
    changes_df = state_df.withColumn("event_time", instant_to_utc_timestamp("event_at"))
    table = get_current_bookings_table(events.sparkSession, folder)
    return start_foreach_batch(changes_df, folder, table.upsert, every)


def stream_current_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booking events into a state table of passenger-flights and return it.

    The result is independent of ingestion order, so it is correct even if events are weeks late.
    """
    folder = make_unique_path(spark, "stream-current")
    events = stream_table(spark, data_dir, "booking_events")
    start_current_bookings(events, folder).awaitTermination()
    return get_current_bookings_table(spark, folder).read()
