"""Data quality checks for the bookings table and the reports built on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from skyledger.domain.bookings import (
    MAX_AGE,
    filter_valid_event_times,
    get_tie_breakers_through,
    with_event_instant,
    with_instants,
)
from skyledger.functions.basic import all_present, floor_div, holds, is_blank
from skyledger.functions.times import (
    DAY,
    utc_timestamp_to_instant,
    instant_to_utc_timestamp,
)
from skyledger.functions.zones import valid_zone
from skyledger.operators.cleaning import LOAD_TIME
from skyledger.operators.joins import join_lookup
from skyledger.operators.latest import aggregate_per_key, latest_struct
from skyledger.operators.timeline import (
    Timeline,
    min_after,
    lead_value,
    lag_value,
    apply_over_timeline,
)
from skyledger.parameters import REPORT_WINDOW, DateWindow
from skyledger.schemas import PASSENGER_FLIGHT_COLUMNS, ROUTE_COLUMNS
from skyledger.session import unless_configured
from skyledger.sources.tables import read_parquet, read_table, read_tables
from skyledger.workspace import make_unique_path

VALIDATION_RULES = [
    "no_passenger",
    "bad_age",
    "bad_time",
    "bad_duration",
    "unknown_airport",
    "same_airport",
]

# Concurrent writers let a task keep one file open per `verdict` partition, which avoids a sort.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def profile_string_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return null, blank and distinct counts, max length and most frequent value per string column.

    All metrics are derived from value counts computed in a single scan.
    """
    columns = columns or [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.unpivot([], list(columns), "column_name", "value").withColumn(
        "rows", lit(1)
    )
    # Zero-count placeholder rows keep every column in the result when the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))), lit(None), lit(0)
    )
    grouped_values = unpivoted.union(placeholders).groupBy("column_name", "value")
    value, frequency = col("value"), col("rows")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rank"), value))
    )
    return (
        grouped_values.agg(F.sum("rows").alias("rows"))
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(when(is_blank(value), frequency).otherwise(0)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rank"], lit(0)).alias("top_count"),
        )
    )


def apply_validation_rules(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Add a `broken_rules` column listing the validation rules that each row fails."""
    airport_codes = airports.select("iata").distinct()
    enriched = join_lookup(
        bookings, "origin_airport", airport_codes, "iata", listed_origin="iata"
    )
    enriched = join_lookup(
        enriched,
        "destination_airport",
        airport_codes,
        "iata",
        listed_destination="iata",
    )
    enriched = with_instants(
        enriched,
        event_at="event_timestamp",
        departs="departure_datetime",
        arrives="arrival_datetime",
    )
    violations = {
        "no_passenger": col("passenger_uci").isNull() | is_blank("passenger_uci"),
        "bad_age": ~col("passenger_age").between(0, MAX_AGE),
        "bad_time": ~all_present("event_at", "departs", "arrives"),
        "bad_duration": col("arrives") <= col("departs"),
        "unknown_airport": ~all_present("listed_origin", "listed_destination"),
        "same_airport": col("origin_airport") == col("destination_airport"),
    }
    failed_rules = array(
        *(when(violations[rule], rule).otherwise("") for rule in VALIDATION_RULES)
    )
    return enriched.select(
        *bookings.columns, array_remove(failed_rules, "").alias("broken_rules")
    )


def write_validated(
    bookings: DataFrame, airports: DataFrame, output_path: str
) -> DataFrame:
    """Write bookings to the `verdict=clean` and `verdict=quarantine` partitions of `output_path`.

    Both partitions are written in one pass without a shuffle. Returns failure counts per load,
    computed from the written output.
    """
    verdict = when(size("broken_rules") == 0, "clean").otherwise("quarantine")
    validated = apply_validation_rules(bookings, airports).withColumn(
        "verdict", verdict
    )
    writer = validated.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    with unless_configured(bookings.sparkSession, _CONCURRENT_WRITER_CONF):
        writer.partitionBy("verdict").parquet(output_path)
    return (
        read_parquet(bookings.sparkSession, output_path, validated.schema)
        .groupBy(LOAD_TIME)
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(array_contains("broken_rules", rule)).alias(rule)
                for rule in VALIDATION_RULES
            ),
            count_if(col("verdict") == "quarantine").alias("failed_rows"),
        )
    )


def audit_airport_codes(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each booked airport code with its row counts and any issue in its reference data."""
    usage = (
        bookings.unpivot([], ROUTE_COLUMNS, "role", "code")
        .filter(all_present("code"))
        .groupBy("code")
        .agg(
            count_if(col("role") == "origin_airport").alias("origin_rows"),
            count_if(col("role") == "destination_airport").alias("destination_rows"),
        )
    )
    reference_counts = airports.groupBy(col("iata").alias("code")).agg(
        count("*").alias("listed_rows"),
        count_distinct("country").alias("countries"),
        count_distinct(valid_zone("timezone_tz")).alias("zones"),
    )
    finding = (
        when(col("listed_rows") == 0, "unlisted")
        .when((col("countries") > 1) | (col("zones") > 1), "conflicting")
        .when(col("listed_rows") > 1, "repeated")
        .when(col("countries") == 0, "no_country")
        .when(col("zones") == 0, "no_zone")
        .otherwise("ok")
    )
    return (
        usage.join(reference_counts, "code", "left")
        .fillna(0)
        .withColumn("finding", finding)
    )


def _find_timestamp_ties(timeline: Timeline, bookings: DataFrame) -> DataFrame:
    """Find event times shared by multiple rows of a passenger-flight.

    Such ties are rare. Each is returned with its distinct `statuses` and an `is_latest` flag.
    """
    event_at = col("event_at")
    events = timeline.fold(
        filter_valid_event_times(bookings).select(
            *PASSENGER_FLIGHT_COLUMNS, event_at, "booking_status"
        )
    )
    return (
        timeline.scan(events, before=lag_value(event_at), after=lead_value(event_at))
        .filter((col("before") == event_at) | (col("after") == event_at))
        .groupBy(
            *PASSENGER_FLIGHT_COLUMNS,
            instant_to_utc_timestamp(event_at).alias("event_time"),
        )
        .agg(
            sort_array(collect_set("booking_status")).alias("statuses"),
            bool_or(col("after").isNull()).alias("is_latest"),
        )
    )


def find_status_conflicts(bookings: DataFrame) -> DataFrame:
    """Find event times with conflicting statuses, flagging those that are a passenger-flight's latest."""
    timestamp_ties = apply_over_timeline(
        bookings, PASSENGER_FLIGHT_COLUMNS, "event_at", _find_timestamp_ties
    )
    return timestamp_ties.filter(size("statuses") > 1)


def find_superseded_in_window(bookings: DataFrame, window: DateWindow) -> DataFrame:
    """Find passenger-flights that have rows in the date window but whose latest row is outside it."""
    tie_breakers = get_tie_breakers_through("arrival_date")
    states = aggregate_per_key(
        with_event_instant(bookings),
        PASSENGER_FLIGHT_COLUMNS,
        seen=latest_struct("event_at", tie_breakers, window.contains("arrival_date")),
        actual=latest_struct("event_at", tie_breakers),
    )
    is_superseded = col("seen").isNotNull() & ~holds(
        window.contains("actual.arrival_date")
    )
    return states.filter(is_superseded).select(
        *PASSENGER_FLIGHT_COLUMNS,
        col("seen.booking_status").alias("seen_status"),
        col("seen.arrival_date").alias("seen_arrival_date"),
        col("actual.booking_status").alias("true_status"),
        col("actual.arrival_date").alias("true_arrival_date"),
    )


def _with_next_load(timeline: Timeline, bookings: DataFrame) -> DataFrame:
    """Add `next_load`, the earliest load time among the passenger-flight's subsequent rows.

    Rows with the same event time are sorted by ascending load time, so an earlier load time can
    only come from a newer event.
    """
    timed_events = with_event_instant(bookings).withColumn(
        "loaded_at", utc_timestamp_to_instant(LOAD_TIME)
    )
    event_loads = timeline.fold(
        timed_events.select(*PASSENGER_FLIGHT_COLUMNS, "event_at", "loaded_at")
    )
    return timeline.scan(event_loads, ["loaded_at"], next_load=min_after("loaded_at"))


def compute_lateness_histogram(bookings: DataFrame) -> DataFrame:
    """Count total and out-of-order rows by event-to-load lag in whole days.

    A row is out of order if a newer event for the same passenger-flight was loaded before it.
    """
    event_loads = apply_over_timeline(
        bookings, PASSENGER_FLIGHT_COLUMNS, "event_at", _with_next_load
    )
    is_out_of_order = all_present("event_at") & (col("next_load") < col("loaded_at"))
    out_of_order_count = when(is_out_of_order, col("count")).otherwise(0)
    lag_days = floor_div(col("loaded_at") - col("event_at"), DAY).alias("lag_days")
    return event_loads.groupBy(lag_days).agg(
        F.sum("count").alias("row_count"),
        F.sum(out_of_order_count).alias("overtaken_rows"),
    )


def bookings_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the bookings table's string columns for nulls, blanks, cardinality, length and skew.

    The profile shows which columns are reliable keys and which value dominates each.
    """
    return profile_string_columns(read_table(spark, data_dir, "bookings"))


def validate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bookings into clean and quarantined rows, and count validation failures per load.

    A load with many failures indicates an upstream problem. Each quarantined row lists every rule
    that it fails.
    """
    bookings, airports = read_tables(spark, data_dir, "bookings", "airports")
    return write_validated(bookings, airports, make_unique_path(spark, "validated"))


def airport_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit booked airport codes for missing, ambiguous or incomplete reference data.

    Sort by the booking row counts to prioritise fixes to the airports table.
    """
    return audit_airport_codes(*read_tables(spark, data_dir, "bookings", "airports"))


def conflicting_booking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find simultaneous events with conflicting statuses, which only a tie-breaker can resolve.

    Conflicts flagged `is_latest` affect current reports.
    """
    return find_status_conflicts(read_table(spark, data_dir, "bookings"))


def window_edge_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passenger-flights whose state is stale in the standard report.

    Their latest event moved the arrival outside the report window, so the report does not read it.
    """
    return find_superseded_in_window(
        read_table(spark, data_dir, "bookings"), REPORT_WINDOW
    )


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag and out-of-order events in the bookings table.

    Use it to choose how long to wait before closing a period, and how far back to reload.
    """
    return compute_lateness_histogram(read_table(spark, data_dir, "bookings"))
