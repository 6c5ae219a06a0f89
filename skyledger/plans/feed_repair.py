"""Profile the raw booking feed and recover bookings from its corrupt lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer, lit, min_by, struct, udf
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from skyledger.domain.events import (
    extract_booking_records,
    explode_passenger_products,
    with_arrival_date,
)
from skyledger.functions.basic import all_present, is_blank
from skyledger.functions.damaged_json import JsonObject, extract_json_objects
from skyledger.functions.times import (
    now,
    utc_timestamp_to_instant,
    instant_to_utc_timestamp,
)
from skyledger.operators.cleaning import LOAD_TIME, add_load_timestamp
from skyledger.operators.joins import null_safe_join
from skyledger.operators.json_shapes import count_paths
from skyledger.plans.maintenance import (
    LoadResult,
    append_records,
    create_working_copy,
    create_working_quarantine,
)
from skyledger.schemas import (
    BOOKING_MESSAGE,
    BOOKING_RECORD,
    BOOKINGS,
    PASSENGER_FLIGHT_COLUMNS,
    PASSENGERS,
    PRODUCTS,
    TEXT,
    record,
)
from skyledger.sinks.csv import read_quarantine
from skyledger.sinks.parquet import write_partitioned
from skyledger.sinks.quarantine import filter_quarantine, recover_and_read_quarantine
from skyledger.sources.booking_feed import parse_booking_lines
from skyledger.sources.tables import read_bookings, read_parquet, read_table
from skyledger.workers import ship_package
from skyledger.workspace import materialize, make_unique_path

log = logging.getLogger(__name__)

SALVAGED_BOOKINGS_SCHEMA = record(
    BOOKINGS, source_file=TEXT, line_id=LongType(), reason=TEXT
)


def profile_json(lines: DataFrame) -> DataFrame:
    """Return each path and type in the JSON object lines, with its count and first receipt time."""
    paths = count_paths(lines, "raw_line", utc_timestamp_to_instant("received_at"))
    return paths.withColumn("first_received", instant_to_utc_timestamp("first")).drop(
        "first"
    )


def _to_string_schema(schema: DataType) -> DataType:
    """Return the schema with every leaf type replaced by string."""
    if isinstance(schema, StructType):
        return record(
            **{field.name: _to_string_schema(field.dataType) for field in schema}
        )
    return (
        ArrayType(_to_string_schema(schema.elementType))
        if isinstance(schema, ArrayType)
        else TEXT
    )


def _conform_to_schema(value: object, schema: DataType) -> object:
    """Project a value onto a schema, with null for mismatches. Arrays keep only complete objects."""
    if isinstance(schema, StructType):
        if not isinstance(value, JsonObject):
            return None
        return {
            field.name: _conform_to_schema(value.get(field.name), field.dataType)
            for field in schema
        }
    if isinstance(schema, ArrayType):
        elements = value if isinstance(value, list) else []
        complete = (
            item for item in elements if isinstance(item, JsonObject) and item.is_whole
        )
        return [_conform_to_schema(item, schema.elementType) for item in complete]
    return value if isinstance(value, str) else None


def _extract_messages(line: str | None) -> list[object]:
    return [
        _conform_to_schema(obj, BOOKING_MESSAGE)
        for obj in extract_json_objects(line or "")
        if "event" in obj
    ]


def salvage_rows(quarantined: DataFrame) -> DataFrame:
    """Recover distinct booking rows from corrupt lines, each with its first source line.

    A line may contain several events, complete or truncated. Complete passengers and products are
    paired within each event, never across events. A string age is parsed if it is an integer and
    is null otherwise. No values are imputed: a row is kept only if it has an event time, a status
    and a complete passenger-flight key.
    """
    ship_package(quarantined.sparkSession)
    extract_udf = udf(
        _extract_messages, ArrayType(_to_string_schema(BOOKING_MESSAGE)), useArrow=True
    )
    travel_record = col("event.DataElement.travelrecord")
    lineage = struct("source_file", "line_id", "reason").alias("origin")
    events = quarantined.select(lineage, inline_outer(extract_udf("raw_line"))).select(
        "origin",
        col("timestamp").alias("event_timestamp"),
        travel_record["passengersList"].try_cast(PASSENGERS).alias("passengers"),
        travel_record["productsList"].cast(PRODUCTS).alias("products"),
    )
    is_complete = all_present(
        "event_timestamp", "booking_status", *PASSENGER_FLIGHT_COLUMNS
    )
    grouped = (
        explode_passenger_products(events)
        .filter(is_complete)
        .groupBy(BOOKING_RECORD.names)
    )
    deduplicated = with_arrival_date(grouped.agg(F.min("origin").alias("origin")))
    return deduplicated.select(*BOOKING_RECORD.names, "arrival_date", "origin.*")


def load_salvaged(spark: SparkSession, quarantine: str, table: str) -> int:
    """Overwrite `table` with the rows recovered from the quarantine and return the row count.

    The table has the bookings schema plus lineage columns. It is stored separately because a
    truncated event may be missing products; use `append_records` to add it to the main table.
    """
    salvaged = add_load_timestamp(
        salvage_rows(read_quarantine(spark, quarantine)), now()
    )
    row_count = write_partitioned(salvaged, table, "arrival_date")
    log.info("salvaged %d booking rows into %s", row_count, table)
    return row_count


def corrections(quarantined: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return the event from the first valid, non-blank repair of each quarantined `line_id`."""
    candidates = repairs.filter(~is_blank("raw_line")).join(
        quarantined, "line_id", "left_semi"
    )
    valid = parse_booking_lines(candidates).filter(col("reason").isNull())
    first_event = min_by(
        struct("event_timestamp", "passengers", "products"), "repair_id"
    )
    return (
        valid.groupBy("line_id")
        .agg(first_event.alias("event"))
        .select("line_id", "event.*")
    )


def replay(
    repairs: DataFrame, table: str, quarantine: str
) -> tuple[LoadResult, DataFrame]:
    """Append new rows from the corrected lines, then remove those lines from the quarantine.

    This order allows an interrupted replay to be completed by rerunning it. Returns the load result
    and the corrections applied.
    """
    spark = repairs.sparkSession
    corrected = materialize(
        corrections(recover_and_read_quarantine(spark, quarantine), repairs)
    )
    load_result = append_records(extract_booking_records(corrected), table)
    if not corrected.isEmpty():
        filter_quarantine(
            spark, quarantine, lambda df: df.join(corrected, "line_id", "left_anti")
        )
    return load_result, corrected


def discover_booking_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields observed in the raw feed, with their types and first appearance.

    Loads use a fixed schema and ignore other fields, so run this to detect schema drift, such as
    the publisher adding a field or changing a type.
    """
    return profile_json(read_table(spark, data_dir, "booking_lines"))


def salvage_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the corrupt booking lines, then load and return the recoverable rows.

    Each row includes its source line and that line's rejection reason, so it can be reviewed before
    it is appended to the main table.
    """
    work_dir = make_unique_path(spark, "salvage")
    load_salvaged(
        spark,
        create_working_quarantine(spark, data_dir, work_dir),
        f"{work_dir}/bookings",
    )
    salvaged = read_parquet(spark, f"{work_dir}/bookings", SALVAGED_BOOKINGS_SCHEMA)
    return salvaged.select(SALVAGED_BOOKINGS_SCHEMA.names).drop(LOAD_TIME)


def replay_repaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the repairs on copies of the bookings and the quarantine, and return the outcomes.

    The result has one row per `added` booking and one for every other originally quarantined line,
    marked `quarantined` if it is unresolved or `nothing_new` if its correction added no rows.
    """
    work_dir = make_unique_path(spark, "replay")
    table = create_working_copy(spark, data_dir, work_dir)
    quarantine = create_working_quarantine(spark, data_dir, work_dir)
    load_result, corrected = replay(
        read_table(spark, data_dir, "repaired_lines"), table, quarantine
    )

    grouped = explode_passenger_products(corrected).groupBy(BOOKING_RECORD.names)
    source_lines = grouped.agg(
        F.min("line_id").alias("line_id"), lit("added").alias("outcome")
    )
    written = (
        read_bookings(spark, table).filter(load_result.wrote_row()).drop(LOAD_TIME)
    )
    added = materialize(
        null_safe_join(written, source_lines, BOOKING_RECORD.names, "inner")
    )
    no_ops = corrected.join(added, "line_id", "left_anti").select(
        "line_id", lit("nothing_new")
    )
    unresolved = read_quarantine(spark, quarantine).select(
        "line_id", lit("quarantined")
    )
    line_outcomes = no_ops.union(unresolved).toDF("line_id", "outcome")
    return line_outcomes.unionByName(added, allowMissingColumns=True)
