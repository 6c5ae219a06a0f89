"""Apply passenger data erasure requests to the bookings table and the quarantine."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from skyledger.functions.basic import is_blank
from skyledger.operators.date_ranges import is_in_dates
from skyledger.operators.joins import null_safe_join, join_lookup
from skyledger.operators.substrings import drop_containing
from skyledger.plans.maintenance import create_working_copy, create_working_quarantine
from skyledger.sinks.bookings import create_partition_rewriter
from skyledger.sinks.csv import read_quarantine
from skyledger.sinks.quarantine import filter_quarantine
from skyledger.sources.tables import read_bookings, read_table
from skyledger.workspace import ScratchSpace, materialize, make_unique_path

log = logging.getLogger(__name__)


def _erase_rows(ids: DataFrame, table: str) -> int:
    spark = ids.sparkSession
    rewriter = create_partition_rewriter(spark, table)
    rewriter.finish()
    bookings = read_bookings(spark, table)
    flagged = join_lookup(
        bookings, "passenger_uci", ids, "passenger_uci", listed="passenger_uci"
    )
    day = col("arrival_date")
    affected_partitions = (
        flagged.groupBy(day)
        .agg(count("listed").alias("gone"), count("*").alias("held"))
        .filter("gone > 0")
        .select(
            unix_date(day).alias("day"),
            day.cast("string").alias("text"),
            "gone",
            "held",
        )
        .collect()
    )
    if affected_partitions:
        partition_rows = flagged.filter(
            is_in_dates("arrival_date", [p.day for p in affected_partitions])
        )
        emptied_dates = [p.text for p in affected_partitions if p.gone == p.held]
        rewriter.run(partition_rows.filter(col("listed").isNull()), emptied_dates)
    return sum(p.gone for p in affected_partitions)


def erase(requests: DataFrame, table: str, quarantine: str) -> int:
    """Erase each requested `passenger_uci` and return the number of booking rows deleted.

    Booking rows are deleted on an exact ID match and quarantined lines on a substring match.
    Null and blank IDs are ignored. Only the affected arrival date partitions are rewritten. An
    interrupted erasure must be rerun to completion before the table is read.
    """
    spark = requests.sparkSession
    requested_ids = requests.select("passenger_uci").filter(~is_blank("passenger_uci"))
    with ScratchSpace(spark) as scratch:
        ids = scratch.store(requested_ids.distinct())
        deleted_count = _erase_rows(ids, table)
        filter_quarantine(
            spark, quarantine, lambda df: drop_containing(df, "raw_line", ids, scratch)
        )
    log.info("erased %d booking rows from %s", deleted_count, table)
    return deleted_count


def _count_stored_records(
    spark: SparkSession, table: str, quarantine: str
) -> DataFrame:
    row_count = count("*").alias("rows")
    passenger_count = count_distinct("passenger_uci").alias("passengers")
    bookings = read_bookings(spark, table)
    lines = read_quarantine(spark, quarantine)
    by_date = bookings.groupBy(lit("bookings").alias("store"), "arrival_date")
    by_file = lines.groupBy(lit("quarantine").alias("store"), "source_file")
    return by_date.agg(row_count, passenger_count).unionByName(
        by_file.agg(row_count), allowMissingColumns=True
    )


def erase_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to copies of the bookings and quarantine, and return audit counts.

    For each arrival date and source file, the result shows the rows deleted and the rows remaining,
    verified by reading the data back after the erasure.
    """
    work_dir = make_unique_path(spark, "erase")
    paths = create_working_copy(spark, data_dir, work_dir), create_working_quarantine(
        spark, data_dir, work_dir
    )
    join_keys = ["store", "arrival_date", "source_file"]
    remaining_count = zeroifnull("rows")
    counts_before = materialize(
        _count_stored_records(spark, *paths).select(
            *join_keys, col("rows").alias("held")
        )
    )
    erase(read_table(spark, data_dir, "erasure_requests"), *paths)
    return null_safe_join(
        counts_before, _count_stored_records(spark, *paths), join_keys, "left"
    ).select(
        *join_keys,
        (col("held") - remaining_count).alias("rows_removed"),
        remaining_count.alias("rows_left"),
        when(col("store") == "bookings", zeroifnull("passengers")).alias(
            "passengers_left"
        ),
    )
