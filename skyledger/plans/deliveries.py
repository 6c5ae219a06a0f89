"""Ingestion monitoring: missing loads, volume anomalies and duplicate lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    weekday,
    when,
    zeroifnull,
)

from skyledger.functions.basic import is_blank
from skyledger.operators.cleaning import LOAD_TIME
from skyledger.sources.tables import read_table
from skyledger.workspace import materialize


def check_daily_volumes(
    bookings: DataFrame,
    through: date | None = None,
    baseline_weeks: int = 4,
    max_ratio: float = 3,
    min_row_diff: int = 10,
) -> DataFrame:
    """Return the row count, baseline and a `finding` for each day since the first load.

    Set `through` to the last day a load is expected to detect an ongoing outage; otherwise the
    range ends at the latest load. The baseline is the median of the previous `baseline_weeks` loads
    on the same weekday, so days without a load do not lower it. A day is `missing`, `low` or `high`
    if it deviates by more than a factor of `max_ratio` and by at least `min_row_diff` rows. Days
    within the first `baseline_weeks` weeks are marked `too_early`.
    """
    load_date = col("load_date")
    row_count = col("row_count")
    baseline = col("usual_rows")
    loads = materialize(
        bookings.groupBy(col(LOAD_TIME).cast("date").alias("load_date")).count()
    )
    end_date = lit(through) if through else F.max(load_date)
    days = when(
        F.min(load_date) <= end_date, sequence(F.min(load_date), end_date)
    ).alias("days")
    calendar = loads.select(days).select(
        posexplode("days").alias("days_before", "load_date")
    )
    daily_counts = calendar.join(loads, "load_date", "left").withColumn(
        "row_count", zeroifnull("count")
    )
    finding = (
        when(col("days_before") < 7 * baseline_weeks, "too_early")
        .when(F.abs(row_count - baseline) < min_row_diff, "ok")
        .when(row_count == 0, "missing")
        .when(row_count * max_ratio < baseline, "low")
        .when(row_count > baseline * max_ratio, "high")
        .otherwise("ok")
    )
    weekday_window = Window.partitionBy(weekday(load_date)).orderBy(load_date)
    previous_counts = collect_list("count").over(
        weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Pad a short history with zeros so that a single one-off load does not set the baseline.
    padded_counts = concat(
        array_repeat(lit(0).cast("bigint"), baseline_weeks), previous_counts
    )
    with_recent_counts = daily_counts.withColumn(
        "recent", sort_array(F.slice(padded_counts, -baseline_weeks, baseline_weeks))
    )
    median = (
        col("recent")[(baseline_weeks - 1) // 2] + col("recent")[baseline_weeks // 2]
    ) / 2
    with_baseline = with_recent_counts.withColumn("usual_rows", median)
    return with_baseline.select(
        load_date, row_count, baseline, finding.alias("finding")
    )


def count_duplicates_per_file(lines: DataFrame) -> DataFrame:
    """Count each file's non-blank lines as new, cross-file duplicates or within-file duplicates.

    A file that is redelivered under a different name has no `new_lines` the second time.
    Lines are compared by SHA-256 digest to avoid shuffling their text.
    """
    line_counts = materialize(
        lines.filter(~is_blank("raw_line"))
        .groupBy(unhex(sha2("raw_line", 256)).alias("digest"), "source_file")
        .agg(count("*").alias("copies"), F.min("received_at").alias("received_at"))
    )
    first_file = F.min(struct("received_at", "source_file"))["source_file"]
    first_occurrences = line_counts.groupBy("digest").agg(
        first_file.alias("source_file")
    )
    new_count = count_if(col("copies").isNull())
    distinct_count = count("copies")
    return (
        line_counts.unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            new_count.alias("new_lines"),
            (distinct_count - new_count).alias("known_from_other_files"),
            (F.sum("copies") - distinct_count).alias("repeated_within_file"),
        )
    )


def load_volume_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which the bookings load was missing or its volume was unusually high or low."""
    return check_daily_volumes(read_table(spark, data_dir, "bookings"))


def resent_booking_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and duplicate lines per source file to detect redelivered files and lines."""
    return count_duplicates_per_file(read_table(spark, data_dir, "booking_lines"))
