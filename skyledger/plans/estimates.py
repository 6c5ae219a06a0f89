"""Approximate aggregations using mergeable sketches, whose size does not grow with the input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DateType, LongType

from skyledger.domain.airports import with_destination_country
from skyledger.domain.bookings import filter_valid_event_times, dated_legs
from skyledger.functions.basic import all_present
from skyledger.functions.calendar import month_start, season_and_weekday
from skyledger.functions.times import SECOND, utc_timestamp_to_instant
from skyledger.operators.date_ranges import BOUND_COLUMNS, validate_ranges, join_ranges
from skyledger.schemas import ROUTE_COLUMNS, TEXT, record
from skyledger.sinks.parquet import write_table
from skyledger.sources.tables import read_parquet, read_table, read_tables
from skyledger.workspace import materialize, make_unique_path

# 2**14 HyperLogLog registers: a standard error of 0.8 percent in at most 16 KB.
SKETCH_BITS = 14

# Each input task produces one sketch per group. Merge them into this many buckets before the final
# merge, so that no single task receives a sketch from every partition of a very large table.
MERGE_BUCKETS = 512

KEY_COLUMNS = ("passenger_uci", "operating_airline", *ROUTE_COLUMNS)

DAILY_SUMMARIES_SCHEMA = record(
    arrival_date=DateType(),
    destination_airport=TEXT,
    row_count=LongType(),
    sketch=BinaryType(),
)


def _passenger_sketch() -> Column:
    # Hash the IDs first: the sketch ignores empty strings, which are valid IDs here.
    return hll_sketch_agg(xxhash64("passenger_uci"), SKETCH_BITS)


def _merge_bucket() -> Column:
    return (spark_partition_id() % MERGE_BUCKETS).alias("lot")


def estimate_visitors(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Count legs exactly and estimate distinct passengers per country, season and weekday."""
    legs = dated_legs(bookings.filter(all_present("passenger_uci")))
    group_cols = ["destination_country", "season", "day_of_week"]
    return (
        with_destination_country(legs, airports)
        .withColumns(season_and_weekday("arrival_date"))
        .groupBy(*group_cols, _merge_bucket())
        .agg(count("*").alias("legs"), _passenger_sketch().alias("sketch"))
        .groupBy(group_cols)
        .agg(
            F.sum("legs").alias("legs"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_passengers"),
        )
    )


def write_daily_summaries(bookings: DataFrame, table: str) -> int:
    """Write a row count and a passenger sketch per arrival date and destination.

    Files are sorted by date so that queries over a narrow window can skip most of each file.
    """
    keys = ["arrival_date", "destination_airport"]
    summaries = (
        bookings.filter(all_present("passenger_uci", *keys))
        .groupBy(keys)
        .agg(count("*").alias("row_count"), _passenger_sketch().alias("sketch"))
    )
    return write_table(summaries.sortWithinPartitions(keys), table)


def estimate_windows(runs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Merge summaries into row counts and passenger estimates per valid run and destination."""
    windows = validate_ranges(runs).filter(col("reason").isNull())
    estimates = (
        join_ranges(summaries, "arrival_date", windows)
        .groupBy(*BOUND_COLUMNS, "destination_airport")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_passengers"),
        )
    )
    return (
        windows.select("run_id", *BOUND_COLUMNS)
        .join(estimates, BOUND_COLUMNS)
        .drop(*BOUND_COLUMNS)
    )


def estimate_delay_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    sketch_size: int = 8192,
) -> DataFrame:
    """Estimate monthly percentiles of the delay from event time to receipt, in seconds.

    Uses KLL sketches, with a rank error of at most about 3 / `sketch_size`.
    """
    delay = (utc_timestamp_to_instant("received_at") - col("event_at")) / SECOND
    probabilities = lit([percentile / 100 for percentile in percentiles])
    merged_sketch = kll_merge_agg_double("sketch", sketch_size)
    monthly = (
        filter_valid_event_times(events)
        .groupBy(
            month_start(col("received_at").cast("date")).alias("received_month"),
            _merge_bucket(),
        )
        .agg(
            count("*").alias("event_count"),
            kll_sketch_agg_double(delay, sketch_size).alias("sketch"),
        )
        .groupBy("received_month")
        .agg(
            F.sum("event_count").alias("event_count"),
            kll_sketch_get_quantile_double(merged_sketch, probabilities).alias(
                "delay_seconds"
            ),
        )
    )
    percentile_pairs = arrays_zip(lit(list(percentiles)).alias("pct"), "delay_seconds")
    exploded = monthly.select("received_month", "event_count", inline(percentile_pairs))
    return exploded.select("received_month", "pct", "event_count", "delay_seconds")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return each column's values with a frequency of at least `share`, and none below half that.

    A frequent-items sketch with 40/`share` counters has an error below a tenth of `share`, so a
    threshold of 0.75 * `share` satisfies both guarantees. Only sketches are shuffled.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "value").filter(
        all_present("value")
    )
    top_k = lit(int(2 / share))
    num_counters = lit(int(40 / share))
    sketch = call_function("approx_top_k_accumulate", col("value"), num_counters).alias(
        "sketch"
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_values = (
        unpivoted.groupBy("column_name", _merge_bucket())
        .agg(sketch, count("*").alias("rows"))
        .groupBy("column_name")
        .agg(
            call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
            F.sum("rows").alias("total_rows"),
        )
    )
    candidates = top_values.select(
        "column_name", inline("top").alias("key_value", "approx_rows"), "total_rows"
    )
    return candidates.filter(col("approx_rows") >= 0.75 * share * col("total_rows"))


def estimate_shared_customers(bookings: DataFrame) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of carriers.

    Bookings are aggregated to one sketch per carrier. Each sketch is then equi-joined by row number
    to the preceding carriers, so the join produces only the pairs in the result.
    """
    sketches = (
        bookings.filter(all_present("operating_airline", "passenger_uci"))
        .groupBy("operating_airline", _merge_bucket())
        .agg(_passenger_sketch().alias("sketch"))
        .groupBy("operating_airline")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    row_number = F.row_number().over(Window.orderBy("operating_airline"))
    carriers = materialize(sketches.withColumn("number", row_number))
    preceding_numbers = explode(sequence(lit(1), col("number") - 1))
    exploded = carriers.filter(col("number") > 1).withColumn(
        "number", preceding_numbers
    )
    pairs = exploded.toDF("airline_b", "b", "number").join(
        carriers.toDF("airline_a", "a", "number"), "number"
    )
    union_size = hll_sketch_estimate(hll_union("a", "b"))
    overlap = hll_sketch_estimate("a") + hll_sketch_estimate("b") - col("approx_either")
    return pairs.withColumn("approx_either", union_size).select(
        "airline_a",
        "airline_b",
        "approx_either",
        least(greatest(overlap, lit(0)), "approx_either").alias("approx_both"),
    )


def approx_destination_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct passengers per destination country, season and weekday.

    Useful for exploring a very large table, as it avoids the shuffle of passenger IDs that an exact
    count requires.
    """
    return estimate_visitors(*read_tables(spark, data_dir, "bookings", "airports"))


def approx_passengers_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily summaries and use them to estimate the passengers in each requested window.

    Unlike distinct counts, sketches are mergeable, so a new window does not rescan the bookings.
    """
    runs, bookings = read_tables(spark, data_dir, "run_parameters", "bookings")
    table = make_unique_path(spark, "daily-summaries")
    write_daily_summaries(bookings, table)
    return estimate_windows(runs, read_parquet(spark, table, DAILY_SUMMARIES_SCHEMA))


def approx_delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of the feed's delivery delay.

    These show how long a consumer must wait to receive a given fraction of the events.
    """
    return estimate_delay_quantiles(read_table(spark, data_dir, "booking_events"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent passenger IDs, carriers and airports in the bookings table.

    These hot keys would cause data skew in downstream joins or window functions.
    """
    return find_heavy_hitters(read_table(spark, data_dir, "bookings"), KEY_COLUMNS)


def approx_carrier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of carriers.

    A large overlap indicates competitors, or potential partners for a shared loyalty programme.
    """
    return estimate_shared_customers(read_table(spark, data_dir, "bookings"))
