"""Destination demand analytics: demographics, subtotals, rolling counts and spike detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    when,
)

from skyledger.domain.airports import with_destination_country
from skyledger.domain.bookings import ADULT, CHILD, INFANT, MAX_AGE, dated_legs
from skyledger.functions.basic import all_present
from skyledger.functions.calendar import season, season_and_weekday
from skyledger.operators.distinct import distinct_cube, rolling_distinct
from skyledger.operators.ranking import with_weekday_median
from skyledger.operators.skew import estimate_task_count
from skyledger.sources.tables import read_tables
from skyledger.workspace import materialize


def summarize_demographics(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate legs, passengers, passenger types and mean valid age by country and season."""
    legs = with_destination_country(dated_legs(bookings, "passenger_age"), airports)
    passenger_type = col("passenger_type")
    age = col("passenger_age")
    return legs.groupBy(
        "destination_country", season("arrival_date").alias("season")
    ).agg(
        count("*").alias("legs"),
        count_distinct("passenger_uci").alias("passengers"),
        count_if(passenger_type == ADULT).alias("adult_legs"),
        count_if(passenger_type == CHILD).alias("child_legs"),
        count_if(passenger_type == INFANT).alias("infant_legs"),
        avg(when(age.between(0, MAX_AGE), age)).alias("mean_age"),
    )


def build_passenger_cube(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Count legs and distinct passengers over a cube of country, season and weekday.

    `total_level` is a bitmask of the rolled-up dimensions (country = 4, season = 2, weekday = 1),
    which distinguishes a subtotal from a null country.
    """
    legs = with_destination_country(dated_legs(bookings), airports)
    cube = distinct_cube(
        legs.withColumns(season_and_weekday("arrival_date")),
        ["destination_country", "season", "day_of_week"],
        "passenger_uci",
        estimate_task_count(bookings),
    )
    return cube.withColumnsRenamed({"rows": "legs", "members": "passengers"})


def count_rolling_visitors(
    bookings: DataFrame, airports: DataFrame, days: int = 28
) -> DataFrame:
    """Count distinct passengers per country and arrival date, daily and over the last `days`."""
    legs = dated_legs(bookings.filter(all_present("passenger_uci")))
    arrivals = with_destination_country(legs, airports)
    counts = rolling_distinct(
        arrivals,
        group="destination_country",
        day="arrival_date",
        member="passenger_uci",
        days=days,
    )
    return counts.withColumnsRenamed(
        {"on_day": "passengers", "trailing": f"passengers_{days}d"}
    )


def detect_demand_spikes(
    bookings: DataFrame,
    airports: DataFrame,
    weeks: int = 8,
    factor: float = 3,
    min_legs: int = 5,
) -> DataFrame:
    """Return the days on which a country's leg count exceeds `factor` times its baseline.

    The baseline is the median for the same weekday over the previous `weeks` weeks. Days without
    legs count as 0. Nothing is flagged until the table has that much history.
    """
    legs = with_destination_country(dated_legs(bookings), airports)
    daily_counts = materialize(
        legs.groupBy("destination_country", "arrival_date").agg(
            count("*").alias("legs")
        )
    )
    first_eligible_date = daily_counts.select(
        date_add(F.min("arrival_date"), 7 * weeks)
    ).scalar()
    group_cols = ["destination_country"]
    return (
        with_weekday_median(
            daily_counts, group_cols, "arrival_date", "legs", weeks, "usual_legs"
        )
        .filter((col("legs") >= min_legs) & (col("legs") > factor * col("usual_legs")))
        .filter(col("arrival_date") >= first_eligible_date)
    )


def destination_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adult, child and infant leg counts and mean age per destination country and season.

    Helps distinguish family from business destinations. The mean excludes out-of-range ages.
    """
    return summarize_demographics(*read_tables(spark, data_dir, "bookings", "airports"))


def destination_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct passenger counts by country, season and weekday, with all subtotals.

    Distinct counts are not additive: a repeat passenger counts once per subtotal, so subtotals
    cannot be summed from the finer-grained rows.
    """
    return build_passenger_cube(*read_tables(spark, data_dir, "bookings", "airports"))


def rolling_destination_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling 28-day distinct passenger counts per country.

    A window of four full weeks smooths out weekly seasonality and shows the trend.
    """
    return count_rolling_visitors(*read_tables(spark, data_dir, "bookings", "airports"))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a country's arrivals far exceed its baseline for that weekday.

    A spike may indicate an event that warrants extra capacity next time, or an error in the feed.
    """
    return detect_demand_spikes(*read_tables(spark, data_dir, "bookings", "airports"))
