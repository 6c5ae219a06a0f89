"""Impute durations of flights with unparseable arrival times by linear regression on distance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, regr_slope, when

from skyledger.domain.airports import with_distance
from skyledger.domain.bookings import with_instants
from skyledger.functions.basic import all_present
from skyledger.functions.times import MINUTE
from skyledger.schemas import FLIGHT_COLUMNS
from skyledger.sources.tables import read_tables
from skyledger.workspace import materialize

# Treat distances within this tolerance as equal to avoid fitting a slope to floating-point noise.
_DISTANCE_TOLERANCE_KM = 1e-6


def _fit_duration_regression(flights: DataFrame) -> Column:
    """Fit least squares on known durations and return the prediction, or null if there are none."""
    distance = col("distance_km")
    minutes = col("minutes")
    has_variance = F.max(distance) - F.min(distance) > _DISTANCE_TOLERANCE_KM
    slope = when(has_variance, regr_slope(minutes, distance)).otherwise(0.0)
    stats = (
        flights.filter(minutes > 0).select(avg(distance), avg(minutes), slope).first()
    )
    mean_distance, mean_minutes, fitted_slope = (
        lit(value).cast("double") for value in stats
    )
    return mean_minutes + fitted_slope * (distance - mean_distance)


def estimate_durations(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Return distance and estimated minutes for each flight seen with an unparseable arrival."""
    schedules = (
        bookings.filter(col("origin_airport") != col("destination_airport"))
        .select(*FLIGHT_COLUMNS, "arrival_datetime")
        .distinct()
    )
    parsed = with_instants(
        schedules, departs="departure_datetime", arrives="arrival_datetime"
    )
    minutes = (col("arrives") - col("departs")) / MINUTE
    flights = materialize(
        with_distance(parsed, airports)
        .filter(all_present("departs", "distance_km"))
        .select(*FLIGHT_COLUMNS, "distance_km", minutes.alias("minutes"))
    )
    missing_durations = (
        flights.filter(col("minutes").isNull()).drop("minutes").distinct()
    )
    return missing_durations.withColumn(
        "estimated_minutes", _fit_duration_regression(flights)
    )


def estimate_missing_flight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate flight duration from distance where the arrival time cannot be parsed.

    Adding the estimate to the departure time gives an arrival time for bookings that reports
    would otherwise drop.
    """
    return estimate_durations(*read_tables(spark, data_dir, "bookings", "airports"))
