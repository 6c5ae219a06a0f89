"""Forecast weekly arrivals per country from level, trend and annual seasonality.

The model is a ridge regression on the square roots of all weekly counts. The transform stabilises
the variance and dampens one-off spikes. Weights decay exponentially with age, and weeks with no
legs in any country are treated as missing, so outlier dates in distant years do not distort the
fit. All countries share the same design matrix, so each needs only four weighted sums.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    cos,
    count,
    date_add,
    date_diff,
    greatest,
    lit,
    posexplode,
    sin,
    sqrt,
    when,
    zip_with,
)

from skyledger.domain.airports import with_destination_country
from skyledger.domain.bookings import dated_legs
from skyledger.functions.basic import all_present, floor_div
from skyledger.sources.tables import read_tables
from skyledger.workspace import materialize

FIRST_FORECAST_WEEK = date(2019, 12, 2)

WEEKS_PER_YEAR = 365.25 / 7
HALF_LIFE_WEEKS = 2 * WEEKS_PER_YEAR
RIDGE_PENALTY = 5.0


def _regression_terms(week: Column) -> list[Column]:
    years = week / WEEKS_PER_YEAR
    return [lit(1.0), years, sin(math.tau * years), cos(math.tau * years)]


def _weighted_sums(week: Column, value: Column) -> list[Column]:
    """Sum each regression term times `value` over past weeks, with exponential decay."""
    weight = when(week < 0, F.pow(2, week / HALF_LIFE_WEEKS)).otherwise(0)
    return [F.sum(weight * term * value) for term in _regression_terms(week)]


def _build_solver_matrix(weeks: DataFrame) -> np.ndarray:
    """Invert the regularised Gram matrix to map a country's weighted sums to its coefficients."""
    week = col("week")
    products = weeks.select(
        *(array(*_weighted_sums(week, term)) for term in _regression_terms(week))
    )
    gram = np.nan_to_num(np.array(products.first(), float))
    return np.linalg.pinv(
        gram + np.diag([0, RIDGE_PENALTY, RIDGE_PENALTY, RIDGE_PENALTY])
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda a, b: a + b
    )


def forecast_arrivals(
    bookings: DataFrame, airports: DataFrame, first_week: date, horizon: int = 12
) -> DataFrame:
    """Return actual and forecast leg counts over `horizon` weeks for each country with history."""
    week, legs = col("week"), col("legs")
    arrivals = with_destination_country(dated_legs(bookings), airports)
    weekly_counts = materialize(
        arrivals.withColumn(
            "week", floor_div(date_diff("arrival_date", lit(first_week)), 7)
        )
        .filter(all_present("destination_country") & (week < horizon))
        .groupBy("destination_country", "week")
        .agg(count("*").alias("legs"))
    )
    actuals = (
        F.sum(when(week == offset, legs).otherwise(0)) for offset in range(horizon)
    )
    country_stats = weekly_counts.groupBy("destination_country").agg(
        F.min(week).alias("since"),
        array(*_weighted_sums(week, sqrt(legs))).alias("sums"),
        array(*actuals).alias("actual"),
    )
    solver = _build_solver_matrix(weekly_counts.select(week).distinct())
    coefficients = array(*(_dot(lit(row), col("sums")) for row in solver))
    sqrt_forecast = greatest(
        _dot(coefficients, array(*_regression_terms(week))), lit(0.0)
    )
    return (
        country_stats.filter(col("since") < 0)
        .select("*", posexplode("actual").alias("week", "actual_legs"))
        .select(
            "destination_country",
            date_add(lit(first_week), 7 * week).alias("week_start"),
            "actual_legs",
            (sqrt_forecast**2).alias("forecast_legs"),
        )
    )


def destination_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual arrivals per country for twelve weeks from December 2019.

    The model is fitted on earlier weeks only, so comparing the two columns serves as a backtest.
    """
    bookings, airports = read_tables(spark, data_dir, "bookings", "airports")
    return forecast_arrivals(bookings, airports, FIRST_FORECAST_WEEK)
