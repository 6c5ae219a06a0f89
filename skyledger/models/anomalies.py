"""Anomaly scores for booking behaviour, used to prioritise revenue protection reviews.

Three behaviours are measured as a fraction of a passenger's bookings:

- `cancelling`: the booking is currently cancelled.
- `churning`: it was cancelled and later reinstated.
- `hoarding`: it is confirmed but overlaps another of the passenger's confirmed flights.

Each rate is compared with the baseline across all passengers using a likelihood-ratio test, so two
cancellations out of two score low while forty out of fifty score high. A fourth signal, `volume`,
measures how far the log booking count is above the mean. All four are in standard deviations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    lit,
    log,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from skyledger.domain.bookings import (
    CANCELLED,
    CONFIRMED,
    current_state,
    has_status,
    with_flight_times,
)
from skyledger.functions.basic import all_present, holds
from skyledger.operators.sequences import count_overlaps
from skyledger.operators.timeline import Timeline, apply_over_timeline
from skyledger.schemas import PASSENGER_FLIGHT_COLUMNS
from skyledger.sources.tables import read_table
from skyledger.workspace import materialize

# Maps each behaviour to the column that counts a passenger's matching bookings.
BEHAVIOUR_COUNT_COLUMNS = {
    "cancelling": "cancelled",
    "churning": "reinstated",
    "hoarding": "overlapping",
}


def _count_overlapping_legs(timeline: Timeline, state: DataFrame) -> DataFrame:
    legs = with_flight_times(state.filter(has_status(CONFIRMED)))
    return count_overlaps(
        timeline, legs, PASSENGER_FLIGHT_COLUMNS, "departs", "arrives"
    )


def summarize_booking_behaviour(bookings: DataFrame) -> DataFrame:
    """Count each passenger's flights, in total and per behaviour."""
    flights = bookings.filter(all_present(*PASSENGER_FLIGHT_COLUMNS))
    is_cancelled = holds(has_status(CANCELLED))
    state = materialize(
        current_state(flights, "arrival_datetime", was_cancelled=F.max(is_cancelled))
    )
    overlap_counts = (
        apply_over_timeline(state, ["passenger_uci"], "at", _count_overlapping_legs)
        .groupBy("passenger_uci")
        .agg(count_if(col("overlaps") > 0).alias("overlapping"))
    )
    totals = state.groupBy("passenger_uci").agg(
        F.count("*").alias("passenger_flights"),
        count_if(is_cancelled).alias("cancelled"),
        count_if(col("was_cancelled") & has_status(CONFIRMED)).alias("reinstated"),
    )
    return totals.join(overlap_counts, "passenger_uci", "left").fillna(
        {"overlapping": 0}
    )


def _one_sided_deviance_residual(
    observed: Column, trials: Column, baseline: float | None
) -> Column:
    """Return the square root of the binomial deviance if the rate exceeds `baseline`, else 0."""
    if baseline is None or not 0 < baseline < 1:
        return lit(0.0)

    def term(count: Column, rate: float) -> Column:
        return when(count > 0, count * log(count / (trials * rate))).otherwise(0.0)

    deviance = F.abs(
        2 * (term(observed, baseline) + term(trials - observed, 1 - baseline))
    )
    return when(observed > trials * baseline, sqrt(deviance)).otherwise(0.0)


def score_passengers(bookings: DataFrame) -> DataFrame:
    """Return each passenger's behaviour counts, non-negative anomaly `score` and `main_reason`."""
    behaviour = materialize(summarize_booking_behaviour(bookings))
    num_flights = col("passenger_flights")
    # Weight passengers equally so that one high-volume passenger cannot dominate the baseline.
    baseline = behaviour.select(
        avg(log(num_flights)).alias("log_size"),
        stddev_pop(log(num_flights)).alias("spread"),
        *(
            avg(col(column) / num_flights).alias(name)
            for name, column in BEHAVIOUR_COUNT_COLUMNS.items()
        ),
    ).first()
    signals = {
        name: _one_sided_deviance_residual(col(column), num_flights, baseline[name])
        for name, column in BEHAVIOUR_COUNT_COLUMNS.items()
    }
    z_score = try_divide(
        log(num_flights) - lit(baseline.log_size), lit(baseline.spread)
    )
    signals["volume"] = greatest(z_score, lit(0.0))

    score = sqrt(sum(col(name) ** 2 for name in signals))
    reasons = [
        struct(col(name).alias("size"), lit(name).alias("name")) for name in signals
    ]
    return behaviour.withColumns(signals).select(
        *behaviour.columns,
        score.alias("score"),
        when(score > 0, greatest(*reasons)["name"]).alias("main_reason"),
    )


def unusual_booking_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each passenger for seat hoarding, churning, cancellations and booking volume.

    A high score warrants review but does not prove abuse: agencies and crews also score high.
    """
    return score_passengers(read_table(spark, data_dir, "bookings"))
