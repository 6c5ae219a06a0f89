"""Logistic regression model for the cancellation probability of a new booking.

Features use only what is known at a passenger-flight's first event: lead time, carrier, initial
status and passenger type. Categorical features are hashed, so no vocabulary has to be collected
and unseen carriers need no special handling.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log1p,
    struct,
)

from skyledger.domain.bookings import (
    CANCELLED,
    filter_valid_event_times,
    get_status_flags,
    with_instants,
)
from skyledger.functions.basic import all_present
from skyledger.functions.times import DAY, start_of_day_instant
from skyledger.schemas import PASSENGER_FLIGHT_COLUMNS
from skyledger.sources.tables import read_table
from skyledger.workspace import materialize, make_unique_path

FIRST_SCORED_DEPARTURE = date(2019, 7, 1)

FEATURES = [
    "log_lead",
    "lead_class",
    "operating_airline",
    "first_status",
    "passenger_type",
]


def build_labelled_examples(bookings: DataFrame) -> DataFrame:
    """Return `departs`, features and a `cancelled` label per passenger-flight with valid times."""
    first_event = F.min(struct("event_at", "booking_status", "passenger_type"))
    state = get_status_flags(
        filter_valid_event_times(bookings), CANCELLED, first=first_event
    )
    flights = with_instants(state, departs="departure_datetime").filter(
        all_present("departs")
    )
    log_lead = log1p(greatest((col("departs") - col("first.event_at")) / DAY, lit(0)))
    return flights.select(
        *PASSENGER_FLIGHT_COLUMNS,
        "departs",
        log_lead.alias("log_lead"),
        floor(log_lead).cast("string").alias("lead_class"),
        col("first.booking_status").alias("first_status"),
        "first.passenger_type",
        col("in_status").alias("cancelled"),
    )


def predict_cancellation_risk(
    bookings: DataFrame, cutoff: int, model_path: str
) -> DataFrame:
    """Train on departures before the `cutoff` instant and predict `risk` for the rest.

    The model is saved to `model_path`, which must not already exist. If the training set lacks
    either class, no model is fitted and every row gets the same smoothed cancellation rate.
    """
    examples = materialize(build_labelled_examples(bookings))
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=1 << 12
    )
    is_train = col("departs") < cutoff
    train_df = examples.filter(is_train).withColumn(
        "label", col("cancelled").cast("double")
    )
    test_df = examples.filter(~is_train)

    num_train, num_cancelled = train_df.select(
        count("*"), count_if("cancelled")
    ).first()
    if 0 < num_cancelled < num_train:
        # Regularisation acts as a fixed prior: it shrinks rare categories, less so with more data.
        estimator = LogisticRegression(regParam=20 / num_train, maxIter=50, tol=1e-4)
        estimator.fit(hasher.transform(train_df)).save(model_path)
        # Reload: a newly fitted model references the session, which cannot be sent to executors.
        test_df = LogisticRegressionModel.load(model_path).transform(
            hasher.transform(test_df)
        )
        risk = vector_to_array("probability")[1]
    else:
        risk = lit((num_cancelled + 1) / (num_train + 2))
    return test_df.select(*PASSENGER_FLIGHT_COLUMNS, "cancelled", risk.alias("risk"))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation risk and actual outcome of each booking departing from July 2019.

    The model is trained on earlier departures only. Summing the risks for a flight gives the
    number of seats that can be overbooked.
    """
    bookings = read_table(spark, data_dir, "bookings")
    model_path = make_unique_path(spark, "cancellation-model")
    return predict_cancellation_risk(
        bookings, start_of_day_instant(FIRST_SCORED_DEPARTURE), model_path
    )
