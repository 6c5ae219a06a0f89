"""K-means passenger segmentation on travel frequency, booking lead time and weekend share."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    log1p,
    stddev_pop,
    weekday,
    when,
)

from skyledger.domain.bookings import CONFIRMED, get_status_with_lead_time
from skyledger.functions.basic import all_present
from skyledger.functions.times import DAY, instant_to_utc_date
from skyledger.sources.tables import read_table
from skyledger.workspace import materialize

FEATURES = ["log_legs", "mean_log_lead", "weekend_share"]


def build_travel_features(bookings: DataFrame) -> DataFrame:
    """Compute the three features per passenger from confirmed legs booked before departure."""
    state = get_status_with_lead_time(
        bookings.filter(all_present("passenger_uci")), CONFIRMED
    )
    is_weekend = weekday(instant_to_utc_date("departs")) >= 5
    return (
        state.filter(col("in_status") & (col("lead") >= 0))
        .groupBy("passenger_uci")
        .agg(
            log(count("*")).alias("log_legs"),
            avg(log1p(col("lead") / DAY)).alias("mean_log_lead"),
            avg(is_weekend.cast("int")).alias("weekend_share"),
        )
    )


def _standardise_features(features_df: DataFrame) -> list[Column]:
    """Scale the features to zero mean and unit variance, dropping any that are constant."""
    aggs = (when(F.min(f) < F.max(f), array(avg(f), stddev_pop(f))) for f in FEATURES)
    feature_stats = zip(FEATURES, features_df.select(*aggs).first())
    return [
        (col(feature) - stats[0]) / stats[1]
        for feature, stats in feature_stats
        if stats
    ]


def segment_passengers(
    bookings: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each passenger's features and `segment` from the lowest-cost seeded k-means run."""
    features_df = materialize(build_travel_features(bookings))
    scaled_columns = _standardise_features(features_df)
    if not scaled_columns:
        return features_df.withColumn("segment", lit(0))
    train_df = features_df.withColumn(
        "features", array_to_vector(array(*scaled_columns))
    )
    models = (
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        ).fit(train_df)
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(train_df).drop("features")


def passenger_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster passengers into five segments with similar travel behaviour.

    Segment ids are arbitrary; average the three features per segment to interpret them.
    """
    return segment_passengers(read_table(spark, data_dir, "bookings"))
