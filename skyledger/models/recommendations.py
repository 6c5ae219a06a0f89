"""Destination recommendations using item-based collaborative filtering on visit sequences.

A passenger's destinations are ordered by first visit and each is paired with the previous two, so
the number of pairs grows linearly rather than quadratically. Two destinations have an affinity if
they co-occur significantly more often than their popularity predicts. A destination's score for a
passenger is its share of all visits plus its mean affinity with the passenger's past destinations.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_remove,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from skyledger.domain.bookings import CONFIRMED, get_status_flags, with_instants
from skyledger.functions.basic import all_present
from skyledger.functions.times import start_of_day_instant
from skyledger.operators.joins import join_lookup
from skyledger.sources.tables import read_table
from skyledger.workspace import materialize

HISTORY_CUTOFF_DATE = date(2019, 7, 1)

# The most visited airports are mostly hubs, where passengers only change planes.
NUM_HUBS = 10
# Shrinks affinities with little support: a destination with this many co-occurrences has them halved.
SHRINKAGE = 400

_AIRPORT_COLUMN = "destination_airport"
_VISIT_KEY = ["passenger_uci", _AIRPORT_COLUMN]


def _get_first_visits(bookings: DataFrame, cutoff: int) -> DataFrame:
    events = with_instants(
        bookings.filter(all_present(*_VISIT_KEY)), departs="departure_datetime"
    )
    history = get_status_flags(
        events.filter(col("departs") < cutoff), CONFIRMED, departs=F.min("departs")
    )
    return (
        history.filter("in_status")
        .groupBy(_VISIT_KEY)
        .agg(F.min("departs").alias("departs"))
    )


def _rank_candidate_airports(visits: DataFrame) -> DataFrame:
    """Return each non-hub airport with its popularity rank (`place`) and `share` of visitors."""
    visitors = visits.groupBy("destination_airport").count()
    rank = (
        row_number().over(Window.orderBy(desc("count"), "destination_airport"))
        - NUM_HUBS
    )
    ranked = visitors.withColumn("place", rank).filter(col("place") > 0)
    share = col("count") / F.sum("count").over(Window.partitionBy())
    return ranked.select("destination_airport", "place", share.alias("share"))


def _build_visit_histories(visits: DataFrame, candidates: DataFrame) -> DataFrame:
    """Collect the ranks of each passenger's visited candidates as `places`, by first visit."""
    joined = join_lookup(
        visits, _AIRPORT_COLUMN, candidates, _AIRPORT_COLUMN, place="place"
    )
    sorted_visits = sort_array(
        collect_list(struct("departs", "destination_airport", "place"))
    )
    by_passenger = joined.filter(all_present("place")).groupBy("passenger_uci")
    return by_passenger.agg(sorted_visits["place"].alias("places"))


def _compute_item_similarities(
    histories: DataFrame, candidates: DataFrame
) -> DataFrame:
    """For each `visited` airport, collect the significantly co-occurring airports as `offers`."""
    visits = histories.select("places", posexplode("places").alias("stop", "place"))
    previous = array_compact(
        array(*(get("places", col("stop") - lag) for lag in (1, 2)))
    )
    pairs = visits.withColumn("visited", explode(previous))
    pair_columns = ["visited", "place"]
    cooccurrences = (
        pairs.select(pair_columns)
        .union(pairs.select(pair_columns[::-1]))
        .groupBy(pair_columns)
        .count()
        .withColumn("all_links", F.sum("count").over(Window.partitionBy("visited")))
    )
    expected = col("all_links") * col("share")
    excess = col("count") - expected
    affinity = (excess / (col("all_links") + SHRINKAGE)).alias("affinity")
    return (
        cooccurrences.join(candidates, "place")
        .filter(excess > 2 * sqrt(expected))
        .groupBy("visited")
        .agg(collect_list(struct("place", "share", affinity)).alias("offers"))
    )


def _select_top_candidates(items: Column, num_visited: Column, top_k: int) -> Column:
    """Aggregate scores per airport and keep the `top_k`, in one pass over the sorted array."""

    def make_entry(score: Column, item_id: Column) -> Column:
        return struct((-score).alias("demerit"), item_id.alias("place"))

    def update_top_k(acc: Column) -> Column:
        entry = make_entry(acc["score"], acc["place"])
        return F.slice(sort_array(array_append(acc["leaders"], entry)), 1, top_k)

    def make_state(item_id: Column, score: Column, top_items: Column) -> Column:
        return struct(
            item_id.alias("place"), score.alias("score"), top_items.alias("leaders")
        )

    def merge(acc: Column, item: Column) -> Column:
        is_same_item = item["place"] == acc["place"]
        running_score = when(is_same_item, acc["score"]).otherwise(item["share"])
        top_items = when(is_same_item, acc["leaders"]).otherwise(update_top_k(acc))
        return make_state(
            item["place"], running_score + item["affinity"] / num_visited, top_items
        )

    sentinel, min_score = lit(0), lit(-math.inf)
    initial = make_state(sentinel, min_score, array(make_entry(min_score, sentinel)))
    return array_remove(
        aggregate(sort_array(items), initial, merge, update_top_k)["place"], sentinel
    )


def _choices(
    profiles: DataFrame, neighbours: DataFrame, candidates: DataFrame, top_k: int
) -> DataFrame:
    """Return the `top_k` unvisited airports as `best` for each distinct set of `places`.

    An airport with no affinity is scored by its share alone, so only airports with an affinity and
    the most popular ones need scoring. Candidates are scored within their row to avoid a shuffle.
    """
    fallback_item = struct("place", "share", lit(0.0).alias("affinity"))
    by_popularity = candidates.select(sort_array(collect_list(fallback_item))).scalar()
    exploded = profiles.distinct().withColumn("visited", explode("places"))
    joined = join_lookup(exploded, "visited", neighbours, "visited", offers="offers")
    grouped = joined.groupBy("places").agg(
        flatten(collect_list("offers")).alias("offers")
    )
    num_visited = size("places")
    with_popular = grouped.withColumn(
        "popular", F.slice(by_popularity, 1, num_visited + top_k)
    )
    unvisited = F.filter(
        concat("offers", "popular"), lambda x: ~array_contains("places", x["place"])
    )
    return with_popular.select(
        "places", _select_top_candidates(unvisited, num_visited, top_k).alias("best")
    )


def recommend_destinations(
    bookings: DataFrame, cutoff: int, top_k: int = 5
) -> DataFrame:
    """Return the `top_k` airports that each passenger has not flown to, ranked by `choice_no`.

    Passengers with the same set of visited airports are scored once. Windows and arrays hold at
    most one entry per airport or airport pair, regardless of how often a passenger flies.
    """
    visits = materialize(_get_first_visits(bookings, cutoff))
    candidates = materialize(_rank_candidate_airports(visits))
    histories = materialize(_build_visit_histories(visits, candidates))
    neighbours = materialize(_compute_item_similarities(histories, candidates))
    profiles = histories.withColumn("places", sort_array("places"))
    top_items = _choices(profiles.select("places"), neighbours, candidates, top_k)
    ranked = profiles.join(materialize(top_items), "places").select(
        "passenger_uci", posexplode("best").alias("choice_no", "place")
    )
    recommendations = join_lookup(
        ranked, "place", candidates, "place", destination_airport="destination_airport"
    )
    return recommendations.withColumn("choice_no", col("choice_no") + 1).drop("place")


def next_destination_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new destinations per passenger, based on trips before July 2019.

    Hubs are never recommended, and passengers who have flown only to hubs get no recommendations.
    """
    return recommend_destinations(
        read_table(spark, data_dir, "bookings"),
        start_of_day_instant(HISTORY_CUTOFF_DATE),
    )
