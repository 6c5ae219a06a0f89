"""Graph analyses of the route network derived from confirmed bookings.

Bookings are aggregated once into route or flight edges, which the graph algorithms iterate over.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from skyledger.domain.airports import get_country_airport_codes
from skyledger.domain.bookings import (
    MIN_CONNECTING_TIME,
    get_confirmed_legs,
    timed_legs,
)
from skyledger.functions.times import (
    MINUTE,
    start_of_day_instant,
    instant_to_utc_timestamp,
)
from skyledger.operators.graph.communities import modularity_communities
from skyledger.operators.graph.pagerank import pagerank
from skyledger.operators.graph.paths import propagate_min_labels
from skyledger.parameters import HOME_MARKET
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import materialize

FIRST_TRAVEL_DAY = date(2019, 7, 1)

_EDGE_COLUMN_MAPPING = {"origin_airport": "source", "destination_airport": "target"}


def compute_passenger_flows(bookings: DataFrame) -> DataFrame:
    """Return directed edges between different airports, weighted by confirmed leg count."""
    legs = get_confirmed_legs(
        bookings.filter(col("origin_airport") != col("destination_airport"))
    )
    routes = legs.withColumnsRenamed(_EDGE_COLUMN_MAPPING).groupBy("source", "target")
    return routes.agg(count("*").alias("weight"))


def compute_airport_pagerank(bookings: DataFrame) -> DataFrame:
    """Compute each airport's PageRank in the passenger flow graph. Scores sum to 1."""
    return pagerank(compute_passenger_flows(bookings)).toDF("airport", "score")


def detect_airport_communities(
    bookings: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Return each airport's community and its total inbound and outbound legs.

    The community ID is the minimum airport code in the community.
    """
    communities = modularity_communities(compute_passenger_flows(bookings), resolution)
    return communities.select(
        col("node").alias("airport"),
        col("group").alias("community_id"),
        col("size").alias("community_size"),
        col("volume").alias("legs"),
    )


def find_shortest_routes(
    bookings: DataFrame, airports: DataFrame, country: str = HOME_MARKET.origin_country
) -> DataFrame:
    """Find the minimum flight count and flying time from `country` to each airport.

    Both are null for unreachable airports. Each route uses the duration of its fastest leg,
    ignoring timetables and carriers.
    """
    legs = timed_legs(bookings).withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    min_duration = F.min(col("arrives") - col("departs")).alias("duration")
    routes = materialize(legs.groupBy("source", "target").agg(min_duration))
    source_nodes = get_country_airport_codes(airports, country).select(
        col("iata").alias("node"),
        lit(0).alias("flights"),
        lit(0).cast("long").alias("time"),
    )
    label_updates = {
        "flights": col("flights") + 1,
        "time": col("time") + col("duration"),
    }
    nodes = routes.select(explode(array("source", "target")).alias("node")).distinct()
    return nodes.join(
        propagate_min_labels(source_nodes, routes, label_updates), "node", "left"
    ).select(
        col("node").alias("airport"),
        col("flights").alias("fewest_flights"),
        (col("time") / MINUTE).alias("least_minutes"),
    )


def find_earliest_arrivals(
    bookings: DataFrame,
    airports: DataFrame,
    earliest_departure: int,
    country: str = HOME_MARKET.origin_country,
) -> DataFrame:
    """Find the earliest arrival at each airport reachable from `country` on booked flights.

    Only flights departing at or after `earliest_departure` are considered.
    """
    legs = (
        timed_legs(bookings)
        .filter(col("departs") >= earliest_departure)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    )
    flights = materialize(
        legs.groupBy("source", "target", "departs").agg(
            F.min("arrives").alias("arrives")
        )
    )
    source_nodes = get_country_airport_codes(airports, country).select(
        col("iata").alias("node"), lit(earliest_departure).cast("long").alias("ready")
    )
    label_updates = {"ready": col("arrives") + MIN_CONNECTING_TIME}
    reachable = propagate_min_labels(
        source_nodes, flights, label_updates, usable=col("departs") >= col("ready")
    )
    return reachable.join(source_nodes.select("node"), "node", "left_anti").select(
        col("node").alias("airport"),
        instant_to_utc_timestamp(col("ready") - MIN_CONNECTING_TIME).alias(
            "earliest_arrival"
        ),
    )


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by PageRank in the passenger flow graph.

    An airport's score reflects the importance of its feeder airports, not just its own traffic.
    """
    return compute_airport_pagerank(read_table(spark, data_dir, "bookings"))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of airports connected by heavy passenger traffic.

    A community has more internal legs than expected from its airports' traffic volumes, making it
    a natural sales region.
    """
    return detect_airport_communities(read_table(spark, data_dir, "bookings"))


def shortest_routes_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum flight count and flying time from the home country to each airport.

    This measures the country's connectivity. The two minimums may come from different paths.
    """
    return find_shortest_routes(*read_tables(spark, data_dir, "bookings", "airports"))


def earliest_arrivals_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival per airport, leaving the home country on or after 1 July 2019.

    Unlike the shortest routes, this respects the timetable and a 45-minute minimum connecting time.
    """
    bookings, airports = read_tables(spark, data_dir, "bookings", "airports")
    return find_earliest_arrivals(
        bookings, airports, start_of_day_instant(FIRST_TRAVEL_DAY)
    )
