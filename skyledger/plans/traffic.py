"""Route, carrier and airport traffic metrics, measured in confirmed legs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    hour,
    inline,
    lit,
    rank,
    struct,
    try_divide,
    when,
    year,
)

from skyledger.domain.airports import (
    build_airport_lookup,
    with_airport_attributes,
    with_destination_country,
    with_distance,
    with_origin_country,
)
from skyledger.domain.bookings import (
    get_confirmed_legs,
    dated_legs,
    timed_legs,
    with_instants,
)
from skyledger.functions.basic import all_present, floor_div
from skyledger.functions.calendar import month_number, month_start, weekday_name
from skyledger.functions.times import (
    DAY,
    parse_instant,
    local_time,
    instant_to_utc_date,
    instant_to_utc_timestamp,
)
from skyledger.operators.proximity import sum_within_radius
from skyledger.operators.ranking import top_per_group
from skyledger.operators.sequences import merge_spans
from skyledger.operators.timeline import Timeline, running_sum, apply_over_timeline
from skyledger.schemas import ROUTE_COLUMNS
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import materialize


def compute_monthly_yoy_growth(bookings: DataFrame) -> DataFrame:
    """Compute year-over-year growth in each route's monthly leg count."""
    monthly_counts = (
        dated_legs(bookings.filter(all_present(*ROUTE_COLUMNS)))
        .groupBy(*ROUTE_COLUMNS, month_start("arrival_date").alias("arrival_month"))
        .agg(count("*").alias("legs"))
    )
    route_window = Window.partitionBy(ROUTE_COLUMNS).orderBy(
        month_number("arrival_month")
    )
    prior_year_legs = coalesce(
        F.sum("legs").over(route_window.rangeBetween(-12, -12)), lit(0)
    )
    yoy_counts = monthly_counts.withColumn("legs_year_before", prior_year_legs)
    return yoy_counts.withColumn(
        "growth_factor", try_divide("legs", "legs_year_before")
    )


def find_service_periods(bookings: DataFrame, max_gap_days: int = 56) -> DataFrame:
    """Find the periods in which each carrier operated each route, by UTC departure date.

    A gap longer than `max_gap_days` ends a period, so a seasonal route has one period per year.
    Legs are pre-aggregated by day, which keeps the row count low even for the busiest route.
    """
    service_keys = ["operating_airline", *ROUTE_COLUMNS]
    legs = get_confirmed_legs(bookings.filter(all_present(*service_keys)))
    daily_counts = (
        with_instants(legs, departs="departure_datetime")
        .filter(all_present("departs"))
        .groupBy(*service_keys, floor_div("departs", DAY).alias("first"))
        .agg(count("*").alias("legs"))
        .withColumn("last", col("first"))
    )
    periods = merge_spans(
        Timeline(service_keys, "first"), daily_counts, "last", "legs", max_gap_days
    )
    bounds = (
        instant_to_utc_date(col(bound) * DAY).alias(f"{bound}_day")
        for bound in ("first", "last")
    )
    return periods.select(*service_keys, *bounds, "legs")


def compute_market_shares(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute carrier shares, carrier ranks and the Herfindahl index per country pair and year."""
    legs = dated_legs(bookings.filter(all_present("operating_airline")))
    legs = with_destination_country(with_origin_country(legs, airports), airports)
    market_keys = ["origin_country", "destination_country", "arrival_year"]
    market_window = Window.partitionBy(market_keys)
    return (
        legs.withColumn("arrival_year", year("arrival_date"))
        .groupBy(*market_keys, "operating_airline")
        .agg(count("*").alias("legs"))
        .withColumn("market_share", col("legs") / F.sum("legs").over(market_window))
        .withColumn("carrier_rank", rank().over(market_window.orderBy(desc("legs"))))
        .withColumn(
            "concentration", F.sum(col("market_share") ** 2).over(market_window)
        )
    )


def compute_distance_flown(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Sum great-circle kilometres per carrier and month for legs with coordinates for both airports."""
    group_keys = ["operating_airline", "arrival_month"]
    legs = dated_legs(bookings).withColumn("arrival_month", month_start("arrival_date"))
    routes = with_distance(legs.groupBy(*group_keys, *ROUTE_COLUMNS).count(), airports)
    leg_count = col("count")
    distance = col("distance_km")
    return routes.groupBy(group_keys).agg(
        F.sum(leg_count).alias("legs"),
        F.sum(when(distance.isNotNull(), leg_count).otherwise(0)).alias(
            "measured_legs"
        ),
        coalesce(F.sum(leg_count * distance), lit(0.0)).alias("passenger_km"),
    )


def count_hourly_movements(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Count departing and arriving legs per airport, local weekday and hour.

    Airports without a valid time zone fall back to UTC.
    """
    movement_structs = [
        struct(
            col(airport_col).alias("airport"),
            parse_instant(time_col).alias("at"),
            lit(is_departure).alias("out"),
        )
        for airport_col, time_col, is_departure in [
            ("origin_airport", "departure_datetime", True),
            ("destination_airport", "arrival_datetime", False),
        ]
    ]
    legs = get_confirmed_legs(bookings, "arrival_datetime")
    movements = legs.select(inline(array(*movement_structs))).filter(
        all_present("airport", "at")
    )
    movements_with_zone = with_airport_attributes(
        movements, "airport", airports, zone="zone"
    )
    return (
        movements_with_zone.withColumn(
            "local", local_time("at", coalesce("zone", lit("UTC")))
        )
        .groupBy(
            "airport",
            weekday_name(col("local").cast("date")).alias("day_of_week"),
            hour("local").alias("local_hour"),
        )
        .agg(
            count_if("out").alias("departing"), count_if(~col("out")).alias("arriving")
        )
    )


def compute_catchment_demand(
    bookings: DataFrame, airports: DataFrame, radius_km: float = 150
) -> DataFrame:
    """Count each airport's neighbours, its own arriving legs and those of its catchment area.

    The catchment area covers the airport and its neighbours within `radius_km`. Airports without
    coordinates are excluded.
    """
    arrivals = get_confirmed_legs(bookings).groupBy(
        col("destination_airport").alias("iata")
    )
    geocoded = (
        build_airport_lookup(airports)
        .filter(all_present("position"))
        .select("iata", "position")
    )
    airport_demand = geocoded.join(
        arrivals.agg(count("*").alias("own_legs")), "iata", "left"
    )
    airport_demand = materialize(
        airport_demand.fillna({"own_legs": 0}).withColumn("one", lit(1))
    )
    catchments = sum_within_radius(
        airport_demand, radius_km, members="one", catchment_legs="own_legs"
    )
    neighbour_count = (col("members") - 1).alias("neighbours")
    return catchments.select("iata", neighbour_count, "own_legs", "catchment_legs")


def find_airborne_peaks(bookings: DataFrame) -> DataFrame:
    """Find the peak number of concurrent airborne legs per carrier and UTC day.

    Concurrency is evaluated at departure times. `peak_at` is the first one to reach the peak.
    """
    legs = timed_legs(bookings, ["operating_airline"])
    deltas = array(
        struct(col("departs").alias("at"), lit(1).alias("step")),
        struct(col("arrives").alias("at"), lit(-1).alias("step")),
    )
    net_changes = materialize(
        legs.select("operating_airline", inline(deltas))
        .groupBy("operating_airline", "at")
        .agg(
            F.sum("step").alias("change"), F.max(col("step") == 1).alias("is_departure")
        )
    )

    def count_airborne_at_departures(timeline: Timeline, df: DataFrame) -> DataFrame:
        return timeline.scan(df, peak_legs=running_sum("change")).filter("is_departure")

    airborne = apply_over_timeline(
        net_changes, ["operating_airline"], "at", count_airborne_at_departures
    )
    airborne = airborne.withColumn("flight_day", instant_to_utc_date("at"))
    group_keys = ["operating_airline", "flight_day"]
    peaks = top_per_group(airborne, group_keys, "peak_legs", ["at"])
    return peaks.select(
        *group_keys, "peak_legs", instant_to_utc_timestamp("at").alias("peak_at")
    )


def route_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's monthly traffic with the same month of the previous year.

    This controls for seasonality. `growth_factor` is null if the prior-year month had no legs.
    """
    return compute_monthly_yoy_growth(read_table(spark, data_dir, "bookings"))


def route_service_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer from bookings when each carrier started, suspended and ended service on each route."""
    return find_service_periods(read_table(spark, data_dir, "bookings"))


def carrier_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's share of every country-to-country market per year.

    A `concentration` near 1 indicates a market dominated by a single carrier.
    """
    return compute_market_shares(*read_tables(spark, data_dir, "bookings", "airports"))


def passenger_kilometres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance flown by each carrier's confirmed passengers per month.

    This is the standard measure of airline size. `measured_legs` shows coverage: the number of legs
    with a known distance.
    """
    return compute_distance_flown(*read_tables(spark, data_dir, "bookings", "airports"))


def airport_hourly_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departing and arriving passengers per airport by local weekday and hour, for staffing."""
    return count_hourly_movements(*read_tables(spark, data_dir, "bookings", "airports"))


def airport_catchment_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand for each airport and for its 150 km catchment area.

    Passengers choose among nearby airports, so catchment demand is a better indicator for a new
    route than a single airport's demand.
    """
    return compute_catchment_demand(
        *read_tables(spark, data_dir, "bookings", "airports")
    )


def peak_passengers_airborne(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's daily peak of concurrent airborne passengers.

    This is a lower bound on the number of seats that the fleet needed that day.
    """
    return find_airborne_peaks(read_table(spark, data_dir, "bookings"))
