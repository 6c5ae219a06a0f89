"""Airport lookups and enrichment by IATA code.

The airport table can have multiple rows per code, even with different countries. The top
destinations report joins each booking to every matching row. Other jobs need one row per code
and use the minimum valid value, which is deterministic regardless of row order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from skyledger.functions.basic import all_present
from skyledger.functions.calendar import season_and_weekday
from skyledger.functions.geo import great_circle_km
from skyledger.functions.times import parse_instant, local_time
from skyledger.functions.zones import valid_zone
from skyledger.operators.joins import join_lookup


def get_country_airport_codes(airports: DataFrame, country: str) -> DataFrame:
    """Return the non-null `iata` codes in a country, including duplicates."""
    return airports.filter((col("country") == country) & all_present("iata")).select(
        "iata"
    )


def get_airport_listings(airports: DataFrame) -> DataFrame:
    """Return distinct `iata`, `country` and `timezone_tz`, plus the validated time zone `zone`."""
    listings_df = airports.filter(all_present("iata")).select(
        "iata", "country", "timezone_tz"
    )
    return listings_df.distinct().withColumn("zone", valid_zone("timezone_tz"))


def build_airport_lookup(airports: DataFrame) -> DataFrame:
    """Return one row per `iata` with `country`, `zone` and `position` (null if no valid value)."""
    lat, lon = (col(name).cast("double").alias(name) for name in ("lat", "lon"))
    position = when((F.abs(lat) <= 90) & (F.abs(lon) <= 180), struct(lat, lon))
    return (
        airports.filter(all_present("iata"))
        .groupBy("iata")
        .agg(
            F.min("country").alias("country"),
            F.min(valid_zone("timezone_tz")).alias("zone"),
            F.min(position).alias("position"),
        )
    )


def with_airport_attributes(
    df: DataFrame, iata_col: str, airports: DataFrame, **attributes: str
) -> DataFrame:
    """Join airport attributes on `iata_col` without duplicating rows.

    `attributes` maps each output column name to `country`, `zone` or `position`.
    """
    return join_lookup(
        df, iata_col, build_airport_lookup(airports), "iata", **attributes
    )


def with_destination_country(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add `destination_country`; null if the airport code is unmatched or has no country."""
    return with_airport_attributes(
        df, "destination_airport", airports, destination_country="country"
    )


def with_origin_country(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add `origin_country`; null if the airport code is unmatched or has no country."""
    return with_airport_attributes(
        df, "origin_airport", airports, origin_country="country"
    )


def with_distance(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add `distance_km` from origin to destination; null if either lacks valid coordinates."""
    df = with_airport_attributes(df, "origin_airport", airports, _from="position")
    df = with_airport_attributes(df, "destination_airport", airports, _to="position")
    return df.withColumn("distance_km", great_circle_km("_from", "_to")).drop(
        "_from", "_to"
    )


def with_local_calendar(arrivals: DataFrame) -> DataFrame:
    """Add the arrival's `local_time` in `zone`, and its `local_date`, `season` and `day_of_week`.

    The date falls back to `arrival_date` if the arrival time is unparseable or `zone` is null.
    """
    local_date = coalesce(col("local_time").cast("date"), col("arrival_date"))
    return (
        arrivals.withColumn(
            "local_time", local_time(parse_instant("arrival_datetime"), "zone")
        )
        .withColumn("local_date", local_date)
        .withColumns(season_and_weekday("local_date"))
    )
