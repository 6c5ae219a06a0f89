"""Geometry on a spherical Earth. A position is a struct of `lat` and `lon` in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from skyledger.functions.basic import as_column

EARTH_RADIUS_KM = 6371.0


def _to_radians(position: Column | str) -> tuple[Column, Column]:
    position = as_column(position)
    return radians(position["lat"]), radians(position["lon"])


def great_circle_km(origin: Column | str, destination: Column | str) -> Column:
    """Return the haversine distance in km; null if either position is null."""
    (lat1, lon1), (lat2, lon2) = _to_radians(origin), _to_radians(destination)
    lon_term = cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    haversine = sin((lat2 - lat1) / 2) ** 2 + lon_term
    # Clamp to 1, since floating-point error can push the sum above it for antipodal points.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(position: Column | str) -> list[Column]:
    """Return Earth-centered Cartesian coordinates in km.

    These have no discontinuity at the poles or the antimeridian.
    """
    lat, lon = _to_radians(position)
    unit_vector = [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]
    return [EARTH_RADIUS_KM * component for component in unit_vector]
