"""Geospatial distance joins between tables with a non-null `position`.

Positions are deduplicated first, so co-located rows cost no more than one. Space is divided into
a 3D grid with cells as wide as the radius, and an equi-join compares each position only with those
in the same or adjacent cells. This finds every neighbour, including across the poles and the date
line.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, struct

from skyledger.functions.geo import cartesian_km, great_circle_km

_AXES = ["_x", "_y", "_z"]


def _join_within_radius(
    points: DataFrame, candidates: DataFrame, radius_km: float
) -> DataFrame:
    """Join each distinct `position` to the `candidates` within the radius, adding `distance_km`."""
    if not 0 < radius_km < math.inf:
        raise ValueError(f"the radius must be positive, not {radius_km}")
    grid_cell = {
        name: floor(axis / radius_km)
        for name, axis in zip(_AXES, cartesian_km("position"))
    }
    by_cell = candidates.withColumns(grid_cell).withColumnRenamed("position", "_other")
    for axis in _AXES:
        by_cell = by_cell.withColumn(
            axis, explode(sequence(col(axis) - 1, col(axis) + 1))
        )
    return (
        points.select("position")
        .distinct()
        .withColumns(grid_cell)
        .join(by_cell, _AXES)
        .withColumn("distance_km", great_circle_km("position", "_other"))
        .filter(col("distance_km") <= radius_km)
    )


def sum_within_radius(points: DataFrame, radius_km: float, **totals: str) -> DataFrame:
    """Add `totals` (output name = column), summed within each point's radius, including itself."""
    position_sums = (F.sum(source).alias(name) for name, source in totals.items())
    nearby = _join_within_radius(
        points, points.groupBy("position").agg(*position_sums), radius_km
    )
    sums = nearby.groupBy("position").agg(*(F.sum(name).alias(name) for name in totals))
    return points.join(sums, "position")


def find_nearest_within_radius(
    points: DataFrame, candidates: DataFrame, value_col: str, radius_km: float
) -> DataFrame:
    """Add `distance_km` and `value_col` of the nearest candidate within the radius, or nulls.

    Ties in distance are broken by the smallest value.
    """
    by_position = candidates.groupBy("position").agg(F.min(value_col).alias(value_col))
    best_match = F.min(struct("distance_km", value_col)).alias("_best")
    nearest = (
        _join_within_radius(points, by_position, radius_km)
        .groupBy("position")
        .agg(best_match)
    )
    return points.join(nearest.select("position", "_best.*"), "position", "left")
