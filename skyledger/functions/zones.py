"""Time zone ID validation, since a single unknown ID fails the entire Spark job."""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array_contains, lit, split, when

from skyledger.functions.basic import as_column

# IANA IDs that Spark resolves but Java's getAvailableZoneIds() omits.
_UNLISTED_IDS = ["EST", "GMT+0", "GMT-0", "HST", "MST"]


@cache
def _zone_ids() -> str:
    """Return the IANA zone IDs supported by Spark's JVM as a comma-separated string."""
    java = SparkSession.active()._jvm.java
    available_ids = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    iana_ids = [zone for zone in available_ids if not zone.startswith("SystemV/")]
    return ",".join(sorted({*iana_ids, *_UNLISTED_IDS}))


def valid_zone(zone: Column | str) -> Column:
    """Return `zone` if it is an exact IANA ID, else null. Apply to the airport side of a join."""
    zone = as_column(zone)
    return when(array_contains(split(lit(_zone_ids()), ","), zone), zone)
