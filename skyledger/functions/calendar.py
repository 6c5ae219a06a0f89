"""Calendar attributes derived from a date. All expressions return null for a null date."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, trunc, weekday, year

# Meteorological seasons of the northern hemisphere, with their months.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def season(day: Column | str) -> Column:
    """Return the season name for the date's month."""
    season_by_month = {
        month: name for name, months in SEASON_MONTHS.items() for month in months
    }
    return get(
        lit([season_by_month[month] for month in range(1, 13)]), F.month(day) - 1
    )


def weekday_name(day: Column | str) -> Column:
    """Return the full English weekday name, regardless of locale."""
    return get(lit(WEEKDAYS), weekday(day))


def season_and_weekday(day: Column | str) -> dict[str, Column]:
    """Return the `season` and `day_of_week` columns used as grouping keys in reports."""
    return {"season": season(day), "day_of_week": weekday_name(day)}


def month_start(day: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return months since year 0, so subtraction gives a difference in calendar months."""
    return year(day) * 12 + F.month(day) - 1
