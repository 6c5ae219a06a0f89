"""Timestamp parsing and conversions between instants, UTC and local time.

An *instant* is a bigint of microseconds since 1970-01-01 UTC. Unlike Spark's timestamp arithmetic,
integer arithmetic ignores the session time zone, so results are the same in every session.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_from_unix_date,
    expr,
    length,
    lit,
    timestamp_add,
    unix_micros,
    when,
)

from skyledger.functions.basic import as_column, floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Timestamp formats used by the feeds. Spark's cast is more lenient, accepting "2019" or a bare date.
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_DATETIME_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_instant(text: Column | str) -> Column:
    """Parse a timestamp string to an instant, or null if invalid. The offset defaults to UTC."""
    text = as_column(text)
    with_offset = when(
        text.rlike(_LOCAL_DATETIME_PATTERN + _OFFSET_PATTERN + r"\z"), text
    ).when(text.rlike(_LOCAL_DATETIME_PATTERN + r"\z"), concat(text, lit("Z")))
    return unix_micros(with_offset.try_cast("timestamp_ltz"))


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.substr(1, 10).try_cast("date"))


def exact_date(text: Column | str) -> Column:
    """The date if the whole text is a real yyyy-MM-dd date; else null."""
    return when(length(text) == 10, parse_date_prefix(text))


def instant_to_utc_timestamp(instant: Column | str) -> Column:
    """Convert an instant to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", as_column(instant), _epoch())


def instant_to_utc_date(instant: Column | str) -> Column:
    """Convert an instant to its UTC date."""
    return date_from_unix_date(floor_div(instant, DAY).cast("int"))


def utc_timestamp_to_instant(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to an instant. Inverse of `instant_to_utc_timestamp`."""
    seconds = (as_column(timestamp) - _epoch()).cast("decimal(18,6)")
    return (seconds * SECOND).cast("bigint")


def local_time(instant: Column | str, zone: Column | str) -> Column:
    """Convert an instant to local time in each row's time zone, which must be valid or null."""
    return convert_timezone(
        lit("UTC"), as_column(zone), instant_to_utc_timestamp(instant)
    )


def start_of_day_instant(day: date) -> int:
    """Return the instant at the start of the given day in UTC."""
    return (day - date(1970, 1, 1)).days * DAY


def now() -> int:
    """Return the current instant. Call once per load so all rows and retries share the value."""
    return (datetime.now(UTC) - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(
        microseconds=1
    )
