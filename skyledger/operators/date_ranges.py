"""Validation, partition pruning and range joins for dates and date ranges read from a table.

A range is a row with inclusive `start_date` and `end_date` bounds. Spark prunes partitions only
for literal predicates, so a bounded number of dates is collected to build one. Above that limit
the predicate is simply wider: it only reduces I/O and never affects the result.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    lit,
    sequence,
    unix_date,
    when,
)

from skyledger.functions.calendar import month_number
from skyledger.functions.times import exact_date
from skyledger.workspace import materialize

BOUND_COLUMNS = ["start_date", "end_date"]

MAX_FETCHED = 20_000
MAX_FILTER_RANGES = 64
MAX_BROADCAST_DAYS = 10_000_000

DayRange = tuple[int, int]


def validate_ranges(requests: DataFrame) -> DataFrame:
    """Parse string bounds as dates and add a rejection `reason`, which is null for valid ranges."""
    start, end = map(exact_date, BOUND_COLUMNS)
    reason = (
        when(col("start_date").isNull(), "start_date is missing")
        .when(col("end_date").isNull(), "end_date is missing")
        .when(start.isNull(), "start_date is not a real yyyy-MM-dd date")
        .when(end.isNull(), "end_date is not a real yyyy-MM-dd date")
        .when(start > end, "start_date lies after end_date")
    )
    return requests.withColumns(
        {"start_date": start, "end_date": end, "reason": reason}
    )


def join_ranges(rows: DataFrame, day: str, ranges: DataFrame) -> DataFrame:
    """Join each row to every distinct range that contains its date, adding the range's bounds.

    Ranges are exploded to one row per month they overlap, which makes this an equi-join. They are
    broadcast if they are few and short enough. A date filter prunes the scan to the ranges.
    """
    ranges = ranges.select(BOUND_COLUMNS).distinct()
    start_day, end_day = map(unix_date, BOUND_COLUMNS)
    spans = ranges.select(start_day, end_day).take(MAX_FETCHED + 1)
    fetched_all = len(spans) <= MAX_FETCHED
    if not fetched_all:
        spans = ranges.select(F.min(start_day), F.max(end_day)).take(1)

    by_month = ranges.withColumn(
        "_month", explode(sequence(*map(month_number, BOUND_COLUMNS)))
    )
    can_broadcast = (
        fetched_all and sum(end - start for start, end in spans) <= MAX_BROADCAST_DAYS
    )
    by_month = broadcast(by_month) if can_broadcast else materialize(by_month)
    in_range = (month_number(day) == col("_month")) & col(day).between(
        *map(col, BOUND_COLUMNS)
    )
    return (
        rows.filter(_is_in_ranges(day, spans)).join(by_month, in_range).drop("_month")
    )


def _is_in_ranges(day: str, spans: list[DayRange]) -> Column:
    condition = lit(False)
    for span in _coalesce_ranges(sorted(spans)):
        condition |= col(day).between(
            *(date_from_unix_date(lit(bound)) for bound in span)
        )
    return condition


def _coalesce_ranges(spans: list[DayRange]) -> list[DayRange]:
    """Merge sorted day ranges into at most `MAX_FILTER_RANGES`, splitting at the widest gaps."""
    if not spans:
        return []
    gaps, max_end = [], spans[0][1]
    for start, end in spans[1:]:
        if start > max_end + 1:
            gaps.append((max_end, start))
        max_end = max(max_end, end)
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_FILTER_RANGES - 1]
    )
    starts = [spans[0][0], *(next_start for _, next_start in widest_gaps)]
    return list(zip(starts, [*(prev_end for prev_end, _ in widest_gaps), max_end]))


def is_in_dates(day: str, days: Collection[int | None]) -> Column:
    """Test whether the date column `day` is one of the epoch `days`; None matches null."""
    in_list = ", ".join(str(epoch_day) for epoch_day in days if epoch_day is not None)
    if not in_list:
        return col(day).isNull() & lit(None in days)
    # An IN predicate evaluates `day` once per row; range predicates would do so once per bound.
    return coalesce(expr(f"unix_date(`{day}`) IN ({in_list})"), lit(None in days))


def filter_to_dates(
    rows: DataFrame, day: Column, reference: DataFrame, extra_days: Collection[int] = ()
) -> DataFrame:
    """Filter to rows whose date `day` occurs in `reference` or in `extra_days` (epoch days).

    Rows with a null date are kept. No filter is applied above `MAX_FETCHED` reference dates.
    """
    days = reference.select(unix_date(day)).distinct().dropna().take(MAX_FETCHED + 1)
    if len(days) > MAX_FETCHED:
        return rows
    date_filter = is_in_dates(
        "_day", {*(epoch_day for (epoch_day,) in days), *extra_days, None}
    )
    return rows.withColumn("_day", day).filter(date_filter).drop("_day")
