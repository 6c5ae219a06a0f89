"""Deduplication to the latest row per key.

Uses an aggregation rather than a window to handle skew: each task keeps one candidate per key
before the shuffle, so no task receives all rows of a hot key. It also works on streams.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, when

from skyledger.operators.skew import aggregate_in_bounded_tasks


def group_by_key(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys` prefixed with their hash, `_key_hash`, for struct or string aggregates.

    Spark uses sort-based aggregation for these, which is fast only when the first eight bytes
    differ. They do for a hash, but not for the many flights of one passenger or carrier.
    """
    return rows.groupBy(F.hash(*keys).alias("_key_hash"), *keys)


def aggregate_per_key(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute struct or string `aggregates` per key, in tasks of bounded size."""
    aliased = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = aggregate_in_bounded_tasks(
        rows, keys, lambda df: group_by_key(df, keys).agg(*aliased)
    )
    return grouped.drop("_key_hash")


def latest_struct(
    order_col: str, tiebreakers: Sequence[str], where: Column | None = None
) -> Column:
    """Aggregate to a struct of `order_col` and `tiebreakers` from the latest row.

    The latest row has the greatest numeric `order_col`; null counts as oldest. Ties are resolved
    by `tiebreakers` ascending, nulls last, so the result is independent of row order. Returns null
    if no row matches `where`.
    """
    sort_keys = [
        col(order_col).isNull().alias("_undated"),
        (-col(order_col)).alias("_age"),
    ]
    for column in tiebreakers:
        sort_keys += [col(column).isNull().alias(f"_no_{column}"), col(column)]
    candidate = struct(*sort_keys)
    latest = F.min(candidate if where is None else when(where, candidate))
    values = [
        (-latest["_age"]).alias(order_col),
        *(latest[column].alias(column) for column in tiebreakers),
    ]
    return (
        struct(*values) if where is None else when(latest.isNotNull(), struct(*values))
    )


def latest_value_equals(
    order_col: str, column: str, value: str, where: Column | None = None
) -> Column:
    """Aggregate to whether `latest_struct(order_col, [column])` has `value`; false if no rows.

    Only a row's time and whether it sorts before, equal to or after `value` matter. Both are
    packed into one bigint, so Spark uses hash aggregation instead of sorting. `order_col` must be
    below 2**60.
    """
    tiebreak = when(col(column) < value, 2).when(col(column) == value, 1).otherwise(0)
    sort_key = coalesce(col(order_col), lit(-(2**60))) * 4 + tiebreak
    latest = F.max(sort_key if where is None else when(where, sort_key))
    return pmod(latest, lit(4)).eqNullSafe(1)


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    tiebreakers: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return `order_col` and `tiebreakers` of the latest row per key, treating null keys as equal.

    Additional `aggregates` are computed over all rows of each key in the same pass.
    """
    grouped = aggregate_per_key(
        rows, keys, _newest=latest_struct(order_col, tiebreakers), **aggregates
    )
    return grouped.select(*keys, "_newest.*", *aggregates)
