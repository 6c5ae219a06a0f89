"""Skew-tolerant running aggregates over each key's rows in time order.

A window partitioned by passenger would send all rows of a shared agency profile to one task,
so `apply_over_timeline` splits the input by key size. Ordinary keys use a `Timeline`, which is a
plain window. Hot keys use a `SlicedTimeline`, which range-partitions their rows into equal-sized
slices, scans each independently and combines the result with the totals of the key's other slices.
Both produce identical, exact results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
)

from skyledger.operators.joins import null_safe_join
from skyledger.operators.skew import (
    Transform,
    transform_by_key_size,
    repartition_by_keys,
    estimate_task_count,
)
from skyledger.workspace import materialize

_HELPER = "_timeline"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding or following rows whose partial results can be combined."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    includes_row: bool = False
    looks_ahead: bool = False

    def over(
        self,
        value: Column | str,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        last: int,
    ) -> Column:
        """Aggregate `value` over a frame ending at row offset `last`, in the scan direction."""
        # Spark evaluates unbounded-following frames in quadratic time, so reverse the sort instead.
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, last)
        )

    def within(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the running aggregate within each window partition."""
        return self.over(
            self.value, partition_by, order_by, 0 if self.includes_row else -1
        )


class AdjacentRowAggregate(RunningAggregate):
    """A running min or max of monotonically increasing values, which reduces to lead or lag."""

    def within(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        offset_fn = lead if self.looks_ahead else lag
        return offset_fn(self.value).over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a + b, a, b), includes_row=True
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum non-null value of the preceding rows."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Return the minimum non-null value of the following rows."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def lag_value(value: Column | str) -> RunningAggregate:
    """Return the previous row's `value`.

    `value` must follow the row order: the time column, or a struct starting with the sort columns.
    """
    return AdjacentRowAggregate(value, F.max, greatest)


def lead_value(value: Column | str) -> RunningAggregate:
    """Return the next row's `value`, with the same ordering requirement as `lag_value`."""
    return AdjacentRowAggregate(value, F.min, least, looks_ahead=True)


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by `keys` (null-safe) and ordered by `at`. Each key must fit in a task.

    `tasks` optionally sets the number of shuffle partitions.
    """

    keys: Sequence[str]
    at: str
    tasks: int | None = field(default=None, kw_only=True)

    def fold(self, rows: DataFrame) -> DataFrame:
        """Prepare possibly duplicated rows by adding `count`, the input rows each one represents."""
        return rows.withColumn("count", lit(1).cast("bigint"))

    def scan(
        self,
        rows: DataFrame,
        tie_breakers: Sequence[str] = (),
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add one column per aggregate. Rows with the same time are ordered by `tie_breakers`.

        The result keeps helper columns so that later scans can avoid another shuffle.
        """
        # Sort by a hash first: Spark's sort is only fast when the eight-byte prefixes differ.
        hash_col = "_".join([_HELPER, "hash", *self.keys])
        if hash_col not in rows.columns:
            rows = repartition_by_keys(rows, self.keys, self.tasks).withColumn(
                hash_col, F.hash(*self.keys)
            )
        partition_by = [hash_col, *self.keys]
        order_by = [self.at, *tie_breakers]
        return rows.withColumns(
            {
                name: agg.within(partition_by, order_by)
                for name, agg in aggregates.items()
            }
        )


@dataclass(frozen=True)
class SlicedTimeline(Timeline):
    """A timeline for keys too large for one task. `store` materializes the slice assignment."""

    store: Transform = materialize

    def fold(self, rows: DataFrame) -> DataFrame:
        """Deduplicate and count rows. Worth a shuffle, as range partitioning can't split duplicates."""
        return rows.groupBy(rows.columns).count()

    def scan(
        self,
        rows: DataFrame,
        tie_breakers: Sequence[str] = (),
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        order_by = [self.at, *tie_breakers]
        slice_col = "_".join([_HELPER, "slice", *order_by])
        if slice_col not in rows.columns:
            partitioned = rows.repartitionByRange(*self.keys, *order_by)
            rows = self.store(partitioned.withColumn(slice_col, spark_partition_id()))
        slice_key = [*self.keys, slice_col]
        slice_results = Timeline(slice_key, self.at).scan(
            rows, tie_breakers, **aggregates
        )
        joined = null_safe_join(
            slice_results, self._carried(rows, slice_col, aggregates), slice_key, "left"
        )
        combined_cols = {
            name: agg.combine(col(f"_carried.{name}"), col(name))
            for name, agg in aggregates.items()
        }
        return joined.withColumns(combined_cols).drop("_carried")

    def _carried(
        self, rows: DataFrame, slice_col: str, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Aggregate the preceding (or following) slices for each slice of a multi-slice key."""
        slice_totals = [
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        ]
        carryover_cols = [
            agg.over(name, self.keys, [slice_col], last=-1).alias(name)
            for name, agg in aggregates.items()
        ]
        slice_count = count("*").over(Window.partitionBy(*self.keys))
        carryover_df = (
            rows.groupBy(*self.keys, slice_col)
            .agg(*slice_totals)
            .select(
                *self.keys,
                slice_col,
                struct(*carryover_cols).alias("_carried"),
                slice_count.alias("_slices"),
            )
        )
        # Safe to broadcast: each range boundary splits at most one key, so there are fewer than
        # two rows per shuffle partition.
        return broadcast(carryover_df.filter(col("_slices") > 1).drop("_slices"))


def apply_over_timeline(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    transform: Callable[[Timeline, DataFrame], DataFrame],
    store: Transform = materialize,
) -> DataFrame:
    """Apply a per-key transform, using `SlicedTimeline` for hot keys and `Timeline` otherwise.

    `rows` is read more than once, so it should be materialized. `transform` may derive `time_col`.
    """

    def apply_transform(timeline: Timeline, df: DataFrame) -> DataFrame:
        result = transform(timeline, df)
        return result.drop(
            *(name for name in result.columns if name.startswith(_HELPER))
        )

    unsliced = Timeline(keys, time_col, tasks=estimate_task_count(rows))
    sliced = SlicedTimeline(keys, time_col, store)
    return transform_by_key_size(
        rows, keys, partial(apply_transform, unsliced), partial(apply_transform, sliced)
    )
