"""Skew handling and partition sizing for keys and tables too large for a single task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    size,
    spark_partition_id,
    when,
)

from skyledger.filesystem import get_file_size
from skyledger.operators.joins import null_safe_join
from skyledger.workspace import materialize

HOT_KEY_ROWS_SETTING = "spark.skyledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
MAX_LISTED_KEYS = 10_000

TASK_ROWS_SETTING = "spark.skyledger.taskRows"
DEFAULT_TASK_ROWS = 250_000

STREAMED_TASKS_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
DEFAULT_STREAMED_TASKS = 200

# Use the smallest sampling fraction that yields about this many rows per hot key.
_SAMPLES_PER_HOT_KEY = 50

# Assumed bytes per row. Inputs that fit in one task at this size do not justify a count job.
_ROW_BYTES = 32
_MAX_MEASURED_FILES = 16

Transform = Callable[[DataFrame], DataFrame]


def _digest(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _is_key_hash_in(keys: Sequence[str], key_hashes: Sequence[int]) -> Column:
    return expr(
        f"{_digest(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)})"
    )


def _estimate_key_sizes(
    rows: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame:
    """Estimate `rows` per key hash (`digest`), sampling enough to detect keys of `threshold` rows.

    `reader` is the ID of an input partition that contains the key.
    """
    samples_per_key = min(_SAMPLES_PER_HOT_KEY, threshold)
    sampled = rows.select(*keys).sample(samples_per_key / threshold, seed=1)
    hashed = sampled.select(expr(_digest(keys)), spark_partition_id()).toDF(
        "digest", "reader"
    )
    estimate = F.count("*") * threshold / samples_per_key
    return hashed.groupBy("digest").agg(
        estimate.alias("rows"), F.max("reader").alias("reader")
    )


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on `keys` that matches the hot keys, or None if there are none.

    Sizes are estimated from a small sample of the key columns. The predicate only controls
    partitioning, so a bad estimate can hurt performance but never changes a result. At most
    `MAX_LISTED_KEYS` keys are included, largest first, so no remaining key holds more than
    1/`MAX_LISTED_KEYS` of all rows.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    hot_key_sizes = _estimate_key_sizes(rows, keys, threshold).filter(
        col("rows") >= threshold
    )
    top_keys = hot_key_sizes.orderBy(desc("rows")).take(MAX_LISTED_KEYS)
    return _is_key_hash_in(keys, [row.digest for row in top_keys]) if top_keys else None


def transform_by_key_size(
    rows: DataFrame, keys: Sequence[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply `hot` to hot keys and `ordinary` to the rest. Both transforms must be equivalent."""
    is_hot = build_hot_key_predicate(rows, keys)
    if is_hot is None:
        return ordinary(rows)
    ordinary_df = ordinary(rows.filter(~is_hot))
    return ordinary_df.union(hot(rows.filter(is_hot)).select(ordinary_df.columns))


def min_per_key(
    rows: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the per-key minimum of `column` as the column `name`."""

    def add_min_via_window(df: DataFrame) -> DataFrame:
        return df.withColumn(name, F.min(column).over(Window.partitionBy(*keys)))

    def add_min_via_join(df: DataFrame) -> DataFrame:
        min_values = materialize(df.groupBy(*keys).agg(F.min(column).alias(name)))
        return null_safe_join(df, min_values, keys, "left")

    return transform_by_key_size(rows, keys, add_min_via_window, add_min_via_join)


def _get_rows_per_task(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _may_be_large(rows: DataFrame) -> bool:
    """Check whether `rows` may exceed one task by sampling file sizes, without a Spark job."""
    files = [] if rows.isStreaming else sorted(rows.inputFiles())
    sampled_files = files[:: len(files) // _MAX_MEASURED_FILES + 1]
    sampled_bytes = sum(
        get_file_size(rows.sparkSession, file) for file in sampled_files
    )
    return sampled_bytes * len(files) > _get_rows_per_task(rows) * _ROW_BYTES * len(
        sampled_files
    )


def _task_count_for_rows(rows: DataFrame, count: float) -> int | None:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(count / _get_rows_per_task(rows) / cores)
    return waves * cores if waves > 1 else None


def _cap_shuffle_tasks(
    rows: DataFrame, num_map_tasks: int, requested_tasks: int
) -> int:
    """Cap `requested_tasks` if that many shuffle partitions would increase map-side memory use.

    A map task streams its output to at most `STREAMED_TASKS_SETTING` partitions. Above this bypass
    threshold it buffers all its rows first, which only pays off once the number of map tasks also
    reaches the threshold.
    """
    conf = rows.sparkSession.sparkContext.getConf()
    bypass_threshold = int(
        conf.get(STREAMED_TASKS_SETTING, str(DEFAULT_STREAMED_TASKS))
    )
    return (
        requested_tasks
        if num_map_tasks >= bypass_threshold
        else min(requested_tasks, bypass_threshold)
    )


def estimate_task_count(rows: DataFrame) -> int | None:
    """Return the task count that keeps a materialized table within `TASK_ROWS_SETTING` per task.

    Returns None if one task per core is enough.
    """
    return _task_count_for_rows(rows, rows.count()) if _may_be_large(rows) else None


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions, or let Spark choose the number if None."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def aggregate_in_bounded_tasks(
    rows: DataFrame, keys: Sequence[str], aggregate: Transform
) -> DataFrame:
    """Aggregate by high-cardinality `keys` while bounding the number of rows per task.

    By default, Spark runs a map-side partial aggregation. Each task then holds nearly every row of
    its input split, which can be millions for well-compressed files. Large tables are therefore
    repartitioned by key first. The task count scales with the table, but is capped where the
    shuffle would buffer even more rows. Only keys large enough to fill a task are still aggregated
    map-side. Sizes are estimated from a sample and never affect the result.
    """
    if not _may_be_large(rows):
        return aggregate(rows)
    rows_per_task = _get_rows_per_task(rows)
    # Each hot key fills at least one task, so the list size is bounded by the task count.
    hot_hashes_expr = collect_list(when(col("rows") >= rows_per_task, col("digest")))
    map_tasks_expr = size(collect_set("reader"))
    count, hot_hashes, num_map_tasks = (
        _estimate_key_sizes(rows, keys, rows_per_task)
        .agg(F.sum("rows"), hot_hashes_expr, map_tasks_expr)
        .first()
    )
    tasks = _task_count_for_rows(rows, count or 0)
    if tasks is None:
        return aggregate(rows)
    tasks = _cap_shuffle_tasks(rows, num_map_tasks, tasks)
    if not hot_hashes:
        return aggregate(repartition_by_keys(rows, keys, tasks))
    is_hot = _is_key_hash_in(keys, hot_hashes)
    return aggregate(repartition_by_keys(rows.filter(~is_hot), keys, tasks)).union(
        aggregate(rows.filter(is_hot))
    )
