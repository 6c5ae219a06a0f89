"""Task count scales with table size, while rows per task stay bounded and results are unchanged."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from skyledger.models.cancellation import build_labelled_examples
from skyledger.operators.latest import latest_per_key
from skyledger.plans import (
    demand,
    demand_sql,
    journeys,
    journeys_sql,
    maintenance,
    maintenance_sql,
    passengers,
    passengers_sql,
    quality,
    quality_sql,
    state,
    state_sql,
)
from skyledger.sources.tables import read_table
from tests.builders import booking, configured, write_tables
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.test_plans import get_query_plan

ROWS_PER_TASK = 40
TASK_WAVES = 3
# By default, Spark buffers shuffle writes in memory above this many partitions.
STREAMED_TASKS = 200


@pytest.fixture
def small_tasks(spark) -> Iterator[None]:
    with configured(spark, {"spark.skyledger.taskRows": str(ROWS_PER_TASK)}):
        yield


@pytest.fixture
def tasks(spark, small_tasks) -> int:
    return TASK_WAVES * spark.sparkContext.defaultParallelism


@pytest.fixture
def many_tasks(spark, small_tasks) -> int:
    """Return the smallest multiple of the default parallelism that exceeds STREAMED_TASKS."""
    cores = spark.sparkContext.defaultParallelism
    return (STREAMED_TASKS // cores + 1) * cores


@pytest.fixture
def filled_dir(tmp_path, tasks) -> str:
    """Write exactly ROWS_PER_TASK bookings per task and return the data directory."""
    rows = [booking(passenger_uci=f"P{i}") for i in range(tasks * ROWS_PER_TASK)]
    return write_tables(tmp_path, bookings=rows)


def assert_repartitioned_before_buffering(df: DataFrame, tasks: int) -> None:
    """Assert that bookings are shuffled into `tasks` partitions before any sort, aggregate or other exchange."""
    plan_above_scan = re.split(r"FileScan .*/bookings\b", get_query_plan(df))[0]
    first_operator = re.findall(r"(?:Exchange|Sort|\w+Aggregate)\b.*", plan_above_scan)[
        -1
    ]
    assert re.match(
        rf"Exchange hashpartitioning\(.*, {tasks}\), REPARTITION_BY_NUM", first_operator
    ), first_operator


def assert_repartitioned_by_passenger(df: DataFrame, tasks: int) -> None:
    assert re.search(
        rf"\(passenger_uci#\d+, {tasks}\), REPARTITION_BY_NUM", get_query_plan(df)
    )


@pytest.mark.parametrize("scale", [1, 4])
def test_latest_per_key_bounds_partition_size_as_table_grows(
    spark, tmp_path, tasks, scale
):
    row_count = scale * tasks * ROWS_PER_TASK
    path = str(tmp_path / "rows")
    spark.range(row_count).withColumn("at", lit(1)).write.parquet(path)
    latest_df = latest_per_key(spark.read.parquet(path), ["id"], "at", [])
    partition_sizes = [
        size for _, size in latest_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == row_count and max(partition_sizes) < 2 * ROWS_PER_TASK
    )


@pytest.mark.parametrize("with_rows", [2, STREAMED_TASKS])
def test_shuffle_partitions_are_capped_unless_many_scan_tasks_have_rows(
    spark, tmp_path, many_tasks, with_rows
):
    row_count = many_tasks * ROWS_PER_TASK
    path = str(tmp_path / "bookings")
    df = spark.range(row_count + STREAMED_TASKS).withColumn("at", lit(1))
    file_id = col("id") % when(col("id") < row_count, with_rows).otherwise(
        STREAMED_TASKS
    )
    df.withColumn("file", file_id).repartition("file").write.partitionBy(
        "file"
    ).parquet(path)
    with configured(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        latest_df = latest_per_key(
            spark.read.parquet(path).filter(f"id < {row_count}"), ["id"], "at", []
        )
        assert_repartitioned_before_buffering(
            latest_df, many_tasks if with_rows == STREAMED_TASKS else STREAMED_TASKS
        )
        assert_rows_equal(latest_df, [(key, 1) for key in range(row_count)])


@pytest.mark.parametrize("hot", [-1, None])
def test_hot_key_is_aggregated_map_side(spark, tmp_path, tasks, hot):
    half_count = tasks * ROWS_PER_TASK // 2
    path = str(tmp_path / "rows")
    key_col = when(col("id") < half_count, col("id")).otherwise(hot)
    spark.range(2 * half_count).select(
        key_col.alias("key"), col("id").alias("at")
    ).write.parquet(path)
    latest_df = latest_per_key(
        spark.read.parquet(path), ["key"], "at", [], events=count("*")
    )
    assert re.search(
        r"REPARTITION_BY_NUM.*\n.*Filter .*NOT \(xxhash64", get_query_plan(latest_df)
    )
    assert_rows_equal(
        latest_df,
        [
            (hot, 2 * half_count - 1, half_count),
            *((key, key, 1) for key in range(half_count)),
        ],
    )


def test_destination_subtotals_bounds_task_size(spark, filled_dir, awkward_dir, tasks):
    query = demand.destination_subtotals
    assert_repartitioned_before_buffering(query(spark, filled_dir), tasks)
    assert_repartitioned_by_passenger(query(spark, filled_dir), tasks)
    assert_matches_sql(query(spark, awkward_dir), demand_sql.SUBTOTALS, awkward_dir)


def test_booking_change_feed_bounds_task_size(spark, filled_dir, awkward_dir, tasks):
    query = state.booking_change_feed
    assert_repartitioned_before_buffering(query(spark, filled_dir), tasks)
    assert_matches_sql(
        query(spark, awkward_dir), state_sql.CHANGES_SINCE_JULY_2019, awkward_dir
    )


def test_cohort_retention_bounds_task_size(spark, filled_dir, awkward_dir, tasks):
    query = passengers.passenger_cohort_retention
    assert_repartitioned_before_buffering(query(spark, filled_dir), tasks)
    assert_matches_sql(
        query(spark, awkward_dir), passengers_sql.COHORT_RETENTION, awkward_dir
    )


def test_cohort_retention_avoids_shuffle_buffering_with_few_scan_tasks(
    spark, tmp_path, many_tasks
):
    rows = [
        booking(
            passenger_uci=f"P{i // 3}",
            departure_datetime=f"2019-{i % 11 + 1:02d}-01T08:00:00Z",
            arrival_datetime=f"2019-{i % 11 + 1:02d}-01T10:00:00Z",
        )
        for i in range(many_tasks * ROWS_PER_TASK)
    ]
    data_dir = write_tables(tmp_path, bookings=rows)
    cohorts_df = passengers.passenger_cohort_retention(spark, data_dir)
    assert_repartitioned_before_buffering(cohorts_df, STREAMED_TASKS)
    assert_matches_sql(cohorts_df, passengers_sql.COHORT_RETENTION, data_dir)


def test_window_edge_effects_bounds_task_size(spark, filled_dir, awkward_dir, tasks):
    query = quality.window_edge_effects
    assert_repartitioned_before_buffering(query(spark, filled_dir), tasks)
    assert_matches_sql(
        query(spark, awkward_dir), quality_sql.SUPERSEDED_IN_WINDOW, awkward_dir
    )


def test_deduplicate_bookings_bounds_task_size(spark, filled_dir, awkward_dir, tasks):
    bookings_df = read_table(spark, filled_dir, "bookings").withColumn("copies", lit(1))
    assert_repartitioned_before_buffering(
        maintenance.deduplicate_bookings(bookings_df), tasks
    )
    compacted_df = maintenance.compact_bookings(spark, awkward_dir)
    assert_matches_sql(compacted_df, maintenance_sql.COMPACTED_BOOKINGS, awkward_dir)


def test_hub_connections_bounds_task_size(spark, filled_dir, awkward_dir, tasks):
    query = journeys.hub_connections
    assert_repartitioned_before_buffering(query(spark, filled_dir), tasks)
    assert_repartitioned_by_passenger(query(spark, filled_dir), tasks)
    assert_matches_sql(query(spark, awkward_dir), journeys_sql.TRANSFERS, awkward_dir)


def test_hub_connections_matches_sql_with_hot_keys(
    spark, awkward_dir, small_tasks, hot_keys
):
    connections_df = journeys.hub_connections(spark, awkward_dir)
    assert_matches_sql(connections_df, journeys_sql.TRANSFERS, awkward_dir)


def test_build_labelled_examples_bounds_task_size(
    spark, filled_dir, awkward_dir, tasks
):
    assert_repartitioned_before_buffering(
        build_labelled_examples(read_table(spark, filled_dir, "bookings")), tasks
    )
    bookings_df = read_table(spark, awkward_dir, "bookings")
    with configured(spark, {"spark.skyledger.taskRows": str(10**9)}):
        expected_rows = collect_rows(build_labelled_examples(bookings_df))
    assert_rows_equal(build_labelled_examples(bookings_df), expected_rows)
