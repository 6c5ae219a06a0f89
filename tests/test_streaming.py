"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import shutil
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skyledger.plans import destinations_sql, ingest_sql
from skyledger.plans.destinations import read_report
from skyledger.sinks.csv import read_quarantine
from skyledger.sinks.parquet import write_partitioned
from skyledger.sources.booking_feed import stream_booking_files
from skyledger.sources.tables import read_table, stream_table, get_table_path
from skyledger.streaming import (
    current,
    demand,
    ingest,
    patterns,
    report,
    results_sql,
    sessions,
)
from skyledger.streaming.runner import await_all, start_foreach_batch
from tests.builders import (
    airport,
    make_arrow_table,
    booking,
    event_about,
    make_dataframe,
    list_input_files,
    write_lines,
)
from tests.compare import assert_matches_sql, assert_rows_equal, fetch_sql_rows


@dataclass(frozen=True)
class StreamingJobCase:
    query: Callable[[SparkSession, str], DataFrame]
    sql: str
    streams: list[Callable]
    read: Callable[[SparkSession, str], DataFrame]
    source: str = "booking_events"
    static: tuple[str, ...] = ()

    def __str__(self) -> str:
        return self.query.__name__


JOBS = [
    StreamingJobCase(
        current.stream_current_bookings,
        results_sql.CURRENT_BOOKINGS,
        [current.start_current_bookings],
        lambda spark, job_dir: current.get_current_bookings_table(
            spark, job_dir
        ).read(),
    ),
    StreamingJobCase(
        report.stream_top_destinations,
        destinations_sql.TOP_DESTINATIONS,
        [report.start_top_destinations],
        lambda spark, job_dir: read_report(spark, f"{job_dir}/report"),
        source="bookings",
        static=("airports",),
    ),
    StreamingJobCase(
        demand.stream_hourly_demand,
        results_sql.HOURLY_DEMAND,
        [demand.start_hourly_demand],
        lambda spark, job_dir: demand.get_hourly_demand_table(spark, job_dir).read(),
        static=("airports",),
    ),
    StreamingJobCase(
        demand.stream_cancellation_bursts,
        results_sql.CANCELLATION_BURSTS,
        [demand.start_burst_alerts],
        lambda spark, job_dir: demand.get_burst_alerts_table(spark, job_dir).read(),
    ),
    StreamingJobCase(
        sessions.stream_booking_sessions,
        results_sql.BOOKING_SESSIONS,
        [sessions.start_sessions],
        sessions.read_sessions,
    ),
    StreamingJobCase(
        patterns.stream_quick_cancellations,
        results_sql.QUICK_CANCELLATIONS,
        [patterns.start_quick_cancellations],
        patterns.read_quick_cancellations,
    ),
    StreamingJobCase(
        patterns.stream_unanswered_requests,
        results_sql.UNANSWERED_REQUESTS,
        [patterns.start_request_watch, patterns.start_event_clock],
        patterns.read_unanswered_requests,
    ),
]


def append_file_and_stream(
    data_dir: Path, table_name: str, rows: pa.Table
) -> DataFrame:
    """Append a Parquet file to a table and return the table as a streaming DataFrame."""
    table_dir = Path(get_table_path(str(data_dir), table_name))
    table_dir.mkdir(exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")
    return stream_table(SparkSession.active(), str(data_dir), table_name)


def split_into_random_thirds(data_dir: str, table_name: str) -> list[pa.Table]:
    rows = pq.read_table(get_table_path(data_dir, table_name))
    shuffled_indices = Random(3).sample(range(len(rows)), len(rows))
    return [rows.take(shuffled_indices[offset::3]) for offset in range(3)]


def run_and_fail_before_commit(start_query: Callable, *args: object) -> None:
    """Run a stream, failing after its next micro-batch is fully written but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def register_failing_handler(
        writer: DataStreamWriter, process_batch: Callable
    ) -> DataStreamWriter:
        def process_and_fail(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            raise OSError("machine lost")

        return original_foreach_batch(writer, process_and_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", register_failing_handler)
        with pytest.raises(StreamingQueryException, match="machine lost"):
            start_query(*args).awaitTermination()


@pytest.mark.parametrize("job", JOBS, ids=str)
def test_streaming_full_table_matches_sql(spark, sample_dir, job):
    assert_matches_sql(job.query(spark, sample_dir), job.sql, sample_dir)


@pytest.mark.parametrize("job", JOBS, ids=str)
def test_result_matches_sql_after_out_of_order_batches_and_crash(
    spark, awkward_dir, tmp_path, hot_keys, job
):
    static_dfs = [read_table(spark, awkward_dir, name) for name in job.static]
    job_dir = str(tmp_path / "job")
    for batch_index, rows in enumerate(
        split_into_random_thirds(awkward_dir, job.source)
    ):
        stream_df = append_file_and_stream(tmp_path, job.source, rows)
        for start_query in job.streams:
            if batch_index == 1:
                run_and_fail_before_commit(start_query, stream_df, *static_dfs, job_dir)
            start_query(stream_df, *static_dfs, job_dir).awaitTermination()
    assert_matches_sql(job.read(spark, job_dir), job.sql, awkward_dir)


def test_long_running_stream_compacts_changes_into_snapshot(
    spark, awkward_dir, tmp_path
):
    job_dir = str(tmp_path / "job")
    table = current.get_current_bookings_table(spark, job_dir)
    source_df = read_table(spark, awkward_dir, "booking_events").repartition(
        table.snapshot_every + 2
    )
    source_df.write.parquet(get_table_path(str(tmp_path), "booking_events"))
    events_df = stream_table(spark, str(tmp_path), "booking_events", files_per_batch=1)
    current.start_current_bookings(events_df, job_dir).awaitTermination()
    largest_partition = (
        table.read().groupBy(table.part).count().orderBy("count").tail(1)[0][0]
    )
    assert (
        len(
            {
                file.parent
                for file in list_input_files(table.read(parts=[largest_partition]))
            }
        )
        == 3
    )
    assert_matches_sql(table.read(), results_sql.CURRENT_BOOKINGS, awkward_dir)


@pytest.mark.parametrize("job", [JOBS[1], *JOBS[4:6]], ids=str)
def test_micro_batch_prunes_state_partitions_for_other_periods(
    spark, awkward_dir, tmp_path, job
):
    static_dfs = [read_table(spark, awkward_dir, name) for name in job.static]
    make_row, (start_query,) = (
        booking if job.source == "bookings" else event_about
    ), job.streams
    for timestamp in ("2018-01-10T00:00:00Z", "2019-07-10T00:00:00Z"):
        row = make_row(
            event_timestamp=timestamp,
            departure_datetime=timestamp,
            arrival_datetime=timestamp,
        )
        stream_df = append_file_and_stream(
            tmp_path, job.source, make_arrow_table(job.source, [row])
        )
        start_query(stream_df, *static_dfs, str(tmp_path / "job")).awaitTermination()
        state_files = list(tmp_path.glob("job/*/*/part=*/*.parquet"))
        assert state_files
        for file in state_files:
            file.write_text("no longer Parquet")


def test_await_all_stops_other_queries_when_one_fails(spark, awkward_dir, tmp_path):
    def fail_batch(batch_df: DataFrame, batch_id: int) -> None:
        raise OSError("disk full")

    events_df = stream_table(spark, awkward_dir, "booking_events")
    long_running_query = demand.start_dead_letter_stream(
        events_df, str(tmp_path), every="1 second"
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_all(
            long_running_query,
            start_foreach_batch(events_df, str(tmp_path), fail_batch),
        )
    assert not long_running_query.isActive


def test_streaming_ingest_matches_full_load(spark, sample_dir):
    bookings_df = ingest.stream_ingest_bookings(spark, sample_dir)
    assert_matches_sql(bookings_df, ingest_sql.DELIVERED_BOOKINGS, sample_dir)


def test_ingest_restart_does_not_duplicate_bookings_or_corrupt_lines(
    spark, awkward_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    job_dir = str(tmp_path / "job")
    for batch_index, rows in enumerate(
        split_into_random_thirds(awkward_dir, "booking_lines")
    ):
        write_lines(landing_dir / f"{batch_index}.json", rows["raw_line"].to_pylist())
        lines_df = stream_booking_files(spark, str(landing_dir))
        if batch_index == 1:
            run_and_fail_before_commit(ingest.start_ingest, lines_df, job_dir)
        ingest.start_ingest(lines_df, job_dir).awaitTermination()

    bookings_df = read_table(spark, job_dir, "bookings").drop("execution_datetime")
    assert_matches_sql(bookings_df, ingest_sql.DELIVERED_BOOKINGS, awkward_dir)
    corrupt_lines = [
        (line,) for *_, line in fetch_sql_rows(ingest_sql.CORRUPT_LINES, awkward_dir)
    ]
    assert_rows_equal(
        read_quarantine(spark, f"{job_dir}/quarantine").select("raw_line"),
        corrupt_lines,
    )


def test_report_retracts_passenger_only_when_no_legs_remain_in_group(spark, tmp_path):
    airport_rows = [
        airport("AMS", "Netherlands", None),
        airport("JFK", "Zembla", "America/New_York"),
    ]
    airports_df = make_dataframe(spark, "airports", airport_rows)
    job_dir = str(tmp_path / "job")

    def process_and_read_report(*rows: dict) -> DataFrame:
        stream_df = append_file_and_stream(
            tmp_path, "bookings", make_arrow_table("bookings", rows)
        )
        report.start_top_destinations(
            stream_df, airports_df, job_dir
        ).awaitTermination()
        return read_report(spark, f"{job_dir}/report")

    second_leg = {"departure_datetime": "2019-03-17T18:00:00Z"}
    later_event = {"event_timestamp": "2019-03-02T00:00:00Z"}
    sunday_rows = [("Zembla", "Spring", "Sunday", 1)]
    assert_rows_equal(
        process_and_read_report(booking(), booking(**second_leg)), sunday_rows
    )
    assert_rows_equal(
        process_and_read_report(booking(booking_status="CANCELLED", **later_event)),
        sunday_rows,
    )
    rescheduled_leg = booking(
        arrival_datetime="2019-03-18T05:00:00Z", **second_leg, **later_event
    )
    assert_rows_equal(
        process_and_read_report(rescheduled_leg), [("Zembla", "Spring", "Monday", 1)]
    )


def test_streaming_date_partitioned_table_matches_sql(spark, awkward_dir, tmp_path):
    bookings_df = read_table(spark, awkward_dir, "bookings")
    write_partitioned(
        bookings_df, get_table_path(str(tmp_path), "bookings"), "arrival_date"
    )
    shutil.copy(get_table_path(awkward_dir, "airports"), tmp_path)
    report_df = report.stream_top_destinations(spark, str(tmp_path))
    assert_matches_sql(report_df, destinations_sql.TOP_DESTINATIONS, awkward_dir)


def test_late_events_retract_burst_alert(spark, tmp_path):
    job_dir = str(tmp_path / "job")

    def process_and_read_alerts(count: int, status: str) -> DataFrame:
        events = make_arrow_table(
            "booking_events", [event_about(booking_status=status)] * count
        )
        stream_df = append_file_and_stream(tmp_path, "booking_events", events)
        demand.start_burst_alerts(stream_df, job_dir).awaitTermination()
        return demand.get_burst_alerts_table(spark, job_dir).read()[
            "event_count", "cancelling_events"
        ]

    assert_rows_equal(
        process_and_read_alerts(3, "CANCELLED"), [(3, 3)] * demand.BURST_WINDOW_HOURS
    )
    assert_rows_equal(
        process_and_read_alerts(7, "CONFIRMED"), [(10, 3)] * demand.BURST_WINDOW_HOURS
    )
    assert_rows_equal(process_and_read_alerts(1, "CONFIRMED"), [])


def test_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    events_df = append_file_and_stream(
        tmp_path,
        "booking_events",
        make_arrow_table("booking_events", [event_about()] * 5),
    )
    query = current.start_current_bookings(events_df, str(tmp_path / "job"))
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numRowsTotal == 1
        and "rocksdbPutCount" in state_operator.customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_and_undated_events_are_dead_lettered_exactly_once(
    spark, awkward_dir, tmp_path
):
    for rows in split_into_random_thirds(awkward_dir, "booking_events"):
        events_df = append_file_and_stream(tmp_path, "booking_events", rows)
        demand.start_dead_letter_stream(events_df, str(tmp_path)).awaitTermination()
    dead_letter_df = spark.read.parquet(str(tmp_path / "set_aside")).select(
        "event_id", "reason"
    )
    assert_matches_sql(dead_letter_df, results_sql.DEAD_LETTER_EVENTS, awkward_dir)
