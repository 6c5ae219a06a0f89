"""Compare the timeline operators against brute-force reference implementations."""

from collections.abc import Iterator
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from skyledger.operators.sequences import (
    count_overlaps,
    match_next,
    match_previous,
    merge_spans,
    build_validity_periods,
)
from skyledger.operators.timeline import (
    SlicedTimeline,
    Timeline,
    max_before,
    min_after,
    running_sum,
    apply_over_timeline,
)
from skyledger.workspace import materialize
from tests.builders import configured
from tests.compare import assert_rows_equal

KEYS = ["busy", None, "quiet"]


@pytest.fixture(autouse=True)
def small_partitions_stay_apart(spark) -> Iterator[None]:
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(params=[Timeline, SlicedTimeline])
def timeline(request) -> Timeline:
    return request.param(["key"], "at")


def generate_time_series_rows(seed: int, values: list, count: int = 120) -> list[tuple]:
    """Generate random (key, time, value) rows with many tied times and some duplicates."""
    choose = Random(seed).choice
    return [
        (choose(KEYS), choose(range(-30, 31)), choose(values)) for _ in range(count)
    ]


def test_scan_computes_running_aggregates(spark, timeline):
    rows = sorted(set(generate_time_series_rows(1, range(9))), key=lambda row: row[1:])
    expected = []
    for key in KEYS:
        key_rows = [row for row in rows if row[0] == key]
        values = [value for *_, value in key_rows]
        for index, row in enumerate(key_rows):
            preceding = values[:index]
            following = values[index + 1 :]
            total = sum(preceding) + values[index]
            expected.append(
                (
                    *row,
                    total,
                    max(preceding, default=None),
                    min(following, default=None),
                )
            )
    measures = {"sum": running_sum("n"), "max": max_before("n"), "min": min_after("n")}
    result_df = timeline.scan(
        spark.createDataFrame(rows, ["key", "at", "n"]), ["n"], **measures
    )
    assert_rows_equal(result_df.select("key", "at", "n", *measures), expected)


def test_match_next_finds_earliest_candidate_with_different_label(spark, timeline):
    probes = generate_time_series_rows(2, "aaab")
    candidates = generate_time_series_rows(3, "aaaaabc")

    def find_expected_match(key, at, label):
        in_window = [
            (t, other_label)
            for k, t, other_label in candidates
            if k == key and 0 <= t - at <= 9
        ]
        return min(
            (candidate for candidate in in_window if candidate[1] != label),
            default=None,
        )

    input_dfs = (
        spark.createDataFrame(rows, ["key", "at", "label"])
        for rows in (probes, candidates)
    )
    matched_df = match_next(timeline, *input_dfs, within=9, differing="label")
    assert_rows_equal(
        matched_df, [(*probe, find_expected_match(*probe)) for probe in probes]
    )


def test_match_previous_finds_latest_preceding_candidate(spark, timeline):
    probes = generate_time_series_rows(4, [0])
    candidates = generate_time_series_rows(5, [0], count=40)

    def find_expected_match(key, at, _):
        return max(
            ((t,) for k, t, _ in candidates if k == key and 0 < at - t <= 8),
            default=None,
        )

    input_dfs = (
        spark.createDataFrame(rows, ["key", "at", "n"]) for rows in (probes, candidates)
    )
    matched_df = match_previous(timeline, *input_dfs, within=8)
    assert_rows_equal(
        matched_df, [(*probe, find_expected_match(*probe)) for probe in probes]
    )


def test_validity_periods_merge_consecutive_equal_values(spark, timeline):
    rows = generate_time_series_rows(6, ["a", "a", "b", None])
    expected = []
    for key in KEYS:
        key_rows = [(at, value) for k, at, value in rows if k == key]
        min_per_time = [
            (
                at,
                min(
                    (value for t, value in key_rows if t == at and value), default=None
                ),
            )
            for at in sorted(dict(key_rows))
        ]
        starts = [
            next(run) for _, run in groupby(min_per_time, key=lambda point: point[1])
        ]
        for period_number, (start, next_start) in enumerate(
            zip(starts, [*starts[1:], None]), 1
        ):
            expected.append((key, *start, period_number, next_start))
    df = spark.createDataFrame(rows, ["key", "at", "value"])
    assert_rows_equal(build_validity_periods(timeline, df, "value"), expected)


def test_spans_merge_across_small_gaps(spark, timeline):
    spans = {
        (key, at, at + length, 1)
        for key, at, length in generate_time_series_rows(7, [0, 0, 0, 1, 15], count=45)
    }
    expected = []
    for key, start, end, _ in sorted(spans, key=lambda span: (str(span[0]), span[1])):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= 2:
            _, merged_start, merged_end, count = expected.pop()
            expected.append((key, merged_start, max(merged_end, end), count + 1))
        else:
            expected.append((key, start, end, 1))
    df = spark.createDataFrame(list(spans), ["key", "at", "end", "n"])
    assert_rows_equal(merge_spans(timeline, df, "end", "n", gap=2), expected)


def test_count_overlaps_excludes_adjacent_spans(spark, timeline):
    spans = [
        (key, name, at, at + n)
        for name, (key, at, n) in enumerate(generate_time_series_rows(8, [1, 2, 20]))
    ]
    expected = [
        (key, name, sum(k == key and s < end and start < e for k, _, s, e in spans) - 1)
        for key, name, start, end in spans
    ]
    df = spark.createDataFrame(spans, ["key", "name", "start", "end"])
    assert_rows_equal(
        count_overlaps(timeline, df, ["key", "name"], "start", "end"), expected
    )


def test_only_hot_key_is_sliced_and_slices_are_balanced_despite_tied_times(spark):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(600_000).select("id", skewed_key.alias("key"), lit(0).alias("at"))
    materialized_dfs = []

    def materialize_and_capture(slices_df):
        materialized_dfs.append(materialize(slices_df))
        return materialized_dfs[-1]

    def add_row_numbers(timeline, subset_df):
        return timeline.scan(subset_df, ["id"], number=running_sum(lit(1)))

    numbered_df = apply_over_timeline(
        df, ["key"], "at", add_row_numbers, materialize_and_capture
    )
    assert numbered_df.count() == 600_000
    assert numbered_df.filter("key = -1 AND number = id / 3 + 1").count() == 200_000
    (slices_df,) = materialized_dfs
    slice_sizes = [
        size for _, size in slices_df.groupBy(slices_df.columns[-1]).count().collect()
    ]
    assert sum(slice_sizes) == 200_000 and max(slice_sizes) < 200_000 / 5
