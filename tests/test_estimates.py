"""Test sketch estimates against exact results, on tables large enough to force approximation."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skyledger.plans import estimates, estimates_sql
from tests.compare import collect_rows, fetch_sql_rows


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows: list[tuple]) -> dict[tuple, tuple]:
    """Index each row's last two values by its preceding columns, which must form a unique key."""
    values_by_key = {row[:-2]: row[-2:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def assert_counts_exact_and_passengers_close(
    result: DataFrame, sql: str, folder: str
) -> None:
    estimated = index_by_key(collect_rows(result))
    exact = index_by_key(fetch_sql_rows(sql, folder))
    assert estimated.keys() == exact.keys()
    for key, (count, passengers) in exact.items():
        assert estimated[key] == (count, pytest.approx(passengers, rel=0.05, abs=2))


def test_passengers_per_destination(spark, folder):
    result = estimates.approx_destination_passengers(spark, folder)
    assert_counts_exact_and_passengers_close(
        result, estimates_sql.EXACT_VISITORS, folder
    )


def test_passengers_per_window(spark, folder):
    result = estimates.approx_passengers_per_window(spark, folder)
    sql = estimates_sql.EXACT_PASSENGERS_PER_WINDOW
    assert_counts_exact_and_passengers_close(result, sql, folder)


def test_delay_quantiles_are_within_rank_error_bound(spark, folder):
    delays_by_month = dict(
        fetch_sql_rows(estimates_sql.SORTED_DELAYS_PER_MONTH, folder)
    )
    quantiles = index_by_key(
        collect_rows(estimates.approx_delivery_delay_quantiles(spark, folder))
    )
    assert quantiles.keys() == {
        (month, pct) for month in delays_by_month for pct in (50, 90, 95, 99)
    }
    for (month, pct), (count, delay) in quantiles.items():
        delays = delays_by_month[month]
        rank = count * pct / 100
        tolerance = count / 200 + 1
        assert count == len(delays) and delay in delays
        assert (
            bisect_left(delays, delay) - tolerance
            <= rank
            <= bisect_right(delays, delay) + tolerance
        )


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, folder):
    exact = index_by_key(fetch_sql_rows(estimates_sql.EXACT_KEY_COUNTS, folder))
    estimated = index_by_key(collect_rows(estimates.approx_heavy_keys(spark, folder)))
    assert estimated.keys() >= {
        key for key, (count, total) in exact.items() if count * 100 >= total
    }
    for key, (estimate, total) in estimated.items():
        count, exact_total = exact[key]
        assert (
            total == exact_total and count * 200 >= total >= abs(estimate - count) * 200
        )


def test_heavy_hitter_is_retained_when_merging_many_saturated_sketches(spark):
    value = when(col("id") % 100 == 0, "").when(col("id") % 250 == 1, "light")
    df = spark.range(400_000, numPartitions=20)
    df = df.select(value.otherwise(col("id").cast("string")).alias("key"))
    heavy_hitters = collect_rows(estimates.find_heavy_hitters(df, ["key"]))
    assert heavy_hitters == [("key", "", pytest.approx(4_000, abs=400), 400_000)]


def test_customer_overlap_per_carrier_pair(spark, folder):
    exact = index_by_key(fetch_sql_rows(estimates_sql.EXACT_SHARED_CUSTOMERS, folder))
    estimated = index_by_key(
        collect_rows(estimates.approx_carrier_overlap(spark, folder))
    )
    assert estimated.keys() == exact.keys()
    for pair, (union_size, intersection_size) in estimated.items():
        assert 0 <= intersection_size <= union_size
        assert (union_size, intersection_size) == pytest.approx(
            exact[pair], abs=0.08 * exact[pair][0] + 2
        )
