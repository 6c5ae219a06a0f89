"""Tests for the table-agnostic operators, using handcrafted and random data."""

from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, grouping_id

from skyledger.operators import date_ranges, skew
from skyledger.operators.cleaning import find_new_rows, replace_with_null
from skyledger.operators.distinct import distinct_cube, rolling_distinct
from skyledger.operators.itemsets import frequent_itemsets
from skyledger.operators.joins import (
    BROADCAST_BYTES_SETTING,
    is_broadcastable,
    semi_join,
    join_lookup,
)
from skyledger.operators.latest import (
    latest_per_key,
    latest_struct,
    latest_value_equals,
)
from skyledger.operators.nested import explode_lists
from skyledger.operators.proximity import sum_within_radius
from skyledger.operators.ranking import exact_percentiles, top_per_group
from tests.builders import configured
from tests.compare import assert_rows_equal, collect_rows

DAYS = [date(2019, 12, 1) + timedelta(days=offset) for offset in range(100)]


def generate_random_rows(count: int, *domains: list) -> list[tuple]:
    rng = Random(count)
    return [tuple(map(rng.choice, domains)) for _ in range(count)]


def test_latest_per_key_breaks_ties_ascending_with_nulls_last(spark):
    rows = [
        ("k", 1, "a"),
        ("k", 2, None),
        ("k", 2, "c"),
        ("k", 2, "b"),
        ("k", None, "a"),
    ]
    rows += [
        (None, None, "z"),
        (None, None, "y"),
        ("early", -5, None),
        ("early", None, "a"),
    ]
    df = spark.createDataFrame(rows, ["key", "at", "value"])
    latest_df = latest_per_key(df, ["key"], "at", ["value"], events=F.count("*"))
    assert_rows_equal(
        latest_df, [("k", 2, "b", 5), (None, None, "y", 2), ("early", -5, None, 2)]
    )


def test_latest_value_equals_matches_latest_struct(spark):
    rows = generate_random_rows(
        900, range(300), [None, -3, -2, 0, 1], [None, "a", "b", "c"]
    )
    grouped = spark.createDataFrame(rows, ["key", "at", "value"]).groupBy("key")
    result_df = grouped.agg(
        latest_struct("at", ["value"])["value"], latest_value_equals("at", "value", "b")
    )
    assert all((value == "b") is flag for _, value, flag in result_df.collect())


def test_top_per_group_breaks_ties_ascending_with_nulls_last(spark):
    rows = [
        ("g", 5, None),
        ("g", 5, "b"),
        ("g", 5, "a"),
        ("g", 9, None),
        (None, 1, "x"),
    ]
    df = spark.createDataFrame(rows, ["group", "score", "name"])
    expected = [
        ("g", 9, None, 1),
        ("g", 5, "a", 2),
        ("g", 5, "b", 3),
        (None, 1, "x", 1),
    ]
    assert_rows_equal(
        top_per_group(df, ["group"], "score", ["name"], places=3), expected
    )


def test_exact_percentiles_use_nearest_rank(spark):
    df = spark.createDataFrame(
        [("g", n) for n in [1, 2, 2, 2, 3, 4, 5, 6, 7, 8]], ["g", "n"]
    )
    percentiles = {"p10": 10, "p11": 11, "p50": 50, "p100": 100}
    assert_rows_equal(
        exact_percentiles(df, ["g"], "n", percentiles), [("g", 10, 4.0, 1, 2, 3, 8)]
    )


@pytest.mark.parametrize("limit", [0, 100_000])
def test_lookup_joins_match_with_and_without_broadcast(spark, tmp_path, limit):
    path = str(tmp_path / "100% a table")
    spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], ["code", "n"]).write.parquet(
        path
    )
    lookup_df = spark.read.parquet(path)
    df = spark.createDataFrame([("a",), ("b",), (None,)], ["x"])
    with configured(spark, {BROADCAST_BYTES_SETTING: str(limit)}):
        assert is_broadcastable(lookup_df) == bool(limit) and not is_broadcastable(df)
        assert_rows_equal(semi_join(df, "x", lookup_df.select("code")), [("a",)])
        joined_df = join_lookup(df, "x", lookup_df, "code", number="n")
        assert_rows_equal(joined_df, [("a", 1), ("a", 2), ("b", None), (None, None)])


def test_replace_with_null_requires_exact_match(spark):
    df = spark.createDataFrame([("\\N", " \\N", 1)], ["a", "b", "n"])
    assert_rows_equal(replace_with_null(df, "\\N"), [(None, " \\N", 1)])


def test_find_new_rows_uses_null_safe_equality(spark):
    incoming_df = spark.createDataFrame(
        [("a", None), ("a", 1), ("a", 1), (None, None)], ["k", "n"]
    )
    existing_df = spark.createDataFrame(
        [(None, "a"), (2, "a"), (None, None)], ["n", "k"]
    )
    assert_rows_equal(find_new_rows(incoming_df, existing_df), [("a", 1)])


def test_explode_lists_returns_cross_product_with_positions(spark):
    df = spark.createDataFrame(
        [(["a", None], [7]), ([], [7]), (["a"], None)], ["xs", "ys"]
    )
    assert_rows_equal(
        explode_lists(df, x="xs", y="ys"), [(1, "a", 1, 7), (2, None, 1, 7)]
    )


@pytest.mark.parametrize(
    "lowered", [None, "MAX_FETCHED", "MAX_FILTER_RANGES", "MAX_BROADCAST_DAYS"]
)
def test_range_join_returns_all_matches_when_limits_are_exceeded(
    spark, monkeypatch, lowered
):
    if lowered:
        monkeypatch.setattr(date_ranges, lowered, 2)
    ranges = [
        (DAYS[a], DAYS[b])
        for a, b in [(3, 3), (3, 3), (5, 9), (20, 70), (25, 30), (98, 99)]
    ]
    df = spark.createDataFrame([(day,) for day in [*DAYS, None]], "day date")
    joined_df = date_ranges.join_ranges(
        df, "day", spark.createDataFrame(ranges, date_ranges.BOUND_COLUMNS)
    )
    assert_rows_equal(
        joined_df,
        [(day, a, b) for a, b in set(ranges) for day in DAYS if a <= day <= b],
    )


@pytest.mark.parametrize(
    ("wanted", "kept"), [([], []), (DAYS[:4:2], DAYS[:4:2]), (DAYS[:3], DAYS)]
)
def test_filter_to_dates_retains_requested_and_null_dates(
    spark, monkeypatch, wanted, kept
):
    monkeypatch.setattr(date_ranges, "MAX_FETCHED", 2)
    df = spark.createDataFrame(zip([*DAYS, None]), "day date")
    dates_df = spark.createDataFrame(zip([*wanted, None]), "day date")
    assert_rows_equal(
        date_ranges.filter_to_dates(df, col("day"), dates_df), zip([*kept, None])
    )


def test_distinct_cube_matches_builtin_cube(spark):
    rows = generate_random_rows(200, [None, "x", "y"], [None, 1, 2], [None, *range(30)])
    df = spark.createDataFrame(rows, ["a", "b", "member"])
    expected_df = df.cube("a", "b").agg(
        grouping_id(), F.count("*"), count_distinct("member")
    )
    cube_df = distinct_cube(df, ["a", "b"], "member")
    assert_rows_equal(
        cube_df.select("a", "b", "total_level", "rows", "members"),
        collect_rows(expected_df),
    )


def test_rolling_distinct_counts_each_member_once_per_window(spark):
    rows = generate_random_rows(250, [None, "g"], DAYS, range(12))

    def count_members(group, day, window_days):
        return len(
            {m for g, d, m in rows if g == group and 0 <= (day - d).days < window_days}
        )

    expected = {
        (g, day, count_members(g, day, 1), count_members(g, day, 7))
        for g, day, _ in rows
    }
    df = spark.createDataFrame(rows, ["group", "day", "member"])
    assert_rows_equal(rolling_distinct(df, "group", "day", "member", 7), expected)


def test_frequent_itemsets_match_brute_force(spark):
    rows = generate_random_rows(200, range(50), [*"aaabbccdefgh", None])
    baskets = [
        sorted({item for b, item in rows if b == basket and item})
        for basket in range(50)
    ]
    support = Counter(
        itemset
        for items in baskets
        for n in (1, 2, 3)
        for itemset in combinations(items, n)
    )
    df = spark.createDataFrame(rows, ["basket", "item"])
    itemsets_df, total = frequent_itemsets(
        df, "basket", "item", Fraction(1, 10), 2, max_size=3
    )
    assert total == sum(map(bool, baskets))
    assert_rows_equal(
        itemsets_df,
        [
            (list(itemset), count)
            for itemset, count in support.items()
            if count * 10 >= total
        ],
    )


def test_sum_within_radius_handles_antimeridian_and_pole(spark):
    positions = [
        (0.0, 179.5),
        (0.0, -179.5),
        (0.0, -179.5),
        (0.0, -178.5),
        (89.5, 0.0),
        (89.5, 180.0),
    ]
    df = spark.createDataFrame(
        [(position, 2**index) for index, position in enumerate(positions)],
        "position struct<lat double, lon double>, bit long",
    )
    sums_df = sum_within_radius(df, 150, bits="bit").select("bit", "bits")
    assert_rows_equal(sums_df, [(1, 7), (2, 15), (4, 15), (8, 14), (16, 48), (32, 48)])


@pytest.mark.parametrize("listed_keys", [1, 100])
def test_min_per_key_handles_hot_keys(spark, hot_keys, monkeypatch, listed_keys):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed_keys)
    rows = [*generate_random_rows(40, [None, "busy"], range(99)), ("quiet", 5)]
    expected = [(key, n, min(m for k, m in rows if k == key)) for key, n in rows]
    df = spark.createDataFrame(rows, ["key", "n"])
    assert_rows_equal(skew.min_per_key(df, ["key"], "n", "least"), expected)
