"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

import math
from collections.abc import Iterable
from functools import cache

import duckdb
from pyspark.sql import DataFrame

from skyledger.sources.tables import TABLE_SCHEMAS, get_table_path


@cache
def sql_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return sql_result(sql, data_dir)[1]


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _row_sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([0.0 if isinstance(value, float) else value for value in row]), floats


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` contains exactly the expected rows, including duplicates, in any order."""
    actual = sorted(collect_rows(df), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = sql_result(sql, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows_equal(df, rows)
