"""Profiling of the paths and types in JSON lines, at any nesting depth.

Lines are first reduced to their *shape* in the JVM: field names are kept, string values become
`""0` and numbers become `0`. Lines are then grouped and counted by shape, so Python parses each
distinct shape only once.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, regexp_replace

from skyledger.workers import ship_package

# JSON grammar for string contents, numbers and whitespace.
_UNESCAPED_PATTERN = r'[^"\\\x00-\x1f]*+'
_STRING_CONTENT_PATTERN = rf'{_UNESCAPED_PATTERN}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED_PATTERN})*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"

# Captures the text to preserve, then matches the next string or number value.
_SCALAR_VALUE_PATTERN = rf'\G((?:[^"0-9-]++|"{_STRING_CONTENT_PATTERN}"{_WHITESPACE_PATTERN}:)*+)(?:("){_STRING_CONTENT_PATTERN}(")|{_NUMBER_PATTERN})'
_TOKEN_PATTERN = re.compile(
    rf'{_WHITESPACE_PATTERN}(?:([\]}}])|(,?){_WHITESPACE_PATTERN}(?:("{_STRING_CONTENT_PATTERN}"){_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN})?'
    r'(\{|\[|""0|0|true|false|null))'
)
_JSON_TYPE_BY_TOKEN = {
    "{": "object",
    "[": "array",
    '""0': "string",
    "0": "number",
    "null": "null",
}
_CLOSING_BRACKETS = {"{": "}", "[": "]"}

_PATH_COUNT_SCHEMA = (
    "path string, json_type string, occurrences long, line_count long, first long"
)
_ROWS_PER_BATCH = 512


@lru_cache(maxsize=4096)
def _decode_member_name(token: str) -> str:
    # An unpaired surrogate is a valid JSON escape but cannot be encoded as UTF-8.
    return json.loads(token).encode(errors="replace").decode()


def _count_shape_paths(shape: str) -> Counter[tuple[str, str]]:
    """Count each (path, type) below the root; empty unless `shape` is exactly one JSON object."""
    shape = shape.strip(" \t\r\n")
    if not shape.startswith("{"):
        return Counter()
    typed_paths = []
    stack = [("}", "")]
    pos = 1
    is_first = True
    while stack and (token := _TOKEN_PATTERN.match(shape, pos)):
        (closing_bracket, comma, name, value), (expected, prefix) = (
            token.groups(),
            stack[-1],
        )
        if closing_bracket == expected:
            stack.pop()
        elif (
            closing_bracket
            or bool(comma) == is_first
            or bool(name) != (expected == "}")
        ):
            break
        else:
            path = prefix + (_decode_member_name(name) if name else "[]")
            typed_paths.append((path, _JSON_TYPE_BY_TOKEN.get(value, "boolean")))
            if value in _CLOSING_BRACKETS:
                stack.append(
                    (_CLOSING_BRACKETS[value], f"{path}." if value == "{" else path)
                )
        pos = token.end()
        is_first = value in _CLOSING_BRACKETS
    return Counter(typed_paths if not stack and pos == len(shape) else [])


def _count_paths_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals: dict[tuple[str, str], list[int]] = {}
        for shape, line_count, first_seen in zip(
            *batch.sort_by("first").to_pydict().values()
        ):
            for key, count in _count_shape_paths(shape).items():
                total = totals.setdefault(key, [0, 0, first_seen])
                total[0] += count * line_count
                total[1] += line_count
        for rows in batched(
            ((*key, *total) for key, total in totals.items()), _ROWS_PER_BATCH
        ):
            types = ["string", "string", "int64", "int64", "int64"]
            yield pa.record_batch(
                list(map(pa.array, zip(*rows), types)), _PATH_COUNT_SCHEMA.split()[::2]
            )


def count_shapes(df: DataFrame, line_col: str, seen_at: Column) -> DataFrame:
    """Return each distinct `shape` with its count of `lines` and minimum `seen_at` as `first`."""
    shape = regexp_replace(
        make_valid_utf8(line_col), _SCALAR_VALUE_PATTERN, r"$1$2$3\0"
    ).alias("shape")
    grouped = df.filter(col(line_col).isNotNull()).groupBy(shape)
    return grouped.agg(F.count("*").alias("lines"), F.min(seen_at).alias("first"))


def count_paths(df: DataFrame, line_col: str, seen_at: Column) -> DataFrame:
    """Return `occurrences`, `line_count` and `first` (the minimum of the integer `seen_at`) per
    `path` and `json_type`. Lines that are not JSON objects are ignored."""
    ship_package(df.sparkSession)
    partial_counts = count_shapes(df, line_col, seen_at).mapInArrow(
        _count_paths_in_batches, _PATH_COUNT_SCHEMA
    )
    return partial_counts.groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("line_count").alias("line_count"),
        F.min("first").alias("first"),
    )
