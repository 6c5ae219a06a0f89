"""Synthetic test documents and brute-force reference implementations of the pipeline operators."""

import random
import re
from collections.abc import Hashable, Iterable
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "  Two  WORDS  ",
    "\x00\x1f\x7f nul\x00inside \x85\xa0no-break",
    "ÉÀ İstanbul straße ǅ 日本語 \U0001f600\U0001f600 é ﻿�",
    "▁marked▁ <s> </s> <unk> <0x41> <|endoftext|>",
    "x" * 70_000,
    "again and " * 3000,
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """node root payload bucket row variant spans fragments component length ids group
weight result statistics target _row _piece _rank _salt first copies name vector pivot""".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in INTERNAL_COLUMN_NAMES if name not in df.columns}
    )


def generate_text(seed: Hashable, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ré",
        "tu",
        "sen",
        "or",
        "ü",
        "bla",
        "ne",
        "ith",
        "go",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: Hashable, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def plain_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_near_duplicate_rows(
    texts: dict[int, str | None], width: int
) -> list[tuple]:
    shingles = {}
    for doc_id, words in zip(texts, map(plain_words, texts.values())):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {
            hash(tuple(words[start : start + width])) for start in starts
        }

    def is_near_duplicate(left: set, right: set) -> bool:
        passes_size_filter = (
            0 < 80 * max(len(left), len(right)) <= 100 * min(len(left), len(right))
        )
        return passes_size_filter and 180 * len(left & right) >= 80 * (
            len(left) + len(right)
        )

    edges = (
        pair
        for pair in combinations(shingles, 2)
        if is_near_duplicate(*map(shingles.get, pair))
    )
    roots = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]


def find_repeated_spans(
    texts: dict[int, str | None], window_size: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        repeat_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                repeat_mask[start : start + window_size] = b"\1" * window_size
        spans[doc_id] = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        seen.update(windows)
    return spans


def get_bytes_outside_spans(
    text: str | None, spans: list[tuple[int, int]]
) -> list[bytes]:
    data = (text or "").encode()
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
