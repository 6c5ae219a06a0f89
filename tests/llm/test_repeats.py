"""Test suffix sorting and substring deduplication against brute-force references."""

import hashlib
import os
import random
import tracemalloc
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger.llm.queries import suffix_array_dedup
from skyledger.llm.repeats import dedup
from skyledger.llm.repeats.queues import SpillManager
from skyledger.llm.repeats.suffix_sort import Block, sort_suffixes
from skyledger.llm.support import exchange
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    get_bytes_outside_spans,
    generate_text,
    find_repeated_spans,
    with_clashing_columns,
)

STRING_STRATEGY = st.builds(
    mul, st.lists(st.integers(1, 3), max_size=25), st.integers(1, 4)
)
STRING_LIST_STRATEGY = st.lists(STRING_STRATEGY, max_size=8)


def block(string_id: int, string: list[int]) -> Block:
    size = len(string) + 1
    return Block(np.array([*string, 0]), np.full(size, string_id), np.arange(size))


@pytest.mark.parametrize("memory_bytes", [2**10, 2**26])
@settings(
    max_examples=25,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(STRING_LIST_STRATEGY)
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, memory_bytes, strings):
    with SpillManager(str(tmp_path), memory_bytes) as spill_manager:
        blocks = (block(*item) for item in enumerate(strings))
        rows = [
            row
            for batch in sort_suffixes(blocks, spill_manager)
            for row in batch.to_pylist()
        ]
    suffix_array = [(row["owner"], row["position"]) for row in rows]
    assert sorted(suffix_array) == [
        (i, pos) for i, s in enumerate(strings) for pos in range(len(s))
    ]
    suffixes = [strings[string_id][position:] for string_id, position in suffix_array]
    assert suffixes == sorted(suffixes)
    lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([[], *suffixes], [*suffixes, []])
    ]
    assert [(row["common"], row["common_next"]) for row in rows] == list(
        zip(lcp, lcp[1:])
    )
    assert list(tmp_path.iterdir()) == []


def test_sort_spills_to_disk_when_memory_budget_is_exceeded(tmp_path):
    memory_budget = 2**21
    num_strings = 40
    length = 6000
    strings = np.random.default_rng(0).integers(1, 5, (num_strings, length), np.uint8)
    blocks = (block(string_id, string) for string_id, string in enumerate(strings))
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    previous_suffix = b""
    num_suffixes = 0
    tracemalloc.start()
    with SpillManager(str(tmp_path), memory_budget) as spill_manager:
        for batch in sort_suffixes(blocks, spill_manager):
            peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
            first_suffix = strings[
                batch["owner"][0].as_py(), batch["position"][0].as_py() :
            ].tobytes()
            assert previous_suffix <= first_suffix
            previous_suffix, num_suffixes = first_suffix, num_suffixes + len(batch)
    peak_bytes += tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert num_suffixes == num_strings * length
    assert (
        spill_manager.spilled_bytes > 15 * memory_budget
        and peak_bytes < 4 * memory_budget
    )


def test_digests_match_brute_force(spark, sample_texts, tmp_path):
    texts = sample_texts | dict(
        enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "x" * 49, "x" * 50], 10**6)
    )
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, spans in find_repeated_spans(texts, 50).items():
        size = len((texts[doc_id] or "").encode())
        remaining = b"".join(get_bytes_outside_spans(texts[doc_id], spans))
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append((doc_id, size, size - len(remaining), len(spans), digest))
    assert_rows_equal(suffix_array_dedup(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("window, crowded_from", [(1, 99), (9, 99), (50, 99), (50, 3)])
def test_result_is_independent_of_partitioning(
    spark, monkeypatch, window, crowded_from
):
    monkeypatch.setattr(dedup, "SAMPLE_ONE_IN", 2)
    monkeypatch.setattr(dedup, "CROWDED_FRAGMENTS", crowded_from)
    monkeypatch.setattr(exchange, "BUCKET_RECORDS", 200)
    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    rng = random.Random(window)
    passage = generate_text("shared", 25)
    texts = [
        f"{generate_text(n, 5)} {mutate_text(passage, n, n % 2)} {generate_text(-n, 5)}"
        for n in range(40)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=90)) for _ in range(10)]
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))

    result = dedup.remove_repeats(
        documents(spark, texts.items()), window, memory_bytes=2**19
    )
    expected = []
    for doc_id, spans in find_repeated_spans(texts, window).items():
        starts = [start for start, _ in spans]
        ends = [end for _, end in spans]
        expected.append(
            (
                doc_id,
                starts,
                ends,
                b"".join(get_bytes_outside_spans(texts[doc_id], spans)),
            )
        )
    assert_rows_equal(result.select("doc_id", "deduplicated.*").drop("text"), expected)


def test_handles_duplicate_or_null_ids_and_split_utf8_characters(spark):
    rows = [(1, "abcdé abcd"), (1, "abcd"), (2, "-bcdè-"), (2, "-bcdè-"), (2, "other")]
    rows += [(None, "abcd"), *[(2, "-bcdè-")] * 3000]
    docs = with_clashing_columns(documents(spark, [*rows, (3, None)]))
    result = dedup.remove_repeats(docs, min_bytes=4, output="spans")
    assert sorted(result.columns) == sorted(docs.columns)
    expected = [
        (doc_id, "--" if text == "-bcdè-" else text, "extra") for doc_id, text in rows
    ]
    assert_rows_equal(
        result.select("doc_id", "spans.text", "row"), [*expected, (3, "", "extra")]
    )
    assert dedup.remove_repeats(docs.limit(0)).collect() == []
