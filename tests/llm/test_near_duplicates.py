"""Test SuperMinHash signatures and near-duplicate groups against brute-force references."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.near_duplicates.dedup import (
    drop_near_duplicates,
    group_near_duplicates,
)
from skyledger.llm.near_duplicates.signatures import SimilarityConfig, superminhash
from skyledger.llm.queries import minhash_near_dedup
from skyledger.llm.support import grouping
from skyledger.llm.support.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    reference_connected_components,
    expected_near_duplicate_rows,
    generate_text,
    with_clashing_columns,
)


def signature_without_early_exit(elements: np.ndarray, size: int) -> list[int]:
    signature = [2**64 - 1] * size
    for element in elements:
        slots = list(range(size))
        hashes = mix64(
            element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).tolist()
        for rank, hash_value in enumerate(hashes):
            swap_index = rank + (hash_value % 2**32 * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 56 | hash_value >> 8
            )
    return signature


def test_early_exit_does_not_change_signature():
    offsets = lengths_to_offsets(np.array([0, 1, 2, 7, 40, 300, 0]))
    elements = np.random.default_rng(0).integers(
        2**64, size=offsets[-1], dtype=np.uint64
    )
    expected = [
        signature_without_early_exit(part, 32)
        for part in np.split(elements, offsets[1:-1])
    ]
    assert superminhash(elements, offsets, 32).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(
        2**64, size=(2000, 60), dtype=np.uint64
    )
    offsets = np.arange(2001) * 45
    left, right = (
        superminhash(s.ravel(), offsets, 128)
        for s in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_groups_match_all_pairs_comparison(spark, sample_texts, tmp_path):
    boundary_texts = ["a b c d e", "A  b\tc d e f", "a b c d", "k l m n", "k l m n o"]
    texts = sample_texts | dict(
        enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *boundary_texts], 10**6)
    )
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        minhash_near_dedup(spark, str(tmp_path)), expected_near_duplicate_rows(texts, 2)
    )


@pytest.mark.parametrize("width", [1, 5])
def test_groups_stay_connected_across_chunks(spark, width):
    original = generate_text("original", 150)
    passage = generate_text("passage", 100)
    texts = [
        mutate_text(original, n, n % 7 * (4 if width == 1 else 1)) for n in range(90)
    ]
    texts += [f"{passage} {generate_text(n, 8 + n % 20)}" for n in range(60)]
    for step in range(30):
        texts.append(mutate_text(texts[-1], step, 2))
    random.Random(width).shuffle(texts)
    docs = documents(spark, enumerate(texts))
    groups_df = group_near_duplicates(docs, SimilarityConfig(width), chunk_documents=16)
    assert_rows_equal(
        groups_df, expected_near_duplicate_rows(dict(enumerate(texts)), width)
    )


def test_shared_boilerplate_alone_produces_no_candidate_pairs():
    passage = generate_text("passage", 100)
    config = SimilarityConfig()
    texts = [f"{passage} {generate_text(n, 40)}" for n in range(50)]
    texts = pa.array([*texts, mutate_text(texts[0], 0, 1)], pa.binary())
    counts = Counter(config.shingles(texts).tolist())
    keys = config.rare_shingles(texts, np.vectorize(counts.get)).to_pylist()
    assert set(keys[0]) & set(keys[-1]) and not any(keys[1:-1])


def test_handles_duplicate_rows_and_duplicate_or_null_ids(spark):
    expected = [(1, "a b")] * 3000 + [(2, f"c {n}") for n in range(3000)]
    expected += [(None, "a b"), (4, None)]
    docs = with_clashing_columns(documents(spark, [*expected, (2, "a b"), (3, "c 7")]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_table_has_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_merge_across_tasks_and_levels(spark, monkeypatch):
    monkeypatch.setattr(grouping, "TASK_LINKS", 8)
    rng, nodes = random.Random(0), range(-30, 90)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *(rng.sample(nodes[60:], 2) for _ in range(35)),
    ]
    edges = list(map(tuple, edges))
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    ids_df = spark.range(-30, 90).selectExpr("id AS node", "id")
    components_df = grouping.find_connected_components(
        spark.createDataFrame(edges, ["node", "root"]), ids_df
    )
    assert_rows_equal(components_df, expected.items())


@pytest.mark.parametrize("settings", [(0, 0.8), (5, 0), (5, 0.8, 300), (5, 0.01, 16)])
def test_rejects_invalid_similarity_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(*settings)
