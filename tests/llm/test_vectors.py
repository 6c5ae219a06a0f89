"""Test vector search and near-duplicate detection against brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.llm.queries import embedding_near_dedup, exact_top_k_search
from skyledger.llm.vectors import search
from skyledger.llm.vectors.annuli import NO_SCORE, TopKAccumulator
from skyledger.llm.vectors.dedup import group_similar_vectors
from skyledger.llm.vectors.search import build_index, search_index
from skyledger.llm.vectors.subspaces import Subspaces
from tests.compare import assert_rows_equal
from tests.llm.corpus import reference_connected_components, with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
VECTORS_SCHEMA = "vec_id long, vector array<long>"


def make_invalid_embeddings(dimensions: int) -> list[list | None]:
    return [
        None,
        *(
            [invalid] + [0.5] * (dimensions - 1)
            for invalid in (None, math.nan, -math.inf)
        ),
    ]


def brute_force_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        scored = [
            (-sum(map(math.prod, zip(query, v))), n) for n, v in rows if n != query_id
        ]
        expected += [
            (query_id, r, n, -s) for r, (s, n) in enumerate(sorted(scored)[:k], 1)
        ]
    return expected


def brute_force_duplicate_groups(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


def make_clustered_vectors(count: int, dimensions: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_normal((12, dimensions))[rng.geometric(0.3, count) % 12]
    vectors = centroids + spread * rng.random((count, 1)) * rng.standard_normal(
        centroids.shape
    )
    vectors *= rng.uniform(0.1, 10, (count, 1))
    vectors[::9] = vectors[0]
    return vectors.astype(np.float32)


def test_top_k_search_matches_brute_force(spark, sample_dir, tmp_path):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    rows += [(-50, [0.0] * 64), *((1000 + 25 * n, rows[0][1]) for n in range(8))]
    invalid_rows = [
        (2000 + 50 * n, vector)
        for n, vector in enumerate([*make_invalid_embeddings(64), [1e30] * 64])
    ]
    embeddings = spark.createDataFrame(
        [(*row, None) for row in rows + invalid_rows], EMBEDDINGS_SCHEMA
    )
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = [(vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows]
    expected = brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert_rows_equal(exact_top_k_search(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("scale", [1, 10**7])
def test_sharded_search_is_exact_for_ties_and_large_scores(spark, scale):
    rows = list(
        enumerate(
            (make_clustered_vectors(900, 4, 0.5) * scale).astype(np.int64).tolist()
        )
    )
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    index = build_index(vectors, sample_rows=200, shard_vectors=40)
    results = search_index(
        index, vectors.filter("vec_id % 10 = 0"), k=7, block_queries=8
    )
    assert_rows_equal(results, brute_force_top_k(rows[::10], rows, 7))


def test_unindexed_queries_match_brute_force_across_query_batches_and_shard_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "STACK_SHARDS", 4)
    monkeypatch.setattr(search, "PARTY_BYTES", 1500)
    rows = list(
        enumerate((make_clustered_vectors(700, 6, 0.5) * 3).astype(np.int64).tolist())
    )
    index = build_index(
        spark.createDataFrame(rows[100:], VECTORS_SCHEMA), shard_vectors=30
    )
    results = search_index(
        index, spark.createDataFrame(rows[:100], VECTORS_SCHEMA), k=3, block_queries=5
    )
    assert_rows_equal(results, brute_force_top_k(rows[:100], rows[100:], 3))


def test_bounds_prune_most_candidates_before_scoring():
    angles = np.linspace(0, np.pi, 20_000)
    vectors = np.rint(
        10**6 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(np.int64)
    ids = np.arange(len(vectors))
    pivot = vectors[0].astype(float)
    top_k = TopKAccumulator(
        ids[9000:9010], vectors[9000:9010], 3, np.full((2, 10), NO_SCORE)
    )
    num_scored = top_k.search(
        pivot, ids, np.linalg.norm(vectors - pivot, axis=1), vectors
    )
    assert num_scored < 0.05 * 10 * len(vectors)
    assert (
        top_k.scores[0].tolist()
        == sorted(np.delete(vectors @ vectors[9000], 9000))[:-4:-1]
    )


def test_search_handles_small_inputs_with_duplicate_and_invalid_rows(spark):
    valid_rows = [(1, [1, 2]), (1, [1, 2]), (2, [3, -4])]
    rows = [*valid_rows, (None, [9, 9]), (3, [9]), (4, None), (5, [9, None])]
    vectors = with_clashing_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    assert_rows_equal(
        search_index(build_index(vectors), vectors, 5),
        brute_force_top_k(valid_rows, valid_rows, 5),
    )
    assert search_index(build_index(vectors.limit(0)), vectors, 5).collect() == []


def test_near_dedup_matches_brute_force(spark, tmp_path):
    vectors = make_clustered_vectors(400, 64, 0.3)
    labels = np.arange(400) % 2
    rows = list(zip(range(400), vectors.tolist(), labels.tolist()))
    singletons = [
        (vector, 0) for vector in [*make_invalid_embeddings(64), [0.0] * 64, []]
    ] + [(rows[0][1], None)]
    singletons = [(n, *row) for n, row in enumerate(singletons * 2, 400)]
    spark.createDataFrame(rows + singletons, EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = brute_force_duplicate_groups(vectors, labels, 0.98) + [
        (n, 0, n, True) for n, *_ in singletons
    ]
    assert_rows_equal(embedding_near_dedup(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("dimensions, threshold", [(11, 0.98), (3, 0.9995)])
def test_fine_grids_and_small_tiles_count_each_pair_once(spark, dimensions, threshold):
    vectors = make_clustered_vectors(500, dimensions, 0.4)
    embeddings = spark.createDataFrame(
        [(n, v, n) for n, v in enumerate(vectors.tolist())], EMBEDDINGS_SCHEMA
    )
    groups = group_similar_vectors(
        embeddings, threshold, label=None, block_dimensions=4, tile_vectors=25
    )
    assert_rows_equal(
        groups, brute_force_duplicate_groups(vectors, np.zeros(500), threshold)
    )


def test_grouping_handles_duplicate_ids_null_ids_and_mixed_dimensions(spark):
    rows = [(1, [1.0, 0.0], 0)] * 2 + [
        (2, [3e38, 1.0], 0),
        (None, [1.0, 0.0], 0),
        (3, [1.0], 0),
    ]
    vectors = with_clashing_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    expected = [(1, 2, 1, True)] * 2 + [
        (2, 2, 1, False),
        (None, 0, None, True),
        (3, 0, 3, True),
    ]
    assert_rows_equal(group_similar_vectors(vectors), expected)
    assert group_similar_vectors(vectors.limit(0)).collect() == []


def test_single_block_prunes_most_dissimilar_vectors():
    vectors = np.random.default_rng(0).standard_normal((4000, 64))
    vectors[1] = 3 * vectors[0]
    subspaces = Subspaces(64, 8, 0.98)
    rows = np.arange(len(vectors))
    batches = subspaces.candidates(
        subspaces.rotate(vectors)[:, :8], 0 * rows, 0, rows, rows
    )
    candidates = {
        row
        for left_rows, _, pair_mask in batches
        for row in left_rows[pair_mask.any(axis=1)].tolist()
    }
    assert {0, 1} <= candidates and len(candidates) < 0.02 * len(vectors)


def test_signed_zeros_are_duplicates_and_null_components_are_not_ignored(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [1.0, -0.0], 0),
        (3, [1.0, None, 0.0], 0),
        (4, [1.0, 0.0], 1),
    ]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    assert_rows_equal(
        group_similar_vectors(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)), expected
    )
