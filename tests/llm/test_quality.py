"""Test that the rule ensemble is accurate, avoids data leakage and runs as native Spark expressions."""

import numpy as np
import pytest
from pyspark.sql.functions import col, struct, when

from skyledger.llm.quality.classifier import (
    fit_quality_model,
    keep_good_documents,
    score_quality,
)
from skyledger.llm.quality.ensemble import fit_ensemble
from skyledger.llm.queries import in_fold, train_quality_classifier, quality_scores
from skyledger.llm.tables import read_corpus_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_quality_classifier(
        read_corpus_table(spark, sample_dir, "documents"), sample_dir
    )


def test_sparse_ensemble_recovers_conjunction_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    features = dict(zip("abcd", rng.random((4, 4000))))
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.5)
    noisy_labels = (true_labels ^ (rng.random(4000) < 0.03)).astype(float)
    model = fit_ensemble(features, noisy_labels, penalty=2e-3)
    assert len(model.weights) < 20
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {("a", True), ("b", False)} <= {
        (condition.feature, condition.above) for condition in top_rule
    }

    points = [(0.9, 0.1, 0.5, 0.5), (0.9, 0.9, 0.5, 0.5), (0.1, 0.1, 0.5, 0.5)]
    probability = model.probability(struct(*features))
    scores_df = spark.createDataFrame(points, list(features)).select(probability)
    assert [round(score) for (score,) in scores_df.collect()] == [1, 0, 0]


def test_classifies_held_out_documents_accurately(spark, large_dir):
    labelled_df = quality_scores(spark, large_dir).join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        labelled_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert acceptance_rates[1] > 0.99 and acceptance_rates[0] < 0.05


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, sample_dir, tmp_path
):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_label = when(in_fold(4, 2), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(
        quality_scores(spark, str(tmp_path)),
        collect_rows(quality_scores(spark, sample_dir)),
    )


def test_filter_runs_in_jvm_and_tokenizes_each_text_once(spark, sample_dir, model):
    filtered_df = keep_good_documents(
        read_corpus_table(spark, sample_dir, "documents"), model, 0.7
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count(r"\S+") == 1


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs = with_clashing_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, ""), (1, "")])
    )
    rows = score_quality(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert_rows_equal(keep_good_documents(docs, model, 0.0), collect_rows(docs))
    assert score_quality(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "labels, low, high",
    [
        ([], 1, 1),
        ([(1, None), (None, 0), (99, 0), (2, 7)], 1, 1),
        ([(1, 1), (2, 1)], 0.7, 1),
        ([(1, 0)], 0, 0.3),
        ([(1, 0), (1, 1)], 0.5, 0.5),
    ],
)
def test_uninformative_labels_produce_constant_score(spark, labels, low, high):
    docs = documents(spark, [(1, generate_text(1, 50)), (2, None)])
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert all(low <= row.score <= high for row in score_quality(docs, model).collect())
