"""Test the Bloom filter's one-sided error, and compare counts and scores with a Python reference."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from skyledger.llm.language_model.bloom import LogFrequencyFilter
from skyledger.llm.language_model.scoring import (
    fit_language_model,
    score_baseline,
    score_texts,
)
from skyledger.llm.queries import language_model_scores
from skyledger.llm.support import exchange
from skyledger.llm.support.counting import ExactCounts
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    generate_text,
    with_clashing_columns,
)

END_TOKEN = b" "


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    bloom = LogFrequencyFilter()
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.8, len(keys))
    bitset = bloom.write(keys, counts)
    extents = np.zeros(len(keys), int), np.full(len(keys), len(bitset))
    log_error = np.floor(np.log2(bloom.read(bitset, *extents, keys))) - np.floor(
        np.log2(counts)
    )
    assert (
        log_error.min() == 0
        and (log_error > 0).mean() < 0.025
        and (log_error > 1).mean() < 0.002
    )
    assert (bloom.read(bitset, *extents, absent_keys) > 0).mean() < 0.025


def test_unigram_scores_are_exact_and_ngram_model_scores_higher(
    spark, sample_texts, tmp_path
):
    texts = sample_texts | dict(enumerate(EDGE_CASE_TEXTS * 2, 10**6))
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    tokens = {doc_id: [*plain_words(text), END_TOKEN] for doc_id, text in texts.items()}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts}
    counts = Counter(
        token for doc_id in texts if not held_out[doc_id] for token in tokens[doc_id]
    )
    total = counts.total()

    def expected_row(doc_id: int) -> tuple:
        token_counts = [counts[token] for token in tokens[doc_id]]
        score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        return (
            doc_id,
            held_out[doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            score,
        )

    result = language_model_scores(spark, str(tmp_path))
    assert_rows_equal(result.drop("score"), map(expected_row, texts))
    rows = result.collect()
    assert all(-math.inf < row.score < 0 for row in rows)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_smoothed_scores_match_reference_with_exact_and_approximate_counts(spark):
    texts = [generate_text(n % 25, 30 + n) for n in range(40)] + ["", "ka"]
    padded = [[END_TOKEN, *plain_words(text), END_TOKEN] for text in texts]
    counts = Counter(
        tuple(tokens[end - order : end])
        for tokens in padded[:30]
        for end in range(2, len(tokens) + 1)
        for order in range(1, min(end, 3) + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def probability(*ngram: bytes) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
        return (counts[ngram] + 5 * probability(*ngram[1:])) / (counts[ngram[:-1]] + 5)

    expected = [
        sum(
            math.log10(probability(*tokens[: end + 1][-3:]))
            for end in range(1, len(tokens))
        )
        for tokens in padded
    ]
    docs = documents(spark, enumerate(texts))
    train_df = docs.filter("doc_id < 30")
    exact_df = score_texts(
        docs, fit_language_model(train_df, 3, ExactCounts()), prior_weight=5
    )
    assert_rows_equal(exact_df.select("doc_id", "score"), enumerate(expected))
    model = fit_language_model(
        train_df, 3, LogFrequencyFilter(base=1.1, bits_per_entry=40)
    )
    for row in score_texts(docs, model, prior_weight=5).collect():
        assert row.score == pytest.approx(expected[row.doc_id], rel=0.05)


def test_shuffle_fallback_matches_broadcast_scores(spark, monkeypatch):
    monkeypatch.setattr(exchange, "BUCKET_RECORDS", 500)
    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, 60) for n in range(30))]),
        (4, "a"),
        (None, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    model = fit_language_model(docs.filter("doc_id % 3 > 0"))
    broadcast_df = score_texts(docs, model)
    shuffled_df = score_texts(docs, model, broadcast_bytes=0)
    assert shuffled_df.columns == broadcast_df.columns == [*docs.columns, "score"]
    assert_rows_equal(shuffled_df, collect_rows(broadcast_df))
    assert_rows_equal(shuffled_df.select("doc_id", "text"), rows)


def test_handles_empty_training_and_scoring_inputs(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    model = fit_language_model(docs.limit(0))
    scored_df = score_baseline(score_texts(docs, model), model).select(
        "doc_id", "score", "baseline.*"
    )
    assert_rows_equal(scored_df, [(1, 0.0, 3, 0, 0.0), (2, 0.0, 1, 0, 0.0)])
    assert score_baseline(score_texts(docs.limit(0), model), model).collect() == []
