"""Log-probability scoring with a Bloom filter n-gram model and an exact unigram baseline.

Each text is tokenised into lower-cased words and padded with a boundary token at both ends. The
start token only provides context; the end token is counted and scored. N-grams are 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType

from skyledger.llm.language_model.bloom import LogFrequencyFilter
from skyledger.llm.support.arrays import GOLDEN_GAMMA, parent_indices, concat_ranges
from skyledger.llm.support.counting import (
    CountLookup,
    ExactCounts,
    KeyCounts,
    TextMetric,
    CountStorage,
    count_keys,
    compute_metric_by_broadcast,
    compute_metric_by_shuffle,
)
from skyledger.llm.support.runtime import store
from skyledger.llm.support.words import extend_ngram_hashes, hash_words
from skyledger.schemas import record

BROADCAST_BYTES = 128 * 2**20
PSEUDO_COUNT = 0.1
PRIOR_WEIGHT = 1000.0

_BOUNDARY_HASH = GOLDEN_GAMMA
_BASELINE_SCHEMA = record(n_tokens=LongType(), n_known=LongType(), score=DoubleType())


class _TokenBatch:
    """A tokenised batch of texts. `grams[n]` holds the (n + 1)-gram hash ending at each token."""

    def __init__(self, texts: pa.Array, order: int):
        word_hashes, offsets = hash_words(texts)
        self._texts = len(texts)
        self._text = parent_indices(offsets + 2 * np.arange(len(offsets)))
        self.place = concat_ranges(0, np.diff(offsets) + 2)
        tokens = np.full(len(self.place), _BOUNDARY_HASH)
        tokens[np.arange(len(word_hashes)) + 2 * parent_indices(offsets) + 1] = (
            word_hashes
        )
        self.grams = [tokens]
        while len(self.grams) < order:
            self.grams.append(extend_ngram_hashes(np.roll(self.grams[-1], 1), tokens))

    def total(self, values: np.ndarray | int) -> np.ndarray:
        """Sum per-token values for each text, excluding the start token."""
        return np.bincount(self._text, np.where(self.place > 0, values, 0), self._texts)


def _extract_ngrams(order: int, texts: pa.Array) -> np.ndarray:
    tokens = _TokenBatch(texts, order)
    valid_ngrams = (
        ngrams[tokens.place >= max(context_len, 1)]
        for context_len, ngrams in enumerate(tokens.grams)
    )
    return np.concatenate(list(valid_ngrams))


@dataclass(frozen=True)
class LanguageModel:
    """Quantised n-gram counts up to `order` (`ngrams`) and exact unigram counts (`words`)."""

    order: int
    ngrams: KeyCounts
    words: KeyCounts

    @property
    def smoothed_total(self) -> float:
        """The total token count plus a pseudo-count for each distinct token and the unknown token."""
        return self.words.total + PSEUDO_COUNT * (self.words.distinct + 1)


def fit_language_model(
    docs: DataFrame,
    order: int = 2,
    storage: CountStorage = LogFrequencyFilter(),
    text: str = "text",
) -> LanguageModel:
    """Count all n-grams up to `order` and store the counts in a log-frequency Bloom filter.

    The filter grows with the number of distinct n-grams, so its error rate is the same for any
    corpus. Null text is treated as empty and contributes one end token. Rows are not deduplicated.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    ngram_counts = count_keys(docs, text, partial(_extract_ngrams, order), storage)
    return LanguageModel(
        order,
        ngram_counts,
        count_keys(docs, text, partial(_extract_ngrams, 1), ExactCounts()),
    )


def _compute_interpolated_scores(
    order: int, total: float, weight: float, texts: pa.Array, counts_of: CountLookup
) -> pa.Array:
    tokens = _TokenBatch(texts, order)
    counts = np.minimum(counts_of(tokens.grams[0]), total - PSEUDO_COUNT)
    probability = (counts + PSEUDO_COUNT) / total
    for context_len, ngrams in enumerate(tokens.grams[1:], 1):
        context_counts = np.roll(counts, 1)
        # An n-gram's count cannot exceed its prefix or suffix count; capping fixes many false positives.
        has_context = tokens.place >= context_len
        counts = np.minimum(context_counts, counts) * has_context
        counts[has_context] = np.minimum(
            counts[has_context], counts_of(ngrams[has_context])
        )
        interpolated = (counts + weight * probability) / (context_counts + weight)
        probability = np.where(has_context, interpolated, probability)
    return pa.array(tokens.total(np.log10(np.minimum(probability, 1))))


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    output: str = "score",
    prior_weight: float = PRIOR_WEIGHT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add an `output` column with the log10 probability of each text, including its end token.

    A token's probability is (c + w * p) / (h + w), where c is the n-gram count, h is the context
    count, w is `prior_weight`, and p is the probability at the next lower order. Unigrams use
    additive smoothing so that no text has zero probability. All of these counts are Bloom filter
    estimates, so probabilities sum to 1 only approximately.

    A filter of up to `broadcast_bytes` is broadcast. A larger one stays partitioned and the lookup
    keys are shuffled to its segments. Both strategies produce the same scores.

    Null text is treated as empty, duplicate rows are preserved, and an existing `output` column is
    replaced. A model fitted on an empty corpus has only the unknown token and scores every text 0.
    """
    score_fn = partial(
        _compute_interpolated_scores, model.order, model.smoothed_total, prior_weight
    )
    metric = TextMetric(partial(_extract_ngrams, model.order), score_fn, DoubleType())
    if model.ngrams.size_bytes <= broadcast_bytes:
        return compute_metric_by_broadcast(docs, text, model.ngrams, metric, output)
    # Materialise to release the lookup shuffle files immediately; they are larger than the texts.
    return store(compute_metric_by_shuffle(docs, text, model.ngrams, metric, output))


def _compute_unigram_scores(
    total: float, texts: pa.Array, counts_of: CountLookup
) -> pa.Array:
    tokens = _TokenBatch(texts, 1)
    counts = counts_of(tokens.grams[0])
    sums = [
        tokens.total(1).astype(np.int64),
        tokens.total(counts > 0).astype(np.int64),
        tokens.total(np.log10((counts + PSEUDO_COUNT) / total)),
    ]
    return pa.StructArray.from_arrays(sums, _BASELINE_SCHEMA.names)


def score_baseline(
    docs: DataFrame, model: LanguageModel, text: str = "text", output: str = "baseline"
) -> DataFrame:
    """Add an `output` struct column with `n_tokens`, `n_known` and the unigram `score`.

    Uses exact word counts as a baseline for `score_texts` and handles edge cases the same way.
    The vocabulary grows with the corpus, so it is never broadcast.
    """
    metric = TextMetric(
        partial(_extract_ngrams, 1),
        partial(_compute_unigram_scores, model.smoothed_total),
        _BASELINE_SCHEMA,
    )
    return compute_metric_by_shuffle(docs, text, model.words, metric, output)
