"""Learning document quality from labels, and scoring a corpus without leaving the JVM."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from skyledger.llm.quality.ensemble import RuleEnsemble, fit_ensemble
from skyledger.llm.quality.statistics import STATISTICS, with_statistics
from skyledger.llm.support.runtime import sample_by_hash, store_small

SAMPLE_ROWS = 20_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    text: str = "text",
) -> RuleEnsemble:
    """Learn `labels.quality`, 0 or 1, from the texts of at most `sample_rows` labelled documents.

    The sample is the documents whose `doc_id` has the least hashes, so it does not depend on how
    the tables are stored. Only their statistics are collected. Labels that are null, have another
    value or belong to no document are ignored, and several labels of one id are averaged. Without
    any label, nothing speaks against any document and the model gives 1.
    """
    given = labels.filter(col("quality").cast("int").isin(0, 1))
    targets = given.groupBy("doc_id").agg(
        avg(col("quality").cast("int")).alias("target")
    )
    present = store_small(targets.join(docs.select("doc_id").distinct(), "doc_id"))
    chosen = sample_by_hash(present, "doc_id", sample_rows, present.count())
    texts = docs.select("doc_id", col(text).alias("text")).join(
        broadcast(chosen), "doc_id"
    )
    rows = with_statistics(texts, "text", "statistics").select(
        "doc_id", "target", "statistics.*"
    )
    # Ids may be repeated among the documents, so the bound is applied once more.
    sample = (
        rows.orderBy(xxhash64("doc_id"), *rows.columns).limit(sample_rows).toArrow()
    )
    if not len(sample):
        return RuleEnsemble(math.inf, {})
    features = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_ensemble(features, np.asarray(sample["target"]))


def score_quality(
    docs: DataFrame, model: RuleEnsemble, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add `output`, the chance that a document is of good quality, judged by its whole text alone.

    A null text scores as an empty one. Repeated rows stay, nothing is shuffled, and a column
    named `output` is replaced.
    """
    return with_statistics(docs, text, output).withColumn(
        output, model.probability(col(output))
    )


def keep_good_documents(
    docs: DataFrame, model: RuleEnsemble, least_score: float, text: str = "text"
) -> DataFrame:
    """The rows, with their own columns only, whose score is at least `least_score`."""
    wrapped = docs.select(col(text).alias("text"), struct("*").alias("row"))
    return (
        score_quality(wrapped, model)
        .filter(col("score") >= least_score)
        .select("row.*")
    )
