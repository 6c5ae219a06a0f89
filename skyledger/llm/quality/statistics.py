"""Language-agnostic text statistics, computed with Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    explode_outer,
    greatest,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
)

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "distinct_word_share",
    "vocabulary_growth",
    "distinct_line_share",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "stops_per_word",
    "short_word_share",
)


def _compute_counts(text: Column, words: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return struct(
        length(text).alias("characters"),
        size(words).alias("words"),
        size(array_distinct(words)).alias("distinct_words"),
        size(lines).alias("lines"),
        size(array_distinct(lines)).alias("distinct_lines"),
        count_matches(r"\p{Lu}").alias("upper_case"),
        count_matches(r"\d").alias("digits"),
        count_matches(r"[#$%&*+/<=>@\\^_`{|}~\[\]]").alias("symbols"),
        count_matches(r"[.!?]").alias("stops"),
        count_matches(r" \p{L}{1,3}+(?= )").alias("short_words"),
    )


def _compute_ratios(counts: Column) -> Column:
    def safe_divide(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    values = {
        "words": counts["words"].cast("double"),
        "word_length": safe_divide("characters", "words"),
        "words_per_line": safe_divide("words", "lines"),
        "distinct_word_share": safe_divide("distinct_words", "words"),
        "vocabulary_growth": log(counts["distinct_words"] + 2)
        / log(counts["words"] + 2),
        "distinct_line_share": safe_divide("distinct_lines", "lines"),
        "upper_case_share": safe_divide("upper_case", "characters"),
        "digit_share": safe_divide("digits", "characters"),
        "symbol_share": safe_divide("symbols", "characters"),
        "stops_per_word": safe_divide("stops", "words"),
        "short_word_share": safe_divide("short_words", "words"),
    }
    return struct(*(values[name].alias(name) for name in STATISTICS))


def with_statistics(docs: DataFrame, text: str, output: str) -> DataFrame:
    """Add the struct column `output` with all `STATISTICS` for the full text (empty if null).

    Each intermediate result is wrapped in a single-element array as an optimisation barrier. This
    stops Catalyst from inlining it and rescanning the text for every rule or filter that uses it.
    """
    full_text = coalesce(col(text), lit(""))
    words = regexp_extract_all(full_text, lit(r"\S+"), 0)
    lines = array_remove(split(full_text, "\n"), "")
    tokenized = array(struct(words.alias("words"), lines.alias("lines")))
    counts = transform(
        tokenized, lambda x: _compute_counts(full_text, x["words"], x["lines"])
    )
    return docs.withColumn(output, explode_outer(transform(counts, _compute_ratios)))
