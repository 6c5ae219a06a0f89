"""Multi-pattern substring matching using an equi-join instead of a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    contains,
    explode,
    lit,
    sequence,
    sha2,
    substr,
    substring,
    unhex,
)

from skyledger.operators.joins import semi_join, join_lookup
from skyledger.workspace import ScratchSpace

# Maximum length of the pattern prefix used as the join key. Also caps the number of n-gram sizes.
KEY_BYTES = 32


def drop_containing(
    df: DataFrame, column: str, patterns: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Drop rows whose `column` contains any of `patterns`, a single column of non-empty strings."""
    prefix = substring(col("_string").cast("binary"), 1, KEY_BYTES).alias("_start")
    prefix_lookup = scratch.store(
        patterns.toDF("_string").distinct().select("_string", prefix)
    )
    (prefix_lengths,) = prefix_lookup.select(collect_set(F.length("_start"))).first()
    if not prefix_lengths:
        return df

    digest = unhex(sha2(column, 256))
    content = col("content")
    texts = df.select(
        digest.alias("_digest"), col(column).cast("binary").alias("content")
    )
    positions = texts.withColumn("place", explode(sequence(lit(1), F.length(content))))
    ngram_array = array(
        *(substr(content, col("place"), lit(length)) for length in prefix_lengths)
    )
    ngrams = positions.select("_digest", explode(ngram_array).alias("piece"))
    prefix_matches = semi_join(
        ngrams, "piece", prefix_lookup.select("_start")
    ).distinct()
    candidates = join_lookup(
        prefix_matches, "piece", prefix_lookup, "_start", string="_string"
    )
    candidates = candidates.join(texts.distinct(), "_digest")
    matches = candidates.filter(contains(content, col("string").cast("binary"))).select(
        "_digest"
    )
    return df.join(
        scratch.store(matches.distinct()), digest == col("_digest"), "left_anti"
    )
