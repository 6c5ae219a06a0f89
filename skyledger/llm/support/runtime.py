"""Helpers for running package code on executors and materializing intermediate results."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from skyledger.session import unless_configured
from skyledger.workers import ship_package
from skyledger.workspace import materialize

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20

_TASKS_PER_SMALL_FILE = 24

# Shuffle files can be larger than the corpus and aren't needed once a step is materialized.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors once and limit the Arrow batch size.

    The limit stays set on the session because evaluation is lazy. A user-set value is preserved.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    ship_package(spark)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage, clean up its shuffle files, and read it back."""
    with unless_configured(df.sparkSession, _WRITE_CONF):
        return materialize(df)


def save(df: DataFrame, path: str) -> DataFrame:
    """Like `store`, but the table outlives the application. `path` must not already exist."""
    with unless_configured(df.sparkSession, _WRITE_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_small(df: DataFrame) -> DataFrame:
    """Like `store`, but write fewer files, for a table much smaller than the corpus.

    Shuffles are sized for the corpus, so one file per partition would produce tiny files.
    """
    num_files = required_partitions(
        get_shuffle_partitions(df.sparkSession), _TASKS_PER_SMALL_FILE
    )
    return store(df.repartition(1 + num_files))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def required_partitions(total: int, max_per_partition: int) -> int:
    """Return the partitions needed to hold `total` at `max_per_partition` each (at least one)."""
    return max(1, math.ceil(total / max_per_partition))


def sample_by_hash(
    df: DataFrame, key: str, sample_size: int, row_count: int
) -> DataFrame:
    """Return the `sample_size` of `row_count` rows with the smallest `key` hashes, in hash order.

    Hashes well above the expected cutoff are filtered out first. Otherwise every task would send
    a full sample to the single task that applies the limit.
    """
    fraction = (2 * sample_size + 100) / max(row_count, 1)
    key_hash = xxhash64(key)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(sample_size)
    )


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)
