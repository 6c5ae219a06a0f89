"""Parquet writers. Each returns the number of rows written, counted during the write."""

import secrets
from typing import Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from skyledger.session import unless_configured

WriteMode = Literal["overwrite", "append", "replace_partitions"]

# Creating a file per partition is slow even for small data, so limit AQE coalescing to keep all
# cores busy.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return `df` and an attached observation whose `rows` metric is the count after a write."""
    observation = Observation()
    return df.observe(observation, count("*").alias("rows")), observation


def write_table(df: DataFrame, path: str) -> int:
    """Overwrite an unpartitioned table."""
    df, observation = counted(df)
    df.write.mode("overwrite").parquet(path)
    return observation.get["rows"]


def write_partitioned(
    df: DataFrame, path: str, column: str, mode: WriteMode = "overwrite"
) -> int:
    """Write a table partitioned by `column`.

    Rows are rebalanced on that column: a typical partition becomes one file, and a skewed one is
    split across several tasks. `replace_partitions` uses dynamic partition overwrite, replacing
    only the partitions in `df` and leaving all other files untouched.
    """
    df, observation = counted(df.hint("rebalance", column))
    options = {
        "partitionOverwriteMode": (
            "dynamic" if mode == "replace_partitions" else "static"
        ),
        # With the default attempt ID, a write also commits leftover output from a killed job.
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**31 - 1)),
    }
    writer = df.write.mode("append" if mode == "append" else "overwrite").options(
        **options
    )
    with unless_configured(df.sparkSession, _PARALLEL_WRITE_CONF):
        writer.partitionBy(column).parquet(path)
    return observation.get["rows"]
