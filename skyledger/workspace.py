"""Working storage in the cluster's shared folder, `spark.checkpoint.dir`.

Lineage is cut by writing Parquet there. A written table outlives any executor, and Spark knows
its true size, so whether it may be broadcast is decided on a measurement and not on a guess.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from skyledger.filesystem import resolve

log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode defaults to a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    path = f"{get_shared_dir(spark)}/skyledger/{prefix}-{uuid.uuid4().hex}"
    log.debug("%s goes to %s", prefix, path)
    return path


class ScratchSpace:
    """Context manager that stores intermediate tables in a new directory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = make_unique_path(spark, "scratch")
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        fs, hadoop_path = resolve(self.spark, self._folder)
        fs.delete(hadoop_path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and read them back to truncate lineage."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def store_and_measure(
        self, rows: DataFrame, aggregate: Column
    ) -> tuple[DataFrame, Any]:
        """Store `rows` and return them with the value of `aggregate`, computed in the same pass."""
        observation = Observation()
        stored_df = self.store(rows.observe(observation, aggregate.alias("value")))
        return stored_df, observation.get["value"]


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. The files are deleted on application exit."""
    spark = rows.sparkSession
    path = make_unique_path(spark, "stage")
    rows.write.parquet(path)
    fs, hadoop_path = resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost partitions are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
