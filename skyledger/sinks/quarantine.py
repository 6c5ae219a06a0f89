"""Incremental quarantine that accumulates corrupt lines across loads and supports deletes.

Each source file's lines are stored in a partition keyed by a hash of the file name and those
lines. Reloading a file, alone or with others, therefore overwrites only its own partition.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    md5,
    regexp_extract,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.functions.basic import all_present
from skyledger.operators.cleaning import add_load_timestamp
from skyledger.operators.joins import null_safe_join
from skyledger.schemas import QUARANTINE, TEXT, record
from skyledger.sinks.csv import read_quarantine, write_csv
from skyledger.sinks.rewrite import JournaledRewriter
from skyledger.workspace import ScratchSpace

log = logging.getLogger(__name__)

_DELIVERY_COLUMN = "delivery"
_PARTITIONED_SCHEMA = record(QUARANTINE, **{_DELIVERY_COLUMN: TEXT})


def _create_rewriter(spark: SparkSession, path: str) -> JournaledRewriter:
    def publish(lines: DataFrame, _: None) -> None:
        write_csv(lines.hint("rebalance", _DELIVERY_COLUMN), path, _DELIVERY_COLUMN)

    return JournaledRewriter(
        spark, f"{path.rstrip('/')}.journal", _PARTITIONED_SCHEMA, publish
    )


def add_to_quarantine(lines: DataFrame, path: str, quarantined_at: int) -> int:
    """Quarantine lines with a non-null `reason`, keeping other files' lines; return the count."""
    spark = lines.sparkSession
    rejected_df = lines.filter(all_present("reason"))
    _create_rewriter(spark, path).finish()
    checksum = F.sum(xxhash64("line_id", "raw_line").cast("decimal(20)")).cast("string")
    delivery_id = md5(concat_ws(" ", "source_file", checksum)).alias(_DELIVERY_COLUMN)
    with ScratchSpace(spark) as scratch:
        files_df = rejected_df.groupBy("source_file").agg(
            delivery_id, F.count("*").alias("lines")
        )
        files_df, count = scratch.store_and_measure(
            files_df, zeroifnull(F.sum("lines"))
        )
        joined_df = null_safe_join(rejected_df, files_df, ["source_file"], "left")
        df = add_load_timestamp(joined_df, quarantined_at, "quarantined_at").select(
            _PARTITIONED_SCHEMA.names
        )
        write_csv(
            df.hint("rebalance", _DELIVERY_COLUMN),
            path,
            _DELIVERY_COLUMN,
            keep_others=True,
        )
    log.info("set %d lines aside in %s", count, path)
    return count


def filter_quarantine(
    spark: SparkSession, path: str, keep: Callable[[DataFrame], DataFrame]
) -> None:
    """Retain only the lines returned by `keep`. If interrupted, the next run finishes the rewrite."""
    lines = recover_and_read_quarantine(spark, path)
    rewriter = _create_rewriter(spark, path)
    partition_value = regexp_extract(
        "_metadata.file_path", rf"/{_DELIVERY_COLUMN}=(\w+)/[^/]+$", 1
    )
    # A full load writes its lines unpartitioned, in the quarantine's root directory.
    delivery_id = when(partition_value == "", "full_load").otherwise(partition_value)
    rewriter.run(keep(lines.withColumn(_DELIVERY_COLUMN, delivery_id)))


def recover_and_read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Complete any interrupted rewrite, then read the quarantined lines."""
    _create_rewriter(spark, path).finish()
    return read_quarantine(spark, path)
