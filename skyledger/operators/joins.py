"""Lookup joins for large, skewed tables, where one key may account for a third of the rows.

A lookup table is broadcast only after its file size has been checked. A larger table, or one of
unknown size, is materialized first. Both sides of the join are then plain shuffles, which is the
only case in which Spark splits a hot key's skewed partition across several tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from skyledger.filesystem import get_file_size
from skyledger.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.skyledger.broadcastFileBytes"
DEFAULT_BROADCAST_BYTES = 10 * 2**20
MAX_MEASURED_FILES = 200


def is_broadcastable(table: DataFrame) -> bool:
    """Check if `table` is small enough to broadcast. It must be no larger than its input files."""
    spark = table.sparkSession
    files = table.inputFiles()
    if not 0 < len(files) <= MAX_MEASURED_FILES:
        return False
    max_bytes = int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return sum(get_file_size(spark, file) for file in files) <= max_bytes


def _broadcast_or_materialize(table: DataFrame) -> DataFrame:
    return broadcast(table) if is_broadcastable(table) else materialize(table)


def semi_join(rows: DataFrame, column: str, lookup_keys: DataFrame) -> DataFrame:
    """Return the rows whose `column` occurs in the single-column table `lookup_keys`.

    Nulls never match, and duplicate lookup keys do not duplicate rows.
    """
    lookup = _broadcast_or_materialize(lookup_keys.toDF("_member"))
    return rows.join(lookup, col(column) == col("_member"), "left_semi")


def join_lookup(
    rows: DataFrame, column: str, table: DataFrame, key: str, **fields: str
) -> DataFrame:
    """Left join `table` on `column` == `key`, adding `fields` (output name = column of `table`).

    Unmatched rows are kept with nulls; rows with several matches appear once per match.
    """
    lookup_columns = [col(source).alias(name) for name, source in fields.items()]
    lookup = _broadcast_or_materialize(
        table.select(col(key).alias("_key"), *lookup_columns)
    )
    return rows.join(lookup, col(column) == col("_key"), "left").drop("_key")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
