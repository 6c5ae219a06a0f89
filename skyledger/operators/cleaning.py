"""Cleaning steps shared by all loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.functions.times import instant_to_utc_timestamp

LOAD_TIME = "execution_datetime"


def replace_with_null(
    df: DataFrame, null_token: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace values equal to `null_token` with null in `columns` (default: all string columns)."""
    return df.replace(null_token, None, subset=columns and list(columns))


def add_load_timestamp(
    df: DataFrame, loaded_at: int, column: str = LOAD_TIME
) -> DataFrame:
    """Add a column with the load timestamp in UTC."""
    return df.withColumn(column, instant_to_utc_timestamp(lit(loaded_at)))


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct `incoming` rows that are not in `existing`, using null-safe equality.

    One aggregation over both inputs replaces an anti join and a `distinct`. It needs a single
    shuffle, and partial aggregation deduplicates both sides before that shuffle.
    """
    columns = incoming.columns
    combined = incoming.withColumn("_known", lit(False)).unionByName(
        existing.select(*columns, lit(True).alias("_known"))
    )
    deduplicated = combined.groupBy(columns).agg(F.max("_known").alias("_known"))
    return deduplicated.filter(~col("_known")).drop("_known")
