"""Read and write CSV with a header, for reports and quarantined records.

Quoting follows RFC 4180. Whitespace is preserved, null is an empty field and an empty string is
`""`, so values round-trip unchanged. Null is written as `\\N` only in single-column output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from skyledger.operators.cleaning import add_load_timestamp
from skyledger.schemas import QUARANTINE
from skyledger.sinks.parquet import counted

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Spark reads `""` as null unless `nullValue` is set to another string. These two Unicode
# noncharacters are reserved for this kind of internal use.
_SENTINEL_STRING = "\ufdd0\ufdd1"


def _get_csv_options(columns: list[str]) -> dict[str, str]:
    # A single-column null row would be an empty line, which Spark skips on both write and read.
    return _CSV_OPTIONS | {"nullValue": "\\N"} if len(columns) == 1 else _CSV_OPTIONS


def write_csv(
    df: DataFrame, path: str, partition_by: str | None = None, keep_others: bool = False
) -> None:
    """Overwrite `path` with `df` as CSV, preserving any sort order.

    `keep_others` enables dynamic partition overwrite, replacing only the partitions in `df`.
    """
    mode = "dynamic" if keep_others else "static"
    writer = df.write.options(
        partitionOverwriteMode=mode, **_get_csv_options(df.columns)
    )
    (writer.partitionBy(partition_by) if partition_by else writer).csv(
        path, mode="overwrite"
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    reader = spark.read.option("nullValue", _SENTINEL_STRING).options(
        **_get_csv_options(schema.names)
    )
    df = reader.options(**options).csv(path, schema, multiLine=True, mode="FAILFAST")
    return df.select(*(f"`{name}`" for name in schema.names))


def write_quarantine(lines: DataFrame, path: str, quarantined_at: int) -> int:
    """Overwrite the quarantine with lines that have a non-null `reason` and return their count."""
    # Without the rebalance, each input task would write its own small file.
    rejected_df = lines.filter(col("reason").isNotNull()).hint("rebalance")
    timestamped_df = add_load_timestamp(rejected_df, quarantined_at, "quarantined_at")
    observed_df, observation = counted(timestamped_df.select(QUARANTINE.names))
    write_csv(observed_df, path)
    log.info("set %d lines aside in %s", observation.get["rows"], path)
    return observation.get["rows"]


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read quarantined lines with their source, rejection reason and quarantine timestamp."""
    return read_csv(spark, path, QUARANTINE, recursiveFileLookup="true")
