"""Replay of archived feed deliveries.

A data directory archives raw input in the `airport_lines` and `booking_lines` tables. Restoring
one to text files lets it be replayed through the same jobs that load new deliveries.
"""

from pyspark.sql import SparkSession

from skyledger.sources.tables import read_table


def restore_delivery(
    spark: SparkSession, data_dir: str, table: str, output_dir: str
) -> str:
    """Write a table's raw lines unchanged to text files in a new subdirectory; return its path."""
    path = f"{output_dir}/{table}"
    lines = read_table(spark, data_dir, table).select("raw_line")
    lines.write.text(path)
    return path
