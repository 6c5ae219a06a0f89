"""Crash-safe overwrite of a table with data derived from that same table.

An interrupted overwrite may delete the old rows before writing the new ones. To prevent data loss,
the new rows are first staged in a write-ahead journal, and a marker file records that staging is
complete. Publishing can then be retried safely. Finally, the journal is truncated so that it
retains no copy of rows that a later rewrite deletes.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from skyledger.filesystem import list_directory, exists, read_text, write_text
from skyledger.sinks.parquet import write_table
from skyledger.sources.tables import read_parquet


@dataclass(frozen=True)
class JournaledRewriter:
    """Rewrites stored data through a write-ahead journal.

    `publish` receives the staged rows and their metadata, writes the rows, and must be idempotent.
    """

    spark: SparkSession
    journal: str
    schema: StructType
    publish: Callable[[DataFrame, Any], None]

    def run(self, rows: DataFrame, metadata: Any = None) -> None:
        """Stage and publish `rows`, which must have been read after calling `finish`."""
        write_table(rows.select(self.schema.names), f"{self.journal}/rows")
        write_text(self.spark, self._marker("staged"), json.dumps(metadata))
        self.finish()

    def finish(self) -> None:
        """Complete the pending rewrite, if any."""
        staged, published, emptied = map(
            self._marker, ["staged", "published", "emptied"]
        )
        if not exists(self.spark, staged):
            return
        if not exists(self.spark, published):
            staged_df = read_parquet(self.spark, f"{self.journal}/rows", self.schema)
            self.publish(staged_df, json.loads(read_text(self.spark, staged)))
            write_text(self.spark, published, "")
        empty_df = self.spark.createDataFrame([], self.schema).filter(lit(False))
        write_table(empty_df, f"{self.journal}/rows")
        write_text(self.spark, emptied, "")

    def _marker(self, phase: str) -> str:
        rewrite_id = sum(
            name.endswith(".emptied")
            for name in list_directory(self.spark, self.journal)
        )
        return f"{self.journal}/{rewrite_id}.{phase}"
