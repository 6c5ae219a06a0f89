"""A merge-on-read Parquet table. Writes add version directories and never modify files in use.

    0000000000.snapshot/part=7/    all rows of partition 7 as of version 0
    0000000001.changes/part=7/     rows of partition 7 inserted, updated or deleted by version 1

A row's partition is derived from its key, usually from a timestamp column. A version is committed
by writing a small index of the directories that make up each partition, so an interrupted write
leaves the previous version readable, and a batch scans only the partitions it touches. Rewriting a
version replaces it, which makes micro-batch replay idempotent. A single writer is assumed. There
is no automatic cleanup: directories not referenced by the latest index can be expired externally
once no reader needs them.
"""

import json
import re
from collections.abc import Container, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, struct
from pyspark.sql.types import BooleanType, StructType

from skyledger.filesystem import list_directory, exists, read_text, write_text
from skyledger.operators.joins import null_safe_join
from skyledger.operators.ranking import top_per_group
from skyledger.schemas import record
from skyledger.sinks.parquet import write_partitioned, write_table
from skyledger.sources.tables import read_parquet

DELETED_COLUMN = "is_deleted"

_VERSION_DIR_PATTERN = re.compile(r"(\d+)\.(snapshot|changes)")
_INDEX_FILE = "_index.json"

# Maps each partition directory to its snapshot version (-1 if none) and later changeset versions.
Index = dict[str, list[int]]


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table stored as versioned snapshots and changesets.

    `keys` are required only for upserts. `part` is the partition expression: a non-null,
    low-cardinality integer derived from the keys alone, such as a month. A partition is compacted
    into a new snapshot after `snapshot_every` upserts to it. `partition_by` is the partition
    column for a table that is only ever fully replaced.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    part: Column | None = None
    partition_by: str | None = None
    snapshot_every: int = 16

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self._newest()[0]

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in `df`."""
        return {partition for (partition,) in df.select(self.part).distinct().collect()}

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        parts: Container[int] | None = None,
    ) -> DataFrame:
        """Read the table as of the latest version, or the latest version earlier than `before`.

        `among` is a materialized table of distinct values for a subset of the key columns. It is
        applied as a semi join before versions are merged, so only matching rows are shuffled.
        Only the partitions in `parts` are scanned. The default is the partitions of `among` if
        given, otherwise all partitions.
        """
        _, index = self._newest(before)
        if index and parts is None and among is not None and self.part is not None:
            parts = self.parts_of(among)
        if parts is not None:
            index = {
                name: index[name]
                for name in index
                if int(name.partition("=")[2]) in parts
            }
        return self._merge(index, among)

    def changes(self, version: int) -> DataFrame:
        """Read the changeset written by one upsert, including `is_deleted`."""
        return self._read_changes([self.folder(version, "changes")])

    def replace(self, df: DataFrame, version: int | None = None) -> int:
        """Replace the table's contents with `df` and return the version."""
        version = self.version() + 1 if version is None else version
        partition_dirs = self._write(df.select(self.schema.names), self.folder(version))
        self._commit(self.folder(version), {name: [version] for name in partition_dirs})
        return version

    def upsert(self, df: DataFrame, version: int | None = None) -> int:
        """Upsert at most one row per key, deleting rows flagged `is_deleted`; return the version."""
        if not self.keys:
            raise ValueError("an upsert needs a table with keys")
        version = self.version() + 1 if version is None else version
        is_deleted = col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else lit(False)
        changes_df = df.select(*self.schema.names, is_deleted.alias(DELETED_COLUMN))
        _, index = self._newest(version)
        for name in self._write(changes_df, self.folder(version, "changes")):
            index.setdefault(name, [-1]).append(version)

        partitions_to_compact = [
            name for name in index if len(index[name]) > self.snapshot_every
        ]
        if partitions_to_compact:
            compacted_df = self._merge(
                {name: index.pop(name) for name in partitions_to_compact}
            )
            index |= {
                name: [version]
                for name in self._write(compacted_df, self.folder(version))
            }
        self._commit(self.folder(version, "changes"), index)
        return version

    def folder(self, version: int, kind: str = "snapshot") -> str:
        """Return a version's path. Output of `replace` is a plain Parquet table any job can read."""
        return f"{self.path}/{version:010d}.{kind}"

    def _merge(self, index: Index, among: DataFrame | None = None) -> DataFrame:
        def filter_by_keys(df: DataFrame) -> DataFrame:
            if among is None:
                return df
            return null_safe_join(df, among, among.columns, "left_semi")

        snapshot_paths, change_paths = [], []
        for name, (snapshot_version, *versions) in index.items():
            if snapshot_version >= 0:
                snapshot_paths.append(f"{self.folder(snapshot_version)}/{name}")
            change_paths += [
                f"{self.folder(version, 'changes')}/{name}" for version in versions
            ]

        if snapshot_paths:
            df = filter_by_keys(read_parquet(self.spark, snapshot_paths, self.schema))
        else:
            df = self.spark.createDataFrame([], self.schema).filter(lit(False))
        if change_paths:
            version = regexp_extract("_metadata.file_path", r".*/(\d+)\.changes/", 1)
            changes_df = filter_by_keys(
                self._read_changes(change_paths).withColumn("_version", version)
            )
            unchanged_df = null_safe_join(
                df, changes_df.select(*self.keys), self.keys, "left_anti"
            )
            if any(len(versions) > 1 for _, *versions in index.values()):
                changes_df = top_per_group(
                    changes_df, self.keys, "_version", [], rank="_rank"
                )
            df = unchanged_df.unionByName(
                changes_df.filter(~col(DELETED_COLUMN)).select(self.schema.names)
            )
        return df.select(self.schema.names)

    def _read_changes(self, paths: list[str]) -> DataFrame:
        schema = record(self.schema, **{DELETED_COLUMN: BooleanType()})
        return read_parquet(self.spark, paths, schema).select(schema.names)

    def _write(self, df: DataFrame, path: str) -> list[str]:
        """Write `df` and return its partition directory names, or `[""]` if `part` is not set."""
        if self.part is not None:
            write_partitioned(df.withColumn("part", self.part), path, "part")
            return [
                name
                for name in list_directory(self.spark, path)
                if name.startswith("part=")
            ]
        if self.partition_by:
            write_partitioned(df, path, self.partition_by)
        else:
            write_table(df, path)
        return [""]

    def _commit(self, path: str, index: Index) -> None:
        write_text(self.spark, f"{path}/{_INDEX_FILE}", json.dumps(index))

    def _newest(self, before: int | None = None) -> tuple[int, Index]:
        matches = filter(
            None,
            map(_VERSION_DIR_PATTERN.fullmatch, list_directory(self.spark, self.path)),
        )
        for version, name in sorted(((int(m[1]), m[0]) for m in matches), reverse=True):
            index_path = f"{self.path}/{name}/{_INDEX_FILE}"
            if (before is None or version < before) and exists(self.spark, index_path):
                return version, json.loads(read_text(self.spark, index_path))
        return -1, {}


def compute_changeset(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upserts and deletes that turn `old_df` into `new_df`, omitting unchanged rows."""
    payload = struct(*(column for column in new_df.columns if column not in keys))
    combined_df = old_df.select(*keys, payload.alias("_old")).unionByName(
        new_df.select(*keys, payload.alias("_new")), allowMissingColumns=True
    )
    paired_df = combined_df.groupBy(*keys).agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new")
    )
    changed_df = paired_df.filter(~col("_old").eqNullSafe(col("_new")))
    return changed_df.select(
        *keys, "_new.*", col("_new").isNull().alias(DELETED_COLUMN)
    )
