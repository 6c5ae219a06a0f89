"""Test that sinks round-trip data unchanged and that failed writes do not affect readers."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, date_add, length, lit, raise_error, when
from pyspark.sql.types import LongType

from skyledger.schemas import TEXT, record
from skyledger.sinks.csv import read_csv, write_csv
from skyledger.sinks.parquet import write_partitioned
from skyledger.sinks.versioned import VersionedTable, compute_changeset
from tests.builders import configured
from tests.compare import assert_rows_equal

ENTRY_SCHEMA = record(key=TEXT, value=LongType())

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    ",",
    '"',
    '""',
    "\\",
    '\\"',
    "\\N",
    "#",
    "a\nb",
    "a\r\nb",
]
EDGE_CASE_TEXTS += [
    "\r",
    "\t",
    "\x00",
    "\ufeffa",
    "日本\U0001d4b3",
    "key",
    "x" * 100_000,
]


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    rows = [(text, index) for index, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None)
    ]
    write_csv(spark.createDataFrame(rows, ENTRY_SCHEMA), str(tmp_path))
    assert_rows_equal(read_csv(spark, str(tmp_path), ENTRY_SCHEMA), rows)


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    rows = [("a",), (None,), ("",), (" ",), (None,)]
    schema = record(key=TEXT)
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path))
    assert_rows_equal(read_csv(spark, str(tmp_path), schema), rows)


def test_only_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    offset = when(col("id") % 3 == 0, 0).otherwise(1 + col("id") % 40).cast("int")
    df = spark.range(60_000).withColumn("day", date_add(lit(date(2019, 1, 1)), offset))
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        assert write_partitioned(df, str(tmp_path), "day") == 60_000
    file_counts = [
        len(list(partition.glob("*.parquet")))
        for partition in sorted(tmp_path.glob("day=*"))
    ]
    assert file_counts[0] > 1 and sorted(file_counts)[len(file_counts) // 2] == 1


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(
        spark, str(tmp_path), ENTRY_SCHEMA, ["key"], snapshot_every=3
    )
    table.replace(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], ENTRY_SCHEMA))
    return table


def upsert(table: VersionedTable, *rows: tuple, version: int | None = None) -> int:
    schema = "key string, value long, is_deleted boolean"
    return table.upsert(table.spark.createDataFrame(list(rows), schema), version)


def test_upsert_inserts_updates_deletes_and_retains_earlier_versions(table, tmp_path):
    upsert(table, ("a", 2, False), ("c", 2, False))
    upsert(table, ("a", None, True), (None, 3, False))
    version_2_rows = [("b", 1), ("c", 2), (None, 3)]
    assert_rows_equal(table.read(), version_2_rows)
    assert upsert(table, ("a", 4, False)) == 3
    assert len(list(tmp_path.glob("*.snapshot"))) == 2
    assert_rows_equal(table.read(), [("a", 4), *version_2_rows])
    assert_rows_equal(table.read(before=3), version_2_rows)


def test_version_is_committed_when_success_markers_are_disabled(spark, table):
    with configured(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        assert upsert(table, ("a", 2, False)) == table.version() == 1


def test_read_filters_to_requested_keys(spark, table):
    upsert(table, ("a", None, True), ("c", 2, False), ("d", 2, False))
    keys_df = spark.createDataFrame([("a",), ("c",), (None,)], "key string")
    assert_rows_equal(table.read(among=keys_df), [("c", 2), (None, 1)])


def test_rewriting_a_version_is_idempotent(table):
    for version in (1, 2, 3):
        upsert(table, ("a", version, False), version=version)
        upsert(table, ("a", version, False), version=version)
    assert_rows_equal(table.read(), [("a", 3), ("b", 1), (None, 1)])


@pytest.mark.parametrize("write", [VersionedTable.upsert, VersionedTable.replace])
def test_failed_write_preserves_previous_version(spark, table, write):
    value = when(col("id") < 99, 9).otherwise(raise_error("disk lost")).cast("long")
    failing_df = spark.range(100).select(
        col("id").cast("string").alias("key"), value.alias("value")
    )
    with pytest.raises(PySparkException, match="disk lost"):
        write(table, failing_df)
    assert_rows_equal(table.read(), [("a", 1), ("b", 1), (None, 1)])
    assert upsert(table, ("b", 2, False)) == 1
    assert_rows_equal(table.read(), [("a", 1), ("b", 2), (None, 1)])


def test_unaffected_partitions_are_not_read_or_compacted(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), ENTRY_SCHEMA, ["key"], length("key"), snapshot_every=2
    )
    table.replace(
        spark.createDataFrame([("a", 1), ("bb", 1), ("ccc", 1)], ENTRY_SCHEMA)
    )
    upsert(table, ("b", 2, False), ("bb", 2, False), ("ccc", 2, False))
    unaffected_files = {
        file: file.read_bytes() for file in tmp_path.glob("*/part=2/*.parquet")
    }
    for file in unaffected_files:
        file.write_text("no longer Parquet")

    upsert(table, ("a", 3, False), ("ccc", None, True))
    assert [partition.name for partition in tmp_path.glob("*2.snapshot/part=*")] == [
        "part=1"
    ]
    keys_df = spark.createDataFrame([("a",), ("b",), ("ccc",)], "key string")
    assert_rows_equal(table.read(among=keys_df), [("a", 3), ("b", 2)])

    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert len(unaffected_files) == 2
    assert_rows_equal(table.read(), [("a", 3), ("b", 2), ("bb", 2)])


def test_applying_changeset_produces_target_state(spark, table):
    target_rows = [("a", 1), ("c", None), (None, 5)]
    changes_df = compute_changeset(
        table.read(), spark.createDataFrame(target_rows, ENTRY_SCHEMA), ["key"]
    )
    assert_rows_equal(
        changes_df, [("b", None, True), ("c", None, False), (None, 5, False)]
    )
    table.upsert(changes_df)
    assert_rows_equal(table.read(), target_rows)
