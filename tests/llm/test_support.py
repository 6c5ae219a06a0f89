"""Test shared utilities under conditions that only arise with very large corpora."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import floor, sqrt, xxhash64

from skyledger.llm.support.arrays import mix64
from skyledger.llm.support.exchange import BLOCK_SCHEMA, Exchange, map_small_buckets
from skyledger.llm.support.runtime import prepare_workers, sample_by_hash
from tests.builders import configured
from tests.compare import assert_rows_equal, collect_rows


def test_exchange_routes_records_across_millions_of_buckets(spark):
    prepare_workers(spark)
    exchange = Exchange(np.dtype(np.int64), 30_000_000)

    def send_batches(batches):
        for values in (batch["id"].to_numpy() for batch in batches):
            yield exchange.send(values, mix64(values.view(np.uint64)))

    def tag_with_bucket(bucket, chunks):
        for values in chunks:
            yield pa.record_batch(
                {"id": values.tolist(), "bucket": [bucket] * len(values)}
            )

    blocks_df = spark.range(500).mapInArrow(send_batches, BLOCK_SCHEMA)
    expected = enumerate(
        (mix64(np.arange(500, dtype=np.uint64)) % exchange.buckets).tolist()
    )
    assert_rows_equal(
        exchange.receive(blocks_df, tag_with_bucket, "id long, bucket long"), expected
    )


def test_small_buckets_are_not_split_across_batches(spark):
    def count_rows_per_bucket(batch):
        return pa.record_batch(
            {"size": np.unique(batch["bucket"], return_counts=True)[1]}
        )

    df = spark.range(400).select(floor(sqrt("id")).alias("bucket"))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            map_small_buckets(df, count_rows_per_bucket, "size long"),
            zip(range(1, 40, 2)),
        )


def test_sample_by_hash_matches_full_sort(spark):
    df = spark.range(100_000)
    expected = collect_rows(df.orderBy(xxhash64("id")).limit(50))
    assert collect_rows(sample_by_hash(df, "id", 50, 100_000)) == expected
