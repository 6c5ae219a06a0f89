"""Jobs that write, index and read WARC files in shared storage.

A file compressed as a single gzip stream is not splittable. `normalize_archives` decompresses it
once and writes each record as a separate gzip member, with a sidecar index of offsets. This allows
random access to records and lets multiple tasks read the same file.

Tasks stream files and hold one record in memory at a time. A file is committed to its final path
only when complete. A retried task writes either the same paths or new ones that are listed only in
its own result.
"""

import base64
import gzip
import hashlib
import io
import itertools
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    nullif,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.filesystem import ensure_directory, qualify_path
from skyledger.llm.support.arrays import lengths_to_offsets, iter_runs
from skyledger.llm.support.files import create_file, open_file
from skyledger.llm.support.runtime import (
    ARROW_BATCH_BYTES,
    prepare_workers,
    store,
    to_utf8_bytes,
)
from skyledger.llm.warc.records import (
    PAGE_ID_HEADER,
    MalformedRecord,
    Record,
    build_page_record,
    read_records,
)
from skyledger.operators.joins import join_lookup

INDEX_SUFFIX = ".idx"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INDEX_SCHEMA = """
    file string, offset long, length long, size long,
    record_type string, record_id string, url string
"""
_WRITE_RESULT_SCHEMA = pa.schema({"path": pa.string(), "records": pa.int64()})
_NORMALIZE_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add `revisits`: the highest page id with the same payload, or null if it is the row's own."""
    hashed = pages.withColumn("content", unhex(sha2("payload", 256)))
    groups = hashed.where(length("payload") >= min_bytes).groupBy("content")
    originals = groups.agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = store(originals.where("copies > 1").drop("copies"))
    marked = join_lookup(hashed, "content", duplicates, "content", original="original")
    return marked.select(
        *pages.columns, nullif("original", "page_id").alias("revisits")
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 2**30,
    level: int = 1,
) -> DataFrame:
    """Write `page_id`, `url` and `html` to WARC files, each compressed as a single gzip stream.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    id becomes the response record and the others become revisit records. Files roll over at
    `file_bytes` of uncompressed data. Returns each file's `path` and `records` count. Use this
    manifest instead of listing the directory, as a lost executor may leave an orphaned file.

    Every row becomes a record, including duplicate rows. Null html becomes an empty payload, a
    null url becomes `about:blank`, and a null id sorts lowest. Characters not allowed in a URI are
    percent-encoded. Other columns are ignored, and empty input produces no files.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    output_dir = qualify_path(spark, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        records = (
            build_page_record(**row, date=date, digest=_digest(row["payload"]))
            for row in rows
        )
        for first_record in records:
            path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            count = 0
            size = 0
            with create_file(path) as file:
                compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
                for record in itertools.chain([first_record], records):
                    file.write(compressor.compress(record))
                    count, size = count + 1, size + len(record)
                    if size >= file_bytes:
                        break
                file.write(compressor.flush())
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "records": count}], _WRITE_RESULT_SCHEMA
            )

    url = make_valid_utf8("url").alias("url")
    payloads = pages.select(
        col("page_id").cast("long"), url, to_utf8_bytes("html").alias("payload")
    )
    marked = _mark_revisits(payloads, min_revisit_bytes)
    return store(
        marked.mapInArrow(write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA))
    )


def _normalize_file(source: str, output_dir: str, level: int) -> dict:
    # Prefix a hash of the path, as source files in different directories may share a name.
    name = (
        f"{hashlib.sha1(source.encode()).hexdigest()[:16]}-{posixpath.basename(source)}"
    )
    result = {
        "source": source,
        "path": f"{output_dir}/{name}",
        "records": 0,
        "error": None,
    }
    with (
        open_file(source) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as decompressed,
        create_file(result["path"] + INDEX_SUFFIX) as index,
        create_file(result["path"]) as archive,
    ):
        try:
            for record in read_records(decompressed):
                record_bytes = bytes(record)
                member = zlib.compress(record_bytes, level, _GZIP_WBITS)
                entry = {"file": name, "offset": archive.tell(), "length": len(member)}
                entry |= {"size": len(record_bytes), **_extract_record_metadata(record)}
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                result["records"] += 1
        except (MalformedRecord, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            result["error"] = str(exc)
    return result


def normalize_archives(files: DataFrame, output_dir: str, level: int = 1) -> DataFrame:
    """Rewrite the gzipped WARC file at each `path` to `output_dir`, one gzip member per record.

    Record bytes are preserved regardless of the source's member boundaries. Each output file has a
    sidecar index with one JSON line per record. Returns `source`, `path`, `records` and `error`.
    For a corrupt file, records before the corruption are kept and `error` describes the failure.
    Null paths are skipped and duplicate paths are processed once.
    """
    spark = files.sparkSession
    prepare_workers(spark)
    ensure_directory(spark, output_dir)
    output_dir = qualify_path(spark, output_dir)

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _normalize_file(path, output_dir, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, _NORMALIZE_RESULT_SCHEMA)

    paths = files.select("path").dropna()
    partitioned = paths.distinct().repartition(max(1, paths.count()))
    return store(
        partitioned.mapInArrow(
            normalize_partition, from_arrow_schema(_NORMALIZE_RESULT_SCHEMA)
        )
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes from a directory of normalised archives.

    Returns one row per record with the file `path`, the `offset` and `length` of its gzip member,
    its uncompressed `size`, and its `record_type`, `record_id` and `url`.
    """
    options = {"pathGlobFilter": f"*{INDEX_SUFFIX}", "mode": "FAILFAST"}
    entries = spark.read.schema(_INDEX_SCHEMA).options(**options).json(archive_dir)
    path = concat(lit(f"{qualify_path(spark, archive_dir)}/"), "file")
    return entries.select(path.alias("path"), "*").drop("file")


def _extract_record_metadata(record: Record) -> dict:
    return {
        "record_type": record.field("WARC-Type"),
        "record_id": record.field("WARC-Record-ID"),
        "url": record.field("WARC-Target-URI"),
    }


def _describe(member: bytes) -> dict:
    (record,) = read_records(io.BytesIO(zlib.decompress(member, _GZIP_WBITS)))
    payload = None if record.field("WARC-Type") == "revisit" else record.payload()
    page_id = record.field(PAGE_ID_HEADER)
    return _extract_record_metadata(record) | {
        "refers_to": record.field("WARC-Refers-To"),
        "page_id": int(page_id) if page_id else None,
        "date": record.field("WARC-Date"),
        "payload": payload,
        "payload_digest": None if payload is None else _digest(payload),
    }


def fetch_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by `index`. Filter the index first to read a subset.

    Returns `record_id`, `record_type`, `refers_to`, `page_id`, `url`, `date`, `payload` and
    `payload_digest`, the base32 SHA-1 of the payload as read. The last two are null for revisits.
    """
    prepare_workers(index.sparkSession)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["path"].to_numpy(zero_copy_only=False)
            batch_ids = (
                lengths_to_offsets(batch["size"].to_numpy())[:-1] // ARROW_BATCH_BYTES
            )
            for run in iter_runs(paths, batch_ids):
                with open_file(paths[run.start]) as file:
                    entries = batch[run].to_pylist()
                    members = [
                        file.read_at(entry["length"], entry["offset"])
                        for entry in entries
                    ]
                yield pa.RecordBatch.from_pylist(
                    list(map(_describe, members)), _RECORD_SCHEMA
                )

    locations = index.select("path", "offset", "length", "size").dropna()
    return locations.mapInArrow(fetch_partition, from_arrow_schema(_RECORD_SCHEMA))
