"""WARC round-trip tests. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.llm.queries import warc_round_trip
from skyledger.llm.warc.archives import (
    fetch_records,
    normalize_archives,
    read_index,
    write_archives,
)
from skyledger.operators.joins import BROADCAST_BYTES_SETTING
from tests.builders import configured
from skyledger.llm.warc.records import Record
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)

THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n  file:///a\r\n"
    b"Content-Length: 4\r\n\r\n\x00\xff\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 90000\r\n\r\n%b\r\n\r\n"
    % (b"m" * 90000),
]


def normalize(spark, folder: Path, content: bytes):
    (folder / "crawl.warc.gz").write_bytes(content)
    paths = [(str(folder / "crawl.warc.gz"),)] * 2 + [(None,)]
    files = spark.createDataFrame(paths, "path string")
    (result,) = normalize_archives(files, f"{folder}/out").collect()
    return result, read_index(spark, f"{folder}/out")


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, sample_dir, tmp_path, broadcast_bytes
):
    sample = pq.read_table(f"{sample_dir}/pages.parquet")
    pages = [tuple(row.values()) for row in sample.to_pylist()]
    edge_cases = enumerate(
        [*EDGE_CASE_TEXTS, *[WARC_LIKE_PAYLOAD] * 30, pages[0][2]], 10**6
    )
    pages += [
        (n, None if n % 2 else "http://example.org/é a\r\nX: y", html)
        for n, html in edge_cases
    ]
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    latest_id_by_html = {html or "": page_id for page_id, _, html in sorted(pages)}
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = latest_id_by_html[html or ""]
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_reference))
    with configured(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        assert_rows_equal(warc_round_trip(spark, str(tmp_path)), expected)


def test_round_trip_handles_small_payloads_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "long"),
        (3, "u", "long"),
        (None, "u", "long"),
    ]
    pages = with_clashing_columns(spark.createDataFrame(rows, PAGES_SCHEMA)).coalesce(1)
    archives = write_archives(
        pages, f"{tmp_path}/whole", min_revisit_bytes=3, file_bytes=600
    )
    assert archives.count() > 1
    normalize_archives(archives, f"{tmp_path}/out")
    records = fetch_records(read_index(spark, f"{tmp_path}/out"))
    expected = [(page_id, "response", html.encode()) for page_id, _, html in rows[:4]]
    expected.append((None, "revisit", None))
    assert_rows_equal(records.select("page_id", "record_type", "payload"), expected)


def test_empty_input_produces_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert warc_round_trip(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("cut", [0, 70])
def test_normalization_writes_one_indexed_gzip_member_per_record(spark, tmp_path, cut):
    uncompressed = b"".join(THIRD_PARTY_RECORDS)
    content = b"".join(
        gzip.compress(part) for part in (uncompressed[:cut], uncompressed[cut:]) if part
    )
    result, index = normalize(spark, tmp_path, content)
    assert (result.records, result.error) == (3, None)
    normalized = Path(result.path.removeprefix("file:")).read_bytes()
    members = [
        normalized[row.offset :][: row.length]
        for row in index.orderBy("offset").collect()
    ]
    assert list(map(gzip.decompress, members)) == THIRD_PARTY_RECORDS
    assert b"".join(members) == normalized
    records = fetch_records(index.filter("url = 'file:///a'"))
    assert_rows_equal(
        records.select("record_type", "payload"), [("resource", b"\x00\xff\r\n")]
    )


@pytest.mark.parametrize(
    "content, whole_records",
    [
        (gzip.compress(b"".join(THIRD_PARTY_RECORDS)[:-100]), 2),
        (gzip.compress(b"".join(THIRD_PARTY_RECORDS))[:-30], 2),
        (gzip.compress(THIRD_PARTY_RECORDS[0] + b"junk\r\n"), 1),
        (gzip.compress(b"WARC/1.0\r\nContent-Length: 99999999999999\r\n\r\nshort"), 0),
        (b"not compressed", 0),
    ],
    ids=["cut block", "cut stream", "junk", "wrong length", "no gzip"],
)
def test_corrupt_archive_reports_error_and_keeps_earlier_records(
    spark, tmp_path, content, whole_records
):
    result, index = normalize(spark, tmp_path, content)
    assert (
        result.error and result.records == fetch_records(index).count() == whole_records
    )


# Synthetic responses that mimic the formatting of third-party servers and crawlers.
@pytest.mark.parametrize(
    "rest, payload",
    [
        (b"\nServer: old\n\none\r\n\r\ntwo", b"one\r\n\r\ntwo"),
        (
            b"\r\ntransfer-encoding: Chunked\r\n\r\n2;a=b\r\n0\n\r\n1\r\nz\r\n0\r\n\r\n",
            b"0\nz",
        ),
        (b"\r\nTransfer-Encoding: chunked\r\n\r\nface\r\njoined", b"face\r\njoined"),
        (b"\r\nX-Was-Transfer-Encoding: chunked\r\n\r\n0\r\n\r\n", b"0\r\n\r\n"),
        (b"\r\nServer: cut o", b""),
    ],
)
def test_extracts_payload_from_third_party_response(rest, payload):
    record = Record(
        b"", {"content-type": "Application/HTTP"}, b"HTTP/1.1 200 OK" + rest
    )
    assert record.payload() == payload
